"""Lenient parsing of feed values, as native column expressions.

Feed values arrive as text.  A number is accepted only when the whole text is
a plain decimal literal with optional surrounding whitespace, sign, point and
exponent; anything else ("-", "", "N/A", "nan", "1,234.5", "0x1p3", "1d")
becomes NULL.  The guard matters because Spark's own cast accepts more forms
than a feed should.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional whitespace, sign, digits with an optional
# point (or a point and digits), optional exponent, optional whitespace.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# A plain integer, which converts to bigint exactly without going through double.
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"

# Date layouts a feed uses: ISO first, then the exchange's day-month-year form.
FEED_DATE_FORMATS = ["yyyy-MM-dd", "dd-MMM-yyyy"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_double(c: Column | str) -> Column:
    """Parse text as a double; malformed text gives NULL instead of an error."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def lenient_long(c: Column | str) -> Column:
    """Parse text as a bigint, truncating a fractional or exponent form toward zero.

    Integers convert exactly; other numbers go through double ("1.5e6" is
    1500000).  Values outside 64 bits give NULL.
    """
    c = _col(c)
    return (
        F.when(c.rlike(INTEGER_PATTERN), F.trim(c).try_cast("bigint"))
        .when(c.rlike(NUMBER_PATTERN), c.try_cast("double").try_cast("bigint"))
    )


def first_non_empty(primary: Column | str, fallback: Column | str) -> Column:
    """The primary value unless it is NULL or empty text, else the fallback."""
    return F.coalesce(F.nullif(_col(primary), F.lit("")), _col(fallback))


def parse_feed_date(c: Column | str) -> Column:
    """Parse a feed date in either known layout; anything else is NULL."""
    c = _col(c)
    return F.coalesce(*[F.try_to_date(c, fmt) for fmt in FEED_DATE_FORMATS])

"""Normalisation of identifiers and hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-in for NULL inside a surrogate key, so that (a, NULL) and (a) hash
# differently; it is the value the published warehouse keys were built with.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_symbol(c: Column | str) -> Column:
    """Trim spaces (not tabs) from both ends, then upper-case."""
    return F.upper(F.trim(_col(c)))


def normalize_series(c: Column | str) -> Column:
    """Trim spaces from both ends; case is kept and NULL stays NULL."""
    return F.trim(_col(c))


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the fields as text joined by '-'.

    Dates render as yyyy-MM-dd; a NULL field is replaced by a fixed marker
    rather than skipped, so the key keeps one slot per field.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_KEY_PART)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))

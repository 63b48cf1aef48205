"""Column expressions: parsing, normalisation, keys and measures."""

from tidemark.functions.binding import let
from tidemark.functions.keys import (
    normalize_series,
    normalize_symbol,
    surrogate_key,
)
from tidemark.functions.measures import (
    audit_columns,
    calendar_parts,
    daily_return_pct,
    intraday_range,
    lineage_columns,
)
from tidemark.functions.parsing import (
    first_non_empty,
    lenient_double,
    lenient_long,
    parse_feed_date,
)

__all__ = [
    "audit_columns",
    "calendar_parts",
    "daily_return_pct",
    "first_non_empty",
    "intraday_range",
    "lenient_double",
    "lenient_long",
    "let",
    "lineage_columns",
    "normalize_series",
    "normalize_symbol",
    "parse_feed_date",
    "surrogate_key",
]

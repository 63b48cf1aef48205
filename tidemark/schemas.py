"""Fixed schemas of the tables the pipeline reads and writes.

Columns are listed in their published order; every model selects exactly
these names and types so that downstream writes never drift.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The raw table: one row per record of a history load.
RAW_COLUMNS: list[tuple[str, T.DataType]] = [
    ("symbol", T.StringType()),
    ("series", T.StringType()),
    ("date", T.DateType()),
    ("open", T.DoubleType()),
    ("high", T.DoubleType()),
    ("low", T.DoubleType()),
    ("prev_close", T.DoubleType()),
    ("ltp", T.DoubleType()),
    ("close", T.DoubleType()),
    ("vwap", T.DoubleType()),
    ("high_52w", T.DoubleType()),
    ("low_52w", T.DoubleType()),
    ("volume", T.LongType()),
    ("value", T.DoubleType()),
    ("no_of_trades", T.LongType()),
    ("delivery_volume", T.LongType()),
    ("pct_delivery", T.DoubleType()),
    ("ingested_at", T.TimestampType()),
    ("run_id", T.StringType()),
]
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_COLUMNS])
RAW_NAMES = [n for n, _ in RAW_COLUMNS]

# Fields a raw record may not lack, in the order they are reported.
RAW_REQUIRED = ["symbol", "date", "close", "ingested_at", "run_id"]

STAGING_COLUMNS = [
    "symbol", "series", "price_date", "open_price", "high_price", "low_price",
    "close_price", "vwap", "volume", "delivery_volume", "pct_delivery",
    "no_of_trades", "traded_value", "ingested_at", "run_id",
]

ENRICHED_COLUMNS = [
    "symbol", "series", "price_date", "price_year", "price_month", "open_price",
    "high_price", "low_price", "close_price", "vwap", "volume", "delivery_volume",
    "pct_delivery", "no_of_trades", "traded_value", "prev_close_price",
    "daily_return_pct", "intraday_range", "ingested_at", "run_id",
]

FACT_COLUMNS = [
    "price_key", "symbol", "price_date", "price_year", "price_month", "open_price",
    "high_price", "low_price", "close_price", "vwap", "volume", "delivery_volume",
    "pct_delivery", "no_of_trades", "traded_value", "daily_return_pct",
    "intraday_range", "prev_close_price", "ingested_at", "run_id",
]
FACT_KEY = ["symbol", "price_date"]

DIM_COLUMNS = ["stock_key", "symbol", "sector", "industry", "isin", "dbt_created_at"]

SNAPSHOT_COLUMNS = [
    "symbol", "sector", "industry", "isin", "record_loaded_at", "dbt_scd_id",
    "dbt_updated_at", "dbt_valid_from", "dbt_valid_to",
]

# Feed keys of a history record.  Each raw column names its primary key and,
# for symbol, series and date, the fallback key used when the primary one is
# missing or empty.
FEED_TEXT_KEYS: dict[str, tuple[str, str]] = {
    "symbol": ("CH_SYMBOL", "symbol"),
    "series": ("CH_SERIES", "series"),
    "date": ("CH_TIMESTAMP", "mTIMESTAMP"),
}
FEED_DOUBLE_KEYS: dict[str, str] = {
    "open": "CH_OPENING_PRICE",
    "high": "CH_TRADE_HIGH_PRICE",
    "low": "CH_TRADE_LOW_PRICE",
    "prev_close": "CH_PREVIOUS_CLS_PRICE",
    "ltp": "CH_LAST_TRADED_PRICE",
    "close": "CH_CLOSING_PRICE",
    "vwap": "VWAP",
    "high_52w": "CH_52WEEK_HIGH_PRICE",
    "low_52w": "CH_52WEEK_LOW_PRICE",
    "value": "CH_TOT_TRADED_VAL",
    "pct_delivery": "COP_DELIV_PERC",
}
FEED_LONG_KEYS: dict[str, str] = {
    "volume": "CH_TOT_TRADED_QTY",
    "no_of_trades": "CH_TOTAL_TRADES",
    "delivery_volume": "COP_DELIV_QTY",
}

# Every feed key kept as text when a history document is flattened, in the
# order of the flattened record.
FEED_KEYS: list[str] = [
    "CH_SYMBOL", "symbol", "CH_SERIES", "series", "CH_TIMESTAMP", "mTIMESTAMP",
    "CH_OPENING_PRICE", "CH_TRADE_HIGH_PRICE", "CH_TRADE_LOW_PRICE",
    "CH_PREVIOUS_CLS_PRICE", "CH_LAST_TRADED_PRICE", "CH_CLOSING_PRICE", "VWAP",
    "CH_52WEEK_HIGH_PRICE", "CH_52WEEK_LOW_PRICE", "CH_TOT_TRADED_QTY",
    "CH_TOT_TRADED_VAL", "CH_TOTAL_TRADES", "COP_DELIV_QTY", "COP_DELIV_PERC",
]

RUN_SUMMARY_COLUMNS = [
    "run_date", "index", "symbols_total", "symbols_skipped", "symbols_failed",
    "rows_read", "rows_written", "rows_stored", "status",
]


def ddl(columns: list[tuple[str, T.DataType]]) -> str:
    """DDL string for a list of (name, type) pairs."""
    return ", ".join(f"`{n}` {t.simpleString()}" for n, t in columns)

"""Landed JSON documents: index constituent lists and price-history responses.

A body is read once, straight into the fields that are needed.  A body that is
not one whole JSON document is invalid (and reported as such where that
matters), numbers keep the text they were written with, and a missing or empty
`data` array simply yields no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import let
from tidemark.schemas import FEED_KEYS

# Element type for a history record: every listed feed key read as text.
INDEX_ENTRY_TYPE = "struct<priority: string, symbol: string>"
HISTORY_RECORD_TYPE = "struct<" + ", ".join(f"`{k}`: string" for k in FEED_KEYS) + ">"


# What is put behind a body to tell where it ends: a reader ignores text that
# follows a document, so this is only found if nothing else follows.
END_KEY = "end of body"
# A string, or a number outside of strings.
STRING_OR_NUMBER = (
    r'("[^"\\]*+(?:\\.[^"\\]*+)*+")'
    r"|(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?+[0-9]++)?+(?![-+.0-9eE]))"
)


def quoted_numbers(body: Column) -> Column:
    """The JSON text with every number as a string, so that 1.50 stays 1.50."""
    # Control characters can't occur in JSON, so they serve as marks.
    marked = F.regexp_replace(body, STRING_OR_NUMBER, "$1\u0001$2\u0002")
    return F.translate(F.replace(marked, F.lit("\u0001\u0002"), F.lit("")), "\u0001\u0002", '""')


def read_document(element_type: str, body: Column | str = "body") -> Column:
    """A body as struct<valid, length, data>.

    `data` holds the elements of the document's array of that name as
    `element_type`; it is NULL if there is none or an element is of another
    kind.  `length` counts the elements in any case.  Of repeated keys in one
    object the last counts.
    """
    body = F.col(body) if isinstance(body, str) else body
    closed = F.concat(F.lit("["), body, F.lit(f',{{"{END_KEY}":""}}]'))
    strict = {"allowSingleQuotes": "false"}
    parsed = F.from_json(closed, f"array<struct<data: array<{element_type}>, `{END_KEY}`: string>>", strict)

    def judged(parts: Column) -> Column:
        whole = F.coalesce((F.size(parts) == 2) & parts[1][END_KEY].isNotNull(), F.lit(False))
        data = F.when(whole, parts[0]["data"])
        # Documents that aren't objects, and elements that aren't, are rare; they take a second look.
        other = F.try_variant_get(F.try_parse_json(closed), "$", "array<variant>")
        any_kind = F.from_json(body, "struct<data: array<string>>", strict)["data"]
        return F.struct(
            F.when(whole, True).otherwise(F.coalesce(F.size(other) == 2, F.lit(False))).alias("valid"),
            F.when(~whole, 0).when(data.isNotNull(), F.size(data)).otherwise(F.coalesce(F.size(any_kind), F.lit(0))).cast("bigint").alias("length"),
            data.alias("data"),
        )

    return let(parsed, judged)


# -- index documents -----------------------------------------------------------

def index_entries(index_payloads: DataFrame) -> DataFrame:
    """Every element of every index document's `data`, with its 0-based position."""
    carried = ["doc_id", "index_name", "run_date", "landed_at"]
    return index_payloads.select(
        *carried, F.posexplode(read_document(INDEX_ENTRY_TYPE)["data"]).alias("position", "_e")
    ).select(*carried, "position", F.col("_e.priority").try_cast("bigint").alias("priority"), "_e.symbol")


def index_constituents(index_payloads: DataFrame) -> DataFrame:
    """Member entries (priority 0) of every index document, symbol exactly as written."""
    return (
        index_entries(index_payloads)
        .where(F.col("priority") == 0)
        .select("doc_id", "index_name", "run_date", F.col("position").cast("int").alias("position"), "symbol")
    )


def newest_per(df: DataFrame, keys: list[str], id_col: str, landed_col: str = "landed_at") -> DataFrame:
    """Ids of the newest-landed row per key (ties: larger id), from metadata columns only.

    A grouped max over (landed_at, id) reduces map-side; bodies are not shuffled.
    """
    best = F.max(F.struct(F.col(landed_col), F.col(id_col))).getField(id_col)
    return df.groupBy(*keys).agg(best.alias(id_col))


def latest_index_documents(index_payloads: DataFrame) -> DataFrame:
    """The newest-landed document per (index_name, run_date)."""
    ids = newest_per(index_payloads.select("index_name", "run_date", "doc_id", "landed_at"), ["index_name", "run_date"], "doc_id")
    return index_payloads.join(ids.select("doc_id"), "doc_id", "left_semi")


def current_constituents(index_payloads: DataFrame) -> DataFrame:
    """Member entries of the newest document per (index_name, run_date), in array order."""
    return index_constituents(latest_index_documents(index_payloads))


# -- history documents ---------------------------------------------------------

def latest_history_ids(history_payloads: DataFrame) -> DataFrame:
    """The newest-landed payload id per (run_date, index_name, request_symbol)."""
    meta = history_payloads.select("payload_id", "run_date", "index_name", "request_symbol", "landed_at")
    return newest_per(meta, ["run_date", "index_name", "request_symbol"], "payload_id")


def history_records(history_payloads: DataFrame) -> DataFrame:
    """One row per record of every history document, in payload order, values as text.

    Invalid bodies and bodies without records give no rows.  The payload
    columns given are carried along (at least payload_id and request_symbol).
    """
    carried = [c for c in history_payloads.columns if c != "body"]
    read = read_document(HISTORY_RECORD_TYPE, quoted_numbers(F.col("body")))
    exploded = history_payloads.select(*carried, F.posexplode(read["data"]).alias("position", "_r"))
    return exploded.select(
        *carried, F.col("position").cast("int").alias("position"), *[F.col(f"_r.`{k}`").alias(k) for k in FEED_KEYS]
    )


def record_keys(history_payloads: DataFrame) -> DataFrame:
    """The key names of every record of every valid document with a non-empty data array; NULL for a record without keys."""
    recs = history_payloads.select("payload_id", F.posexplode(read_document("map<string, string>")["data"]).alias("position", "_e"))
    return recs.select("payload_id", "position", F.explode_outer(F.map_keys("_e")).alias("key"))


def membership_documents(index_payloads: DataFrame) -> DataFrame:
    """The newest document with a data array per (index_name, run_date), by id.

    A date whose chosen document has an empty array still counts: its
    member list is empty.
    """
    docs = index_payloads.select(
        "doc_id", "index_name", "run_date", "landed_at", read_document(INDEX_ENTRY_TYPE)["data"].isNotNull().alias("_listed")
    ).where("_listed")
    return newest_per(docs, ["index_name", "run_date"], "doc_id")


def membership_by_date(index_payloads: DataFrame, chosen: DataFrame | None = None) -> DataFrame:
    """Distinct member symbols of each index's chosen document, per run date."""
    chosen = chosen if chosen is not None else membership_documents(index_payloads)
    return (
        index_constituents(index_payloads.join(chosen.select("doc_id"), "doc_id", "left_semi"))
        .select("index_name", "run_date", "symbol")
        .distinct()
    )


def index_membership_changes(index_payloads: DataFrame) -> DataFrame:
    """Symbols that joined or left each index between consecutive run dates.

    Each index's run dates are ordered by a window per index (one row per
    run date), then each date's members are compared with the previous
    date's by a full outer join on (index, date, symbol).
    """
    chosen = membership_documents(index_payloads)
    members = membership_by_date(index_payloads, chosen)
    dates = chosen.select("index_name", "run_date")
    w = Window.partitionBy("index_name").orderBy("run_date")
    steps = dates.withColumn("prev_date", F.lag("run_date").over(w)).where(F.col("prev_date").isNotNull())
    now = members.join(steps, ["index_name", "run_date"])
    before = steps.join(
        members.withColumnRenamed("run_date", "prev_date"), ["index_name", "prev_date"]
    )
    joined = now.select("index_name", "run_date", "symbol", F.lit(True).alias("_now")).join(
        before.select("index_name", "run_date", "symbol", F.lit(True).alias("_before")),
        ["index_name", "run_date", "symbol"],
        "full_outer",
    )
    return joined.where(F.col("_now").isNull() | F.col("_before").isNull()).select(
        "index_name", "run_date", "symbol",
        F.when(F.col("_now").isNotNull(), F.lit("joined")).otherwise(F.lit("left")).alias("change"),
    )

"""Tables for research on prices: rolling measures, index performance, correlations, price versions, repaired prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import daily_return_pct, normalize_symbol
from tidemark.operators.history import latest_attributes
from tidemark.plans import models as M
from tidemark.schemas import FACT_COLUMNS, STAGING_COLUMNS
from tidemark.sources import payloads as P

#: Rows of the short window and days of the long one.
SHORT_ROWS, YEAR_DAYS = 20, 365
#: The closes that can be right.
LOWEST_CLOSE, HIGHEST_CLOSE = 0.01, 1_000_000.0


def rolling_price_flags(fact: DataFrame) -> DataFrame:
    """20-row averages and volatility, the range of the last 365 days, and whether a day set a new high or low.

    Both windows are ordered by day number within a symbol, so they share one
    shuffle and one sort.  The short one counts rows, however far apart; the
    long one counts days.  Averages are NULL until a symbol has 20 rows.
    """
    by_day = Window.partitionBy("symbol").orderBy(F.unix_date("price_date"))
    short, year = by_day.rowsBetween(1 - SHORT_ROWS, 0), by_day.rangeBetween(-YEAR_DAYS, 0)
    full = F.count(F.lit(1)).over(short) == SHORT_ROWS
    measured = fact.select(
        "symbol", "price_date", "close_price", "high_price", "low_price",
        F.when(full, F.avg("close_price").over(short)).alias("avg_close_20"),
        F.when(full, F.avg("volume").over(short)).alias("avg_volume_20"),
        F.when(full, F.stddev_samp("daily_return_pct").over(short)).alias("volatility_20"),
        F.max("high_price").over(year).alias("high_52w"),
        F.min("low_price").over(year).alias("low_52w"),
    )
    return measured.select(
        "symbol", "price_date", "close_price", "avg_close_20", "avg_volume_20", "volatility_20", "high_52w", "low_52w",
        (F.col("high_price") == F.col("high_52w")).alias("new_high"),
        (F.col("low_price") == F.col("low_52w")).alias("new_low"),
    )


def member_lists(index_payloads: DataFrame) -> DataFrame:
    """(index_name, run_date, landed_at, doc_id, symbol): distinct members of each index and run date.

    They come from the newest-landed document with members; one without any is
    a failed fetch.
    """
    members = P.index_entries(index_payloads).where(F.col("priority") == 0)
    chosen = P.newest_per(members, ["index_name", "run_date"], "doc_id")
    return members.join(chosen.select("doc_id"), "doc_id", "left_semi").select(
        "index_name", "run_date", "landed_at", "doc_id", normalize_symbol("symbol").alias("symbol")
    ).distinct()


def index_daily_performance(fact: DataFrame, index_payloads: DataFrame) -> DataFrame:
    """Breadth, average return and traded value of each index and day, with the members of that day.

    A list holds from its run date until the index's next one.  Each list is
    laid out over its days, so that facts meet members by symbol and date.
    """
    members = member_lists(index_payloads).where(F.col("symbol").isNotNull())
    lists = members.groupBy("index_name", "run_date").agg(F.count(F.lit(1)).alias("members"))
    following = F.lead("run_date").over(Window.partitionBy("index_name").orderBy("run_date"))
    last_day = fact.agg(F.max("price_date")).scalar()
    until = F.coalesce(F.date_sub(following, 1), F.greatest(last_day, F.col("run_date")))
    days = lists.withColumn("until", until).select(
        "index_name", "run_date", "members", F.explode(F.sequence("run_date", "until")).alias("price_date")
    )
    of_day = days.join(members.select("index_name", "run_date", "symbol"), ["index_name", "run_date"])
    traded = of_day.join(fact.select("symbol", "price_date", "daily_return_pct", "traded_value"), ["symbol", "price_date"])
    change = F.col("daily_return_pct")
    return traded.groupBy("index_name", "price_date").agg(
        F.max("members").alias("members"),
        F.count(F.lit(1)).alias("traded"),
        F.count_if(change > 0).alias("advancers"),
        F.count_if(change < 0).alias("decliners"),
        F.count_if(change == 0).alias("unchanged"),
        F.avg(change).alias("avg_return_pct"),
        F.sum("traded_value").alias("traded_value"),
    )


def return_breaks(raw: DataFrame) -> DataFrame:
    """Fact rows whose return rests on another previous close than the feed reported.

    The feed's value comes from the very row that the fact was built from; it
    is carried through the choice of the newest landing.
    """
    staged = M.equity_series_only(M.stg_prices(raw, carry=["prev_close"]))
    keys = ["symbol", "series", "price_date"]
    latest = M.latest_per_key(staged, keys, M.VERSION_ORDER, [*STAGING_COLUMNS, "prev_close"])
    timeline = Window.partitionBy("symbol").orderBy("price_date")
    rows = M.with_prev_close(latest).withColumn("prev_price_date", F.lag("price_date").over(timeline))
    return rows.where(F.col("prev_close_price") != F.col("prev_close")).select(
        "symbol", "price_date", "prev_price_date", "close_price", "prev_close_price",
        F.col("prev_close").alias("feed_prev_close"),
        daily_return_pct("close_price", "prev_close_price").alias("daily_return_pct"),
        daily_return_pct("close_price", "prev_close").alias("feed_return_pct"),
    )


def price_version_history(raw: DataFrame) -> DataFrame:
    """One row per state of each trading day, with the time from which and until which it was the latest known.

    A load that repeats the values before it continues their version; other
    values begin a new one, also if they were known once before.
    """
    day, order = ["symbol", "series", "price_date"], ["ingested_at", "run_id", "close_price"]
    values = [c for c in STAGING_COLUMNS if c not in (*day, "ingested_at", "run_id")]
    loads = M.latest_per_key(M.stg_prices(raw), [*day, "ingested_at"], order[1:], STAGING_COLUMNS)
    by_time = Window.partitionBy(*day).orderBy("ingested_at")
    state = F.struct(*values)
    begins = F.coalesce(~state.eqNullSafe(F.lag(state).over(by_time)), F.lit(True))
    numbered = loads.withColumn("_begins", begins.cast("int")).withColumn("_version", F.sum("_begins").over(by_time))
    versions = numbered.groupBy(*day, "_version").agg(
        F.min(F.struct("ingested_at", *values)).alias("_first"), F.count(F.lit(1)).alias("loads")
    )
    return versions.select(
        *day, *[F.col(f"_first.{c}").alias(c) for c in values],
        F.col("_first.ingested_at").alias("known_from"),
        F.lead("_first.ingested_at").over(Window.partitionBy(*day).orderBy("_version")).alias("known_to"),
        "loads",
    )


def unsound_reason() -> Column:
    """Why a staged row's close can't be right, or NULL; a missing or NaN low or high rules nothing out."""
    close = F.col("close_price")
    real = lambda c: F.col(c).isNotNull() & ~F.isnan(c)
    return (
        F.when(F.isnan(close), "not_a_number")
        .when(~close.between(LOWEST_CLOSE, HIGHEST_CLOSE), "out_of_bounds")
        .when(real("low_price") & (close < F.col("low_price")), "below_low")
        .when(real("high_price") & (close > F.col("high_price")), "above_high")
    )


def repaired_prices(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The fact without impossible closes, and the staged rows that were ruled out, each with its reason.

    A day comes from its newest sound row; `repaired` marks days on which an
    unsound row is newer.  Days without a sound row are left out, and returns
    rest on the remaining rows alone.
    """
    judged = M.equity_series_only(M.stg_prices(raw)).withColumn("reason", unsound_reason())
    sound = F.col("reason").isNull()
    rest = [c for c in STAGING_COLUMNS if c not in ("symbol", "price_date", *M.VERSION_ORDER)]
    best = judged.groupBy("symbol", "price_date").agg(
        F.max(F.when(sound, F.struct(*M.VERSION_ORDER, *rest))).alias("_kept"),
        F.max(F.when(~sound, F.struct("ingested_at", "run_id"))).alias("_bad"),
    )
    kept = best.where(F.col("_kept").isNotNull()).select(
        "symbol", "price_date", "_kept.*",
        F.coalesce(F.col("_bad") > F.struct("_kept.ingested_at", "_kept.run_id"), F.lit(False)).alias("repaired"),
    )
    with_prev = M.with_prev_close(kept)
    fact = M.to_fact(M.enrich(with_prev, carry=["repaired"]), carry=["repaired"])
    return fact.select(*FACT_COLUMNS, "repaired"), judged.where(~sound)


def current_indexes(index_payloads: DataFrame) -> DataFrame:
    """(symbol, indexes): the sorted names of the indexes whose newest list has the symbol."""
    lists = member_lists(index_payloads).where(F.col("symbol").isNotNull())
    newest = lists.groupBy("index_name").agg(F.max(F.struct("run_date", "landed_at", "doc_id")).getField("doc_id").alias("doc_id"))
    return lists.join(newest.select("doc_id"), "doc_id", "left_semi").groupBy("symbol").agg(
        F.array_sort(F.collect_set("index_name")).alias("indexes")
    )


def return_correlations(fact: DataFrame, index_payloads: DataFrame) -> DataFrame:
    """How closely the returns of two stocks move together, for stocks that share an index today.

    Returns meet by trading day, so only they are shuffled; each pair's days
    are summed up in the task that joins them.  Pairs need two common days, and
    a stock whose returns on these days are all equal correlates with nothing.
    """
    returns = fact.where(F.col("daily_return_pct").isNotNull()).select("symbol", "price_date", "daily_return_pct")
    members = returns.join(current_indexes(index_payloads), "symbol")
    side = lambda s: members.select(
        "price_date", F.col("symbol").alias(f"symbol_{s}"), F.col("daily_return_pct").alias(s), F.col("indexes").alias(f"indexes_{s}")
    )
    together = side("a").join(side("b"), "price_date").where(
        (F.col("symbol_a") < F.col("symbol_b")) & F.arrays_overlap("indexes_a", "indexes_b")
    )
    moves = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    # corr() itself divides by zero where a stock never moves.
    correlation = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))
    return together.groupBy("symbol_a", "symbol_b").agg(
        F.count(F.lit(1)).alias("days"), F.when(moves, bounded).alias("correlation")
    ).where("days >= 2")


def stock_master(raw: DataFrame, attributes: DataFrame, index_payloads: DataFrame, dimension: DataFrame) -> DataFrame:
    """Each stock of the dimension with its current attributes, index memberships and trading span."""
    traded = M.equity_latest(raw).groupBy("symbol").agg(
        F.min("price_date").alias("first_price_date"), F.max(F.struct("price_date", "close_price")).alias("_last")
    )
    return (
        dimension.select("stock_key", "symbol")
        .join(latest_attributes(attributes), "symbol", "left")
        .join(current_indexes(index_payloads), "symbol", "left")
        .join(traded, "symbol", "left")
        .select(
            "stock_key", "symbol", "sector", "industry", "isin",
            F.coalesce("in_source", F.lit(False)).alias("in_source"),
            F.coalesce("indexes", F.array().cast("array<string>")).alias("indexes"),
            "first_price_date", F.col("_last.price_date").alias("last_price_date"), F.col("_last.close_price").alias("last_close_price"),
        )
    )

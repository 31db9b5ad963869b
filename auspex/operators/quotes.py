"""Operators over landed quote rows, before any daily regrouping.

Landed feeds are dirty: repeated deliveries, revisions of a bar delivered later, NaN prices,
unreadable timestamps, and feeds that only fill ``adj_close``. These operators turn them into
the *counted* rows every later step uses:

* readable: ``ts`` parses as local wall-clock time (``functions.timeparse``);
* NaN prices are NULL;
* identical rows count once;
* for each key, source and local time only the rows with the latest ``received_at`` count.

All functions take the series key column name (``symbol`` for prices, ``pair`` for rates),
so price and rate feeds share one implementation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auspex.functions import timeparse
from auspex.functions.numeric import nan_to_null, usable

PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close", "volume")
BAR_COLUMNS = ("open", "high", "low", "close", "volume")
FX_BAR_COLUMNS = ("open", "high", "low", "close")
LOCAL_TIME = ("local_ts", "local_date")


def price_columns(df: DataFrame) -> list[str]:
    return [c for c in PRICE_COLUMNS if c in df.columns]


def with_local_time(df: DataFrame) -> DataFrame:
    """Add ``local_ts`` (wall clock, NULL if unreadable) and ``local_date``, unless the rows carry them."""
    if set(LOCAL_TIME) <= set(df.columns):
        return df
    return df.withColumn("local_ts", timeparse.local_timestamp(F.col("ts"))).withColumn(
        "local_date", F.to_date("local_ts")
    )


def utc_instant(df: DataFrame, column: str) -> Column:
    """A UTC wall-clock column as an instant, whatever the session's time zone."""
    if df.schema[column].dataType.typeName() == "timestamp_ntz":
        return F.concat(F.col(column).cast("string"), F.lit("Z")).cast("timestamp")
    return F.col(column)


def strip_timezone(quotes: DataFrame) -> DataFrame:
    """One row per landed row: its local wall-clock time and written UTC offset."""
    return quotes.select(
        "symbol",
        "source",
        "ts",
        timeparse.local_timestamp(F.col("ts")).alias("local_ts"),
        timeparse.offset_minutes(F.col("ts")).alias("offset_minutes"),
        utc_instant(quotes, "received_at").alias("received_at"),
    )


def unreadable_rows(landed: DataFrame) -> DataFrame:
    """Landed rows whose ``ts`` is not a valid local time, with the reason: the quarantine."""
    return landed.withColumn("reason", timeparse.unreadable_reason(F.col("ts"))).where(
        F.col("reason").isNotNull()
    )


def counted_rows(
    landed: DataFrame,
    key: str = "symbol",
    per: tuple[str, ...] = (),
    extend: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """The rows that count: readable, NaN as NULL, identical rows once, latest delivery only.

    Output: the landed columns with ``ts`` replaced by ``local_ts`` and ``local_date``. With columns
    in ``per``, the latest delivery is that among rows with the same values there. ``extend`` may add
    such columns to the distinct rows, or drop rows, before the latest delivery is chosen.

    Plan: the distinct step aggregates map-side first, so a hot group of repeated copies
    collapses before any shuffle; the latest-delivery window then runs on distinct rows
    partitioned by the fine-grained bar key, not by series.
    """
    prices = price_columns(landed)
    others = [c for c in landed.columns if c not in (key, "ts", "source", "received_at", *LOCAL_TIME, *prices)]
    parsed = with_local_time(landed).where(F.col("local_ts").isNotNull())
    normalized = parsed.select(
        key,
        "source",
        "local_ts",
        "local_date",
        *[nan_to_null(F.col(c)).alias(c) for c in prices],
        *others,
        "received_at",
    ).distinct()
    if extend:
        normalized = extend(normalized)
    bar_key = Window.partitionBy(key, "source", "local_ts", *per)
    return (
        normalized.withColumn("_latest", F.max("received_at").over(bar_key))
        .where(F.col("received_at") == F.col("_latest"))
        .drop("_latest")
    )


def merge_quote_revisions(quotes: DataFrame) -> DataFrame:
    """The curated quote table: for each symbol, source and local time, the latest delivery.

    Merging is a pure function of the set of landed rows, so it is order-insensitive,
    batch-insensitive and idempotent; ``plans.jobs.merge_into_curated`` applies it as an
    upsert into a stored table.
    """
    return counted_rows(quotes, "symbol").select(
        "symbol",
        "source",
        "local_ts",
        "open",
        "high",
        "low",
        "close",
        "adj_close",
        "volume",
        "dividends",
        "stock_splits",
        utc_instant(quotes, "received_at").alias("received_at"),
    )


def resolve_close(quotes: DataFrame) -> DataFrame:
    """Per feed (symbol and source): which column carries its close, and its row count.

    The choice is per feed over all of its landed rows: ``close`` if any close is usable,
    else ``adj_close`` if any adjusted close is usable, else ``none``.
    """
    return quotes.groupBy("symbol", "source").agg(
        F.when(F.count_if(usable(F.col("close"))) > 0, F.lit("close"))
        .when(F.count_if(usable(F.col("adj_close"))) > 0, F.lit("adj_close"))
        .otherwise(F.lit("none"))
        .alias("close_from"),
        F.count(F.lit(1)).alias("rows"),
    )


def feeds_with_close(counted: DataFrame, key: str = "symbol") -> DataFrame:
    """One row per feed (key and source) with ``_has_close``: any counted row has a close."""
    return counted.groupBy(key, "source").agg(
        (F.count("close") > 0).alias("_has_close")
    )


def left_join_reusing(rows: DataFrame, derived: DataFrame, keys: list[str]) -> DataFrame:
    """Left join of ``rows`` with a table derived from them; NULL keys match each other.

    An ordinary join filters NULL keys out of one side, which makes the two sides' scans and
    first shuffles differ. Without that filter Spark runs them once and reuses the result."""
    renamed = derived.withColumnsRenamed({k: f"_k_{k}" for k in keys})
    match = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    return rows.join(renamed, match, "left").drop(*[f"_k_{k}" for k in keys])


def with_resolved_close(counted: DataFrame, key: str = "symbol") -> DataFrame:
    """Replace ``close`` by ``adj_close`` on every row of a feed whose counted rows never
    have a close. Per feed, never per row.

    The per-feed flag is a map-side-combined aggregate joined back, not a window over the
    feed, so a hot feed never lands whole in one task (the join can be broadcast or split
    by adaptive execution)."""
    flags = feeds_with_close(counted, key)
    return (
        left_join_reusing(counted, flags, [key, "source"])
        .withColumn(
            "close", F.when(F.col("_has_close"), F.col("close")).otherwise(F.col("adj_close"))
        )
        .drop("_has_close")
    )


def clean_bars(quotes: DataFrame) -> DataFrame:
    """Merged quote rows with close resolved per feed and each missing price carried
    forward from the nearest earlier row of the symbol; leading gaps stay NULL.

    Rows of a symbol are ordered by local time, source and delivery time. The carry is a
    two-level scan so a symbol with a huge share of the rows is never one task: rows are
    filled within their local day, each day's last known values are carried across days on
    the small per-day table, and the two are joined back on the day.
    """
    merged = with_resolved_close(counted_rows(quotes, "symbol"))
    rows = merged.select(
        "symbol", "source", "local_ts", "local_date", "received_at", *BAR_COLUMNS
    )
    order = ("local_ts", "source", "received_at", "close", "open", "high", "low", "volume")
    in_day = Window.partitionBy("symbol", "local_date").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    filled_in_day = rows.select(
        "symbol",
        "source",
        "local_ts",
        "local_date",
        F.row_number().over(Window.partitionBy("symbol", "local_date").orderBy(*order)).alias("_pos"),
        *[F.last(c, ignorenulls=True).over(in_day).alias(c) for c in BAR_COLUMNS],
    )
    # The last row of each day already carries the day's last known values; reading them
    # off the filled rows reuses the within-day partitioning instead of scanning again.
    day_last = filled_in_day.groupBy("symbol", "local_date").agg(
        *[F.max_by(F.col(c), F.col("_pos")).alias(c) for c in BAR_COLUMNS]
    )
    before_day = Window.partitionBy("symbol").orderBy("local_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = day_last.select(
        "symbol",
        "local_date",
        *[F.last(c, ignorenulls=True).over(before_day).alias(f"_carry_{c}") for c in BAR_COLUMNS],
    )
    return left_join_reusing(filled_in_day, carry, ["symbol", "local_date"]).select(
        "symbol",
        "source",
        "local_ts",
        *[F.coalesce(F.col(c), F.col(f"_carry_{c}")).alias(c) for c in BAR_COLUMNS],
    )


def drop_missing(quotes: DataFrame) -> DataFrame:
    """Merged quote rows whose resolved (unfilled) close is usable: the trainable points."""
    merged = with_resolved_close(counted_rows(quotes, "symbol"))
    return merged.where(usable(F.col("close"))).select("symbol", "source", "local_ts", "close")


def quote_validation_report(quotes: DataFrame, by_day: bool = False, per: tuple[str, ...] = ()) -> DataFrame:
    """Per symbol (and, with ``by_day``, local ``date``), how many landed rows show each data
    problem. The counts of a symbol's days add up to those of the symbol. ``per`` names columns that
    the rows are partitioned by and that are constant within a group of the result.

    Plan: one map-side-combined grouping of identical rows (with their multiplicity) feeds
    every count; the supersession check is a window over distinct rows keyed by the bar key.
    Unreadable rows have no local time and supersede nothing, so a hash of the row spreads them.
    """
    raw_cols = quotes.columns
    distinct = quotes.groupBy(*raw_cols).agg(F.count(F.lit(1)).alias("_mult"))
    parsed = with_local_time(distinct)
    readable = F.col("local_ts").isNotNull()
    spread = F.when(~readable, F.xxhash64(*raw_cols))
    bar_key = Window.partitionBy("symbol", "source", "local_ts", spread, *per)
    flagged = parsed.withColumn(
        "_superseded",
        readable & (F.col("received_at") < F.max("received_at").over(bar_key)),
    )
    mult = F.col("_mult")

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, mult)), F.lit(0)).cast("long")

    late_limit = F.col("local_date").cast("timestamp_ntz") + F.expr("INTERVAL 8 DAYS")
    keys = ["symbol", F.col("local_date").alias("date")] if by_day else ["symbol"]
    counts = flagged.groupBy(*keys, *per).agg(
        F.sum(mult).cast("long").alias("rows"),
        rows_where(~readable).alias("bad_ts"),
        (F.sum(mult) - F.count(F.lit(1))).cast("long").alias("repeats"),
        F.count_if(F.col("_superseded")).cast("long").alias("superseded"),
        rows_where(~usable(F.col("close"))).alias("null_close"),
        rows_where(F.col("close") <= 0).alias("non_positive_close"),
        rows_where(
            usable(F.col("high")) & usable(F.col("low")) & (F.col("high") < F.col("low"))
        ).alias("high_below_low"),
        rows_where(readable & (F.col("received_at") >= late_limit)).alias("late"),
    )
    return counts.drop(*per)


def remerge_curated(curated: DataFrame) -> DataFrame:
    """Re-apply the merge rule to rows already in curated form (local time instead of the
    landed text): identical rows once, latest delivery per symbol, source and local time."""
    bar_key = Window.partitionBy("symbol", "source", "local_ts")
    return (
        curated.distinct()
        .withColumn("_latest", F.max("received_at").over(bar_key))
        .where(F.col("received_at") == F.col("_latest"))
        .drop("_latest")
    )

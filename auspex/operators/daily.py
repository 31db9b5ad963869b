"""Daily regrouping: counted quote rows become one row per series and calendar day.

A row is a calendar day, not a trading day: weekends and holidays between a series' first
and last counted day are emitted too, with missing values that the fill steps close. Daily
values are means of the counted rows of that local date.

Plan at scale. Raw rows are reduced to one row per feed and day by a map-side-combined
aggregate before anything is partitioned by series, so a series with a huge share of the
raw rows still reaches the per-series steps as at most one row per calendar day and feed.
The per-series steps (feed close resolution, day means, grid and fill) then share a single
hash partitioning on the series key, so they add no further shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auspex.operators.quotes import BAR_COLUMNS, FX_BAR_COLUMNS, counted_rows


def _mean(total: str, count: str):
    return F.try_divide(F.col(total), F.nullif(F.col(count), F.lit(0)))


def feed_days(counted: DataFrame, key: str = "symbol", columns=BAR_COLUMNS, per: tuple[str, ...] = ()) -> DataFrame:
    """Per series, source and local date: sum and number of the non-NULL counted values.

    ``per`` names columns that the rows are partitioned by and that are constant within a series and day."""
    needed = sorted(set(columns) | {"close", "adj_close"})
    days = counted.groupBy(key, "source", F.col("local_date").alias("date"), *per).agg(
        *[F.sum(c).alias(f"_s_{c}") for c in needed],
        *[F.count(c).alias(f"_n_{c}") for c in needed],
        F.count(F.lit(1)).alias("_rows"),
    )
    return days.drop(*per)


def daily_means(counted: DataFrame, key: str = "symbol", columns=BAR_COLUMNS) -> DataFrame:
    """Per series and local date: mean of the non-NULL counted values, and ``n_rows``.

    The close of a feed that never has a counted close is its ``adj_close``.
    """
    return means_of_feed_days(feed_days(counted, key, columns), key, columns)


def means_of_feed_days(feed_day: DataFrame, key: str = "symbol", columns=BAR_COLUMNS) -> DataFrame:
    """The daily means from all ``feed_days`` of the series."""
    # Every later step is per series: partition once on the key and keep it. The count is
    # the configured shuffle parallelism rather than left to size-based coalescing: the
    # per-series steps (calendar expansion, long windows, recursions) are heavy in CPU but
    # light in shuffled bytes, and would otherwise be packed into a few tasks.
    parts = int(feed_day.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    feed_day = feed_day.repartition(parts, key)
    flagged = feed_day.withColumn(
        "_has_close", F.sum("_n_close").over(Window.partitionBy(key, "source")) > 0
    )
    has_close = F.col("_has_close")
    resolved = flagged.withColumn(
        "_s_close", F.when(has_close, F.col("_s_close")).otherwise(F.col("_s_adj_close"))
    ).withColumn("_n_close", F.when(has_close, F.col("_n_close")).otherwise(F.col("_n_adj_close")))
    summed = resolved.groupBy(key, "date").agg(
        *[F.sum(f"_s_{c}").alias(f"_s_{c}") for c in columns],
        *[F.sum(f"_n_{c}").alias(f"_n_{c}") for c in columns],
        F.sum("_rows").alias("n_rows"),
    )
    return summed.select(
        key, "date", *[_mean(f"_s_{c}", f"_n_{c}").alias(c) for c in columns], "n_rows"
    )


def _series_order(key: str):
    return Window.partitionBy(key).orderBy("date")


def _last_grid_day(key: str):
    """Day before the series' next observed day (or the day itself for the last one)."""
    nxt = F.lead("date").over(_series_order(key))
    return F.coalesce(F.date_sub(nxt, 1), F.col("date")).alias("_last_grid_day")


def _grid():
    return F.explode(F.sequence(F.col("date"), F.col("_last_grid_day"))).alias("_grid_date")


def calendar_grid(daily: DataFrame, key: str = "symbol", columns=BAR_COLUMNS) -> DataFrame:
    """Emit every calendar day between a series' first and last observed day; added days
    have NULL values and ``n_rows`` 0. No filling."""
    spans = daily.select(key, "date", *columns, "n_rows", _last_grid_day(key))
    expanded = spans.select(key, "date", *columns, "n_rows", _grid())
    observed = F.col("_grid_date") == F.col("date")
    return expanded.select(
        key,
        F.col("_grid_date").alias("date"),
        *[F.when(observed, F.col(c)).alias(c) for c in columns],
        F.when(observed, F.col("n_rows")).otherwise(F.lit(0)).cast("long").alias("n_rows"),
    )


def forward_fill(daily: DataFrame, key: str = "symbol", columns=BAR_COLUMNS) -> DataFrame:
    """Each NULL takes the latest earlier non-NULL value of its column and series."""
    w = Window.partitionBy(key).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        *[
            F.last(c, ignorenulls=True).over(w).alias(c) if c in columns else F.col(c)
            for c in daily.columns
        ]
    )


def backward_fill(daily: DataFrame, key: str = "symbol", columns=BAR_COLUMNS) -> DataFrame:
    """Each NULL takes the earliest later non-NULL value of its column and series.

    Written as a running ``last`` over the descending order, which Spark evaluates in one
    streaming pass, instead of a ``first`` over an unbounded-following frame."""
    w = Window.partitionBy(key).orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        *[
            F.last(c, ignorenulls=True).over(w).alias(c) if c in columns else F.col(c)
            for c in daily.columns
        ]
    )


def filled_grid(daily: DataFrame, key: str = "symbol", columns=BAR_COLUMNS) -> DataFrame:
    """Gap-free filled daily rows: grid, then forward fill, then backward fill.

    Fused form: values are filled on observed days only (forward, then from the series'
    first known value for leading gaps) and the calendar is generated afterwards, each
    added day copying the filled values of the observed day before it. This equals
    filling the generated grid, with one sort per series and no window over added days.
    """
    w = _series_order(key)
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = [
        F.coalesce(
            F.last(c, ignorenulls=True).over(running), F.first(c, ignorenulls=True).over(whole)
        ).alias(c)
        for c in columns
    ]
    spans = daily.select(key, "date", *filled, _last_grid_day(key))
    expanded = spans.select(key, "date", *columns, _grid())
    return expanded.select(key, F.col("_grid_date").alias("date"), *columns)


def resample_daily(quotes: DataFrame) -> DataFrame:
    """Counted quote rows averaged per symbol and local day over the full calendar grid,
    empty days left missing, with the number of counted rows per day."""
    return calendar_grid(daily_means(counted_rows(quotes, "symbol"), "symbol", BAR_COLUMNS))


def daily_bars(quotes: DataFrame) -> DataFrame:
    """The bars table: one gap-free, filled daily bar per symbol and calendar day."""
    daily = daily_means(counted_rows(quotes, "symbol"), "symbol", BAR_COLUMNS)
    return filled_grid(daily, "symbol", BAR_COLUMNS)


def fx_daily_bars(fx_quotes: DataFrame) -> DataFrame:
    """The rates table: one gap-free, filled daily rate per currency pair and calendar day."""
    daily = daily_means(counted_rows(fx_quotes, "pair"), "pair", FX_BAR_COLUMNS)
    return filled_grid(daily, "pair", FX_BAR_COLUMNS)


def series_coverage(quotes: DataFrame) -> DataFrame:
    """Per symbol: span, observed and filled days, longest run of empty days, and raw
    versus counted rows. Computed from observed days only; the grid is never built."""
    daily = daily_means(counted_rows(quotes, "symbol"), "symbol", ("close",))
    w = Window.partitionBy("symbol").orderBy("date")
    gaps = daily.withColumn(
        "_gap", F.coalesce(F.datediff(F.lead("date").over(w), F.col("date")) - 1, F.lit(0))
    )
    summary = gaps.groupBy("symbol").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("observed_days"),
        F.max("_gap").cast("long").alias("longest_gap"),
        F.sum("n_rows").cast("long").alias("counted_rows"),
    )
    raw = quotes.groupBy("symbol").agg(F.count(F.lit(1)).alias("raw_rows"))
    grid_days = (F.datediff("last_date", "first_date") + 1).cast("long")
    return summary.join(raw, "symbol", "inner").select(
        "symbol",
        "first_date",
        "last_date",
        grid_days.alias("grid_days"),
        F.col("observed_days").cast("long").alias("observed_days"),
        (grid_days - F.col("observed_days")).cast("long").alias("filled_days"),
        "longest_gap",
        F.col("raw_rows").cast("long").alias("raw_rows"),
        "counted_rows",
    )


def intraday_range(quotes_df: DataFrame) -> DataFrame:
    """Per symbol and local day with counted rows: the highest high, the lowest low, their
    spread and the spread as a percent of the day's mean (resolved) close. Daily bars
    average these away; this keeps the day's true range."""
    from auspex.operators.quotes import with_resolved_close

    rows = with_resolved_close(counted_rows(quotes_df, "symbol"))
    day = rows.groupBy("symbol", F.col("local_date").alias("date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.avg("close").alias("_mean_close"),
    )
    spread = F.col("high") - F.col("low")
    return day.select(
        "symbol",
        "date",
        "n_rows",
        "high",
        "low",
        spread.alias("range"),
        (F.try_divide(spread, F.nullif(F.col("_mean_close"), F.lit(0.0))) * 100.0).alias("range_pct"),
    )

"""The streaming jobs: daily bars, latest prices, latest rates, quality counts and
on-time daily prices, each maintained from a landed feed as it grows.

Each job takes the Spark session and the landing folder, processes everything landed so
far (resuming from its saved progress) and returns the maintained table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from auspex.operators import daily, fx, quotes
from auspex.sources import landed, schemas, storage
from auspex.streaming.incremental import (
    SERIES_DAY,
    DailyUpkeep,
    read_output,
    read_quarantine,
    run_to_completion,
)

LATE_AFTER_DAYS = 8

#: Summaries of days group by this column too, so they keep the partitioning of the landed rows.
PER = (SERIES_DAY,)


def _folder(spark: SparkSession, data_dir: str, job: str, part: str) -> str:
    return os.path.join(storage.dataset_dir(spark, data_dir), "timed-streams", job, part)


def _run(spark, data_dir, job, table, key, summarise, finish, out_schema, files_per_batch):
    state, checkpoint = (_folder(spark, data_dir, job, part) for part in ("state", "checkpoint"))
    source_schema = schemas.QUOTES if table == "quotes" else schemas.FX_QUOTES
    handler = DailyUpkeep(state, key, summarise, source_schema)
    run_to_completion(spark, landed.table_path(data_dir, table), source_schema, handler, checkpoint, files_per_batch)
    return read_output(spark, state, finish, out_schema)


# ---- summaries of days, and results from them ----------------------------------------------


def quote_days(landed_quotes: DataFrame) -> DataFrame:
    return daily.feed_days(quotes.counted_rows(landed_quotes, "symbol", PER), "symbol", per=PER)


def bars_of_days(days: DataFrame) -> DataFrame:
    return daily.filled_grid(daily.means_of_feed_days(days, "symbol"), "symbol")


def rate_days(landed_fx: DataFrame) -> DataFrame:
    return daily.feed_days(quotes.counted_rows(landed_fx, "pair", PER), "pair", quotes.FX_BAR_COLUMNS, PER)


def rates_of_days(days: DataFrame) -> DataFrame:
    """Latest filled daily rate per pair."""
    means = daily.means_of_feed_days(days, "pair", quotes.FX_BAR_COLUMNS)
    return fx.latest_fx_rate(daily.filled_grid(means, "pair", quotes.FX_BAR_COLUMNS))


def newest_of_days(landed_quotes: DataFrame) -> DataFrame:
    """Per feed and day: the newest local time with a close, its sum and number there, and the
    same for the adjusted close."""
    times = quotes.counted_rows(landed_quotes, "symbol", PER).groupBy("symbol", "source", "local_date", "local_ts", *PER)
    sums = times.agg(*[f(c).alias(f"{name}_{c}") for c in ("close", "adj_close") for name, f in (("n", F.count), ("s", F.sum))])

    def newest(c: str):
        found = F.struct("local_ts", F.col(f"s_{c}").alias("total"), F.col(f"n_{c}").alias("n"))
        return F.max(F.when(F.col(f"n_{c}") > 0, found)).alias(c)

    days = sums.groupBy("symbol", "source", F.col("local_date").alias("date"), *PER)
    return days.agg(newest("close"), newest("adj_close")).drop(*PER)


def latest_prices(days: DataFrame) -> DataFrame:
    """Per symbol: the newest local time with a usable (resolved) close, the mean close there and
    how many rows quote it."""
    feeds = days.groupBy("symbol", "source").agg(F.coalesce(F.max("close"), F.max("adj_close")).alias("at")).select("symbol", "at.*")
    newest = F.max("local_ts").over(Window.partitionBy("symbol"))
    return (
        feeds.withColumn("_newest", newest)
        .where(F.col("local_ts") == F.col("_newest"))
        .groupBy("symbol", "local_ts")
        .agg((F.sum("total") / F.sum("n")).alias("close"), F.sum("n").alias("n_sources"))
    )


def on_time_days(landed_quotes: DataFrame) -> DataFrame:
    """Per feed and day: sums of the rows that landed within seven days of their local date, and
    the number of later ones. A row's lateness depends only on the row, so the result is the same
    whatever the batches."""
    parsed = quotes.with_local_time(landed_quotes).where(F.col("local_ts").isNotNull())
    limit = F.col("local_date").cast("timestamp_ntz") + F.make_interval(days=F.lit(LATE_AFTER_DAYS))
    flagged = parsed.withColumn("_on_time", F.col("received_at") < limit)
    on_time = flagged.where("_on_time").drop("_on_time")
    late = flagged.where(~F.col("_on_time")).drop("_on_time", "local_ts").distinct()
    late_days = late.groupBy("symbol", "source", F.col("local_date").alias("date"), *PER).agg(F.count(F.lit(1)).alias("late_rows")).drop(*PER)
    on_time_days = daily.feed_days(quotes.counted_rows(on_time, "symbol", PER), "symbol", ("close",), PER)
    return on_time_days.unionByName(late_days, allowMissingColumns=True)


def on_time_daily(days: DataFrame) -> DataFrame:
    """Daily mean close from the rows on time, with the number of late rows, which don't count."""
    kept = daily.means_of_feed_days(days.where(F.col("_rows").isNotNull()), "symbol", ("close",))
    # Few days have late rows, so only those are added up and joined.
    late = days.where(F.col("late_rows").isNotNull()).groupBy("symbol", "date").agg(F.sum("late_rows").alias("late_rows"))
    joined = quotes.left_join_reusing(kept, late, ["symbol", "date"])
    return joined.select("symbol", "date", "close", "n_rows", F.coalesce("late_rows", F.lit(0)).alias("late_rows"))


def validation_days(landed_quotes: DataFrame) -> DataFrame:
    return quotes.quote_validation_report(landed_quotes, by_day=True, per=PER)


def validation_totals(days: DataFrame) -> DataFrame:
    return days.groupBy("symbol").agg(*[F.sum(c).alias(c) for c in days.columns if c not in ("symbol", "date")])


# ---- jobs ----------------------------------------------------------------------------------------

BARS_OUT = schemas.BARS
_TYPES = {
    "string": StringType(),
    "long": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}


def _schema(spec: str) -> StructType:
    """Schema from ``"name type, name type"`` with the simple types used here."""
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, _TYPES[kind]))
    return StructType(fields)


LATEST_PRICE_OUT = _schema("symbol string, local_ts timestamp_ntz, close double, n_sources long")


def stream_ingest_quotes(
    spark: SparkSession, data_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Keep the daily bars table current as quotes land; unreadable rows are set aside."""
    return _run(spark, data_dir, "bars", "quotes", "symbol", quote_days, bars_of_days, BARS_OUT,
                files_per_batch)


def quarantined(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows that ``stream_ingest_quotes`` set aside so far, with the reason."""
    return read_quarantine(spark, _folder(spark, data_dir, "bars", "state"), schemas.QUOTES)


def stream_latest_prices(
    spark: SparkSession, data_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Keep each instrument's most recent quoted price current as quotes land."""
    return _run(spark, data_dir, "latest_prices", "quotes", "symbol", newest_of_days, latest_prices,
                LATEST_PRICE_OUT, files_per_batch)


def stream_fx_latest_rate(
    spark: SparkSession, data_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Keep the latest daily rate of each pair current as exchange-rate quotes land."""
    return _run(spark, data_dir, "fx_latest", "fx_quotes", "pair", rate_days, rates_of_days,
                _schema("pair string, last_date date, rate double"), files_per_batch)


def stream_validation_counts(
    spark: SparkSession, data_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Keep the per-symbol data-quality counts current as quotes land."""
    out = _schema(
        "symbol string, rows long, bad_ts long, repeats long, superseded long, null_close long, "
        "non_positive_close long, high_below_low long, late long"
    )
    return _run(spark, data_dir, "validation", "quotes", "symbol", validation_days, validation_totals,
                out, files_per_batch)


def stream_daily_bars_on_time(
    spark: SparkSession, data_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Daily mean prices from rows at most seven days late, counting later rows."""
    out = _schema("symbol string, date date, close double, n_rows long, late_rows long")
    return _run(spark, data_dir, "on_time_bars", "quotes", "symbol", on_time_days, on_time_daily, out,
                files_per_batch)

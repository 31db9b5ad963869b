"""Streaming jobs end equal to the batch analyses whatever the batch sizes, and a stopped
job resumes from its saved progress without skipping or repeating rows."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from auspex.functions.timeparse import local_timestamp
from auspex.operators import daily, fx, quotes
from auspex.sources import landed
from auspex.streaming import jobs as streams
from tests.compare import differences


def land_in_parts(src_dir: str, table: str, dest_dir: str, parts: int, first: int) -> None:
    """Copy ``table`` into ``dest_dir`` as a folder of ``parts`` files in landing order,
    writing only the first ``first`` of them."""
    data = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    folder = os.path.join(dest_dir, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-data.num_rows // parts)
    for i in range(first):
        pq.write_table(data.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))


def plain_latest_prices(raw):
    merged = quotes.with_resolved_close(quotes.counted_rows(raw))
    priced = merged.where(F.col("close").isNotNull())
    newest = priced.groupBy("symbol").agg(F.max("local_ts").alias("local_ts"))
    at_newest = priced.join(newest, ["symbol", "local_ts"], "left_semi")
    return at_newest.groupBy("symbol", "local_ts").agg(F.avg("close").alias("close"), F.count("*").alias("n_sources"))


def plain_on_time_daily(raw):
    parsed = quotes.with_local_time(raw).where("local_ts is not null")
    on_time = F.col("received_at") < F.col("local_date").cast("timestamp_ntz") + F.expr("interval 8 days")
    kept = parsed.where(on_time).drop("local_ts", "local_date")
    days = quotes.with_resolved_close(quotes.counted_rows(kept)).groupBy("symbol", F.col("local_date").alias("date"))
    late = parsed.where(~on_time).distinct().groupBy("symbol", F.col("local_date").alias("date")).count()
    return (
        days.agg(F.avg("close").alias("close"), F.count("*").alias("n_rows"))
        .join(late, ["symbol", "date"], "left")
        .select("symbol", "date", "close", "n_rows", F.coalesce("count", F.lit(0)).alias("late_rows"))
    )


@pytest.fixture()
def landing(small_dir):
    dest = tempfile.mkdtemp(prefix="auspex-landing-")
    for table in ("instruments", "forecast_requests"):
        shutil.copy(os.path.join(small_dir, f"{table}.parquet"), dest)
    return dest


def test_stream_bars_resume_equals_batch(spark, small_dir, landing):
    land_in_parts(small_dir, "quotes", landing, 4, 2)
    first = streams.stream_ingest_quotes(spark, landing).count()
    assert first > 0
    land_in_parts(small_dir, "quotes", landing, 4, 4)
    resumed = streams.stream_ingest_quotes(spark, landing).collect()
    batch = daily.daily_bars(landed.read_quotes(spark, small_dir)).collect()
    assert not differences(resumed, batch)
    unreadable = quotes.unreadable_rows(landed.read_quotes(spark, small_dir)).collect()
    assert unreadable and not differences(streams.quarantined(spark, landing).collect(), unreadable)
    # Running again with nothing new changes nothing.
    again = streams.stream_ingest_quotes(spark, landing).collect()
    assert not differences(again, batch)


def test_stream_counts_and_latest_equal_batch(spark, small_dir, landing):
    land_in_parts(small_dir, "quotes", landing, 3, 3)
    raw = landed.read_quotes(spark, small_dir)
    counts = streams.stream_validation_counts(spark, landing).collect()
    assert not differences(counts, quotes.quote_validation_report(raw).collect())
    latest = streams.stream_latest_prices(spark, landing).collect()
    assert not differences(latest, plain_latest_prices(raw).collect())
    on_time = streams.stream_daily_bars_on_time(spark, landing).collect()
    assert not differences(on_time, plain_on_time_daily(raw).collect())


def test_stream_fx_latest_rate_equals_batch(spark, small_dir, landing):
    land_in_parts(small_dir, "fx_quotes", landing, 2, 2)
    got = streams.stream_fx_latest_rate(spark, landing).collect()
    expected = fx.latest_fx_rate(daily.fx_daily_bars(landed.read_fx_quotes(spark, small_dir))).collect()
    assert not differences(got, expected)


def test_curated_merge_is_order_and_batch_insensitive(spark, small_dir):
    from auspex.plans import jobs

    raw = landed.read_quotes(spark, small_dir)
    whole = quotes.merge_quote_revisions(raw).collect()
    location = tempfile.mkdtemp(prefix="auspex-curated-")
    first, second = raw.randomSplit([0.5, 0.5], seed=11)
    jobs.merge_into_curated(spark, second, location)
    merged = jobs.merge_into_curated(spark, first, location).collect()
    assert not differences(merged, whole)
    again = jobs.merge_into_curated(spark, raw, location).collect()
    assert not differences(again, whole)


def test_late_rows_are_added_up_only_for_days_that_have_some(spark):
    # Made-up summaries: sums and numbers of closes, rows on time, late rows.
    schema = "symbol string, source string, date date, _s_close double, _n_close long, _s_adj_close double, _n_adj_close long, _rows long, late_rows long"
    first, second = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    on_time = lambda symbol, source, day: (symbol, source, day, 6.0, 2, 0.0, 0, 2, None)
    late = lambda symbol, source, day, n: (symbol, source, day, None, None, None, None, None, n)
    rows = [on_time("X", "a", first), on_time("X", "a", second), on_time(None, None, first)]
    rows += [late("X", "a", first, 2), late("X", "b", first, 3), late(None, None, first, 4), late("Y", "a", first, 5)]
    table = streams.on_time_daily(spark.createDataFrame(rows, schema))
    assert not differences(table.collect(), [("X", first, 3.0, 2, 5), ("X", second, 3.0, 2, 0), (None, first, 3.0, 2, 4)])
    assert "isnotnull(late_rows" in table._jdf.queryExecution().optimizedPlan().toString()

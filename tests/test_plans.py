"""Physical plans have the intended shape: native analyses stay in the JVM, the single
rate is broadcast, windows are partitioned by series, and scans read only the columns
they need."""

from __future__ import annotations

from auspex.plans import queries


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def test_snapshot_is_native_with_rate_subquery(spark, small_dir):
    plan = plan_text(queries.market_snapshot(spark, small_dir, "TL/Gram"))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "Subquery" in plan


def test_native_indicators_have_no_python(spark, small_dir):
    for name in ("moving_averages", "rsi", "bollinger_bands", "daily_returns", "volatility", "trend_regime"):
        plan = plan_text(getattr(queries, name)(spark, small_dir))
        assert not any(node in plan for node in PYTHON_NODES), name


def test_windows_are_partitioned(spark, small_dir):
    plan = plan_text(queries.technical_indicators(spark, small_dir))
    for line in plan.splitlines():
        if "Window [" in line:
            assert "windowspecdefinition(" in line
            assert "SinglePartition" not in line


def test_scan_prunes_columns(spark, small_dir):
    plan = plan_text(queries.instrument_master_check(spark, small_dir))
    scan_lines = [l for l in plan.splitlines() if "FileScan parquet" in l and "quotes.parquet" in l]
    assert scan_lines
    assert all("ReadSchema: struct<symbol:string>" in l for l in scan_lines)


def test_daily_bars_shuffle_count(spark, small_dir):
    """Exactly four shuffles: map-side-combined distinct, latest delivery on the bar key,
    feed-day aggregate, and the single per-series repartition; every later step reuses it."""
    plan = plan_text(queries.bars_of(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 4
    assert "Exchange hashpartitioning(symbol#" in plan
    snapshot = plan_text(queries.technical_indicators(spark, small_dir))
    assert snapshot.count("Exchange hashpartitioning") == 4


def test_rate_filter_reaches_the_scan(spark, small_dir):
    """The single-rate lookup filters on the pair; the filter passes through the per-pair
    windows and aggregates down to the Parquet scan."""
    from auspex.operators import fx

    plan = plan_text(fx.usd_try_rate(queries.fx_bars_of(spark, small_dir)))
    assert "EqualTo(pair,USDTRY)" in plan


def test_symbol_filter_reaches_the_scan(spark, small_dir):
    from pyspark.sql import functions as F

    plan = plan_text(queries.bars_of(spark, small_dir).where(F.col("symbol") == "AUQ1.ZX"))
    assert "EqualTo(symbol,AUQ1.ZX)" in plan


def test_quotes_are_scanned_once(spark, small_dir):
    """Tables derived from the counted rows join back to them without reading quotes again."""
    for name in ("clean_bars", "drop_missing", "intraday_range", "forecast_summary", "forecast_backtest"):
        df = getattr(queries, name)(spark, small_dir)
        df.collect()
        final = plan_text(df).split("== Initial Plan ==")[0]
        assert final.count("FileScan parquet [symbol") == 1, name


def test_bars_are_not_shuffled_on_currency(spark, small_dir):
    """What is dealt out by currency comes from the instruments alone, even without broadcasts."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(queries.convert_currency(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    dealt = plan.split("Exchange hashpartitioning(concat(currency#")[1:]
    assert dealt
    for below in dealt:
        scan = next(line for line in below.splitlines() if "FileScan parquet" in line)
        assert "close#" not in scan and "currency#" in scan


def test_no_alert_sums_a_long_window_at_every_bar(spark, small_dir):
    plan = plan_text(queries.alert_performance(spark, small_dir))
    assert "-49, currentrow$()" in plan and "-199" not in plan
    assert "-199" not in plan_text(queries.moving_averages(spark, small_dir))


def test_quotes_are_dated_by_requests_with_one_shuffle(spark, small_dir):
    from auspex.operators import known
    from auspex.sources import landed

    raw = landed.read_quotes(spark, small_dir)
    marks = raw.selectExpr("symbol", "received_at AS asked_at").distinct()
    plan = plan_text(known.daily_changes(raw, marks))
    assert "LeftSemi" not in plan and "coalesce(symbol" not in plan

"""Jobs that write: ingest with quarantine, the stored bars and rates tables, reuse or
rebuild of stored bars, the scheduled analysis refresh, and exports.

Each job reads landed tables from a data folder, writes its tables under
``storage.dataset_dir`` and returns what it wrote, read back from storage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auspex.functions import units
from auspex.operators import daily, forecast, fx, models, quotes, reports, requests
from auspex.sources import landed, parted, schemas, storage, tables


def table_location(spark: SparkSession, data_dir: str, name: str) -> str:
    return os.path.join(storage.dataset_dir(spark, data_dir), name)


def ingest_prices(spark: SparkSession, data_dir: str, bars_path: str | None = None) -> DataFrame:
    """Landed quotes → quarantine of unreadable rows → gap-free daily bars table."""
    landed_quotes = landed.read_quotes(spark, data_dir)
    bars_path = bars_path or table_location(spark, data_dir, "bars")
    tables.write_table(
        quotes.unreadable_rows(landed_quotes), table_location(spark, data_dir, "quarantine_quotes")
    )
    tables.write_table(daily.daily_bars(landed_quotes), bars_path, ("symbol", "date"))
    return tables.read_table(spark, bars_path, schemas.BARS)


def ingest_fx(spark: SparkSession, data_dir: str, rates_path: str | None = None) -> DataFrame:
    """Landed exchange-rate quotes → quarantine → gap-free daily rates table."""
    landed_fx = landed.read_fx_quotes(spark, data_dir)
    rates_path = rates_path or table_location(spark, data_dir, "fx_bars")
    tables.write_table(
        quotes.unreadable_rows(landed_fx), table_location(spark, data_dir, "quarantine_fx_quotes")
    )
    tables.write_table(daily.fx_daily_bars(landed_fx), rates_path, ("pair", "date"))
    return tables.read_table(spark, rates_path, schemas.FX_BARS)


def load_or_refresh_bars(
    spark: SparkSession, data_dir: str, location: str | None = None, refresh: bool = False
) -> DataFrame:
    """Serve the stored bars at ``location``; rebuild them from landed quotes only when the
    table is missing or ``refresh`` is asked. A table of another schema is an error."""
    location = location or table_location(spark, data_dir, "served_bars")
    if not refresh and tables.table_exists(spark, location):
        return tables.read_table(spark, location, schemas.BARS)
    return ingest_prices(spark, data_dir, bars_path=location)


def load_or_refresh_rates(
    spark: SparkSession, data_dir: str, location: str | None = None, refresh: bool = False
) -> DataFrame:
    """Serve the stored daily exchange rates at ``location``; rebuild them from landed quotes
    only when the table is missing or ``refresh`` is asked. Without any readable quote the
    result is empty and a stored table stays as it was."""
    location = location or table_location(spark, data_dir, "served_fx_bars")
    if not refresh and tables.table_exists(spark, location):
        return tables.read_table(spark, location, schemas.FX_BARS)
    if quotes.with_local_time(landed.read_fx_quotes(spark, data_dir)).where("local_ts IS NOT NULL").isEmpty():
        return spark.createDataFrame([], schemas.FX_BARS)
    return ingest_fx(spark, data_dir, rates_path=location)


def bars_csv_roundtrip(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Write the bars table as headed CSV (date first) and read it back."""
    location = location or table_location(spark, data_dir, "bars_csv")
    tables.write_bars_csv(daily.daily_bars(landed.read_quotes(spark, data_dir)), location)
    return tables.read_bars_csv(spark, location)


def daily_analysis_refresh(
    spark: SparkSession, data_dir: str, unit: str = units.USD_OUNCE
) -> DataFrame:
    """The scheduled job: rebuild and store bars and rates, then publish the analysis
    report for every instrument from the stored tables."""
    bars = ingest_prices(spark, data_dir)
    fx_bars = ingest_fx(spark, data_dir)
    report_path = table_location(spark, data_dir, "market_report")
    tables.write_table(reports.market_snapshot(bars, fx_bars, unit), report_path, ("symbol",))
    return tables.read_current(spark, report_path)


def analysis_pages(
    spark: SparkSession,
    data_dir: str,
    unit: str = units.USD_OUNCE,
    refresh: bool = False,
    bars_path: str | None = None,
    rates_path: str | None = None,
) -> DataFrame:
    """Publish every instrument's analysis page: the report with its changes over one to twelve
    months (table ``analysis_pages``, returned) and its chart (table ``analysis_charts``).

    Both come from the stored bars and rates. The landed feeds are read only for a table that is
    missing, or when ``refresh`` is asked."""
    bars = load_or_refresh_bars(spark, data_dir, bars_path, refresh)
    rates = load_or_refresh_rates(spark, data_dir, rates_path, refresh)
    page = reports.market_snapshot(bars, rates, unit).join(reports.horizon_changes(bars).drop("last_close"), "symbol")
    changes = [f"change_{k}d" for k in reports.HORIZONS]
    page = page.select(
        *"symbol unit last_date last_price change_pct volatility_pct".split(), *changes, *"support pivot resistance trend rate rate_defaulted".split()
    )
    location = table_location(spark, data_dir, "analysis_pages")
    tables.write_table(page, location, ("symbol",))
    charts = reports.analysis_window(bars, rates, unit)
    tables.write_table(charts, table_location(spark, data_dir, "analysis_charts"), ("symbol", "date"))
    return tables.read_current(spark, location)


def daily_forecast_refresh(
    spark: SparkSession,
    data_dir: str,
    p: int = 1,
    q: int = 1,
    d: int | None = None,
    h: int = forecast.DEFAULT_HORIZON,
    unit: str = units.USD_OUNCE,
    refresh: bool = False,
    bars_path: str | None = None,
    rates_path: str | None = None,
) -> DataFrame:
    """The scheduled forecast job, from stored tables to a published summary.

    Bars and rates are those stored (see ``load_or_refresh_bars``). Every instrument with a close is
    forecast for ``h`` days by ARIMA(p, d, q) or, where that fails, by the fallback models; a failed
    fit concerns its own instrument only. The daily forecasts go to the table ``daily_forecasts``,
    the summary of one row per symbol to ``forecast_summary``, which is returned."""
    requests.check_orders(p, d, q)
    forecast.check_horizon(h)
    unit = units.canonical_unit(unit)
    bars = load_or_refresh_bars(spark, data_dir, bars_path, refresh)
    rates = load_or_refresh_rates(spark, data_dir, rates_path, refresh)
    # The fits are stored before anything is made of them, so that they run once.
    fits = table_location(spark, data_dir, "forecast_paths")
    tables.write_table(models.forecast_with_fallback(bars, h, (p, d, q)), fits, ("symbol", "step"))
    paths = tables.read_current(spark, fits)
    value = units.in_unit(F.col("value"), unit, F.col("rate")).alias("value")
    dated = fx.with_usd_try_rate(paths, rates).select("symbol", "date", value, F.lit(unit).alias("unit"), "model")
    tables.write_table(dated, table_location(spark, data_dir, "daily_forecasts"), ("symbol", "date"))
    summary = forecast.summary_rows(paths, bars, rates, unit).select(
        *"symbol model n_history last_date final_date unit rate last_price final_forecast change_pct direction".split()
    )
    location = table_location(spark, data_dir, "forecast_summary")
    tables.write_table(summary, location, ("symbol",))
    return tables.read_current(spark, location)


def forecast_export(
    spark: SparkSession,
    data_dir: str,
    unit: str = units.USD_OUNCE,
    h: int = 30,
    location: str | None = None,
    order: tuple = (1, None, 1),
) -> DataFrame:
    """Write the chosen forecasts (ARIMA, else seasonal, else line) as a dated table of
    predicted prices in ``unit``, sorted by instrument and date, and read it back."""
    unit = units.canonical_unit(unit)
    location = location or table_location(spark, data_dir, "forecast_export")
    bars = daily.daily_bars(landed.read_quotes(spark, data_dir))
    fx_bars = daily.fx_daily_bars(landed.read_fx_quotes(spark, data_dir))
    # Fits run once: materialise them in the shared checkpoint folder before the global
    # sort, whose range sampling would otherwise evaluate the fits a second time.
    storage.checkpoint_dir(spark)
    fitted = models.forecast_with_fallback(bars, h, order).checkpoint(eager=True)
    chosen = fx.with_usd_try_rate(fitted, fx_bars)
    table = chosen.select(
        "symbol",
        "date",
        units.in_unit(F.col("value"), unit, F.col("rate")).alias("value"),
        F.lit(unit).alias("unit"),
        "model",
    )
    tables.write_table(table.orderBy("symbol", "date"), location)
    return tables.read_current(spark, location)


def merge_into_curated(
    spark: SparkSession, landed_quotes: DataFrame, location: str
) -> DataFrame:
    """Upsert landed quotes into the curated quote table at ``location``.

    The curated table keeps, per symbol, source and local time, the latest delivery. It is
    partitioned by local month, and a merge reads and rewrites only the months that the landed
    rows belong to. Merging is a set operation, so any order or batching of the same rows, and
    merging them again, give the same table."""
    keys = ("symbol", "source", "local_ts")
    month = F.trunc(F.to_date("local_ts"), "month").alias("month")
    rows = quotes.merge_quote_revisions(landed_quotes)
    parts = parted.current_parts(spark, location).folders
    if not parts and tables.table_exists(spark, location):
        # A table from before it had partitions.
        rows = quotes.remerge_curated(tables.read_current(spark, location).unionByName(rows))
    version = parted.new_version(spark, location)
    changed = parted.write_parts(rows.select("*", month), location, f"{version}/rows", "month", keys)
    known = [folder for part, folder in parts.items() if part in changed]
    if known:
        # The landed rows are stored by now: they are merged once, and their months are known.
        both = parted.read_parts(spark, location, [*known, *(changed[part] for part in parts if part in changed)])
        changed |= parted.write_parts(quotes.remerge_curated(both).select("*", month), location, f"{version}/merged", "month", keys)
    parts |= changed
    if not parts:
        return rows
    parted.publish_parts(spark, location, version, parts)
    return parted.read_parts(spark, location, parts.values())


def merge_quote_revisions(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Merge the landed quotes into the curated quote table and return the table."""
    location = location or table_location(spark, data_dir, "curated_quotes")
    return merge_into_curated(spark, landed.read_quotes(spark, data_dir), location)

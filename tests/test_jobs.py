"""Jobs that write: stored bars are reused unless missing or refreshed, the CSV round
trip is exact, and the scheduled refresh is idempotent."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from auspex.operators import daily, quotes
from auspex.plans import jobs, queries
from auspex.sources import landed, parted, schemas, tables
from tests.compare import differences


def test_load_or_refresh_reuses_until_refresh(spark, small_dir, odd_dir):
    location = os.path.join(tempfile.mkdtemp(prefix="auspex-served-"), "bars")
    expected = daily.daily_bars(landed.read_quotes(spark, small_dir)).collect()
    built = jobs.load_or_refresh_bars(spark, small_dir, location).collect()
    assert not differences(built, expected)
    # A stored table is served as stored: built from other quotes, it stays until refresh.
    tables.write_table(daily.daily_bars(landed.read_quotes(spark, odd_dir)), location)
    served = jobs.load_or_refresh_bars(spark, small_dir, location).collect()
    assert differences(served, expected)
    refreshed = jobs.load_or_refresh_bars(spark, small_dir, location, refresh=True).collect()
    assert not differences(refreshed, expected)


def test_load_or_refresh_rejects_other_schema(spark, small_dir):
    location = os.path.join(tempfile.mkdtemp(prefix="auspex-served-"), "bars")
    spark.createDataFrame([("x", 1)], "symbol string, n int").write.parquet(location)
    with pytest.raises(ValueError):
        jobs.load_or_refresh_bars(spark, small_dir, location).collect()


def test_csv_round_trip(spark, small_dir):
    location = os.path.join(tempfile.mkdtemp(prefix="auspex-csv-"), "bars_csv")
    back = jobs.bars_csv_roundtrip(spark, small_dir, location)
    assert back.columns == ["date", "symbol", "open", "high", "low", "close", "volume"]
    bars = queries.bars_of(spark, small_dir).select(*back.columns).collect()
    assert not differences(back.collect(), bars)
    written = tables.latest_version(spark, location)
    header = [f for f in os.listdir(written) if f.endswith(".csv")]
    with open(os.path.join(written, header[0]), encoding="utf-8") as fh:
        assert fh.readline().strip() == "date,symbol,open,high,low,close,volume"
    missing = tables.read_bars_csv(spark, os.path.join(location, "nothing_here"))
    assert missing.count() == 0 and missing.schema == schemas.BARS_CSV
    # Writing again adds a version; the earlier one is kept.
    jobs.bars_csv_roundtrip(spark, small_dir, location)
    assert len(tables.list_dirs(spark, location)) == 2


def test_csv_dates_with_offsets_keep_written_date(spark):
    folder = tempfile.mkdtemp(prefix="auspex-csv-zoned-")
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as fh:
        fh.write("date,symbol,open,high,low,close,volume\n")
        fh.write("2024-03-08 00:00:00-05:00,A,1,1,1,1,\n")
        fh.write("2024-07-01 00:00:00+01:00,A,2,2,2,2,5\n")
        fh.write("2024-07-02,A,3,3,3,3,5\n")
    rows = sorted(tables.read_bars_csv(spark, folder).collect(), key=lambda r: r["date"])
    assert [str(r["date"]) for r in rows] == ["2024-03-08", "2024-07-01", "2024-07-02"]
    assert rows[0]["volume"] is None


def test_daily_refresh_is_idempotent(spark, small_dir):
    first = jobs.daily_analysis_refresh(spark, small_dir).collect()
    second = jobs.daily_analysis_refresh(spark, small_dir).collect()
    assert first and not differences(first, second)
    assert not differences(first, queries.market_snapshot(spark, small_dir).collect())


def unreadable_feeds(tmp_path):
    """A data folder without any landed feed: reading one is an error."""
    return str(tmp_path / "nothing-landed")


def test_forecast_refresh_uses_stored_tables(spark, small_dir, tmp_path):
    stored = {"bars_path": str(tmp_path / "bars"), "rates_path": str(tmp_path / "rates")}
    first = jobs.daily_forecast_refresh(spark, small_dir, p=0, d=1, q=0, h=9, unit="TL/Gram", **stored).collect()
    # The second run has no feeds to read, so it can only use what is stored.
    elsewhere = unreadable_feeds(tmp_path)
    second = jobs.daily_forecast_refresh(spark, elsewhere, p=0, d=1, q=0, h=9, unit="TL/Gram", **stored).collect()
    assert first and not differences(first, second)
    bars = {r["symbol"]: r for r in queries.latest_observation(spark, small_dir).collect()}
    rate = {r["pair"]: r["rate"] for r in queries.latest_fx_rate(spark, small_dir).collect()}["USDTRY"]
    daily_rows = tables.read_current(spark, jobs.table_location(spark, elsewhere, "daily_forecasts")).collect()
    for r in first:
        last = bars[r["symbol"]]
        assert (r["last_date"], r["n_history"], r["rate"]) == (last["last_date"], last["n_bars"], rate)
        assert r["last_price"] == pytest.approx(last["last_close"] / 31.1035 * rate) and (r["final_date"] - r["last_date"]).days == 9
        path = sorted((x["date"], x["value"]) for x in daily_rows if x["symbol"] == r["symbol"])
        assert [(x - r["last_date"]).days for x, _ in path] == list(range(1, 10)) and path[-1][1] == r["final_forecast"]
        if r["model"] == "ARIMA(0,1,0)":
            assert r["final_forecast"] == pytest.approx(r["last_price"])
    assert {r["model"] for r in first} >= {"ARIMA(0,1,0)"}
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        jobs.daily_forecast_refresh(spark, elsewhere, refresh=True, **stored)


@pytest.mark.parametrize("wrong", [{"p": 6}, {"q": -1}, {"d": 3}, {"h": 6}, {"h": 61}, {"p": 1.5}])
def test_forecast_refresh_rejects_parameters_out_of_range(spark, small_dir, wrong):
    with pytest.raises(ValueError):
        jobs.daily_forecast_refresh(spark, small_dir, **wrong)


def test_a_failed_fit_concerns_one_symbol(spark, monkeypatch):
    import numpy as np

    from auspex.operators import models

    fit = models.fit_arima_series

    def failing(close, *order, **options):
        if close[0] == 13.0:
            raise ZeroDivisionError("made up for the test")
        return fit(close, *order, **options)

    monkeypatch.setattr(models, "fit_arima_series", failing)
    dates = np.arange("2024-01-01", "2024-03-01", dtype="datetime64[D]")
    walk = 13.0 + np.r_[0, np.cumsum(np.random.default_rng(1).normal(size=len(dates) - 1))]
    assert models.fallback_series(dates, walk, 1, 1, 1, 7)[2] == "seasonal"
    assert models.fallback_series(dates, walk + 1, 0, 1, 0, 7)[2] == "ARIMA(0,1,0)"


def test_pages_come_from_stored_tables(spark, small_dir, tmp_path):
    stored = {"bars_path": str(tmp_path / "bars"), "rates_path": str(tmp_path / "rates")}
    page = jobs.analysis_pages(spark, small_dir, "TL/Gram", **stored)
    again = jobs.analysis_pages(spark, unreadable_feeds(tmp_path), "TL/Gram", **stored)
    assert page.count() and not differences(page.collect(), again.collect())
    report = queries.market_snapshot(spark, small_dir, "TL/Gram")
    assert not differences(page.select(report.columns).collect(), report.collect())
    changes = queries.horizon_changes(spark, small_dir).drop("last_close")
    assert not differences(page.select(changes.columns).collect(), changes.collect())
    charts = tables.read_current(spark, jobs.table_location(spark, small_dir, "analysis_charts"))
    assert not differences(charts.collect(), queries.analysis_window(spark, small_dir, "TL/Gram").collect())


def test_merge_rewrites_only_the_months_of_its_rows(spark):
    # Made-up quotes of one symbol.
    def quote(ts, close, received):
        row = dict.fromkeys(schemas.QUOTES.fieldNames())
        return row | {"symbol": "X", "source": "a", "ts": ts, "close": close, "received_at": dt.datetime(2024, 5, received)}

    location = os.path.join(tempfile.mkdtemp(prefix="auspex-months-"), "curated")
    merge = lambda *rows: jobs.merge_into_curated(spark, spark.createDataFrame(rows, schemas.QUOTES), location)
    closes = lambda table: sorted((str(r["local_ts"])[:10], r["close"]) for r in table.collect())
    assert merge().count() == 0
    tables.write_table(quotes.merge_quote_revisions(spark.createDataFrame([quote("2024-02-29", 1.0, 1)], schemas.QUOTES)), location)
    merge(quote("2024-03-31 23:59:59", 2.0, 1), quote("2024-04-01", 3.0, 1), quote("junk", 9.0, 1))
    before = parted.current_parts(spark, location).folders
    table = merge(quote("2024-04-01", 4.0, 2), quote("2024-04-02", 5.0, 2), quote("2024-05-01", 6.0, 2), quote("2024-04-01", 0.0, 1))
    assert closes(table) == [("2024-02-29", 1.0), ("2024-03-31", 2.0), ("2024-04-01", 4.0), ("2024-04-02", 5.0), ("2024-05-01", 6.0)]
    after = parted.current_parts(spark, location).folders
    assert {part for part in after if after[part] != before.get(part)} == {"month=2024-04-01", "month=2024-05-01"}
    # A change that was interrupted before its end is not seen, and the next one is made without it.
    parted.write_parts(table.limit(1).selectExpr("*", "date'2024-02-01' month"), location, "version=99/rows", "month")
    assert parted.current_parts(spark, location).folders == after
    assert closes(merge()) == closes(table)

"""Values of tables that other steps are combined into: exports, charts, panels and display text."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from auspex.operators import daily, forecast, indicators, models, reports
from auspex.plans import jobs, queries
from auspex.sources import landed, schemas, tables
from tests.compare import differences

START = dt.date(2024, 1, 1)


def bars_of(spark, closes, symbol="A"):
    rows = [(symbol, START + dt.timedelta(days=i), *[float(c)] * 4, 0.0) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, schemas.BARS)


def rates_of(spark, rate):
    return spark.createDataFrame([("USDTRY", START, rate, rate, rate, rate)], schemas.FX_BARS)


def test_exported_forecasts_are_in_the_unit(spark, small_dir, tmp_path):
    got = jobs.forecast_export(spark, small_dir, "TL/Gram", 7, str(tmp_path / "export"), (0, 1, 0)).collect()
    rate = {r["pair"]: r["rate"] for r in queries.latest_fx_rate(spark, small_dir).collect()}["USDTRY"]
    last = {r["symbol"]: r for r in queries.latest_observation(spark, small_dir).collect()}
    assert {r["symbol"] for r in got} == set(last) and len(got) == 7 * len(last)
    walks = [r for r in got if r["model"] == "ARIMA(0,1,0)"]
    assert walks and all(r["value"] == pytest.approx(last[r["symbol"]]["last_close"] / 31.1035 * rate) for r in walks)
    assert all(1 <= (r["date"] - last[r["symbol"]]["last_date"]).days <= 7 and r["unit"] == "TL/Gram" for r in got)


def test_history_and_forecast_share_one_axis(spark):
    chosen = spark.createDataFrame([("A", 1, START + dt.timedelta(days=3), 62.207, "linear")], models.FORECAST_SCHEMA)
    got = forecast.history_with_forecast(bars_of(spark, [10, 31.1035, 311.035]), chosen, rates_of(spark, 40.0), "TL/Gram", 2)
    day = lambda n: START + dt.timedelta(days=n)
    want = [("A", day(1), "actual", 40.0, "TL/Gram", None), ("A", day(2), "actual", 400.0, "TL/Gram", None), ("A", day(3), "forecast", 80.0, "TL/Gram", "linear")]
    assert not differences(got.collect(), want)


def test_fixed_order_works_on_raw_closes(spark):
    rng, closes = np.random.default_rng(2), [5.0]
    for _ in range(400):
        closes.append(2.0 + 0.6 * closes[-1] + rng.normal() * 0.1)
    x = np.column_stack([np.ones(400), closes[:-1]])
    constant, slope = np.linalg.lstsq(x, np.array(closes[1:]), rcond=None)[0]
    want, value = [], closes[-1]
    for _ in range(7):
        value = constant + slope * value
        want.append(value)
    got = models.arima_fixed_order(bars_of(spark, closes), 1, 0, 0, 7).orderBy("step").collect()
    assert [r["value"] for r in got] == pytest.approx(want, rel=1e-6) and {r["model"] for r in got} == {"ARIMA(1,0,0)"}


def test_indicator_panel_holds_each_indicator(spark):
    bars = bars_of(spark, 50 + np.cumsum(np.random.default_rng(3).normal(size=80)))
    panel = indicators.technical_indicators(bars)
    for part in (indicators.rsi(bars), indicators.macd(bars), indicators.bollinger_bands(bars).selectExpr("symbol", "date", "upper upper_band", "lower lower_band")):
        assert not differences(panel.select(part.columns).collect(), part.collect())


def test_report_text(spark):
    row = [("A", dt.date(2024, 3, 9), 1234.5, -0.456, None, 1.0, 2.345, 1e6)]
    columns = "symbol string, last_date date, last_price double, change_pct double, volatility_pct double, support double, pivot double, resistance double"
    (got,) = reports.format_report(spark.createDataFrame(row, columns), "TL/Gram").collect()
    assert tuple(got) == ("A", "09.03.2024", "₺1234.50", "%-0.46", None, "₺1.00", "₺2.35", "₺1000000.00")


def test_stored_rates_are_served_until_a_refresh(spark, small_dir, odd_dir, tmp_path):
    location = str(tmp_path / "rates")
    expected = daily.fx_daily_bars(landed.read_fx_quotes(spark, small_dir)).collect()
    assert not differences(jobs.load_or_refresh_rates(spark, small_dir, location).collect(), expected)
    tables.write_table(daily.fx_daily_bars(landed.read_fx_quotes(spark, odd_dir)), location)
    assert differences(jobs.load_or_refresh_rates(spark, small_dir, location).collect(), expected)
    assert not differences(jobs.load_or_refresh_rates(spark, small_dir, location, refresh=True).collect(), expected)


def test_quarantine_and_accuracy_by_model(spark):
    quote = ("A", "2024-02-30", 1.0, 1.0, 1.0, 1.0, None, 0.0, 0.0, 0.0, "feed_a", dt.datetime(2024, 3, 1))
    from auspex.operators import quotes

    rows = spark.createDataFrame([quote, ("A", "2024-02-28", *quote[2:])], schemas.QUOTES)
    assert [r["ts"] for r in quotes.unreadable_rows(rows).collect()] == ["2024-02-30"]
    scores = [("A", "linear", 5, 1.0, 1.0, 10.0), ("B", "linear", 5, 3.0, -2.0, None), ("C", "seasonal", 5, 2.0, 0.0, 4.0)]
    backtest = spark.createDataFrame(scores, "symbol string, model string, n_train bigint, mae double, bias double, mape double")
    want = [("linear", 2, 2.0, -0.5, 10.0), ("seasonal", 1, 2.0, 0.0, 4.0)]
    assert not differences(models.forecast_accuracy_by_model(backtest).collect(), want)

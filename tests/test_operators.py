"""Small exact cases for the operators, on rows built here.

Every bars fixture also carries an unrelated second series and is shuffled, so results
must not depend on row order or on other series."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from auspex.operators import daily, forecast, fx, indicators, quotes, reports, stationarity
from auspex.sources import schemas

D0 = dt.date(2024, 1, 1)


def bars_df(spark, closes, symbol="AAA", highs=None, lows=None, with_other=True):
    rows = []
    for i, c in enumerate(closes):
        h = highs[i] if highs else c
        lo = lows[i] if lows else c
        rows.append((symbol, D0 + dt.timedelta(days=i), c, h, lo, c, 1.0))
    if with_other:
        rows += [("ZZZ", D0 + dt.timedelta(days=i), 5.0 + i, 6.0 + i, 4.0 + i, 5.0 + i, 2.0) for i in range(40)]
    random.Random(7).shuffle(rows)
    return spark.createDataFrame(rows, schemas.BARS)


def values(df, col, symbol="AAA", order="date"):
    return [r[col] for r in df.where(F.col("symbol") == symbol).orderBy(order).collect()]


def close_to(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def quotes_df(spark, rows):
    """Landed quote rows: (symbol, ts, close, adj_close, source, received_at)."""
    full = [
        (s, ts, c, c, c, c, a, 10.0, 0.0, 0.0, src, rec)
        for (s, ts, c, a, src, rec) in rows
    ]
    return spark.createDataFrame(full, schemas.QUOTES)


REC = dt.datetime(2024, 2, 1)


# ---- parsing and counting ---------------------------------------------------------------------


def test_local_time_keeps_written_wall_clock(spark):
    df = quotes_df(
        spark,
        [
            ("A", "2024-03-08 00:00:00-05:00", 1.0, 1.0, "f", REC),
            ("A", "2024-03-11T00:00:00-04:00", 1.0, 1.0, "f", REC),
            ("A", " 2024-07-01 00:00:00+01:00 ", 1.0, 1.0, "f", REC),
            ("A", "2024-07-02", 1.0, 1.0, "f", REC),
            ("A", "2019-02-30", 1.0, 1.0, "f", REC),
            ("A", "2021-01-01 24:00:00", 1.0, 1.0, "f", REC),
            ("A", "2021-01-01 10:00:60", 1.0, 1.0, "f", REC),
            ("A", "N/A", 1.0, 1.0, "f", REC),
            ("A", "", 1.0, 1.0, "f", REC),
            ("A", "31.12.2020", 1.0, 1.0, "f", REC),
        ],
    )
    out = {r["ts"]: (r["local_ts"], r["offset_minutes"]) for r in quotes.strip_timezone(df).collect()}
    assert out["2024-03-08 00:00:00-05:00"] == (dt.datetime(2024, 3, 8), -300)
    assert out["2024-03-11T00:00:00-04:00"] == (dt.datetime(2024, 3, 11), -240)
    assert out[" 2024-07-01 00:00:00+01:00 "] == (dt.datetime(2024, 7, 1), 60)
    assert out["2024-07-02"] == (dt.datetime(2024, 7, 2), None)
    for bad in ("2019-02-30", "2021-01-01 24:00:00", "2021-01-01 10:00:60", "N/A", "", "31.12.2020"):
        assert out[bad] == (None, None), bad
    reasons = {r["ts"]: r["reason"] for r in quotes.unreadable_rows(df).collect()}
    assert reasons["2019-02-30"] == "bad_calendar"
    assert reasons[""] == "empty"
    assert reasons["N/A"] == "bad_format"


def test_gappy_days_are_averaged_then_filled(spark):
    df = quotes_df(
        spark,
        [
            ("A", "2024-01-04", None, None, "f", REC),
            ("A", "2024-01-05 09:00:00", 100.0, 100.0, "f", REC),
            ("A", "2024-01-05 15:00:00", 104.0, 104.0, "f", REC),
            ("A", "2024-01-08", 110.0, 110.0, "f", REC),
            # An exact redelivery counts once; a revision replaces the earlier delivery.
            ("A", "2024-01-08", 110.0, 110.0, "f", REC),
            ("A", "2024-01-05 15:00:00", 90.0, 90.0, "f", REC - dt.timedelta(days=1)),
        ],
    )
    resampled = daily.resample_daily(df)
    assert values(resampled, "close", "A") == [None, 102.0, None, None, 110.0]
    assert values(resampled, "n_rows", "A") == [1, 2, 0, 0, 1]
    filled = daily.forward_fill(resampled.drop("n_rows"))
    assert values(filled, "close", "A") == [None, 102.0, 102.0, 102.0, 110.0]
    bars = daily.daily_bars(df)
    assert values(bars, "close", "A") == [102.0, 102.0, 102.0, 102.0, 110.0]
    # Forward then backward fill of the resampled days gives the bars.
    both = daily.backward_fill(filled)
    assert values(both, "close", "A") == values(bars, "close", "A")


def test_close_resolved_per_feed_not_per_row(spark):
    df = quotes_df(
        spark,
        [
            ("A", "2024-01-01", None, 7.0, "adj_only", REC),
            ("A", "2024-01-02", None, 8.0, "adj_only", REC),
            ("B", "2024-01-01", 5.0, 9.0, "mixed", REC),
            ("B", "2024-01-02", None, 9.0, "mixed", REC),
            ("C", "2024-01-01", float("nan"), None, "none", REC),
        ],
    )
    picked = {(r["symbol"], r["source"]): r["close_from"] for r in quotes.resolve_close(df).collect()}
    assert picked == {("A", "adj_only"): "adj_close", ("B", "mixed"): "close", ("C", "none"): "none"}
    kept = {(r["symbol"], r["local_ts"].day): r["close"] for r in quotes.drop_missing(df).collect()}
    assert kept == {("A", 1): 7.0, ("A", 2): 8.0, ("B", 1): 5.0}
    cleaned = quotes.clean_bars(df).where(F.col("symbol") == "B").orderBy("local_ts").collect()
    assert [r["close"] for r in cleaned] == [5.0, 5.0]


def test_validation_counts(spark):
    df = quotes_df(
        spark,
        [
            ("A", "2024-01-01", 5.0, 5.0, "f", REC),
            ("A", "2024-01-01", 5.0, 5.0, "f", REC),
            ("A", "2024-01-01", 6.0, 6.0, "f", REC + dt.timedelta(hours=1)),
            ("A", "bad", None, None, "f", REC),
            ("A", "2024-01-30", -1.0, -1.0, "f", REC),
        ],
    )
    row = quotes.quote_validation_report(df).collect()[0]
    assert (row["rows"], row["bad_ts"], row["repeats"], row["superseded"]) == (5, 1, 1, 1)
    assert (row["null_close"], row["non_positive_close"]) == (1, 1)
    # 2024-02-01 is 31 days after 1 January: three late rows; 30 January is on time.
    assert row["late"] == 3


# ---- conversion -------------------------------------------------------------------------------


def fx_df(spark, closes):
    rows = [("USDTRY", D0 + dt.timedelta(days=i), c, c, c, c) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, schemas.FX_BARS)


def test_units_use_latest_rate_or_default(spark):
    bars = bars_df(spark, [3110.35], with_other=False)
    gram = fx.quote_in_unit(bars, fx_df(spark, [28.0, 32.0]), "USD/Gram").collect()[0]
    assert close_to(gram["value"], 100.0) and gram["currency_sign"] == "$"
    lira = fx.quote_in_unit(bars, fx_df(spark, [28.0, 32.0]), "TL/Gram").collect()[0]
    assert close_to(lira["value"], 3200.0) and lira["currency_sign"] == "₺"
    default = fx.quote_in_unit(bars, fx_df(spark, []), "TL/Gram").collect()[0]
    assert close_to(default["value"], 3000.0)
    unknown = fx.quote_in_unit(bars, fx_df(spark, []), "gold bars").collect()[0]
    assert unknown["unit"] == "USD/Ons" and close_to(unknown["value"], 3110.35)


# ---- indicators -------------------------------------------------------------------------------


def test_returns_change_volatility_levels(spark):
    bars = bars_df(spark, [100.0, 110.0, 99.0, 99.0])
    rets = values(indicators.daily_returns(bars), "return_pct")
    assert rets[0] is None and rets[1:] == pytest.approx([10.0, -10.0, 0.0])
    change = reports.latest_change(bars).where("symbol = 'AAA'").collect()[0]
    assert change["change_pct"] == 0.0
    vol = reports.volatility(bars).where("symbol = 'AAA'").collect()[0]
    assert vol["n_returns"] == 3 and close_to(vol["volatility_pct"], 10.0)
    lv = reports.support_resistance(bars).where("symbol = 'AAA'").collect()[0]
    assert (lv["support"], lv["resistance"]) == (99.0, 110.0)
    assert close_to(lv["pivot"], 102.666667)


def test_rsi_zigzag_and_limits(spark):
    closes = [100.0]
    for i in range(14):
        closes.append(closes[-1] + (2.0 if i % 2 == 0 else -1.0))
    got = values(indicators.rsi(bars_df(spark, closes)), "rsi")
    assert got[:13] == [None] * 13
    assert close_to(got[13], 70.0) and close_to(got[14], 66.666667)
    rising = values(indicators.rsi(bars_df(spark, [float(i) for i in range(20)])), "rsi")
    falling = values(indicators.rsi(bars_df(spark, [float(20 - i) for i in range(20)])), "rsi")
    flat = values(indicators.rsi(bars_df(spark, [5.0] * 20)), "rsi")
    assert rising[13:] == [100.0] * 7 and falling[13:] == [0.0] * 7 and flat[13:] == [None] * 7


def test_macd_step(spark):
    panel = indicators.ema_panel(bars_df(spark, [100.0, 113.0, 113.0]).select("symbol", "date", "close"))
    ema12 = values(panel, "ema12")
    assert [round(v, 6) for v in ema12] == [100.0, 102.0, 103.692308]
    assert [round(v, 6) for v in values(panel, "macd")] == [0.0, 1.037037, 1.837712]
    assert [round(v, 6) for v in values(panel, "signal")] == [0.0, 0.207407, 0.533468]


def test_bands_and_moving_average_warm_up(spark):
    bars = bars_df(spark, [float(i) for i in range(1, 21)])
    bands = indicators.bollinger_bands(bars).where("symbol = 'AAA'").orderBy("date").collect()
    assert all(r["middle"] is None for r in bands[:19])
    assert close_to(bands[19]["middle"], 10.5)
    assert close_to(bands[19]["upper"], 22.33216) and close_to(bands[19]["lower"], -1.33216)
    ma = values(indicators.moving_averages(bars), "ma7")
    assert ma[:6] == [None] * 6 and close_to(ma[6], 4.0)


def test_pivot_from_same_bar(spark):
    bars = bars_df(spark, [106.0], highs=[110.0], lows=[90.0])
    row = indicators.pivot_points(bars).where("symbol = 'AAA'").collect()[0]
    assert (row["pivot"], row["r1"], row["r2"], row["s1"], row["s2"]) == (102.0, 114.0, 122.0, 94.0, 82.0)


@pytest.mark.parametrize(
    "closes, label",
    [
        ([float(i) for i in range(1, 201)], "strong_up"),
        ([float(i) for i in range(200, 0, -1)], "strong_down"),
        ([2345.67] * 200, "uncertain"),
        ([float(i) for i in range(1, 200)], "uncertain"),
    ],
)
def test_trend_labels(spark, closes, label):
    row = reports.trend_regime(bars_df(spark, closes)).where("symbol = 'AAA'").collect()[0]
    assert row["trend"] == label


def test_analysis_window_cuts_before_averaging(spark):
    bars = bars_df(spark, [float(i) for i in range(1, 201)])
    win = reports.analysis_window(bars, fx_df(spark, [30.0])).where("symbol = 'AAA'").collect()
    assert len(win) == 90
    assert sum(r["ma7"] is not None for r in win) == 84
    assert sum(r["ma30"] is not None for r in win) == 61
    ma90 = [r["ma90"] for r in win if r["ma90"] is not None]
    assert ma90 == [155.5]
    assert sum(r["change_pct"] is not None for r in win) == 89


def test_positive_shift(spark):
    for closes, expected in (([-2.0, 0.0, 3.0], [1.0, 3.0, 6.0]), ([0.0, 1.0], [1.0, 2.0]), ([0.5, 2.0], [0.5, 2.0])):
        got = values(stationarity.positive_shift(bars_df(spark, closes)), "shifted")
        assert got == expected


# ---- forecasts --------------------------------------------------------------------------------


def test_line_and_drift(spark):
    ramp = bars_df(spark, [float(i) for i in range(1, 11)])
    line = forecast.linear_forecast(ramp, 7).where("symbol = 'AAA'").orderBy("step").collect()
    assert [r["value"] for r in line[:3]] == [10.0, 11.0, 12.0]
    assert line[0]["date"] == D0 + dt.timedelta(days=10)
    drift = forecast.drift_forecast(ramp, 7).where("symbol = 'AAA'").orderBy("step").collect()
    assert [r["value"] for r in drift[:3]] == [11.0, 12.0, 13.0]
    short = forecast.linear_forecast(bars_df(spark, [10.0, 16.0]), 7).where("symbol = 'AAA'").orderBy("step")
    assert [r["value"] for r in short.collect()[:3]] == [16.0, 17.0, 18.0]
    assert forecast.drift_forecast(bars_df(spark, [10.0, 16.0]), 7).where("symbol = 'AAA'").count() == 0
    with pytest.raises(ValueError):
        forecast.linear_forecast(ramp, 61)


def test_forecast_calendar_from_start_date(spark):
    cal = forecast.forecast_calendar(bars_df(spark, [1.0, 2.0]), 7, dt.date(2025, 5, 1))
    dates = values(cal, "date", order="step")
    assert dates[0] == dt.date(2025, 5, 1) and dates[-1] == dt.date(2025, 5, 7)


def test_repair_and_restore(spark):
    path = spark.createDataFrame(
        [("AAA", i + 1, D0, v) for i, v in enumerate([None, 5.0, None, -1.0, 0.0])],
        "symbol string, step int, date date, value double",
    )
    last = spark.createDataFrame([("AAA", 7.0)], "symbol string, last_close double")
    assert values(forecast.repair_forecast(path, last), "value", order="step") == [None, 5.0, 5.0, 7.0, 0.0]
    diffs = spark.createDataFrame(
        [("AAA", 1, math.log(1.1)), ("AAA", 2, math.log(1.1))], "symbol string, step int, f double"
    )
    anchors = spark.createDataFrame(
        [("AAA", 0.0, math.log(100.0), math.log(100.0))],
        "symbol string, shift double, x_last double, x_previous double",
    )
    restored = values(forecast.restore_levels(diffs, anchors, 1), "value", order="step")
    assert close_to(restored[0], 110.0) and close_to(restored[1], 121.0)


def test_summary_direction(spark):
    flat = bars_df(spark, [5.0] * 10)
    line = forecast.linear_forecast(flat, 7)
    row = forecast.forecast_summary(line, flat, fx_df(spark, [30.0])).where("symbol = 'AAA'").collect()[0]
    assert row["change_pct"] == 0.0 and row["direction"] == "down"


def test_snapshot_units_agree(spark):
    closes = [100.0 + (i % 7) * 3.0 - i * 0.1 for i in range(240)]
    bars = bars_df(spark, closes)
    rates = fx_df(spark, [31.5, 32.25])
    rows = {(r["symbol"], r["unit"]): r for r in reports.snapshot_all_units(bars, rates).collect()}
    ons, gram, lira = rows[("AAA", "USD/Ons")], rows[("AAA", "USD/Gram")], rows[("AAA", "TL/Gram")]
    for money in ("last_price", "support", "pivot", "resistance"):
        assert close_to(gram[money], ons[money] / 31.1035)
        assert close_to(lira[money], gram[money] * 32.25)
    for same in ("change_pct", "volatility_pct", "last_date", "trend"):
        assert ons[same] == gram[same] or close_to(ons[same], gram[same])
        assert ons[same] == lira[same] or close_to(ons[same], lira[same])
    assert lira["rate"] == 32.25 and ons["rate"] is None and not lira["rate_defaulted"]
    single = reports.market_snapshot(bars, rates, "TL/Gram").where("symbol = 'AAA'").collect()[0]
    assert close_to(single["last_price"], lira["last_price"])


def test_blockwise_ema_equals_recursion():
    import numpy as np

    rng = np.random.default_rng(5)
    for n in (1, 2, 31, 32, 33, 100, 1001):
        x = np.cumsum(rng.normal(size=n)) * 10 - 3
        for span in (9, 12, 26):
            a = 2.0 / (span + 1.0)
            expected = [x[0]]
            for v in x[1:]:
                expected.append(a * v + (1 - a) * expected[-1])
            assert indicators._ema(x, span) == pytest.approx(expected, rel=1e-12, abs=1e-9)
    gappy = np.array([np.nan, 2.0, np.nan, 4.0])
    got = indicators._ema(gappy, 3)
    assert np.isnan(got[0]) and got[1] == 2.0 and got[2] == 2.0 and got[3] == 3.0


def test_duplicates_across_time_buckets(spark):
    from auspex.operators import requests as req

    base = dt.datetime(2026, 3, 1, 12, 0, 0)

    def request(rid, seconds, unit="USD/Ons", d=None):
        at = base + dt.timedelta(seconds=seconds)
        return (rid, " auq1.zx", 1, d, 1, 30, unit, None, False, at)

    rows = [
        request(1, 9.0),  # first
        request(2, 12.0),  # 3 s later, next ten-second bucket: duplicate
        request(3, 22.0),  # exactly 10 s after 2: duplicate
        request(4, 32.5),  # 10.5 s after 3: new
        request(5, 33.0, unit="tl/gram"),  # other unit: new
        request(6, 33.0, d=1),  # other d: new
        request(7, 32.5),  # same time as 4, larger id: duplicate
    ]
    reqs = spark.createDataFrame(rows, schemas.FORECAST_REQUESTS)
    master = spark.createDataFrame([(1, "AUQ1.ZX")], "instrument_id long, symbol string")
    status = {r["request_id"]: r["status"] for r in req.request_validation(reqs, master).collect()}
    assert status == {1: "ok", 2: "duplicate", 3: "duplicate", 4: "ok", 5: "ok", 6: "ok", 7: "duplicate"}

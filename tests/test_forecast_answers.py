"""Forecast answers: the seasonal model's range, whole orders in labels, and the caller's orders."""

from __future__ import annotations

import datetime as dt

import numpy as np

from auspex.functions import units
from auspex.operators import estimators, fx, models, quotes


def _walk(n: int, seed: int) -> np.ndarray:
    return 100 + np.random.default_rng(seed).normal(size=n).cumsum()


def test_seasonal_forecast_starts_near_the_last_close():
    misses = []
    for seed in range(8):
        y = _walk(1500, seed)
        first = estimators.seasonal_fit_predict(np.arange(1500), y, np.array([1500]))[0]
        misses.append(abs(first - y[-1]) / np.ptp(y))
    assert np.median(misses) < 0.1 and max(misses) < 0.3


def test_short_series_stays_near_its_own_range():
    for seed in range(20):
        y = np.random.default_rng(seed).uniform(100, 104, 12)
        path = estimators.seasonal_fit_predict(np.arange(12), y, np.arange(12, 42))
        assert path.min() > 80 and path.max() < 124


def test_labels_have_whole_orders_beside_a_failed_fit(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(n) for n in range(80)]
    rows = [("WALK", d, float(v)) for d, v in zip(days, _walk(80, 3))] + [("TINY", days[0], 5.0)]
    bars = spark.createDataFrame(rows, "symbol string, date date, close double")
    labels = {r["model"] for r in models.arima_forecast(models.arima_fit(bars), 7).collect()}
    assert labels and all("." not in label for label in labels)
    chosen = models.forecast_with_fallback(bars.where("symbol = 'WALK'"), 7, (2, 1, 0)).first()["model"]
    assert chosen == "ARIMA(2,1,0)"


def test_seasonal_answers_follow_the_start_date(spark):
    first = dt.date(2024, 1, 1)
    # Too short for the asked order, long enough for the seasonal model.
    rows = [("SHORT", first + dt.timedelta(n), float(v)) for n, v in enumerate(_walk(12, 5))]
    bars = spark.createDataFrame(rows, "symbol string, date date, close double")
    starts = [None, dt.date(2024, 3, 1), dt.date(2024, 7, 1)]
    specs = spark.createDataFrame(
        [("SHORT", 5, 1, 5, start, 7) for start in starts] + [("ABSENT", 1, 1, 1, None, 7)],
        "symbol string, p int, d int, q int, start_date date, _h int",
    )
    got = models.forecasts_by_spec(bars, specs).collect()
    assert {r["model"] for r in got} == {"seasonal"} and len(got) == 21
    paths = []
    for start in starts:
        path = [r["value"] for r in sorted(got, key=lambda r: r["step"]) if r["start_date"] == start]
        alone = models.seasonal_forecast(bars, 7, start).orderBy("step").collect()
        assert np.allclose(path, [r["value"] for r in alone])
        paths.append(path)
    assert not np.allclose(paths[1], paths[2])


def test_moving_average_filter_equals_its_recursion():
    x = np.random.default_rng(4).normal(size=(150, 2))
    theta = np.array([0.5, -0.3, 0.2])
    want = np.zeros_like(x)
    for t in range(len(x)):
        want[t] = x[t] - sum(theta[j] * want[t - 1 - j] for j in range(min(t, 3)))
    assert np.allclose(estimators._ma_filter(x, theta), want, atol=1e-12)
    assert np.allclose(estimators._ma_filter(x[:5], theta), want[:5], atol=1e-12)


def test_a_series_is_not_copied_for_every_order(spark, monkeypatch):
    first = dt.date(2024, 1, 1)
    bars = spark.createDataFrame([("WALK", first + dt.timedelta(n), float(v)) for n, v in enumerate(_walk(60, 6))], "symbol string, date date, close double")
    orders = [("WALK", 1, d, q, None, 7) for d in (None, 0, 1) for q in (0, 1)]
    specs = spark.createDataFrame(orders, "symbol string, p int, d int, q int, start_date date, _h int")
    sent, per_group = [], models.apply_per_group
    monkeypatch.setattr(models, "apply_per_group", lambda df, *rest: sent.append(df.count()) or per_group(df, *rest))
    got = models.forecasts_by_spec(bars, specs).collect()
    assert sent == [60 + 6]
    assert {(r["d"], r["q"]) for r in got} == {(d, q) for _, _, d, q, _, _ in orders} and len(got) == 42


def test_units_are_spelled_exactly():
    assert units.canonical_unit("TL/Gram") == "TL/Gram"
    assert units.canonical_unit("tl/gram") == units.canonical_unit(None) == "USD/Ons"


def test_received_at_is_a_utc_instant_in_any_session(spark):
    raw = spark.sql("SELECT timestamp_ntz'2024-03-31 02:30:00.000001' AS received_at")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Istanbul")
    try:
        got = raw.select(quotes.utc_instant(raw, "received_at").alias("t")).selectExpr("unix_micros(t)").first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == 1711852200000001


def test_cross_rates(spark):
    old, new = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    rows = [("USDTRY", 30.0, new), ("EURTRY", 33.0, old), ("EURUSD", 1.2, new), ("USDJPY", 150.0, old), ("GBPCHF", 1.1, new), ("XAUUSD", -1.0, new), ("ABC", 1.0, new)]
    latest = spark.createDataFrame(rows, "pair string, rate double, last_date date")
    got = {r["currency"]: tuple(r)[1:] for r in fx.cross_rates(latest).collect()}
    assert got == {
        "USD": (30.0, "direct", new),
        "EUR": (33.0, "direct", old),
        "JPY": (1 / 150 * 30.0, "via_usd", old),
        "GBP": (None, None, None),
        "CHF": (None, None, None),
        "XAU": (None, None, None),
    }

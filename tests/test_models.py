"""Estimators recover known structure, and the fallback chain picks one whole model per
series: ARIMA when it fits, the seasonal model when ARIMA cannot run, the line when
neither has enough data."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from auspex.operators import estimators, models, stationarity
from auspex.sources import schemas


def lehmer_uniforms(n: int = 500) -> np.ndarray:
    """Deterministic uniforms in (-0.5, 0.5) from the minimal-standard generator."""
    x, out = 1, []
    for _ in range(n):
        x = 48271 * x % 2147483647
        out.append(x / 2147483647 - 0.5)
    return np.asarray(out)


U = lehmer_uniforms()
LEVEL_SERIES = {
    0: 7 + 0.02 * U,
    1: 7 + 0.02 * np.cumsum(U),
    2: 7 + 0.0002 * np.cumsum(np.cumsum(U)),
}


@pytest.mark.parametrize(
    "d, level_t, level_lag, diff_t, diff_lag",
    [(0, -21.915, 0, None, None), (1, -0.994, 0, -21.977, 0), (2, -2.385, 1, -1.003, 0)],
)
def test_adf_statistics_and_order(d, level_t, level_lag, diff_t, diff_lag):
    y = LEVEL_SERIES[d]
    levels = estimators.adf_test(y)
    assert levels["status"] == "ok"
    assert levels["adf_stat"] == pytest.approx(level_t, abs=1e-3)
    assert levels["used_lag"] == level_lag
    if diff_t is not None:
        diffs = estimators.adf_test(np.diff(y))
        assert diffs["adf_stat"] == pytest.approx(diff_t, abs=1e-3)
        assert diffs["used_lag"] == diff_lag
    assert estimators.choose_differencing(y)["d"] == d


def test_adf_p_value_at_critical_values():
    assert estimators.adf_p_value(-3.43) == pytest.approx(0.010, abs=1e-3)
    assert estimators.adf_p_value(-2.86) == pytest.approx(0.050, abs=1e-3)
    assert estimators.adf_p_value(-2.57) == pytest.approx(0.099, abs=1e-3)
    assert estimators.adf_p_value(-20.0) == 0.0 and estimators.adf_p_value(3.0) == 1.0


def test_adf_guards():
    assert estimators.adf_test(np.ones(50))["status"] == "constant"
    assert estimators.adf_test(np.arange(5.0))["status"] == "too_short"


def test_arma_recovers_coefficients():
    rng = np.random.default_rng(3)
    e = rng.normal(size=6000)
    z = np.zeros_like(e)
    for t in range(1, len(z)):
        z[t] = 0.6 * z[t - 1] + e[t] + 0.3 * e[t - 1]
    fit = estimators.fit_arma(z + 2.0, 1, 1, with_mean=True)
    assert fit["status"] == "ok"
    assert fit["ar"][0] == pytest.approx(0.6, abs=0.03)
    assert fit["ma"][0] == pytest.approx(0.3, abs=0.04)
    assert fit["const"] / (1 - fit["ar"][0]) == pytest.approx(2.0, abs=0.1)


def test_pure_autoregression_is_least_squares():
    z = LEVEL_SERIES[1][:200]
    fit = estimators.fit_arma(np.diff(z), 2, 0, with_mean=False)
    dz = np.diff(z)
    x = np.column_stack([dz[1:-1], dz[:-2]])
    beta, *_ = np.linalg.lstsq(x, dz[2:], rcond=None)
    assert fit["ar"] == pytest.approx(list(beta), abs=1e-10)


def test_integrate_undoes_differences():
    y = np.cumsum(np.cumsum(np.arange(1.0, 11.0)))
    levels = [y, np.diff(y)]
    future = np.array([11.0, 12.0, 13.0])
    restored = estimators.integrate(future, levels)
    whole = np.cumsum(np.cumsum(np.arange(1.0, 14.0)))
    assert restored == pytest.approx(whole[-3:])


def test_seasonal_model_follows_a_yearly_cycle():
    days = np.arange(0.0, 3 * 365)
    y = 100 + 10 * np.sin(2 * np.pi * days / 365.25)
    future = np.arange(3 * 365.0, 3 * 365 + 30)
    pred = estimators.seasonal_fit_predict(days, y, future)
    truth = 100 + 10 * np.sin(2 * np.pi * future / 365.25)
    assert np.max(np.abs(pred - truth)) < 1.0


def series_rows(symbol, closes):
    start = dt.date(2020, 1, 1)
    return [(symbol, start + dt.timedelta(days=i), *[float(c)] * 4, 0.0) for i, c in enumerate(closes)]


def test_fallback_uses_one_whole_model_per_series(spark):
    rows = (
        series_rows("WALK", list(np.exp(LEVEL_SERIES[1])))
        + series_rows("FLAT", [50.0] * 30)
        + series_rows("TINY", [1.0, 2.0, 3.0, 4.0, 5.0])
    )
    bars = spark.createDataFrame(rows, schemas.BARS)
    out = models.forecast_with_fallback(bars, 14).collect()
    by_symbol = {}
    for r in out:
        by_symbol.setdefault(r["symbol"], []).append(r)
    assert {s: len(v) for s, v in by_symbol.items()} == {"WALK": 14, "FLAT": 14, "TINY": 14}
    labels = {s: {r["model"] for r in v} for s, v in by_symbol.items()}
    assert labels == {"WALK": {"ARIMA(1,1,1)"}, "FLAT": {"seasonal"}, "TINY": {"linear"}}
    assert all(math.isfinite(r["value"]) and r["value"] >= 0 for r in out)
    tiny = sorted(by_symbol["TINY"], key=lambda r: r["step"])
    assert [r["value"] for r in tiny[:2]] == [5.0, 5.0 + 4.0 / 6.0]


def test_models_table_and_forecast(spark):
    bars = spark.createDataFrame(series_rows("WALK", list(np.exp(LEVEL_SERIES[1]))), schemas.BARS)
    fitted = models.arima_fit(bars, 1, None, 0).collect()[0]
    assert fitted["status"] == "ok" and fitted["d"] == 1 and fitted["n_obs"] == 499
    path = models.arima_forecast(models.arima_fit(bars, 1, None, 0), 7).orderBy("step").collect()
    assert [r["step"] for r in path] == list(range(1, 8))
    assert path[0]["date"] == dt.date(2020, 1, 1) + dt.timedelta(days=500)
    orders = stationarity.make_stationary(stationarity.log_prices(bars)).collect()[0]
    assert orders["d"] == 1 and orders["n_points"] == 499


def test_unfinished_refinement_is_reported(monkeypatch):
    z = np.diff(LEVEL_SERIES[1])
    assert estimators.fit_arma(z, 1, 1, False)["status"] == "ok"
    monkeypatch.setattr(estimators, "MAX_ITERATIONS", 0)
    assert estimators.fit_arma(z, 1, 1, False)["status"] == "not_converged"

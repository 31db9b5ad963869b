"""Per-series estimators used inside grouped pandas functions: the augmented Dickey-Fuller
test, ARMA by conditional least squares, and an additive trend-plus-seasonality model.

Each works on one series' NumPy array (a daily history, bounded by its calendar span) and
is called by Spark once per series; nothing here sees more than one series.
"""

from __future__ import annotations

import functools
import math

import numpy as np

# ---- augmented Dickey-Fuller ---------------------------------------------------------------

MIN_TEST_POINTS = 10


def _normal_cdf(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def adf_p_value(t: float) -> float:
    """MacKinnon (1994) approximate p-value of the Dickey-Fuller t statistic with a
    constant, one series."""
    if t < -18.83:
        return 0.0
    if t <= -1.61:
        return _normal_cdf(2.1659 + 1.4412 * t + 0.038269 * t * t)
    if t <= 2.74:
        return _normal_cdf(1.7339 + 0.93202 * t - 0.12745 * t * t - 0.010368 * t**3)
    return 1.0


def _adf_design(y: np.ndarray, m: int, start: int):
    """Rows ``j = start .. n-2``: target ``dy[j]``; columns 1, ``y[j]``, ``dy[j-1..j-m]``."""
    dy = np.diff(y)
    rows = np.arange(start, len(y) - 1)
    cols = [np.ones(len(rows)), y[rows]]
    cols += [dy[rows - i] for i in range(1, m + 1)]
    return np.column_stack(cols), dy[rows]


def _ols(x: np.ndarray, target: np.ndarray):
    beta, _, rank, _ = np.linalg.lstsq(x, target, rcond=None)
    resid = target - x @ beta
    return beta, float(resid @ resid), rank


def _ssr_by_lag(y: np.ndarray, max_lag: int) -> list[tuple[float, int]]:
    """Squared residuals and rows of the regressions with 0 to ``max_lag`` lagged differences on
    their common sample. Each adds a column to the one before, so one decomposition serves all."""
    x, target = _adf_design(y, max_lag, max_lag)
    _, ssr, rank = _ols(x, target)
    if rank < x.shape[1]:
        return [(_ols(x[:, : m + 2], target)[1], len(target)) for m in range(max_lag + 1)]
    explained = (np.linalg.qr(x)[0].T @ target) ** 2
    return [(ssr + float(explained[m + 2 :].sum()), len(target)) for m in range(max_lag + 1)]


def adf_test(y: np.ndarray) -> dict:
    """ADF regression of ``dy[t]`` on a constant, ``y[t-1]`` and ``m`` lagged differences;
    ``m`` minimises AIC over 0..M on the common sample usable at M, then is refitted on
    all rows usable at ``m``."""
    y = np.asarray(y, dtype="float64")
    n = len(y)
    empty = {"n_obs": None, "used_lag": None, "adf_stat": None, "p_value": None}
    if n < MIN_TEST_POINTS:
        return {**empty, "status": "too_short"}
    if np.all(y == y[0]):
        return {**empty, "status": "constant"}
    max_lag = min(math.ceil(12.0 * (n / 100.0) ** 0.25), n // 2 - 2)
    best_lag, best_aic = 0, math.inf
    for m, (ssr, nobs) in enumerate(_ssr_by_lag(y, max_lag)):
        if ssr <= 0:
            continue
        llf = -nobs / 2.0 * (math.log(2.0 * math.pi) + math.log(ssr / nobs) + 1.0)
        aic = -2.0 * llf + 2.0 * (m + 2)
        if aic < best_aic:
            best_lag, best_aic = m, aic
    x, target = _adf_design(y, best_lag, best_lag)
    beta, ssr, rank = _ols(x, target)
    dof = len(target) - x.shape[1]
    if rank < x.shape[1] or dof <= 0 or ssr <= 0:
        return {**empty, "status": "singular"}
    cov = np.linalg.inv(x.T @ x) * (ssr / dof)
    t = float(beta[1] / math.sqrt(cov[1, 1]))
    return {
        "n_obs": len(target),
        "used_lag": best_lag,
        "adf_stat": t,
        "p_value": adf_p_value(t),
        "status": "ok",
    }


STATIONARY_P = 0.05


def choose_differencing(y: np.ndarray) -> dict:
    """Differencing order from ADF: 0 if the levels test rejects a unit root at 5%
    (inclusive), else 1 if the first-difference test does, else 2 (no third test)."""
    levels = adf_test(y)
    out = {"p_levels": levels["p_value"], "p_diff1": None, "d": None, "status": "failed"}
    if levels["status"] != "ok":
        return out
    if levels["p_value"] <= STATIONARY_P:
        return {**out, "d": 0, "status": "ok"}
    diffs = adf_test(np.diff(y))
    out["p_diff1"] = diffs["p_value"]
    if diffs["status"] != "ok":
        return out
    return {**out, "d": 1 if diffs["p_value"] <= STATIONARY_P else 2, "status": "ok"}


# ---- ARMA by conditional least squares -------------------------------------------------------

MAX_ITERATIONS = 1000
TOLERANCE = 1e-10

#: Values that the moving-average filter solves at once; more than any order.
FILTER_BLOCK = 32


def _ma_filter(x: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """Solve ``out[t] = x[t] - sum_j theta[j] out[t-1-j]`` (zero before the start) for each column.

    Blocks of values are solved by one matrix product as if nothing came before them. The last
    values of each block then follow from those of the block before, for all blocks in a few
    doubling steps, and correct the next block."""
    q, (n, columns) = len(theta), x.shape
    if q == 0:
        return np.array(x, dtype="float64", copy=True)
    response = [1.0]
    for t in range(1, FILTER_BLOCK):
        response.append(-sum(c * response[t - 1 - j] for j, c in enumerate(theta.tolist()[:t])))
    lag = np.subtract.outer(np.arange(FILTER_BLOCK), np.arange(FILTER_BLOCK))
    solve = np.where(lag >= 0, np.asarray(response)[lag], 0.0)
    carried = np.array([[-theta[t + j] if t + j < q else 0.0 for j in range(q)] for t in range(q)])
    carry = solve[:, :q] @ carried

    blocks = -(-n // FILTER_BLOCK)
    padded = np.zeros((columns, blocks * FILTER_BLOCK))
    padded[:, :n] = x.T
    out = (padded.reshape(-1, FILTER_BLOCK) @ solve.T).reshape(columns, blocks, FILTER_BLOCK)
    last, power, step = out[:, :, : -q - 1 : -1].copy(), carry[: -q - 1 : -1], 1
    while step < blocks:
        last[:, step:] += last[:, :-step] @ power.T
        power, step = power @ power, 2 * step
    out[:, 1:] += last[:, :-1] @ carry.T
    return out.reshape(columns, -1)[:, :n].T


def _lags(z: np.ndarray, k: int, start: int) -> np.ndarray:
    return np.column_stack([z[start - i : len(z) - i] for i in range(1, k + 1)]) if k else np.empty(
        (len(z) - start, 0)
    )


def _roots_inside(coefs: np.ndarray) -> bool:
    """True when ``1 - c1 x - ... - ck x^k`` has all roots outside the unit circle."""
    if len(coefs) == 0:
        return True
    companion = np.zeros((len(coefs), len(coefs)))
    companion[0, :] = coefs
    if len(coefs) > 1:
        companion[1:, :-1] = np.eye(len(coefs) - 1)
    return bool(np.all(np.abs(np.linalg.eigvals(companion)) < 1.0))


@functools.lru_cache(maxsize=4)
def _innovations(series: bytes, order: int, with_mean: bool) -> np.ndarray:
    """Residuals of a long autoregression. All orders fitted to a series begin with the same ones."""
    z = np.frombuffer(series)
    x = _lags(z, order, order)
    if with_mean:
        x = np.column_stack([np.ones(len(x)), x])
    beta, _, _ = _ols(x, z[order:])
    return z[order:] - x @ beta


def fit_arma(z: np.ndarray, p: int, q: int, with_mean: bool) -> dict:
    """Fit ``z[t] = c + sum phi_i z[t-i] + e[t] + sum theta_j e[t-j]`` by conditional least
    squares: Hannan-Rissanen start values refined by damped Gauss-Newton.

    Returns constant, AR and MA coefficients, residual variance, the residuals and a
    status (ok, or why the fit was rejected)."""
    z = np.asarray(z, dtype="float64")
    n = len(z)
    k = p + q + (1 if with_mean else 0)
    if n - p <= k + 1:
        return {"status": "too_short"}
    # Hannan-Rissanen: long autoregression for innovations, then one regression.
    e0 = np.zeros(n)
    if q > 0:
        long_order = min(max(p + q + 5, int(round(math.log(n) ** 2))), n // 3)
        e0[long_order:] = _innovations(z.tobytes(), long_order, with_mean)
    start = max(p, q)
    cols = []
    if with_mean:
        cols.append(np.ones(n - start))
    cols.append(_lags(z, p, start))
    cols.append(_lags(e0, q, start))
    x0 = np.column_stack(cols)
    params, _, _ = _ols(x0, z[start:])

    def unpack(theta_all):
        c = theta_all[0] if with_mean else 0.0
        off = 1 if with_mean else 0
        return c, theta_all[off : off + p], theta_all[off + p : off + p + q]

    def residuals(theta_all):
        c, phi, th = unpack(theta_all)
        w = z[p:] - c - (_lags(z, p, p) @ phi if p else 0.0)
        return _ma_filter(w[:, None], th)[:, 0]

    def jacobian(theta_all, e):
        c, phi, th = unpack(theta_all)
        cols_j = []
        if with_mean:
            cols_j.append(-np.ones(n - p))
        if p:
            cols_j.append(-_lags(z, p, p))
        if q:
            cols_j.append(-np.column_stack([np.concatenate([np.zeros(j), e[:-j]]) for j in range(1, q + 1)]))
        raw = np.column_stack(cols_j)
        return _ma_filter(raw, th)

    e = residuals(params)
    ssr = float(e @ e)
    status = "ok"
    if q > 0:
        for _ in range(MAX_ITERATIONS):
            jac = jacobian(params, e)
            step, *_ = np.linalg.lstsq(jac, -e, rcond=None)
            scale, improved = 1.0, False
            while scale > 1e-6:
                trial = params + scale * step
                _, _, th = unpack(trial)
                if _roots_inside(-th):
                    e_trial = residuals(trial)
                    ssr_trial = float(e_trial @ e_trial)
                    if np.isfinite(ssr_trial) and ssr_trial < ssr:
                        improved = True
                        break
                scale /= 2.0
            if not improved:
                break
            gain = (ssr - ssr_trial) / max(ssr, 1e-300)
            params, e, ssr = trial, e_trial, ssr_trial
            if gain < TOLERANCE or np.max(np.abs(scale * step)) < 1e-10:
                break
        else:
            status = "not_converged"
    c, phi, th = unpack(params)
    if not np.all(np.isfinite(params)) or not np.isfinite(ssr):
        status = "non_finite"
    elif not _roots_inside(np.asarray(phi)):
        status = "non_stationary"
    elif not _roots_inside(-np.asarray(th)):
        status = "non_invertible"
    return {
        "status": status,
        "const": float(c),
        "ar": [float(v) for v in phi],
        "ma": [float(v) for v in th],
        "sigma2": ssr / max(len(e) - k, 1),
        "residuals": e,
    }


def arma_forecast(z: np.ndarray, fit: dict, h: int) -> np.ndarray:
    """``h``-step point forecast of the fitted ARMA, future shocks set to zero."""
    phi, theta = np.asarray(fit["ar"]), np.asarray(fit["ma"])
    hist = list(np.asarray(z, dtype="float64"))
    shocks = list(np.asarray(fit["residuals"], dtype="float64"))
    out = []
    for _ in range(h):
        value = fit["const"]
        value += sum(phi[i] * hist[-1 - i] for i in range(len(phi)) if len(hist) > i)
        value += sum(theta[j] * shocks[-1 - j] for j in range(len(theta)) if len(shocks) > j)
        hist.append(value)
        shocks.append(0.0)
        out.append(value)
    return np.asarray(out)


def integrate(forecast: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Undo ``d`` differences: ``levels[k]`` is the series differenced ``k`` times; each
    order is restored by a running sum anchored at that order's last observed value."""
    out = np.asarray(forecast, dtype="float64")
    for series in reversed(levels):
        out = series[-1] + np.cumsum(out)
    return out


# ---- trend plus seasonality ------------------------------------------------------------------

YEARLY_PERIOD, YEARLY_ORDER = 365.25, 10
WEEKLY_PERIOD, WEEKLY_ORDER = 7.0, 3
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_SCALE = 0.05
SEASONALITY_SCALE = 0.5
LEVEL_SCALE = 5.0
# Noise of an observation, as a share of the series' largest magnitude.
NOISE_SCALE = 0.05


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    angles = 2.0 * np.pi * np.outer(days / period, np.arange(1, order + 1))
    return np.column_stack([np.sin(angles), np.cos(angles)])


def seasonal_fit_predict(days: np.ndarray, y: np.ndarray, future_days: np.ndarray) -> np.ndarray:
    """Fit ``y`` (on day numbers ``days``) with a piecewise-linear trend plus yearly and weekly
    Fourier terms, and predict at ``future_days``.

    Time is scaled to [0, 1] and ``y`` by its largest magnitude. Up to 25 trend changepoints
    sit evenly in the first 80% of the history. Slope changes and seasonal terms have normal
    priors against the noise of the observations, so the fit is one linear system with an
    exact solution. A season's prior narrows with the share of its period that the history
    covers, which keeps short histories from inventing a season."""
    days = np.asarray(days, dtype="float64")
    y = np.asarray(y, dtype="float64")
    t0, span = days[0], max(days[-1] - days[0], 1.0)
    scale = max(np.max(np.abs(y)), 1e-12)
    n_cp = min(N_CHANGEPOINTS, max(len(days) - 2, 0))
    cut = max(int(len(days) * CHANGEPOINT_RANGE), 1)
    cp_idx = np.unique(np.linspace(0, cut - 1, n_cp + 1).round().astype(int)[1:])
    cps = (days[cp_idx] - t0) / span

    def design(d: np.ndarray) -> np.ndarray:
        t = (d - t0) / span
        trend = np.column_stack([np.ones_like(t), t, *(np.maximum(t - s, 0.0) for s in cps)])
        yearly = _fourier(d, YEARLY_PERIOD, YEARLY_ORDER)
        weekly = _fourier(d, WEEKLY_PERIOD, WEEKLY_ORDER)
        return np.column_stack([trend, yearly, weekly])

    def season(period: float, order: int) -> list[float]:
        return [SEASONALITY_SCALE * min(1.0, span / period) ** 2] * (2 * order)

    priors = np.array(
        [LEVEL_SCALE, LEVEL_SCALE]
        + [CHANGEPOINT_SCALE] * len(cps)
        + season(YEARLY_PERIOD, YEARLY_ORDER)
        + season(WEEKLY_PERIOD, WEEKLY_ORDER)
    )
    # Least squares over the observations and, as further rows, the priors.
    rows = np.vstack([design(days) / NOISE_SCALE, np.diag(1.0 / priors)])
    wanted = np.append(y / scale / NOISE_SCALE, np.zeros(len(priors)))
    beta = np.linalg.lstsq(rows, wanted, rcond=None)[0]
    return design(np.asarray(future_days, dtype="float64")) @ beta * scale

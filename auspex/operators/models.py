"""Fitted forecasting models: ARIMA, the trend-plus-seasonality model and the fallback
chain ARIMA → seasonal → straight line.

Each series is fitted in one grouped pandas call on the executors. A group is one
symbol's daily history (bounded by its calendar span) or, for request serving, one
symbol's history with the requested orders of one ``p``, so a popular symbol is spread
over several groups. Nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt
import functools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from auspex.operators import estimators
from auspex.operators.forecast import DEFAULT_HORIZON, LINE_BARS, LINE_DIVISOR, check_horizon
from auspex.operators.stationarity import MIN_MODEL_POINTS
from auspex.session import apply_per_group, ship_for

DEFAULT_ORDER = (1, None, 1)

#: What a fit may raise on an odd series; the next model then takes over for that series.
FIT_ERRORS = (np.linalg.LinAlgError, ValueError, ArithmeticError, IndexError)

MODELS_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("p", IntegerType()),
        StructField("d", IntegerType()),
        StructField("q", IntegerType()),
        StructField("const", DoubleType()),
        StructField("ar", ArrayType(DoubleType())),
        StructField("ma", ArrayType(DoubleType())),
        StructField("sigma2", DoubleType()),
        StructField("n_obs", LongType()),
        StructField("log", BooleanType()),
        StructField("shift", DoubleType()),
        StructField("last_date", DateType()),
        StructField("last_close", DoubleType()),
        StructField("last_levels", ArrayType(DoubleType())),
        StructField("last_values", ArrayType(DoubleType())),
        StructField("last_residuals", ArrayType(DoubleType())),
        StructField("status", StringType()),
    ]
)

FORECAST_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("step", IntegerType()),
        StructField("date", DateType()),
        StructField("value", DoubleType()),
        StructField("model", StringType()),
    ]
)


def _shift(close: np.ndarray) -> float:
    low = float(np.min(close))
    return abs(low) + 1.0 if low <= 0 else 0.0


def _series(pdf: pd.DataFrame):
    pdf = pdf.sort_values("date")
    pdf = pdf[pdf["close"].notna()]
    return pdf["date"].to_numpy(), pdf["close"].to_numpy(dtype="float64")


def fit_arima_series(close: np.ndarray, p: int, d: int | None, q: int, log: bool = True) -> dict:
    """Fit ARIMA(p, d, q) to one series of closes. With ``log``, closes are shifted
    positive and logged and ``d = None`` chooses the order by ADF; otherwise the raw
    closes are used with the given ``d``. Returns a models-table row (without keys)."""
    shift = _shift(close) if log else 0.0
    y = np.log(close + shift) if log else close.astype("float64")
    row = {"p": p, "q": q, "log": log, "shift": shift, "n_obs": None, "const": None,
           "ar": None, "ma": None, "sigma2": None, "last_levels": None, "last_values": None,
           "last_residuals": None, "d": d}
    if len(y) == 0:
        return {**row, "status": "no_data"}
    if d is None:
        choice = estimators.choose_differencing(y)
        if choice["status"] != "ok":
            return {**row, "status": "adf_failed"}
        d = choice["d"]
    row["d"] = d
    levels = [y]
    for _ in range(d):
        levels.append(np.diff(levels[-1]))
    z = levels[-1]
    row["n_obs"] = len(z)
    if len(z) < MIN_MODEL_POINTS:
        return {**row, "status": "too_short"}
    try:
        fit = estimators.fit_arma(z, p, q, with_mean=(d == 0))
    except np.linalg.LinAlgError:
        return {**row, "status": "singular"}
    if fit["status"] == "too_short":
        return {**row, "status": "too_short"}
    resid = fit["residuals"]
    return {
        **row,
        "const": fit["const"],
        "ar": fit["ar"],
        "ma": fit["ma"],
        "sigma2": fit["sigma2"],
        "last_levels": [float(s[-1]) for s in levels[:-1]],
        "last_values": [float(v) for v in z[len(z) - p :]] if p else [],
        "last_residuals": [float(v) for v in resid[len(resid) - q :]] if q else [],
        "status": fit["status"],
    }


def _floats(values) -> list[float]:
    """A stored array column as a list (None and empty arrays give an empty list)."""
    return [] if values is None else [float(v) for v in values]


def forecast_from_model(model: dict, h: int) -> np.ndarray | None:
    """Price forecast for steps 1..h from a models-table row; None without a usable fit."""
    if model.get("status") != "ok":
        return None
    fit = {
        "const": model["const"],
        "ar": _floats(model["ar"]),
        "ma": _floats(model["ma"]),
        "residuals": np.asarray(_floats(model["last_residuals"]), dtype="float64"),
    }
    path = estimators.arma_forecast(np.asarray(_floats(model["last_values"]), dtype="float64"), fit, h)
    levels = [np.asarray([v]) for v in _floats(model["last_levels"])]
    path = estimators.integrate(path, levels)
    if model["log"]:
        with np.errstate(over="ignore"):
            path = np.exp(path) - model["shift"]
    return path


def repair_path(values: np.ndarray, last_close: float) -> np.ndarray:
    """Forward-fill missing steps, then replace negative values with the last close."""
    out = pd.Series(values, dtype="float64").ffill().to_numpy()
    return np.where(out < 0, last_close, out)


def _dates(last_date, start_date, h: int) -> list:
    first = start_date if start_date is not None else last_date + dt.timedelta(days=1)
    return [first + dt.timedelta(days=i) for i in range(h)]


def seasonal_path(dates: np.ndarray, close: np.ndarray, future: list) -> np.ndarray | None:
    """Trend-plus-seasonality forecast on shifted closes; None with under ten points."""
    if len(close) < MIN_MODEL_POINTS:
        return None
    shift = _shift(close)
    epoch = np.datetime64("1970-01-01", "D")
    days = (dates.astype("datetime64[D]") - epoch).astype("float64")
    fut = (np.asarray(future, dtype="datetime64[D]") - epoch).astype("float64")
    return estimators.seasonal_fit_predict(days, close + shift, fut) - shift


def linear_path(close: np.ndarray, h: int) -> np.ndarray:
    window = close[-LINE_BARS:]
    slope = (window[-1] - window[0]) / LINE_DIVISOR
    return window[-1] + np.arange(h) * slope


def _label(p: int, d: int, q: int) -> str:
    return f"ARIMA({p},{d},{q})"


def fallback_series(
    dates: np.ndarray,
    close: np.ndarray,
    p: int,
    d: int | None,
    q: int,
    h: int,
    start_date=None,
    skip_arima: bool = False,
    fit=None,
):
    """One whole forecast path for a series: ARIMA if it fits and forecasts every step,
    else the seasonal model, else the straight line. Returns (dates, values, model).

    ``fit`` gives the series' ARIMA of an order, where a caller keeps them."""
    if len(close) == 0:
        return None
    future = _dates(pd.Timestamp(dates[-1]).date(), start_date, h)
    last_close = float(close[-1])
    path, model = None, {}
    if not skip_arima:
        try:
            model = fit(p, d, q) if fit else fit_arima_series(close, p, d, q, log=True)
            path = forecast_from_model(model, h)
        except FIT_ERRORS:
            path, model = None, {}
    if path is not None and np.all(np.isfinite(path)):
        return future, repair_path(path, last_close), _label(p, model["d"], q)
    try:
        path = seasonal_path(dates, close, future)
    except FIT_ERRORS:
        path = None
    if path is not None and np.all(np.isfinite(path)):
        return future, repair_path(path, last_close), "seasonal"
    return future, linear_path(close, h), "linear"


# ---- Spark operators --------------------------------------------------------------------------


def _models_group(p: int, d: int | None, q: int, log: bool):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        dates, close = _series(pdf)
        symbol = pdf["symbol"].iloc[0]
        row = fit_arima_series(close, p, d, q, log) if len(close) else {
            "p": p, "d": d, "q": q, "log": log, "shift": 0.0, "status": "no_data"}
        row.update(
            symbol=symbol,
            last_date=pd.Timestamp(dates[-1]).date() if len(dates) else None,
            last_close=float(close[-1]) if len(close) else None,
        )
        return pd.DataFrame([row])[MODELS_SCHEMA.fieldNames()]

    return run


def arima_fit(bars: DataFrame, p: int = 1, d: int | None = None, q: int = 1, log: bool = True) -> DataFrame:
    """The models table: ARIMA(p, d, q) per symbol, ``d`` by ADF unless given."""
    series = bars.select("symbol", "date", "close")
    return apply_per_group(series, ["symbol"], _models_group(p, d, q, log), MODELS_SCHEMA)


def arima_forecast(models: DataFrame, h: int = DEFAULT_HORIZON, start_date=None) -> DataFrame:
    """Forecast ``h`` steps from every fitted model, restore price levels, date the steps
    and repair missing or negative values. One model row in, ``h`` rows out, computed per
    partition (no shuffle); models without a usable fit give no rows."""
    check_horizon(h)
    names = MODELS_SCHEMA.fieldNames()

    def run(batches):
        for pdf in batches:
            rows = []
            for rec in pdf[names].to_dict("records"):
                path = forecast_from_model(rec, h)
                if path is None:
                    continue
                path = repair_path(path, rec["last_close"])
                label = _label(int(rec["p"]), int(rec["d"]), int(rec["q"]))
                for step, (day, value) in enumerate(
                    zip(_dates(rec["last_date"], start_date, h), path), start=1
                ):
                    rows.append((rec["symbol"], step, day, float(value), label))
            yield pd.DataFrame(rows, columns=FORECAST_SCHEMA.fieldNames())

    return ship_for(models).mapInPandas(run, FORECAST_SCHEMA)


def arima_fixed_order(
    bars: DataFrame, p: int = 1, d: int = 1, q: int = 1, h: int = DEFAULT_HORIZON
) -> DataFrame:
    """ARIMA on raw closes with the caller's (p, d, q): no log, shift or ADF."""
    return arima_forecast(arima_fit(bars, p, d, q, log=False), h)


def _forecast_group(kind: str, p: int, d: int | None, q: int, h: int, start_date):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        dates, close = _series(pdf)
        symbol = pdf["symbol"].iloc[0]
        if len(close) == 0:
            return pd.DataFrame(columns=FORECAST_SCHEMA.fieldNames())
        if kind == "seasonal":
            future = _dates(pd.Timestamp(dates[-1]).date(), start_date, h)
            path = seasonal_path(dates, close, future)
            if path is None or not np.all(np.isfinite(path)):
                return pd.DataFrame(columns=FORECAST_SCHEMA.fieldNames())
            path, label = repair_path(path, float(close[-1])), "seasonal"
        else:
            future, path, label = fallback_series(dates, close, p, d, q, h, start_date)
        return pd.DataFrame(
            {
                "symbol": symbol,
                "step": np.arange(1, h + 1, dtype="int32"),
                "date": future,
                "value": np.asarray(path, dtype="float64"),
                "model": label,
            }
        )

    return run


def seasonal_forecast(bars: DataFrame, h: int = DEFAULT_HORIZON, start_date=None) -> DataFrame:
    """Trend plus yearly and weekly seasonality on shifted closes, per symbol with at
    least ten bars; negative values become the last close."""
    check_horizon(h)
    series = bars.select("symbol", "date", "close")
    return apply_per_group(
        series, ["symbol"], _forecast_group("seasonal", 0, None, 0, h, start_date), FORECAST_SCHEMA
    )


def forecast_with_fallback(
    bars: DataFrame,
    h: int = DEFAULT_HORIZON,
    order: tuple = DEFAULT_ORDER,
    start_date=None,
) -> DataFrame:
    """One whole forecast per symbol: ARIMA, else seasonal, else straight line, decided
    per series in a single grouped pass (each model is fitted at most once)."""
    check_horizon(h)
    p, d, q = order
    series = bars.select("symbol", "date", "close")
    return apply_per_group(
        series, ["symbol"], _forecast_group("fallback", p, d, q, h, start_date), FORECAST_SCHEMA
    )


SPEC_FORECAST_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("p", IntegerType()),
        StructField("d", IntegerType()),
        StructField("q", IntegerType()),
        StructField("start_date", DateType()),
        StructField("step", IntegerType()),
        StructField("value", DoubleType()),
        StructField("model", StringType()),
        StructField("last_date", DateType()),
    ]
)


def _int_or_none(value):
    if value is None or (isinstance(value, float) and math.isnan(value)) or value is pd.NA:
        return None
    return int(value)


def _spec_group(pdf: pd.DataFrame) -> pd.DataFrame:
    # Rows without a date of their own name the forecasts asked for.
    wanted = pdf["date"].isna()
    asked = pdf[wanted]
    dates, close = _series(pdf[~wanted])
    if len(close) == 0 or asked.empty:
        return pd.DataFrame(columns=SPEC_FORECAST_SCHEMA.fieldNames())
    last_date = pd.Timestamp(dates[-1]).date()
    # The ADF choice is often an order that others ask for by name.
    fit = functools.cache(functools.partial(fit_arima_series, close))
    found = []
    for _, rows in asked.groupby(["p", "d", "q"], dropna=False):
        p, q, h = int(rows["p"].iloc[0]), int(rows["q"].iloc[0]), int(rows["_h"].max())
        d, fit_d = _int_or_none(rows["d"].iloc[0]), _int_or_none(rows["_fit_d"].iloc[0])
        starts = [None if pd.isna(day) else day for day in rows["start_date"]]
        # An open order whose ADF choice failed goes straight to the fallback models.
        _, path, label = fallback_series(dates, close, p, fit_d, q, h, skip_arima=d is None and fit_d is None, fit=fit)
        paths = np.tile(np.asarray(path, dtype="float64"), len(starts))
        if label == "seasonal":
            days = [day for start in starts for day in _dates(last_date, start, h)]
            paths = repair_path(seasonal_path(dates, close, days), float(close[-1]))
        found.append(
            pd.DataFrame(
                {
                    "symbol": pdf["symbol"].iloc[0],
                    "p": p,
                    "d": d,
                    "q": q,
                    "start_date": [start for start in starts for _ in range(h)],
                    "step": np.tile(np.arange(1, h + 1, dtype="int32"), len(starts)),
                    "value": paths,
                    "model": label,
                    "last_date": last_date,
                }
            ).astype({"d": "Int32", "start_date": "object"})
        )
    return pd.concat(found)


def forecasts_by_spec(bars: DataFrame, specs: DataFrame) -> DataFrame:
    """Fallback forecasts per (symbol, p, d, q, start_date) in ``specs`` (with horizon ``_h``).

    Each (symbol, p, d, q) is fitted once; only a seasonal forecast differs between start dates.

    Orders left open (``d`` NULL) take the ADF choice, made once per symbol rather than
    once per requested order. A symbol's series is sent to one group for each ``p`` asked for:
    a popular symbol is spread over several tasks, without a copy of its series for every order.
    Output ``d`` is the requested one (NULL when it was left open)."""
    from auspex.operators.stationarity import log_prices, make_stationary

    chosen = make_stationary(log_prices(bars)).select("symbol", F.col("d").alias("_adf_d"))
    asked = specs.join(chosen, "symbol", "left").select(
        *specs.columns, F.coalesce(F.col("d"), F.col("_adf_d")).alias("_fit_d")
    )
    series = bars.select("symbol", "date", "close").join(specs.select("symbol", "p").distinct(), "symbol")
    return apply_per_group(
        series.unionByName(asked, allowMissingColumns=True), ["symbol", "p"], _spec_group, SPEC_FORECAST_SCHEMA
    )


def forecast_backtest(bars: DataFrame, h: int = DEFAULT_HORIZON) -> DataFrame:
    """Hold out each symbol's last ``h`` bars, run the whole fallback chain on the rest and
    score it on the held-out days: one row per symbol with the model used and its errors.

    Only symbols with more than ``h`` bars and no missing close take part. The forecast
    dates are the held-out dates, since bars are one per calendar day."""
    from auspex.operators.forecast import forecast_errors, holdout_frame
    from auspex.operators.quotes import left_join_reusing

    frame = holdout_frame(bars, h)
    history = frame.where(F.col("_rn") <= F.col("_cut")).select("symbol", "date", "close")
    held = frame.where(F.col("_rn") > F.col("_cut")).select(
        "symbol", "date", F.col("close").alias("_actual"), F.col("_cut").alias("n_train")
    )
    predicted = forecast_with_fallback(history, h)
    known = predicted.where(F.col("symbol").isNotNull())
    scored = left_join_reusing(known, held, ["symbol", "date"])
    return scored.groupBy("symbol").agg(
        F.first("model").alias("model"),
        F.first("n_train").cast("long").alias("n_train"),
        *forecast_errors(F.col("value"), F.col("_actual")),
    )


def forecast_accuracy_by_model(backtest: DataFrame) -> DataFrame:
    """Backtest accuracy summed up per model actually used: how many instruments fell to
    each model and their mean errors."""
    return backtest.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_symbols"),
        F.avg("mae").alias("mean_mae"),
        F.avg("bias").alias("mean_bias"),
        F.avg("mape").alias("mean_mape"),
    )

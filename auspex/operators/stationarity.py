"""Model inputs and stationarity: positive shift, log prices, eligibility, ADF tests and
the choice of differencing order.

Shift, logs and eligibility are native window and aggregate expressions. The ADF tests
fit a small regression family per series and run as one grouped pandas pass per symbol.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auspex.operators import estimators
from auspex.session import apply_per_group

MIN_MODEL_POINTS = 10


def _shift_of(min_close):
    return F.when(min_close <= 0, F.abs(min_close) + 1.0).otherwise(F.lit(0.0))


def positive_shift(bars: DataFrame) -> DataFrame:
    """Shift each symbol's closes so the smallest is 1 when any close is zero or below."""
    shift = _shift_of(F.min("close").over(Window.partitionBy("symbol")))
    return bars.select("symbol", "date", "close", shift.alias("shift")).withColumn(
        "shifted", F.col("close") + F.col("shift")
    )


def log_prices(bars: DataFrame) -> DataFrame:
    """The model training series: usable closes, shifted positive, natural log."""
    usable = bars.where(F.col("close").isNotNull())
    shift = _shift_of(F.min("close").over(Window.partitionBy("symbol")))
    staged = usable.select("symbol", "date", "close", shift.alias("shift"))
    return staged.select("symbol", "date", "shift", F.log(F.col("close") + F.col("shift")).alias("log_close"))


def series_eligibility(bars: DataFrame) -> DataFrame:
    """Which models each symbol has enough points for (ten, counted after differencing)."""
    n = F.count("close")
    out = bars.groupBy("symbol").agg(n.alias("n_points"))
    points = F.col("n_points")
    return out.select(
        "symbol",
        "n_points",
        (points >= MIN_MODEL_POINTS).alias("seasonal_ok"),
        *[(points - d >= MIN_MODEL_POINTS).alias(f"arima_ok_d{d}") for d in (0, 1, 2)],
    )


ADF_SCHEMA = (
    "symbol string, series string, n_obs long, used_lag int, adf_stat double, "
    "p_value double, status string"
)


def _adf_group(series: str):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        y = pdf["log_close"].to_numpy(dtype="float64")
        if series == "diff1":
            y = np.diff(y)
        res = estimators.adf_test(y)
        return pd.DataFrame([{"symbol": pdf["symbol"].iloc[0], "series": series, **res}])

    return run


def adf_test(log_series: DataFrame, series: str = "levels") -> DataFrame:
    """ADF test with automatic lag per symbol on ``log_close`` (``levels``) or on its
    first differences (``diff1``)."""
    if series not in ("levels", "diff1"):
        raise ValueError("series must be 'levels' or 'diff1'")
    df = log_series.select("symbol", "date", "log_close")
    return apply_per_group(df, ["symbol"], _adf_group(series), ADF_SCHEMA)


STATIONARITY_SCHEMA = (
    "symbol string, p_levels double, p_diff1 double, d int, n_points long, status string"
)


def _stationarity_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("date")
    y = pdf["log_close"].to_numpy(dtype="float64")
    res = estimators.choose_differencing(y)
    n_points = None if res["d"] is None else len(y) - res["d"]
    return pd.DataFrame([{"symbol": pdf["symbol"].iloc[0], **res, "n_points": n_points}])


def make_stationary(log_series: DataFrame) -> DataFrame:
    """Differencing order per symbol from ADF on levels and, if needed, differences."""
    df = log_series.select("symbol", "date", "log_close")
    return apply_per_group(df, ["symbol"], _stationarity_group, STATIONARITY_SCHEMA)

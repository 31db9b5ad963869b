"""Native forecasting operators: forecast calendars, straight-line and drift forecasts,
repair and level restoration of model output, hold-out backtests and summaries.

A forecast table has one row per symbol and ``step`` (1-based) with ``date``, ``value`` and
``model``. Forecast rows are generated per symbol with ``explode(sequence(1, h))`` from a
one-row-per-symbol anchor table, so their number is symbols times the horizon, never more.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auspex.functions import units
from auspex.functions.numeric import pct_diff
from auspex.operators import fx
from auspex.operators.quotes import left_join_reusing
from auspex.operators.reports import numbered, tail_rows

DEFAULT_HORIZON = 30
MIN_HORIZON, MAX_HORIZON = 7, 60
LINE_BARS = 7
LINE_DIVISOR = 6.0
DRIFT_BARS = 8
DRIFT_DIVISOR = 7.0


def check_horizon(h: int) -> int:
    if not isinstance(h, int) or not MIN_HORIZON <= h <= MAX_HORIZON:
        raise ValueError(f"horizon must be an integer from {MIN_HORIZON} to {MAX_HORIZON}, got {h!r}")
    return h


def _start(last_date: Column, start_date: dt.date | str | None) -> Column:
    if start_date is None:
        return F.date_add(last_date, 1)
    return F.lit(start_date).cast("date")


def _steps(h: int) -> Column:
    return F.explode(F.sequence(F.lit(1), F.lit(h))).alias("step")


def _newest(value: str) -> Column:
    """Value of the latest bar in a group (NULL stays NULL): max of ``(date, value)``."""
    return F.max(F.struct("date", value))[value]


def _oldest(value: str) -> Column:
    return F.min(F.struct("date", value))[value]


def forecast_calendar(bars: DataFrame, h: int = DEFAULT_HORIZON, start_date=None) -> DataFrame:
    """``h`` consecutive calendar days per symbol, from the day after its last bar or from
    ``start_date``."""
    check_horizon(h)
    last = bars.groupBy("symbol").agg(F.max("date").alias("_last_date"))
    stepped = last.select("symbol", "_last_date", _steps(h))
    return stepped.select(
        "symbol",
        F.col("step").cast("int").alias("step"),
        F.date_add(_start(F.col("_last_date"), start_date), F.col("step") - 1).alias("date"),
    )


def line_anchors(bars: DataFrame, n: int = LINE_BARS) -> DataFrame:
    """Per symbol: last date, last close and the straight-line slope of its last ``n`` bars
    (``(last - first) / 6``, the divisor kept even for shorter histories)."""
    last = tail_rows(bars, n)
    out = last.groupBy("symbol").agg(
        F.max("date").alias("last_date"),
        _newest("close").alias("last_close"),
        _oldest("close").alias("_first"),
    )
    return out.select(
        "symbol",
        "last_date",
        "last_close",
        ((F.col("last_close") - F.col("_first")) / LINE_DIVISOR).alias("slope"),
    )


def linear_forecast(bars: DataFrame, h: int = DEFAULT_HORIZON, start_date=None) -> DataFrame:
    """The last-resort straight line: step 1 is the last close, then one slope per day."""
    check_horizon(h)
    anchors = line_anchors(bars)
    stepped = anchors.select("symbol", "last_date", "last_close", "slope", _steps(h))
    return stepped.select(
        "symbol",
        F.col("step").cast("int").alias("step"),
        F.date_add(_start(F.col("last_date"), start_date), F.col("step") - 1).alias("date"),
        (F.col("last_close") + (F.col("step") - 1) * F.col("slope")).alias("value"),
        F.lit("linear").alias("model"),
    )


def drift_anchors(bars: DataFrame) -> DataFrame:
    """Per symbol with at least 8 bars: last date, last close and the mean daily change
    over its last 7 changes."""
    last = tail_rows(bars, DRIFT_BARS)
    out = last.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("date").alias("last_date"),
        _newest("close").alias("last_close"),
        _oldest("close").alias("_base"),
    )
    return out.where(F.col("_n") == DRIFT_BARS).select(
        "symbol",
        "last_date",
        "last_close",
        ((F.col("last_close") - F.col("_base")) / DRIFT_DIVISOR).alias("slope"),
    )


def drift_forecast(bars: DataFrame, h: int = DEFAULT_HORIZON, start_date=None) -> DataFrame:
    """Continue the last week's mean daily change from the last close; step 1 moves once."""
    check_horizon(h)
    stepped = drift_anchors(bars).select("symbol", "last_date", "last_close", "slope", _steps(h))
    return stepped.select(
        "symbol",
        F.col("step").cast("int").alias("step"),
        F.date_add(_start(F.col("last_date"), start_date), F.col("step") - 1).alias("date"),
        (F.col("last_close") + F.col("step") * F.col("slope")).alias("value"),
        F.lit("drift").alias("model"),
    )


def repair_forecast(forecast: DataFrame, last_close: DataFrame) -> DataFrame:
    """Fill missing steps from the step before, then replace negative values with the
    symbol's last actual close. Leading gaps and zeros stay.

    ``last_close`` has one row per symbol with ``last_close``."""
    w = Window.partitionBy("symbol").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    filled = forecast.withColumn("value", F.last("value", ignorenulls=True).over(w))
    joined = filled.join(last_close.select("symbol", "last_close"), "symbol", "left")
    value = F.when(F.col("value") < 0, F.col("last_close")).otherwise(F.col("value"))
    return joined.select(*[value.alias("value") if c == "value" else F.col(c) for c in filled.columns])


def restore_levels(diffs: DataFrame, anchors: DataFrame, d: int = 1) -> DataFrame:
    """Turn a forecast of log differences back into prices.

    ``diffs``: symbol, step, f (forecast of the ``d``-times differenced log price).
    ``anchors``: symbol, shift, x_last (last log price) and, for ``d = 2``, x_previous.
    Each differencing order is undone by a running sum anchored at the last observed
    value of that order; the result is exponentiated and the positive shift removed.
    """
    if d not in (0, 1, 2):
        raise ValueError("d must be 0, 1 or 2")
    w = Window.partitionBy("symbol").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    joined = diffs.join(anchors, "symbol", "inner")
    level = F.col("f")
    if d == 2:
        joined = joined.withColumn(
            "_g", (F.col("x_last") - F.col("x_previous")) + F.sum("f").over(w)
        )
        level = F.col("x_last") + F.sum("_g").over(w)
    elif d == 1:
        level = F.col("x_last") + F.sum("f").over(w)
    return joined.select(
        "symbol", "step", (F.exp(level) - F.col("shift")).alias("value")
    )


def forecast_errors(forecast: Column, actual: Column) -> list[Column]:
    err = forecast - actual
    ape = F.when(actual != 0, F.abs(err) / F.abs(actual) * 100.0)
    return [
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err).alias("bias"),
        F.avg(ape).alias("mape"),
    ]


def holdout_frame(bars: DataFrame, h: int) -> DataFrame:
    """Numbered bars of symbols with more than ``h`` bars and no missing close, with
    ``_cut`` = number of history bars."""
    nb = numbered(bars)
    whole = Window.partitionBy("symbol")
    nb = nb.withColumn("_closes", F.count("close").over(whole))
    return nb.where((F.col("_n") > h) & (F.col("_closes") == F.col("_n"))).withColumn(
        "_cut", F.col("_n") - h
    )


def _close_at(position: Column) -> Column:
    return F.max(F.when(F.col("_rn") == position, F.col("close"))).over(Window.partitionBy("symbol"))


def linear_forecast_backtest(bars: DataFrame, h: int = DEFAULT_HORIZON) -> DataFrame:
    """Accuracy of the straight line on each symbol's last ``h`` bars, forecast from the
    bars before them."""
    frame = holdout_frame(bars, h)
    cut = F.col("_cut")
    last = _close_at(cut)
    first = _close_at(F.greatest(cut - (LINE_BARS - 1), F.lit(1)))
    staged = frame.withColumn("_last", last).withColumn("_slope", (last - first) / LINE_DIVISOR)
    held = staged.where(F.col("_rn") > cut)
    forecast = F.col("_last") + (F.col("_rn") - cut - 1) * F.col("_slope")
    return held.groupBy("symbol").agg(
        F.first("_cut").cast("long").alias("n_train"), *forecast_errors(forecast, F.col("close"))
    )


def drift_forecast_backtest(bars: DataFrame, h: int = DEFAULT_HORIZON) -> DataFrame:
    """Accuracy of the seven-day drift on each symbol's last ``h`` bars, forecast from the
    bars before them; needs at least ``h + 8`` bars."""
    frame = holdout_frame(bars, h).where(F.col("_n") >= h + DRIFT_BARS)
    cut = F.col("_cut")
    last = _close_at(cut)
    base = _close_at(cut - (DRIFT_BARS - 1))
    staged = frame.withColumn("_last", last).withColumn("_slope", (last - base) / DRIFT_DIVISOR)
    held = staged.where(F.col("_rn") > cut)
    forecast = F.col("_last") + (F.col("_rn") - cut) * F.col("_slope")
    return held.groupBy("symbol").agg(
        F.first("_cut").cast("long").alias("n_train"), *forecast_errors(forecast, F.col("close"))
    )


def summary_rows(forecast: DataFrame, bars: DataFrame, fx_bars: DataFrame, unit: str = units.USD_OUNCE) -> DataFrame:
    """``forecast_summary`` with the dates ``last_date`` of the history and ``final_date`` of the
    final forecast."""
    unit = units.canonical_unit(unit)
    final = forecast.groupBy("symbol").agg(
        F.max("step").cast("int").alias("horizon"),
        F.max(F.struct("step", "value", "date")).alias("_end"),
        F.first("model").alias("model"),
    )
    obs = bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_history"), F.max("date").alias("last_date"), _newest("close").alias("_last")
    )
    # Every forecast has a history; both come from one pass over it.
    with_history = left_join_reusing(final.where(F.col("symbol").isNotNull()), obs, ["symbol"])
    joined = fx.with_usd_try_rate(with_history, fx_bars)
    last_price = units.in_unit(F.col("_last"), unit, F.col("rate"))
    final_price = units.in_unit(F.col("_end.value"), unit, F.col("rate"))
    change = pct_diff(final_price, last_price)
    return joined.select(
        "symbol",
        "model",
        "n_history",
        "horizon",
        "last_date",
        F.col("_end.date").alias("final_date"),
        F.lit(unit).alias("unit"),
        (F.col("rate") if unit == units.TRY_GRAM else F.lit(None).cast("double")).alias("rate"),
        last_price.alias("last_price"),
        final_price.alias("final_forecast"),
        change.alias("change_pct"),
        F.when(change > 0, F.lit("up")).when(change.isNotNull(), F.lit("down")).alias("direction"),
    )


def forecast_summary(forecast: DataFrame, bars: DataFrame, fx_bars: DataFrame, unit: str = units.USD_OUNCE) -> DataFrame:
    """Per symbol: model used, history length, horizon, unit, rate, last price, final
    forecast and the percent change between them, with its direction (no change is down).

    ``forecast`` holds one model's path per symbol (symbol, step, date, value, model)."""
    return summary_rows(forecast, bars, fx_bars, unit).drop("last_date", "final_date")


def history_with_forecast(
    bars: DataFrame,
    chosen: DataFrame,
    fx_bars: DataFrame,
    unit: str = units.USD_OUNCE,
    n: int = 90,
) -> DataFrame:
    """Each symbol's last ``n`` actual closes and its chosen forecast on one time axis in
    one unit, tagged ``actual`` or ``forecast``. A date may appear in both parts."""
    unit = units.canonical_unit(unit)
    actual = tail_rows(bars, n).select(
        "symbol",
        "date",
        F.lit("actual").alias("kind"),
        F.col("close").alias("_v"),
        F.lit(None).cast("string").alias("model"),
    )
    ahead = chosen.select(
        "symbol", "date", F.lit("forecast").alias("kind"), F.col("value").alias("_v"), "model"
    )
    rated = fx.with_usd_try_rate(actual.unionByName(ahead), fx_bars)
    return rated.select(
        "symbol",
        "date",
        "kind",
        units.in_unit(F.col("_v"), unit, F.col("rate")).alias("value"),
        F.lit(unit).alias("unit"),
        "model",
    )

"""Days on which an instrument did something that a chart reader would want to know, and what its
price did afterwards.

Levels and bands are those of earlier days or of the day itself, and a trend counts on the day on
which it begins. Everything comes from one pass over a symbol's bars in order of date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auspex.functions.numeric import pct_change, tol_gt
from auspex.operators.indicators import bands, series_window, with_means
from auspex.operators.reports import LEVEL_BARS, STRONG_DOWN, STRONG_UP, TREND_SIZES, trend_label

HORIZON = 30


def _with_alerts(bars: DataFrame) -> DataFrame:
    """``symbol``, ``date`` and ``close`` of every bar with ``alerts``, an array of alert and level."""
    w = series_window()
    close = F.col("close")
    before = w.rowsBetween(-LEVEL_BARS, -1)
    enough = F.count(F.lit(1)).over(before) == LEVEL_BARS
    _, upper, lower = bands()
    trend = trend_label(*[F.col(f"ma{n}") for n in TREND_SIZES])
    staged = with_means(bars.select("symbol", "date", "close"), TREND_SIZES).select(
        "symbol",
        "date",
        "close",
        F.when(enough, F.max("close").over(before)).alias("_high"),
        F.when(enough, F.min("close").over(before)).alias("_low"),
        upper.alias("_upper"),
        lower.alias("_lower"),
        trend.alias("_trend"),
        (F.row_number().over(w) > max(TREND_SIZES)).alias("_had_trend"),
    ).withColumn("_begins", F.col("_had_trend") & (F.col("_trend") != F.lag("_trend").over(w)))

    def alert(name: str, holds: Column, level: Column) -> Column:
        return F.when(holds, F.struct(F.lit(name).alias("alert"), level.cast("double").alias("level")))

    def begins(label: str) -> Column:
        return alert(label, F.col("_begins") & (F.col("_trend") == label), F.lit(None))

    found = F.array(
        alert("above_resistance", tol_gt(close, F.col("_high")), F.col("_high")),
        alert("below_support", tol_gt(F.col("_low"), close), F.col("_low")),
        alert("above_band", tol_gt(close, F.col("_upper")), F.col("_upper")),
        alert("below_band", tol_gt(F.col("_lower"), close), F.col("_lower")),
        begins(STRONG_UP),
        begins(STRONG_DOWN),
    )
    return staged.select("symbol", "date", "close", F.filter(found, lambda a: a.isNotNull()).alias("alerts"))


def price_alerts(bars: DataFrame) -> DataFrame:
    """One row for each alert of each bar: a close beyond the highest or lowest of the 30 bars before
    it, a close outside its Bollinger bands, or the first bar of a strong trend. ``level`` is what was
    crossed, NULL for trends. Differences within rounding raise nothing, so flat series are quiet."""
    return _with_alerts(bars).select("symbol", "date", F.explode("alerts").alias("a"), "close").select(
        "symbol", "date", "a.alert", "close", "a.level"
    )


def alert_performance(bars: DataFrame, h: int = HORIZON) -> DataFrame:
    """Per symbol and kind of alert: how the close changed over the next ``h`` bars on average, how
    often it rose, and the usual change after any bar of the symbol. Bars without a later close,
    and those with a close of 0, have no change."""
    later = F.lead("close", h).over(series_window())
    judged = _with_alerts(bars).withColumn("_later", later).withColumn("_change", pct_change(F.col("_later"), F.col("close")))
    # Every bar counts once for the symbol (no alert) and once for each of its alerts.
    kinds = F.concat(F.array(F.lit(None).cast("string")), F.col("alerts.alert"))
    rose = F.when(F.col("_change").isNotNull(), tol_gt(F.col("_later"), F.col("close")).cast("double"))
    summed = judged.select("symbol", F.explode(kinds).alias("alert"), "_change", rose.alias("_rose")).groupBy("symbol", "alert").agg(
        F.count(F.lit(1)).alias("n_alerts"),
        F.count("_change").alias("n_evaluated"),
        F.avg("_change").alias("mean_change_pct"),
        F.avg("_rose").alias("share_higher"),
    )
    usual = F.max(F.when(F.col("alert").isNull(), F.col("mean_change_pct"))).over(Window.partitionBy("symbol"))
    return summed.withColumn("usual_change_pct", usual).where("alert IS NOT NULL")

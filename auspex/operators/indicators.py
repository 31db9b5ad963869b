"""Per-bar technical indicators over the daily bars table.

All windows are partitioned by symbol and ordered by date, so they run on the partitioning
the bars table already has. Trailing windows never average a partial frame: a value
appears only once the frame holds ``n`` bars, all with a close (pandas rolling semantics).

The exponential averages are recursive and run as one grouped pass per symbol
(``applyInPandas``); a daily series is bounded by its calendar span, so a group is at most
a few tens of thousands of rows whatever the size of the raw feed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from auspex.functions.numeric import pct_change
from auspex.session import ship_for

MOVING_AVERAGE_SIZES = (7, 20, 30, 50, 90, 200)
#: A mean is put together from at most so many shorter ones.
MOST_PARTS = 8
BOLLINGER_SIZE = 20
RSI_SIZE = 14
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9


def series_window(key: str = "symbol"):
    return Window.partitionBy(key).orderBy("date")


def trailing(n: int, key: str = "symbol"):
    return series_window(key).rowsBetween(-(n - 1), 0)


def full_window(n: int, agg, value: Column, key: str = "symbol") -> Column:
    """``agg(value)`` over the bar and the ``n - 1`` before it, NULL unless all ``n`` exist
    and have a value."""
    frame = trailing(n, key)
    return F.when(F.count(value).over(frame) == n, agg(value).over(frame))


def difference(bars: DataFrame) -> DataFrame:
    """First and second differences of the close (the second is a difference of the first)."""
    w = series_window()
    diff1 = F.col("close") - F.lag("close").over(w)
    first = bars.select("symbol", "date", "close", diff1.alias("diff1"))
    return first.withColumn("diff2", F.col("diff1") - F.lag("diff1").over(w))


def daily_returns(bars: DataFrame) -> DataFrame:
    """Percent return against the previous bar's close."""
    prev = F.lag("close").over(series_window())
    return bars.select("symbol", "date", "close", pct_change(F.col("close"), prev).alias("return_pct"))


def with_means(bars: DataFrame, sizes) -> DataFrame:
    """Add ``ma<n>``, the mean close over ``n`` bars, for every size.

    A window is summed anew at each bar, which costs its length. Where a few windows of a shorter
    size fill a longer one, its mean is therefore the mean of theirs."""
    parts = {n: max((m for m in sizes if m < n <= MOST_PARTS * m and n % m == 0), default=n) for n in sizes}
    summed = {n for n in sizes if parts[n] == n}
    parts = {n: m if m in summed else n for n, m in parts.items()}
    whole = {f"ma{n}": full_window(n, F.avg, F.col("close")) for n in sizes if parts[n] == n}
    w = series_window()

    def joined(n: int, m: int) -> Column:
        return sum((F.lag(f"ma{m}", k * m).over(w) for k in range(1, n // m)), F.col(f"ma{m}")) / (n // m)

    return bars.withColumns(whole).withColumns({f"ma{n}": joined(n, m) for n, m in parts.items() if m != n})


def moving_averages(bars: DataFrame, sizes=MOVING_AVERAGE_SIZES) -> DataFrame:
    return with_means(bars, sizes).select("symbol", "date", *[f"ma{n}" for n in sizes])


def rolling_stddev(bars: DataFrame, n: int = BOLLINGER_SIZE) -> DataFrame:
    return bars.select("symbol", "date", full_window(n, F.stddev_samp, F.col("close")).alias("sd"))


def bands(n: int = BOLLINGER_SIZE, width: float = 2.0):
    """Middle, upper and lower Bollinger band of each bar."""
    close = F.col("close")
    middle = full_window(n, F.avg, close)
    sd = full_window(n, F.stddev_samp, close)
    return middle, middle + width * sd, middle - width * sd


def bollinger_bands(bars: DataFrame, n: int = BOLLINGER_SIZE) -> DataFrame:
    middle, upper, lower = bands(n)
    return bars.select(
        "symbol", "date", middle.alias("middle"), upper.alias("upper"), lower.alias("lower")
    )


def _rsi_of_delta(n: int) -> Column:
    """Simple-mean RSI over a ``_delta`` column (close change, 0 when unknown)."""
    frame = trailing(n)
    enough = F.count(F.lit(1)).over(frame) == n
    gain = F.avg(F.greatest(F.col("_delta"), F.lit(0.0))).over(frame)
    loss = F.avg(F.greatest(-F.col("_delta"), F.lit(0.0))).over(frame)
    return F.when(enough, 100.0 * F.try_divide(gain, F.nullif(gain + loss, F.lit(0.0))))


def rsi(bars: DataFrame, n: int = RSI_SIZE) -> DataFrame:
    """14-bar RSI from simple means of gains and losses; the first (unknown) change counts
    as 0, so values start at the 14th bar. Flat stretches give NULL."""
    # The change needs its own window pass before it can be averaged.
    w = series_window()
    with_delta = bars.select(
        "symbol",
        "date",
        F.coalesce(F.col("close") - F.lag("close").over(w), F.lit(0.0)).alias("_delta"),
    )
    return with_delta.select("symbol", "date", _rsi_of_delta(n).alias("rsi"))


EMA_BLOCK = 32


def _ema_with_gaps(values: np.ndarray, alpha: float) -> np.ndarray:
    """Recursion for series with missing values: a missing value keeps the previous
    average; values before the first known one stay missing."""
    out = np.full(values.shape, np.nan)
    current = np.nan
    for i, x in enumerate(values):
        if not np.isnan(x):
            current = x if np.isnan(current) else alpha * x + (1.0 - alpha) * current
        out[i] = current
    return out


def _ema(values: np.ndarray, span: int) -> np.ndarray:
    """``e[0] = x[0]``, ``e[t] = a x[t] + (1 - a) e[t-1]`` with ``a = 2 / (span + 1)``.

    Vectorised in blocks of ``EMA_BLOCK`` values: inside a block the recursion is a
    lower-triangular matrix product, and only the carry from one block to the next is
    sequential (one step per block). Series with missing values use the plain recursion.
    """
    values = np.asarray(values, dtype="float64")
    alpha = 2.0 / (span + 1.0)
    n = len(values)
    if n == 0 or np.isnan(values).any():
        return _ema_with_gaps(values, alpha)
    decay = 1.0 - alpha
    block = EMA_BLOCK
    padded = np.concatenate([values, np.zeros((-n) % block)])
    chunks = padded.reshape(-1, block)
    lag = np.arange(block)[:, None] - np.arange(block)[None, :]
    weights = np.where(lag >= 0, alpha * decay ** np.maximum(lag, 0), 0.0)
    local = chunks @ weights.T  # each block's response from a zero start
    carry_weight = decay ** np.arange(1, block + 1)
    out = np.empty_like(chunks)
    previous = values[0]  # e[-1] = x[0] makes e[0] = x[0]
    for i in range(len(chunks)):
        out[i] = local[i] + carry_weight * previous
        previous = out[i, -1]
    return out.reshape(-1)[:n]


EMA_COLUMNS = ("ema12", "ema26", "macd", "signal")


def _ema_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("date")
    close = pdf["close"].to_numpy(dtype="float64", na_value=np.nan)
    fast = _ema(close, MACD_FAST)
    slow = _ema(close, MACD_SLOW)
    macd_line = fast - slow
    return pdf.assign(
        ema12=fast, ema26=slow, macd=macd_line, signal=_ema(macd_line, MACD_SIGNAL)
    )


def ema_panel(df: DataFrame) -> DataFrame:
    """Add EMA12, EMA26, MACD and signal to every row of ``df`` (which has ``symbol``,
    ``date`` and ``close``; other columns pass through), one grouped recursion per symbol."""
    schema = StructType(
        [*df.schema.fields, *[StructField(c, DoubleType()) for c in EMA_COLUMNS]]
    )
    return ship_for(df).groupBy("symbol").applyInPandas(_ema_group, schema)


def ema(bars: DataFrame) -> DataFrame:
    return ema_panel(bars.select("symbol", "date", "close")).select(
        "symbol", "date", "ema12", "ema26"
    )


def macd(bars: DataFrame) -> DataFrame:
    return ema_panel(bars.select("symbol", "date", "close")).select(
        "symbol", "date", "macd", "signal"
    )


def technical_indicators(bars: DataFrame) -> DataFrame:
    """RSI, MACD, signal and Bollinger bands per bar in one table.

    The window columns are computed first and carried through the grouped recursion, so
    the whole panel is one pipeline over the per-symbol partitioning, without a join."""
    w = series_window()
    with_delta = bars.select(
        "symbol",
        "date",
        "close",
        F.coalesce(F.col("close") - F.lag("close").over(w), F.lit(0.0)).alias("_delta"),
    )
    _, upper, lower = bands()
    native = with_delta.select(
        "symbol",
        "date",
        "close",
        _rsi_of_delta(RSI_SIZE).alias("rsi"),
        upper.alias("upper_band"),
        lower.alias("lower_band"),
    )
    return ema_panel(native).select(
        "symbol", "date", "rsi", "macd", "signal", "upper_band", "lower_band"
    )


def pivot_points(bars: DataFrame) -> DataFrame:
    """Floor-trader pivot and levels from the same bar's high, low and close."""
    h, l, c = F.col("high"), F.col("low"), F.col("close")
    pivot = (h + l + c) / 3.0
    return bars.select(
        "symbol",
        "date",
        pivot.alias("pivot"),
        (2.0 * pivot - l).alias("r1"),
        (pivot + (h - l)).alias("r2"),
        (2.0 * pivot - h).alias("s1"),
        (pivot - (h - l)).alias("s2"),
    )

"""Per-symbol reports over the daily bars table.

Reports that look at a symbol's last ``n`` bars number the bars once per symbol (one sort
on the existing per-symbol partitioning) and then use conditional aggregates, so the
trend averages, the analysis window and the support levels are all read in a single
pass; nothing is evaluated as a sliding window when only the last bar's value is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auspex.functions import units
from auspex.functions.numeric import pct_change, pct_diff, tol_gt
from auspex.operators import fx
from auspex.operators.indicators import series_window
from auspex.sources import storage

ANALYSIS_BARS = 90
LEVEL_BARS = 30
TREND_SIZES = (20, 50, 200)
HORIZONS = (30, 90, 180, 365)

STRONG_UP = "strong_up"
STRONG_DOWN = "strong_down"
UNCERTAIN = "uncertain"


def numbered(bars: DataFrame) -> DataFrame:
    """Add ``_rn`` (1 for the first bar of a symbol) and ``_n`` (its number of bars)."""
    w = series_window()
    whole = Window.partitionBy("symbol")
    return bars.withColumn("_rn", F.row_number().over(w)).withColumn(
        "_n", F.count(F.lit(1)).over(whole)
    )


def in_last(n: int) -> Column:
    """Row is among its symbol's last ``n`` bars (on a ``numbered`` frame)."""
    return F.col("_rn") > F.col("_n") - n


def tail_rows(bars: DataFrame, n: int = ANALYSIS_BARS) -> DataFrame:
    """Each symbol's last ``n`` bars with ``recency`` 1 for the latest."""
    newest_first = Window.partitionBy("symbol").orderBy(F.desc("date"))
    ranked = bars.withColumn("recency", F.row_number().over(newest_first))
    return ranked.where(F.col("recency") <= n)


def latest_observation(bars: DataFrame) -> DataFrame:
    return bars.groupBy("symbol").agg(
        F.max("date").alias("last_date"),
        F.max_by("close", "date").alias("last_close"),
        F.count(F.lit(1)).alias("n_bars"),
    )


def latest_change(bars: DataFrame) -> DataFrame:
    last_two = tail_rows(bars, 2)
    out = last_two.groupBy("symbol").agg(
        F.max(F.when(F.col("recency") == 1, F.col("close"))).alias("last_close"),
        F.max(F.when(F.col("recency") == 2, F.col("close"))).alias("previous_close"),
    )
    return out.withColumn(
        "change_pct", pct_diff(F.col("last_close"), F.col("previous_close"))
    )


def _returns_within(n: int) -> Column:
    """Bar-to-bar percent change of ``close`` inside the last ``n`` bars of a ``numbered``
    frame; the first bar of that window has none."""
    prev = F.lag("close").over(series_window())
    return F.when(in_last(n - 1), pct_change(F.col("close"), prev))


def volatility(bars: DataFrame, n: int = ANALYSIS_BARS) -> DataFrame:
    """Sample standard deviation of percent returns within each symbol's last ``n`` bars."""
    rets = numbered(bars).where(in_last(n)).withColumn("_ret", _returns_within(n))
    return rets.groupBy("symbol").agg(
        F.count("_ret").alias("n_returns"), F.stddev_samp("_ret").alias("volatility_pct")
    )


def support_resistance(bars: DataFrame, m: int = LEVEL_BARS) -> DataFrame:
    """Support (lowest close), resistance (highest close) and pivot over the last ``m``."""
    last = tail_rows(bars, m)
    out = last.groupBy("symbol").agg(
        F.min("close").alias("support"),
        F.max("close").alias("resistance"),
        F.max(F.when(F.col("recency") == 1, F.col("close"))).alias("last_close"),
    )
    pivot = (F.col("resistance") + F.col("support") + F.col("last_close")) / 3.0
    return out.select("symbol", "support", pivot.alias("pivot"), "resistance", "last_close")


def support_resistance_high_low(bars: DataFrame, m: int = LEVEL_BARS) -> DataFrame:
    """Support (lowest low), resistance (highest high) and pivot over the last ``m``."""
    last = tail_rows(bars, m)
    out = last.groupBy("symbol").agg(
        F.min("low").alias("support"),
        F.max("high").alias("resistance"),
        F.max(F.when(F.col("recency") == 1, F.col("close"))).alias("last_close"),
    )
    pivot = (F.col("resistance") + F.col("support") + F.col("last_close")) / 3.0
    return out.select("symbol", "support", pivot.alias("pivot"), "resistance", "last_close")


def horizon_changes(bars: DataFrame, horizons=HORIZONS) -> DataFrame:
    """Percent change of the last close against the close ``k`` bars earlier."""
    nb = numbered(bars).where(in_last(max(horizons) + 1))
    last = F.max(F.when(F.col("_rn") == F.col("_n"), F.col("close")))
    aggs = [last.alias("last_close")]
    for k in horizons:
        aggs.append(F.max(F.when(F.col("_rn") == F.col("_n") - k, F.col("close"))).alias(f"_b{k}"))
    out = nb.groupBy("symbol").agg(*aggs)
    return out.select(
        "symbol",
        "last_close",
        *[pct_diff(F.col("last_close"), F.col(f"_b{k}")).alias(f"change_{k}d") for k in horizons],
    )


def _trend_average(n: int) -> Column:
    """Mean close of the last ``n`` bars; NULL with fewer bars or a missing close."""
    close = F.when(in_last(n), F.col("close"))
    return F.when(F.count(close) == n, F.avg(close))


def trend_label(short: Column, mid: Column, long: Column) -> Column:
    return (
        F.when(tol_gt(short, mid) & tol_gt(mid, long), F.lit(STRONG_UP))
        .when(tol_gt(mid, short) & tol_gt(long, mid), F.lit(STRONG_DOWN))
        .otherwise(F.lit(UNCERTAIN))
    )


def _trend_aggregates() -> list[Column]:
    return [_trend_average(n).alias(f"ma{n}") for n in TREND_SIZES]


def trend_regime(bars: DataFrame) -> DataFrame:
    """Trend label from the 20, 50 and 200-bar means at each symbol's last bar."""
    nb = numbered(bars).where(in_last(max(TREND_SIZES)))
    out = nb.groupBy("symbol").agg(*_trend_aggregates())
    return out.withColumn("trend", trend_label(F.col("ma20"), F.col("ma50"), F.col("ma200")))


def trend_regime_counts(trend: DataFrame, instruments: DataFrame) -> DataFrame:
    """Number and share of symbols per asset class and trend label (market breadth)."""
    master = instruments.select("symbol", "asset_class")
    tagged = trend.join(master, "symbol", "left")
    counts = tagged.groupBy("asset_class", "trend").agg(F.count(F.lit(1)).alias("n_symbols"))
    per_class = Window.partitionBy("asset_class")
    return counts.withColumn(
        "share", F.col("n_symbols") / F.sum("n_symbols").over(per_class)
    )


def market_snapshot(
    bars: DataFrame,
    fx_bars: DataFrame,
    unit: str = units.USD_OUNCE,
    n: int = ANALYSIS_BARS,
    m: int = LEVEL_BARS,
) -> DataFrame:
    """The analysis report per symbol in one display unit.

    The last ``n`` bars give the last price, daily change and volatility; the last ``m``
    give support, resistance and pivot; the trend uses the full unconverted history. One
    numbering pass and one aggregate; the dollar-lira rate is a scalar subquery.
    """
    return snapshot_in_units(bars, fx_bars, [units.canonical_unit(unit)], n, m)


def snapshot_all_units(bars: DataFrame, fx_bars: DataFrame) -> DataFrame:
    """The analysis report in all three display units, one row per symbol and unit."""
    return snapshot_in_units(bars, fx_bars, list(units.UNITS))


def snapshot_in_units(
    bars: DataFrame,
    fx_bars: DataFrame,
    unit_list: list[str],
    n: int = ANALYSIS_BARS,
    m: int = LEVEL_BARS,
) -> DataFrame:
    """The analysis report for each symbol in each unit of ``unit_list``, from one pass:
    the bars are numbered once, then each kept bar is priced in every unit and the
    report is aggregated per symbol and unit on the same partitioning."""
    keep = max(n, m, max(TREND_SIZES))
    nb = fx.with_usd_try_rate(numbered(bars).where(in_last(keep)), fx_bars)
    if len(unit_list) == 1:
        nb = nb.withColumn("unit", F.lit(unit_list[0]))
    else:
        nb = nb.withColumn("unit", F.explode(F.array(*[F.lit(u) for u in unit_list])))
    price = units.in_unit_column(F.col("close"), F.col("unit"), F.col("rate"))
    prev_price = F.lag(price).over(Window.partitionBy("symbol", "unit").orderBy("date"))
    staged = nb.select(
        "symbol",
        "unit",
        "date",
        "close",
        "_rn",
        "_n",
        "rate",
        "rate_defaulted",
        price.alias("_price"),
        F.when(in_last(n - 1), pct_change(price, prev_price)).alias("_ret"),
        F.when(in_last(2) & ~in_last(1), price).alias("_prev_price"),
    )
    is_last = F.col("_rn") == F.col("_n")
    level = F.when(in_last(m), F.col("_price"))
    out = staged.groupBy("symbol", "unit").agg(
        F.max("date").alias("last_date"),
        F.max(F.when(is_last, F.col("_price"))).alias("last_price"),
        F.max("_prev_price").alias("_previous"),
        F.stddev_samp("_ret").alias("volatility_pct"),
        F.min(level).alias("support"),
        F.max(level).alias("resistance"),
        *_trend_aggregates(),
        F.first("rate").alias("_rate"),
        F.first("rate_defaulted").alias("rate_defaulted"),
    )
    pivot = (F.col("resistance") + F.col("support") + F.col("last_price")) / 3.0
    return out.select(
        "symbol",
        "unit",
        "last_date",
        "last_price",
        pct_diff(F.col("last_price"), F.col("_previous")).alias("change_pct"),
        "volatility_pct",
        "support",
        pivot.alias("pivot"),
        "resistance",
        trend_label(F.col("ma20"), F.col("ma50"), F.col("ma200")).alias("trend"),
        F.when(F.col("unit") == F.lit(units.TRY_GRAM), F.col("_rate")).alias("rate"),
        "rate_defaulted",
    )


def analysis_window(
    bars: DataFrame, fx_bars: DataFrame, unit: str = units.USD_OUNCE, n: int = ANALYSIS_BARS
) -> DataFrame:
    """The chart table: each symbol's last ``n`` bars in one unit with 7, 30 and 90-bar
    means and daily change, all computed after the cut (so ``ma90`` has one value)."""
    unit = units.canonical_unit(unit)
    cut = fx.with_usd_try_rate(tail_rows(bars, n).drop("recency"), fx_bars)
    priced = cut.select(
        "symbol", "date", units.in_unit(F.col("close"), unit, F.col("rate")).alias("close")
    )
    w = series_window()

    def mean_of(k: int) -> Column:
        frame = w.rowsBetween(-(k - 1), 0)
        return F.when(F.count("close").over(frame) == k, F.avg("close").over(frame))

    return priced.select(
        "symbol",
        "date",
        F.lit(unit).alias("unit"),
        "close",
        mean_of(7).alias("ma7"),
        mean_of(30).alias("ma30"),
        mean_of(90).alias("ma90"),
        pct_change(F.col("close"), F.lag("close").over(w)).alias("change_pct"),
    )


def _money_text(value: Column, sign: str) -> Column:
    return F.when(
        value.isNotNull(), F.concat(F.lit(sign), F.format_string("%.2f", F.round(value, 2)))
    )


def _percent_text(value: Column) -> Column:
    return F.when(value.isNotNull(), F.concat(F.lit("%"), F.format_string("%.2f", F.round(value, 2))))


def format_report(snapshot: DataFrame, unit: str = units.USD_OUNCE) -> DataFrame:
    """Display text of the analysis report: ``dd.MM.yyyy`` dates, two decimals, currency
    sign or percent sign in front."""
    sign = units.currency_sign(units.canonical_unit(unit))
    return snapshot.select(
        "symbol",
        F.date_format("last_date", "dd.MM.yyyy").alias("last_date_text"),
        _money_text(F.col("last_price"), sign).alias("last_price_text"),
        _percent_text(F.col("change_pct")).alias("change_text"),
        _percent_text(F.col("volatility_pct")).alias("volatility_text"),
        _money_text(F.col("support"), sign).alias("support_text"),
        _money_text(F.col("pivot"), sign).alias("pivot_text"),
        _money_text(F.col("resistance"), sign).alias("resistance_text"),
    )


def freshness_report(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per symbol: last date and close, bar count, days behind the freshest symbol, and
    master data. The latest observations, one row per symbol, are written to the shared
    checkpoint folder, so that finding the freshest doesn't build the bars again."""
    storage.checkpoint_dir(bars.sparkSession)
    obs = latest_observation(bars).checkpoint(eager=True)
    freshest = obs.agg(F.max("last_date")).scalar()
    master = instruments.select("symbol", "name", "asset_class", "currency")
    return obs.join(master, "symbol", "left").select(
        "symbol",
        "last_date",
        "last_close",
        "n_bars",
        F.datediff(freshest, F.col("last_date")).alias("days_behind"),
        "name",
        "asset_class",
        "currency",
    )


NAME_LIMIT = 200


def instrument_master_check(instruments: DataFrame, quotes: DataFrame) -> DataFrame:
    """Reconcile master symbols with quoted symbols and grade master names."""
    master = instruments.select("symbol", "name").withColumn("in_master", F.lit(True))
    quoted = quotes.groupBy("symbol").agg(F.count(F.lit(1)).alias("raw_rows"))
    stripped = F.regexp_replace(F.col("name"), r"(?U)^\s+|\s+$", "")
    status = (
        F.when(F.col("name").isNull() | (stripped == ""), F.lit("missing"))
        .when(F.col("name") != stripped, F.lit("padded"))
        .when(F.char_length("name") > NAME_LIMIT, F.lit("long"))
        .otherwise(F.lit("ok"))
    )
    graded = master.select("symbol", "in_master", status.alias("name_status"))
    joined = graded.join(quoted, "symbol", "full_outer")
    return joined.select(
        "symbol",
        F.coalesce(F.col("in_master"), F.lit(False)).alias("in_master"),
        F.col("raw_rows").isNotNull().alias("in_quotes"),
        F.coalesce(F.col("raw_rows"), F.lit(0)).cast("long").alias("raw_rows"),
        "name_status",
    )


QUANTILES = (0.05, 0.5, 0.95)
QUANTILE_ACCURACY = 10000


def approx_return_quantiles(returns: DataFrame) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each symbol's daily returns.

    ``percentile_approx`` keeps a bounded summary per symbol and merges partial summaries,
    so it needs neither a sort of all returns nor a whole group in memory."""
    valid = returns.where(F.col("return_pct").isNotNull())
    q = F.percentile_approx("return_pct", list(QUANTILES), QUANTILE_ACCURACY)
    out = valid.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_returns"), q.alias("_q"))
    return out.select(
        "symbol",
        "n_returns",
        F.col("_q")[0].alias("q05"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q95"),
    )

"""Prices in lira at the exchange rate of their own day.

Reports convert a whole history at the latest rate (``operators.fx``), which shows a past day at
today's lira. Here each day has its own rate: the one of that date, else the latest earlier one.

The as-of join is one on equal keys. A currency's rates are laid out over the calendar, each for its
own day and those up to the next one, and dates after the last rate look that one up. So a row
matches one rate at most, and no dates are compared as ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auspex.functions import units
from auspex.functions.numeric import pct_diff
from auspex.operators.reports import HORIZONS, numbered

LIRA = "TRY"
#: Grams in each weight unit that metals are quoted in.
GRAMS = {"troy_ounce": units.GRAMS_PER_TROY_OUNCE, "gram": 1.0, "tonne": 1_000_000.0}


def with_rate_on(rows: DataFrame, fx_bars: DataFrame, date: str = "date", name: str = "rate") -> DataFrame:
    """Add ``name``: lira per unit of the row's ``currency`` on its ``date``: 1 for the lira, else
    the close of the currency's pair with the lira on that date or, without a row then, on the latest
    earlier date. NULL when there is none. ``fx_bars`` may have gaps."""
    lira = fx_bars.where(F.col("pair").endswith(LIRA)).select(
        F.expr("left(pair, length(pair) - 3)").alias("_currency"), F.col("date").alias("_from"), "close"
    )
    until = F.date_sub(F.lead("_from").over(Window.partitionBy("_currency").orderBy("_from")), 1)
    spans = lira.withColumn("_until", F.coalesce(until, "_from"))
    calendar = spans.select("_currency", F.col("close").alias("_rate"), F.explode(F.sequence("_from", "_until")).alias("_day"))
    # One date for each currency with a lira rate.
    last = lira.groupBy("_currency").agg(F.max("_from").alias("_last"))
    last = last.agg(F.map_from_entries(F.collect_list(F.struct("_currency", "_last")))).scalar()
    asked = rows.withColumn("_on", F.least(F.col(date), F.element_at(last, F.col("currency"))))
    found = asked.join(calendar, (F.col("currency") == F.col("_currency")) & (F.col("_on") == F.col("_day")), "left")
    rate = F.when(F.col("currency") == LIRA, F.lit(1.0)).otherwise(F.col("_rate"))
    return found.withColumn(name, rate).drop("_on", "_currency", "_day", "_rate")


def lira_gram_history(bars: DataFrame, fx_bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """What a gram of every metal quoted by weight cost in lira on each of its days, from the
    instrument's own currency and unit. NULL where the price or the rate is unknown."""
    grams = F.create_map(*[F.lit(x) for pair in GRAMS.items() for x in pair])
    metals = instruments.where((F.col("asset_class") == "metal") & F.col("unit").isin(*GRAMS)).select(
        "instrument_id", "symbol", "currency", F.element_at(grams, F.col("unit")).alias("_grams")
    )
    rated = with_rate_on(bars.select("symbol", "date", "close").join(metals, "symbol"), fx_bars)
    price = F.col("close") / F.col("_grams") * F.col("rate")
    return rated.select("instrument_id", "symbol", "date", "close", "rate", price.alias("price_try"))


def _horizon_closes(bars: DataFrame, horizons) -> DataFrame:
    """Per symbol and ``bars_back`` that its history covers: date and close of the last bar and of
    the one so many bars before it."""
    back = F.col("_n") - F.col("_rn")
    ends = numbered(bars.select("symbol", "date", "close")).where(back.isin(0, *horizons))
    one = ends.groupBy("symbol").agg(F.map_from_entries(F.collect_list(F.struct(back, F.struct("date", "close")))).alias("_at"))
    at = lambda k: F.element_at("_at", k)
    return one.select("symbol", "_at", F.explode(F.array(*[F.lit(k) for k in horizons])).alias("bars_back")).select(
        "symbol",
        "bars_back",
        at(F.col("bars_back").cast("int"))["date"].alias("from_date"),
        at(F.lit(0))["date"].alias("to_date"),
        at(F.col("bars_back").cast("int"))["close"].alias("_old"),
        at(F.lit(0))["close"].alias("_new"),
    ).where("from_date IS NOT NULL")


def lira_change_attribution(bars: DataFrame, fx_bars: DataFrame, instruments: DataFrame, horizons=HORIZONS) -> DataFrame:
    """Each instrument's percent change in lira over the last ``horizons`` bars, and those of its price
    and of the exchange rate, whose factors multiply to that of the lira price."""
    held = _horizon_closes(bars, horizons).join(instruments.select("instrument_id", "symbol", "currency"), "symbol")
    rated = with_rate_on(with_rate_on(held, fx_bars, "from_date", "_old_rate"), fx_bars, "to_date", "_new_rate")

    def change(new: Column, old: Column, name: str) -> Column:
        return pct_diff(new, old).alias(name)

    new, old, new_rate, old_rate = map(F.col, ("_new", "_old", "_new_rate", "_old_rate"))
    return rated.select(
        "instrument_id",
        "symbol",
        F.col("bars_back").cast("int").alias("bars_back"),
        "from_date",
        "to_date",
        change(new, old, "price_pct"),
        change(new_rate, old_rate, "rate_pct"),
        change(new * new_rate, old * old_rate, "lira_pct"),
    )

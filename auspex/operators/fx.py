"""Exchange rates and unit conversion.

Reports apply one rate to a whole history: the latest daily close of the currency pair.
This is deliberately not an as-of conversion. The latest-rate table has one row per
currency pair; joins to it are left to adaptive execution, which broadcasts it after
measuring its size. The single dollar-lira rate is a scalar subquery evaluated once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auspex.functions import units

USDTRY = "USDTRY"


def latest_fx_rate(fx_bars: DataFrame) -> DataFrame:
    """Per pair: its last date and the (filled) close on that date."""
    return fx_bars.groupBy("pair").agg(
        F.max("date").alias("last_date"), F.max_by("close", "date").alias("rate")
    )


def usd_try_rate(fx_bars: DataFrame, default: float = units.DEFAULT_USDTRY_RATE) -> DataFrame:
    """One row: the dollar-lira ``rate`` (default when missing) and ``rate_defaulted``.
    Always exactly one row, even for an empty rates table."""
    latest = latest_fx_rate(fx_bars.where(F.col("pair") == USDTRY)).agg(
        F.max("rate").alias("_r")
    )
    return latest.select(
        F.coalesce(F.col("_r"), F.lit(default)).alias("rate"),
        F.col("_r").isNull().alias("rate_defaulted"),
    )


def with_usd_try_rate(df: DataFrame, fx_bars: DataFrame) -> DataFrame:
    """Attach ``rate`` and ``rate_defaulted`` (the single dollar-lira rate) to every row.

    The rate is a scalar subquery: computed once from the rates table and applied to all
    rows as a value, with no join."""
    rate = usd_try_rate(fx_bars).select(F.struct("rate", "rate_defaulted")).scalar()
    return df.withColumn("_rate", rate).select(
        "*", F.col("_rate.rate").alias("rate"), F.col("_rate.rate_defaulted").alias("rate_defaulted")
    ).drop("_rate")


def ounce_to_gram(bars: DataFrame) -> DataFrame:
    return bars.select(
        "symbol", "date", "close", units.ounce_to_gram(F.col("close")).alias("close_per_gram")
    )


def quote_in_unit(bars: DataFrame, fx_bars: DataFrame, unit: str = units.USD_OUNCE) -> DataFrame:
    """Every close in the chosen display unit; unknown units count as dollars per ounce."""
    unit = units.canonical_unit(unit)
    rated = with_usd_try_rate(bars, fx_bars)
    return rated.select(
        "symbol",
        "date",
        F.lit(unit).alias("unit"),
        F.lit(units.currency_sign(unit)).alias("currency_sign"),
        units.in_unit(F.col("close"), unit, F.col("rate")).alias("value"),
    )


def convert_currency(
    bars: DataFrame,
    fx_bars: DataFrame,
    instruments: DataFrame,
    default: float = units.DEFAULT_USDTRY_RATE,
) -> DataFrame:
    """Every close in Turkish lira at the latest rate of the instrument's quote currency.

    Bars of symbols missing from the master are left out. Lira quotes use rate 1; a
    currency without a usable rate uses ``default`` and is flagged."""
    # Rates go to the instruments first, so bars are joined once, by symbol, and never meet
    # on the few currencies.
    rates = latest_fx_rate(fx_bars).select(F.col("pair").alias("_pair"), F.col("rate").alias("_rate"))
    pair = F.concat(F.col("currency"), F.lit("TRY"))
    master = instruments.select("symbol", "currency").join(rates, pair == F.col("_pair"), "left")
    joined = bars.join(master, "symbol", "inner")
    is_try = F.col("currency") == F.lit("TRY")
    rate = F.when(is_try, F.lit(1.0)).otherwise(F.coalesce(F.col("_rate"), F.lit(default)))
    defaulted = ~is_try & F.col("_rate").isNull()
    return joined.select(
        "symbol",
        "date",
        "currency",
        "close",
        rate.alias("rate"),
        defaulted.alias("rate_defaulted"),
        (F.col("close") * rate).alias("close_try"),
    )


def cross_rates(latest: DataFrame) -> DataFrame:
    """Lira per unit of every currency in ``latest`` (pair, rate, last_date): by its own pair with
    the lira, else through the dollar, else NULL. ``rate_date`` is the oldest date used.

    Every pair offers each of its currencies at most one way to a lira or dollar rate, so one
    aggregate over a few rows per pair collects them all."""
    base, quote = F.substring("pair", 1, 3), F.substring("pair", 4, 3)
    good = F.when(F.col("rate") > 0, F.col("rate"))

    def way(currency, rate, to, rank):
        return F.struct(
            currency.alias("currency"), to.alias("to"), rate.alias("rate"), F.lit(rank).alias("rank"), F.col("last_date").alias("day")
        )

    ways = latest.where(F.length("pair") == 6).select(
        F.explode(F.array(way(base, good, quote, 0), way(quote, 1 / good, base, 1))).alias("way")
    ).select("way.*")
    # A lira pair counts in one direction only; the dollar needs no rate to itself.
    usable = F.col("rate").isNotNull()
    direct = F.when(usable & (F.col("to") == "TRY") & (F.col("rank") == 0), F.struct("rate", "day"))
    dollars = F.when(usable & (F.col("to") == "USD"), F.struct("rank", "rate", "day"))
    rates = ways.groupBy("currency").agg(F.min(direct).alias("direct"), F.min(dollars).alias("dollars"))
    lira = rates.where(F.col("currency") == "USD").select("direct").scalar()
    via = F.when(lira.isNotNull() & F.col("dollars").isNotNull(), F.col("dollars.rate") * lira["rate"])
    return rates.where(F.col("currency") != "TRY").select(
        "currency",
        F.coalesce("direct.rate", via).alias("rate_try"),
        F.when(F.col("direct").isNotNull(), "direct").when(via.isNotNull(), "via_usd").alias("route"),
        F.when(F.col("direct").isNotNull(), F.col("direct.day"))
        .when(via.isNotNull(), F.least(F.col("dollars.day"), lira["day"]))
        .alias("rate_date"),
    )

"""Price units and currencies as the reports display them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grams in one troy ounce, as used for every ounce-to-gram conversion.
GRAMS_PER_TROY_OUNCE = 31.1035

# Lira per dollar used when no exchange rate is available.
DEFAULT_USDTRY_RATE = 30.0

# The three display units: dollars per troy ounce, dollars per gram, lira per gram.
USD_OUNCE = "USD/Ons"
USD_GRAM = "USD/Gram"
TRY_GRAM = "TL/Gram"
UNITS = (USD_OUNCE, USD_GRAM, TRY_GRAM)

# Currency signs shown in front of money values.
DOLLAR_SIGN = "$"
LIRA_SIGN = "₺"


def canonical_unit(unit: str | None) -> str:
    """The display unit a caller asked for, spelled exactly; any other text means dollars per ounce."""
    return unit if unit in UNITS else USD_OUNCE


def unit_column(text: Column) -> Column:
    """Canonical unit of user text: trimmed, case-insensitive; NULL text means dollars per
    ounce and unknown text gives NULL."""
    cleaned = F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))
    out = F.when(text.isNull(), F.lit(USD_OUNCE))
    for known in UNITS:
        out = out.when(cleaned == known.lower(), F.lit(known))
    return out


def ounce_to_gram(price: Column) -> Column:
    return price / F.lit(GRAMS_PER_TROY_OUNCE)


def in_unit(price: Column, unit: str, rate: Column) -> Column:
    """Convert a dollars-per-ounce price into ``unit`` with lira rate ``rate``."""
    if unit == USD_GRAM:
        return ounce_to_gram(price)
    if unit == TRY_GRAM:
        return ounce_to_gram(price) * rate
    return price


def in_unit_column(price: Column, unit: Column, rate: Column) -> Column:
    """Like ``in_unit`` with the unit taken per row."""
    return (
        F.when(unit == F.lit(USD_GRAM), ounce_to_gram(price))
        .when(unit == F.lit(TRY_GRAM), ounce_to_gram(price) * rate)
        .otherwise(price)
    )


def currency_sign(unit: str) -> str:
    return LIRA_SIGN if unit == TRY_GRAM else DOLLAR_SIGN

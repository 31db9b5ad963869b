"""Declared schemas of the landed feeds and of the tables this library writes.

Landed tables are always read with these schemas, never inferred, so a drifting feed fails
loudly instead of silently changing types.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Raw price bars and ticks as landed. ``ts`` is local exchange wall-clock text;
# ``received_at`` is the UTC landing time, stored without a zone.
QUOTES = StructType(
    [
        StructField("symbol", StringType()),
        StructField("ts", StringType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("adj_close", DoubleType()),
        StructField("volume", DoubleType()),
        StructField("dividends", DoubleType()),
        StructField("stock_splits", DoubleType()),
        StructField("source", StringType()),
        StructField("received_at", TimestampNTZType()),
    ]
)

# Raw exchange-rate bars and ticks as landed.
FX_QUOTES = StructType(
    [
        StructField("pair", StringType()),
        StructField("ts", StringType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("adj_close", DoubleType()),
        StructField("volume", DoubleType()),
        StructField("source", StringType()),
        StructField("received_at", TimestampNTZType()),
    ]
)

INSTRUMENTS = StructType(
    [
        StructField("instrument_id", LongType()),
        StructField("symbol", StringType()),
        StructField("name", StringType()),
        StructField("asset_class", StringType()),
        StructField("unit", StringType()),
        StructField("currency", StringType()),
        StructField("exchange_tz", StringType()),
        StructField("sector", StringType()),
    ]
)

FORECAST_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("symbol_text", StringType()),
        StructField("p", IntegerType()),
        StructField("d", IntegerType()),
        StructField("q", IntegerType()),
        StructField("horizon_days", IntegerType()),
        StructField("unit", StringType()),
        StructField("start_date", DateType()),
        StructField("refresh", BooleanType()),
        StructField("requested_at", TimestampNTZType()),
    ]
)

# Daily bars: one row per symbol and calendar day, gap-free and filled.
BARS = StructType(
    [
        StructField("symbol", StringType()),
        StructField("date", DateType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("volume", DoubleType()),
    ]
)

# Daily exchange rates: one row per pair and calendar day, gap-free and filled.
FX_BARS = StructType(
    [
        StructField("pair", StringType()),
        StructField("date", DateType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
    ]
)

# Bars as written to CSV: the date leads.
BARS_CSV = StructType(
    [
        StructField("date", DateType()),
        StructField("symbol", StringType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("volume", DoubleType()),
    ]
)

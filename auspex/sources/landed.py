"""Readers for the landed feeds.

Every landed table is one Parquet data set (a file or a folder of files) named after the
table inside a data folder. Readers apply the declared schemas of ``schemas.py``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from auspex.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of landed table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.QUOTES).parquet(table_path(data_dir, "quotes"))


def read_fx_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.FX_QUOTES).parquet(table_path(data_dir, "fx_quotes"))


def read_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.INSTRUMENTS).parquet(table_path(data_dir, "instruments"))


def read_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.FORECAST_REQUESTS).parquet(
        table_path(data_dir, "forecast_requests")
    )

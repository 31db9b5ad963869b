"""Stored tables: versioned Parquet tables, and the CSV export of bars.

A stored table is a folder of versions, ``<location>/version=<n>``. A write adds the next
version and never touches earlier ones; a version is complete once Spark has committed it
(its ``_SUCCESS`` marker). Readers use the newest complete version, so replacing a table
is atomic for readers and nothing is ever deleted by a write. Removing old versions is
left to the operators of the storage.

Readers always apply a declared schema. A plain Parquet table written by other tools at a
location (no version folders) is read as it is.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from auspex.functions import timeparse
from auspex.sources import schemas

VERSION = "version"
COMMITTED = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return fs.exists(hpath)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside ``path`` (empty when it does not exist)."""
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def is_committed(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, os.path.join(path, COMMITTED))


def latest_version(spark: SparkSession, location: str) -> str | None:
    """Folder of the newest complete version at ``location``, if any."""
    versions = []
    for name in list_dirs(spark, location):
        if name.startswith(f"{VERSION}=") and name.split("=", 1)[1].isdigit():
            versions.append(int(name.split("=", 1)[1]))
    for number in sorted(versions, reverse=True):
        folder = os.path.join(location, f"{VERSION}={number}")
        if is_committed(spark, folder):
            return folder
    return None


def next_version(spark: SparkSession, location: str) -> str:
    """Folder for the next version at ``location``."""
    numbers = [
        int(n.split("=", 1)[1])
        for n in list_dirs(spark, location)
        if n.startswith(f"{VERSION}=") and n.split("=", 1)[1].isdigit()
    ]
    return os.path.join(location, f"{VERSION}={max(numbers, default=0) + 1}")


def current_path(spark: SparkSession, location: str) -> str | None:
    """What a reader of ``location`` reads: its newest complete version, else a plain
    committed Parquet table written there, else nothing."""
    newest = latest_version(spark, location)
    if newest is not None:
        return newest
    if is_committed(spark, location):
        return location
    return None


def table_exists(spark: SparkSession, location: str) -> bool:
    return current_path(spark, location) is not None


def write_table(df: DataFrame, location: str, sort_by: tuple[str, ...] = ()) -> str:
    """Add ``df`` as the next version of the table at ``location``; returns its folder."""
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    target = next_version(df.sparkSession, location)
    df.write.mode("errorifexists").parquet(target)
    return target


def read_current(spark: SparkSession, location: str) -> DataFrame:
    """The newest complete version of the table at ``location``, as written."""
    path = current_path(spark, location)
    if path is None:
        raise FileNotFoundError(f"no stored table at {location}")
    return spark.read.parquet(path)


def read_table(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a stored table, insisting that it has exactly the declared columns and types."""
    stored = read_current(spark, location)
    found = [(f.name, f.dataType) for f in stored.schema.fields]
    wanted = [(f.name, f.dataType) for f in schema.fields]
    if found != wanted:
        raise ValueError(f"table at {location} has schema {found}, expected {wanted}")
    return spark.read.schema(schema).parquet(current_path(spark, location))


def write_bars_csv(bars: DataFrame, location: str) -> str:
    """Add a version of bars as headed CSV: date first as ``YYYY-MM-DD``, NULL as an empty
    field. Doubles are written in their shortest exact decimal form, so they read back to
    the same value."""
    out = bars.select(
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        "symbol",
        "open",
        "high",
        "low",
        "close",
        "volume",
    ).sortWithinPartitions("symbol", "date")
    target = next_version(bars.sparkSession, location)
    writer = out.write.mode("errorifexists").option("header", True)
    writer.options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(target)
    return target


_CSV_TEXT = StructType(
    [StructField("date", StringType()), *[f for f in schemas.BARS_CSV.fields if f.name != "date"]]
)


def read_bars_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read bars CSV (the newest version at ``location``, or CSV files placed there) with
    a declared schema. The date is read as text and kept as the written local date, even
    when the text carries a time and a UTC offset. A location without data gives an empty
    table."""
    path = latest_version(spark, location)
    if path is None:
        if not path_exists(spark, location):
            return spark.createDataFrame([], schemas.BARS_CSV)
        path = location
    raw = spark.read.schema(_CSV_TEXT).option("header", True).csv(path)
    return raw.select(
        F.to_date(timeparse.local_timestamp(F.col("date"))).alias("date"),
        *[c for c in _CSV_TEXT.fieldNames() if c != "date"],
    )

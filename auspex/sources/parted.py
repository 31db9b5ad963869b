"""Stored tables whose partitions are replaced or extended one by one.

A change adds a version, ``<location>/version=<n>``, with only the rows that it brings, and a list
(``parts``) of the folders that now make up every partition. The list is written last and is all
that a reader needs, however many changes there were, so a change shows at once and whole, and an
interrupted one not at all. One writer at a time may change a table.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from auspex.sources import tables

PARTS = "part string, folders array<string>, batch bigint"


@dataclass(frozen=True)
class Parts:
    """The folders (below the table's location) of every partition, and the last batch of a stream in them."""

    folders: dict[str, list[str]] = field(default_factory=dict)
    batch: int = -1


def current_parts(spark: SparkSession, location: str) -> Parts:
    """What the table consists of now; nothing if there is none."""
    names = [n for n in tables.list_dirs(spark, location) if n.startswith(f"{tables.VERSION}=")]
    for name in sorted(names, key=lambda n: int(n.split("=", 1)[1]), reverse=True):
        path = os.path.join(location, name, "parts")
        if tables.is_committed(spark, path):
            rows = spark.read.schema(PARTS).parquet(path).collect()
            return Parts({r["part"]: r["folders"] for r in rows}, max((r["batch"] for r in rows), default=-1))
    return Parts()


def new_version(spark: SparkSession, location: str) -> str:
    """Name of the folder for the next change."""
    return os.path.basename(tables.next_version(spark, location))


def write_parts(rows: DataFrame, location: str, folder: str, by: str, sort_by: tuple[str, ...] = ()) -> dict[str, list[str]]:
    """Write ``rows`` to ``folder`` below ``location``, partitioned by the column ``by``; returns the folders
    of their partitions. Large partitions are split over tasks, small ones share a task."""
    path = os.path.join(location, folder)
    rows.hint("rebalance", by).sortWithinPartitions(by, *sort_by).write.partitionBy(by).parquet(path)
    return {part: [os.path.join(folder, part)] for part in tables.list_dirs(rows.sparkSession, path) if part.startswith(f"{by}=")}


def publish_parts(spark: SparkSession, location: str, version: str, folders: Mapping[str, list[str]], batch: int = -1) -> None:
    """Make these folders the table."""
    rows = [(part, found, batch) for part, found in sorted(folders.items())]
    spark.createDataFrame(rows, PARTS).coalesce(1).write.parquet(os.path.join(location, version, "parts"))


def read_parts(spark: SparkSession, location: str, folders: Iterable[list[str]], schema: StructType | None = None) -> DataFrame:
    """The rows of these partitions (one at least), without the column that they are partitioned by."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*(os.path.join(location, folder) for part in folders for folder in part))

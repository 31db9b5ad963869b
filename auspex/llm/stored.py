"""Intermediate tables on storage that every executor reaches."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from auspex.sources.storage import checkpoint_dir


def new_folder(spark, name: str) -> str:
    """A folder name of its own under the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, options: dict[str, int] | None = None) -> DataFrame:
    """``df`` computed once, written as Parquet to the shared checkpoint folder and read back.

    Later steps start from the written table, so they neither repeat the work before it nor
    depend on executors that may be lost. The folder's owner expires old tables. ``options`` are those
    of the Parquet writer."""
    path = new_folder(df.sparkSession, name)
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Labelled documents for training, and the fold that is held out from it."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fold that training never reads."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> pd.DataFrame:
    """At most ``rows`` labelled documents as pandas columns ``text`` and ``label``.

    They are those with the smallest hash of their doc_id outside the held-out fold, so the
    sample spreads over the corpus and reruns draw the same one. Rows without a doc_id or a
    label are never drawn; of several labels of one doc_id the largest counts, of several texts the
    smallest."""
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    # At most ``rows`` pairs of two numbers: small enough to send to every executor.
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    found = found.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return found.toPandas().sort_values("doc_id", ignore_index=True)[["text", "label"]]

"""Connected components of links that don't fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auspex.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """For links ``a`` - ``b`` (columns of one type), every linked ``node`` with the smallest node
    of its component, ``root``.

    Links are replaced in turns by links to the smallest neighbour, first for the larger
    neighbours of each node and then for the smaller ones, until all point at their root. Each
    turn is written to the shared checkpoint folder."""

    def nearest(pairs: DataFrame) -> DataFrame:
        """``pairs`` u - v with the smallest v of each u."""
        least = pairs.groupBy(F.col("u").alias("of")).agg(F.min("v").alias("least"))
        return pairs.join(least, F.col("u") == F.col("of"))

    def state(pairs: DataFrame):
        return pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links, "links")
    before, now = None, state(links)
    while now != before:
        both = links.selectExpr("a AS u", "b AS v").union(links.selectExpr("b AS u", "a AS v"))
        larger = nearest(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "least").alias("v")).distinct()
        smaller = nearest(larger)
        links = stored(
            smaller.select(F.col("u").alias("a"), F.col("least").alias("b"))
            .union(smaller.where("v <> least").select(F.col("v").alias("a"), F.col("least").alias("b")))
            .distinct(),
            "links",
        )
        before, now = now, state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())

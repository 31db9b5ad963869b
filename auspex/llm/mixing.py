"""Mixing the sources of a corpus to target weights.

Each source's words, its documents one after another in a seeded order, form a stream that is
cut into blocks of equally many words. The mix has a fixed number of blocks, awarded to the
sources by highest quotients (Sainte-Laguë: target over 1, 3, 5, ...). Every shard of the mix
takes an equal run of that award sequence, which gives it a whole number of blocks per source,
and a source fills its awards with its next blocks, starting over at the end of its stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auspex.llm.stored import stored
from auspex.llm.words import word_count

#: Groups into which a source's documents are dealt, so that the largest source is never one task.
BUCKETS = 1024


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """Words that the mix should take from each source: columns source, source_size, target, place.

    ``sources`` has one row per source with its words in ``source_size``. Sources in code point
    order, null last, weigh ``weights`` in turn and divide ``share`` times all words; a target
    stops at ``repeats`` times its source and the excess goes to the others by weight."""
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("most") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda column: F.coalesce(F.sum(column).over(filling), F.lit(0.0))
    # A source is full when its limit per weight is below the level that the rest would reach.
    # Taking the sources in that order, the level rises while they are full and falls after.
    return (
        sources.withColumn("place", F.row_number().over(in_order))
        .withColumn("weight", F.element_at(cycle, (F.col("place") - 1) % len(weights) + 1))
        .withColumn("most", F.col("source_size") * F.lit(float(repeats)))
        .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("weight_left", F.sum("weight").over(everything) - before("weight"))
        .withColumn("level", (F.col("wanted") - before("most")) / F.col("weight_left"))
        .withColumn("target", F.least("most", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "target", "place")
    )


def shard_quotas(targets: DataFrame, block_words: int, shards: int) -> DataFrame:
    """Blocks awarded to each source up to and including each shard: ``targets`` with an array ``quotas``.

    For a number of seats, rounding the shares of slightly fewer and slightly more seats gives
    bounds on each source's seats that lie apart by about two seats per source in all, so only
    the quotients between them are ranked."""
    everything = Window.partitionBy()
    shard = Window.partitionBy("shard")
    ranked = shard.orderBy(F.col("quotient").desc(), "place")
    shares = (
        targets.withColumn("total", F.sum("target").over(everything))
        .withColumn("slack", F.count("*").over(everything) / 2)
        .withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards))))
        .withColumn("seats", F.round(F.round(F.col("total") / block_words) * F.col("shard") / shards))
        .withColumn("share", F.when(F.col("total") > 0, F.col("target") / F.col("total")).otherwise(0.0))
        .withColumn("fewest", F.floor(F.col("share") * F.greatest(F.col("seats") - F.col("slack"), F.lit(0.0)) + 0.5))
        .withColumn("most", F.floor(F.col("share") * (F.col("seats") + F.col("slack")) + 0.5))
        .withColumn("open", F.col("seats") - F.sum("fewest").over(shard))
    )
    contested = (
        shares.where("most > fewest")
        .withColumn("seat", F.explode(F.sequence(F.col("fewest") + 1, F.col("most"))))
        .withColumn("quotient", F.col("target") / (2 * F.col("seat") - 1))
        .withColumn("rank", F.row_number().over(ranked))
        .where("rank <= open")
        .groupBy("place", "shard")
        .agg(F.count("*").alias("won"))
    )
    quotas = (
        shares.join(contested, ["place", "shard"], "left")
        .groupBy("place")
        .agg(F.array_sort(F.collect_list(F.struct("shard", (F.col("fewest") + F.coalesce("won", F.lit(0))).alias("blocks")))).alias("q"))
        .select("place", F.col("q.blocks").alias("quotas"))
    )
    return targets.join(quotas, "place")


def mixture(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    repeats: int = 2,
    block_words: int = 64,
    shards: int = 16,
    seed: int = 11,
) -> DataFrame:
    """How much of each document the mix takes.

    Returns a struct ``doc`` with the columns ``keep`` of ``docs``, and size (words), source_size, target
    (its source's), copies (the words taken on each pass over the source, all but one or two
    documents of a source being taken whole), taken (their sum) and shard (1 to ``shards``,
    where the document first appears; null if it is not taken).

    A null text has no words, a null source is a source of its own, and repeated rows count
    each. Empty tables give no rows."""
    rows = docs.select(
        F.struct(*keep).alias("doc"),
        F.col("doc_id"),
        F.col("source"),
        word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("key"),
    ).withColumn("bucket", F.pmod("key", F.lit(BUCKETS)).cast("int"))
    sizes = stored(rows.groupBy("source", "bucket").agg(F.sum("size").alias("words")), "source-sizes")
    plan = stored(
        shard_quotas(
            source_targets(sizes.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, repeats),
            block_words,
            shards,
        ),
        "mix-plan",
    )
    ahead = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    streams = sizes.withColumn("ahead", F.coalesce(F.sum("words").over(ahead), F.lit(0))).withColumnRenamed("source", "of")
    streams = (
        streams.join(plan, F.col("of").eqNullSafe(F.col("source")))
        .select("of", F.col("bucket").alias("part"), "ahead", "source_size", "target", "quotas")
    )
    within = Window.partitionBy("source", "bucket").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        streams, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("part"))
    )
    start = F.col("start") + F.col("ahead")
    taken_up_to = F.element_at("quotas", -1) * block_words
    copies = F.array(
        *[
            F.greatest(F.lit(0), F.least(F.col("size"), taken_up_to - start - F.col("source_size") * n)).cast("long")
            for n in range(repeats)
        ]
    )
    first_block = F.floor(start / block_words)
    return (
        placed.withColumn("copies", copies)
        .withColumn("taken", F.aggregate("copies", F.lit(0).cast("long"), lambda a, b: a + b))
        .withColumn(
            "shard",
            F.when(F.col("taken") > 0, F.size(F.filter("quotas", lambda q: q <= first_block)) + 1),
        )
        .select("doc", "size", "source_size", "target", "copies", "taken", "shard")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a document appears once for each pass that
    takes it. Where the last block of a source ends inside a document, that copy ends there.
    ``n_chars``, if present, follows the text."""
    words = F.regexp_extract_all("doc.text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    cut = F.array_join(F.slice(words, 1, F.col("copy").cast("int")), "")
    copies = (
        mixture(docs, keep=docs.columns, **options)
        .select("doc", "size", F.explode(F.filter("copies", lambda n: n > 0)).alias("copy"))
        .select("doc", F.when(F.col("copy") == F.col("size"), F.col("doc.text")).otherwise(cut).alias("text"))
    )
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return copies.select(*[new.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns])

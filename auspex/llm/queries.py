"""Corpus preparation over a data folder with the tables documents, labels and benchmark.

Each function takes the session and the folder and returns one table about all documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auspex.llm import (
    alignment,
    compression,
    decontaminate,
    lines,
    mixing,
    packed,
    passages,
    piecewise,
    quality,
    simhash,
    spelling,
    toxicity,
)
from auspex.llm.labelled import held_out
from auspex.llm.secret_scan import find_secrets
from auspex.session import ship_for


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes, by target weights of 5, 2 and 1."""
    mix = mixing.mixture(_table(spark, data_dir, "documents"))
    return mix.select("doc.doc_id", "size", "source_size", "target", "taken", "shard")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: counts of the main kinds, where all are, and a digest of the main ones."""
    found = find_secrets(_table(spark, data_dir, "documents"))
    main = ("assign", "access", "hex")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    of_main = joined(F.filter("spans", lambda s: s["kind"].isin(*main)))
    return found.select("doc_id", *map(count, main), F.sha2(of_main, 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that occurred earlier in the corpus."""
    return lines.without_repeated_lines(_table(spark, data_dir, "documents"))


def _scores(scored: DataFrame, least: float, *more: str) -> DataFrame:
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"), *more)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of good quality."""
    docs, labels = (_table(spark, data_dir, t) for t in ("documents", "labels"))
    return _scores(quality.scored_quality(docs, labels).select("doc_id", "score"), 0.3)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of being toxic, and the sentences that make it so."""
    docs, labels = (_table(spark, data_dir, t) for t in ("documents", "labels"))
    found = toxicity.toxicity_findings(toxicity.toxicity_model(docs, labels), F.col("text"))
    return _scores(ship_for(docs).select("doc_id", found.alias("found")).select("doc_id", "found.*"), 0.5, "sentences")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and where they are."""
    return decontaminate.contaminated(*(_table(spark, data_dir, t) for t in ("documents", "benchmark")))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's piecewise fingerprint, and how alike it stays to an edited text and to the next document."""
    return piecewise.compared_with_next(_table(spark, data_dir, "documents"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of the corpus written to directly addressable files, and each document's place in them."""
    return packed.packed_tokens(_table(spark, data_dir, "documents"))


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that occurred earlier in the corpus, with their original offsets."""
    return passages.repeated_passages(_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near duplicates that it belongs to."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's counts, compression ratios and whether rules on them keep it."""
    found = compression.with_measures(_table(spark, data_dir, "documents"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    kept = F.col("quality.reason").isNull().alias("kept")
    return found.select("doc_id", *(f"quality.{c}" for c in counts), kept, "quality.ratio", "quality.odd_share", "quality.reason")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of seven letters or more that occur twice or more, with the frequent word that each may be a
    misspelling of. One word in 31 of a document loses a letter first, to have misspellings to find."""
    words = spelling.word_counts(_table(spark, data_dir, "documents"), least=7, slip=31)
    return spelling.variants(words.where("n >= 2"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how usual their pairs are."""
    return alignment.alignment(_table(spark, data_dir, "documents"))

"""Finding passages that repeat across a corpus.

Runs of a few words are hashed, and of every stretch of consecutive runs the smallest hash is a
fingerprint (winnowing), so that a passage has the same ones wherever it stands, whatever its
sentences and lines. The earliest occurrence by doc_id and position stays. Where later ones follow
one another without a gap, they are extended word by word, and removed if they are long enough to
be a passage and not a common phrase.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auspex.llm.stored import stored
from auspex.llm.words import SpanHasher, mixed, word_bounds
from auspex.session import ship_for

#: Words in a run, and runs of which one at least is a fingerprint. As both are the same, the
#: fingerprints of a passage leave no word out between them.
RUN = 11

_WORDS = re.compile(r"\S+").finditer


def fingerprints(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the text's fingerprints and the numbers of their first words."""
    data = " ".join(text.lower().split()).encode()
    words = SpanHasher(data)(*word_bounds(data))
    runs = len(words) - RUN + 1
    stretches = runs - RUN + 1
    if stretches < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    hashes = mixed(sum(words[n : n + runs] * np.uint64(2 * n + 3) for n in range(RUN)))
    least = np.zeros(runs + RUN - 1, np.uint64)
    least[RUN - 1 : runs] = np.minimum.reduce([hashes[n : n + stretches] for n in range(RUN)])
    # A hash is the smallest of some stretch if it equals the largest minimum of those it is in.
    chosen = np.flatnonzero(hashes == np.maximum.reduce([least[n : n + runs] for n in range(RUN)]))
    return hashes[chosen].view(np.int64), chosen.astype(np.int32)


def _alike(some: list[str], others: list[str]) -> int:
    """How many words are the same from the beginning."""
    return next((n for n, (a, b) in enumerate(zip(some, others)) if a != b), min(len(some), len(others)))


def _spans(text: str, edges: list, least_words: int) -> list[tuple[int, int, int]]:
    """Repeated passages of at least ``least_words`` words: start, end and words. ``edges`` are the
    first and last fingerprints of each, with the words around their earliest occurrence."""
    words, found = text.lower().split(), []
    by_word = sorted(edges, key=lambda e: e["word"])
    for first, last in zip([e for e in by_word if e["begins"]], [e for e in by_word if e["ends"]]):
        start, end = first["word"], last["word"] + RUN
        start -= _alike(words[max(0, start - RUN) : start][::-1], first["before"].split()[::-1])
        end += _alike(words[end : end + RUN], last["after"].split())
        if found and start <= found[-1][1]:
            found[-1] = found[-1][0], max(end, found[-1][1])
        else:
            found.append((start, end))
    found = [(a, b) for a, b in found if b - a >= least_words]
    bounds = [m.span() for m in _WORDS(text)] if found else []
    return [(bounds[a][0], bounds[b - 1][1], b - a) for a, b in found]


def repeated_passages(docs: DataFrame, least_words: int = 30) -> DataFrame:
    """Passages of at least ``least_words`` words (21 or more) that all occur earlier: doc_id, start
    and end (in characters of the original text, end exclusive), words and passage. Documents
    without one have no row.

    Case and white space don't count in comparing. A null text has no passage, and rows that repeat
    both doc_id and text are one document, each returned."""
    if least_words < 2 * RUN - 1:
        raise ValueError(f"passages of under {2 * RUN - 1} words can't be found")

    @F.pandas_udf("struct<digest:array<bigint>,word:array<int>>")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([fingerprints(text) for text in texts], columns=["digest", "word"])

    @F.pandas_udf("array<struct<word:int,before:string,after:string>>")
    def around(texts: pd.Series, places: pd.Series) -> pd.Series:
        found = []
        for text, at in zip(texts, places):
            words = text.lower().split()
            found.append([(int(n), " ".join(words[max(0, n - RUN) : n]), " ".join(words[n + RUN : n + 2 * RUN])) for n in at])
        return pd.Series(found)

    @F.pandas_udf("array<struct<start:int,end:int,words:int>>")
    def spans(texts: pd.Series, edges: pd.Series) -> pd.Series:
        return pd.Series([_spans(text, found, least_words) for text, found in zip(texts, edges)])

    texts = ship_for(docs).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def with_text(found: DataFrame) -> DataFrame:
        found = found.withColumnsRenamed({"doc_id": "in", "copy": "text_hash"})
        return texts.join(found, F.col("doc_id").eqNullSafe(F.col("in")) & (F.xxhash64("text") == F.col("text_hash")))

    units = stored(texts.select("doc_id", F.xxhash64("text").alias("copy"), prints("text").alias("prints")), "passage-prints")
    units = units.select("doc_id", "copy", F.explode(F.arrays_zip("prints.digest", "prints.word")).alias("u")).select("doc_id", "copy", "u.*")
    place = F.struct("doc_id", "copy", "word")
    # Stored, so that the join below can be split where a fingerprint is common.
    first = stored(
        units.groupBy(F.col("digest").alias("of"))
        .agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where("first < last")
        .select("of", "first"),
        "first-prints",
    )
    # In one text, a run that overlaps its first occurrence is part of it.
    beyond = F.struct("first.doc_id", "first.copy", (F.col("first.word") + (RUN - 1)).alias("word"))
    later = stored(units.join(first, (F.col("digest") == F.col("of")) & (place > beyond)).select("doc_id", "copy", "word", "first"), "repeated-prints")
    along = Window.partitionBy("doc_id", "copy").orderBy("word")
    edges = stored(
        later.select(
            "*",
            F.coalesce(F.col("word") - F.lag("word").over(along) > RUN, F.lit(True)).alias("begins"),
            F.coalesce(F.lead("word").over(along) - F.col("word") > RUN, F.lit(True)).alias("ends"),
        ).where("begins OR ends"),
        "passage-edges",
    )
    sources = with_text(edges.select("first.*").groupBy("doc_id", "copy").agg(F.collect_set("word").alias("places")))
    sources = (
        sources.select("doc_id", F.col("text_hash").alias("copy"), F.explode(around("text", "places")).alias("at"))
        .select(F.struct("doc_id", "copy", "at.word").alias("source"), "at.before", "at.after")
        .distinct()
    )
    # Stored before they are grouped, so that a join on a common passage can be split.
    edges = stored(edges.join(sources, F.col("first") == F.col("source")).select("doc_id", "copy", "word", "begins", "ends", "before", "after"), "passage-ends")
    edges = edges.groupBy("doc_id", "copy").agg(F.collect_list(F.struct("word", "begins", "ends", "before", "after")).alias("edges"))
    return (
        with_text(edges)
        .select("doc_id", "text", F.explode(spans("text", "edges")).alias("span"))
        .select("doc_id", "span.*", F.expr("substring(text, span.start + 1, span.end - span.start)").alias("passage"))
    )


def without_passages(docs: DataFrame, least_words: int = 30) -> DataFrame:
    """doc_id and text of all documents, the text without its repeated passages."""
    spans = (
        repeated_passages(docs.dropDuplicates(["doc_id", "text"]), least_words)
        .groupBy(F.col("doc_id").alias("in"))
        .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
    )
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("kept"))
    between = lambda a, b: F.expr("text").substr(a + 1, b - a)
    kept = F.aggregate(
        "spans", start, lambda s, x: F.struct(x["end"].alias("at"), F.concat(s["kept"], between(s["at"], x["start"])).alias("kept")),
        lambda s: F.concat(s["kept"], between(s["at"], F.length("text"))),
    )
    return docs.select("doc_id", "text").join(spans, F.col("doc_id").eqNullSafe(F.col("in")), "left").select(
        "doc_id", F.when(F.col("spans").isNull(), F.col("text")).otherwise(kept).alias("text")
    )

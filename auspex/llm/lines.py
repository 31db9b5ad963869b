"""Removing runs of lines that occurred earlier in the corpus.

Lines are hashed, and of every few consecutive lines the one with the smallest hash is their
fingerprint (winnowing). Two places that share a run share its fingerprints, so only fingerprints
are stored, each with the lines next to it. Where one occurs at several places, the match is
extended both ways over these lines: the runs around it that stand at an earlier place too are
repeats. No two fingerprints of a run are further apart than these lines reach, so together they
cover it whole.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auspex.llm.stored import stored
from auspex.llm.words import word_count

#: White space that doesn't count around a line.
BLANKS = " \t\n\v\f\r"


def fingerprints(docs: DataFrame, run_lines: int, run_words: int) -> DataFrame:
    """Lines with the smallest hash of ``run_lines`` consecutive lines, or of fewer with at least
    ``run_words`` words: doc_id, copy (hash of the text), place (among lines that aren't blank), print
    (the hash), near (the lines up to ``run_lines`` - 1 away, itself included: hash, line, words) and
    at (its index among them). All lines of a document of fewer lines are fingerprints."""

    def described(line: Column, n: Column) -> Column:
        bare = F.trim(line, F.lit(BLANKS))
        return F.when(bare != "", F.struct(F.xxhash64(bare).alias("hash"), n.alias("line"), word_count(bare).alias("words")))

    lines = F.filter(F.transform(F.split("text", "\n", -1), described), lambda x: x.isNotNull())
    reach = run_lines - 1

    def fingerprint(line: Column, place: Column) -> Column:
        near = {n: F.get("lines", place + n) for n in range(-reach, run_lines)}

        def smallest(first: int, size: int) -> Column:
            run = [near[n] for n in range(first, first + size)]
            # A comparison with a line beyond the document's ends is null.
            least = reduce(and_, (line["hash"] <= other["hash"] for other in run))
            return least if size == run_lines else least & (sum(other["words"] for other in run) >= run_words)

        runs = [smallest(first, size) for size in range(run_lines, 0, -1) for first in range(1 - size, 1)]
        begin = F.greatest(place - reach, F.lit(0))
        return F.when(
            reduce(or_, runs, F.size("lines") < run_lines),
            F.struct(
                place.alias("place"),
                line["hash"].alias("print"),
                F.slice("lines", begin + 1, place - begin + run_lines).alias("near"),
                (place - begin).alias("at"),
            ),
        )

    return (
        docs.select("doc_id", F.xxhash64("text").alias("copy"), lines.alias("lines"))
        .select("doc_id", "copy", F.explode(F.filter(F.transform("lines", fingerprint), lambda x: x.isNotNull())).alias("f"))
        .select("doc_id", "copy", "f.*")
    )


def _runs_around(run_lines: int, run_words: int) -> Column:
    """The runs that hold a fingerprint: place of the first line, run (hash of all) and lines (their numbers)."""

    def run(begin: Column, size: int) -> Column:
        part = F.slice("near", begin + 1, size)
        words = F.aggregate(part["words"], F.lit(0).cast("long"), lambda total, n: total + n)
        return F.when(
            (F.lit(size) == F.least(F.size("near"), F.lit(run_lines))) | (words >= run_words),
            F.struct((F.col("place") - F.col("at") + begin).alias("place"), F.xxhash64(part["hash"]).alias("run"), part["line"].alias("lines")),
        )

    around = [
        F.when((F.col("at") >= before) & (F.col("at") - before + size <= F.size("near")), run(F.col("at") - before, size))
        for size in range(1, run_lines + 1)
        for before in range(size)
    ]
    return F.filter(F.array(*around), lambda x: x.isNotNull())


def repeated_lines(docs: DataFrame, run_lines: int = 3, run_words: int = 30) -> DataFrame:
    """Lines that belong to a run with an earlier occurrence, of at least ``run_lines`` lines or
    ``run_words`` words, by doc_id and then by position: columns doc_id, copy (hash of the text) and
    ``repeated``, an array of line numbers from 0. Documents without such lines are absent.

    White space around a line doesn't count, blank lines are skipped, and a document of fewer
    lines is a run of its own. Every line listed has an equal one earlier that isn't listed."""
    prints = stored(fingerprints(docs, run_lines, run_words), "line-fingerprints")
    place = F.struct("doc_id", "copy", "place")
    shared = prints.groupBy(F.col("print").alias("shared")).agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    # What joins find is stored before it is grouped, so that a join on a common line can be split.
    runs = stored(
        prints.join(shared, F.col("print") == F.col("shared"), "left_semi")
        .select("doc_id", "copy", F.explode(_runs_around(run_lines, run_words)).alias("r"))
        .select("doc_id", "copy", "r.*"),
        "line-runs",
    )
    first = stored(
        runs.groupBy(F.col("run").alias("of")).agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last").select("of", "first"),
        "first-line-runs",
    )
    later = stored(runs.join(first, (F.col("run") == F.col("of")) & (place > F.col("first"))).select("doc_id", "copy", "lines"), "later-line-runs")
    return (
        later.select("doc_id", "copy", F.explode("lines").alias("line"))
        .groupBy("doc_id", "copy")
        .agg(F.array_sort(F.collect_set("line")).alias("repeated"))
    )


def without_repeated_lines(docs: DataFrame, run_lines: int = 3, run_words: int = 30) -> DataFrame:
    """``docs`` as doc_id, text without its repeated runs, n_lines (before) and repeated (the
    removed line numbers). A null text stays null; rows that repeat both doc_id and text count as
    one document and are treated alike."""
    found = repeated_lines(docs, run_lines, run_words).withColumnsRenamed({"doc_id": "of", "copy": "text_hash"})
    lines = F.split("text", "\n", -1)
    kept = F.filter(lines, lambda line, n: ~F.array_contains("repeated", n))
    return docs.select("doc_id", "text").join(
        found, F.col("doc_id").eqNullSafe(F.col("of")) & (F.xxhash64("text") == F.col("text_hash")), "left"
    ).select(
        "doc_id",
        F.when(F.col("repeated").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated"),
    )

"""Groups of spelling variants: words that are one letter apart from a far more frequent word.

Words are arranged in a trie by how often they have the letters of one group after another (first
the length, then the count of each of ``GROUPS`` groups). One inserted, deleted or replaced letter
changes these counts by at most one surplus and one deficit. A depth-first search of the trie
spends such a budget on its way down and so meets all near words; those in the leaves that it
reaches are compared letter by letter.

Spark holds the trie's upper nodes: a word is sent to its own and to all other nodes that the budget
lets it reach, and each node is searched on its own, a large one in parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auspex.llm.stored import stored
from auspex.session import ship_for

#: All of them are one byte each in Latin-1.
LETTERS = "[A-Za-z\u00C0-\u00FF]"
#: Letter groups, by character code modulo this number; Spark's upper nodes go by the first ``UPPER``.
GROUPS = 13
UPPER = 3
#: A word is a variant of one that is so many times as frequent.
TIMES = 10
#: Words of a node, and words that search it, in one part.
PART = 50_000
#: A node with so few pairs left is a leaf.
LEAF = 1 << 16


# ---- words of the corpus ------------------------------------------------------------------------


def word_counts(docs: DataFrame, least: int = 7, slip: int | None = None) -> DataFrame:
    """``word`` and its number of occurrences ``n`` for all runs of at least ``least`` letters, with
    A to Z in lower case. Null texts have none.

    With ``slip``, one in so many words of a document loses a letter, to have misspellings to find:
    those whose crc32 of ``<doc_id>:<word>`` divides by it, at the place that this number gives. A
    missing doc_id is an empty text there."""
    run = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{least},}}"), F.lit(0))
    found = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"), F.explode(run).alias("run"))
    # lower() would change accented letters too.
    plain = F.when(F.col("run").rlike("[\u00C0-\u00DE]"), F.translate("run", ascii_uppercase, ascii_lowercase)).otherwise(F.lower("run"))
    words = found.select("doc_id", plain.alias("word"))
    if slip is not None:
        words = words.withColumn("h", F.crc32(F.concat("doc_id", F.lit(":"), "word")))
        at = (F.col("h") % F.length("word")).cast("int")
        shorter = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word")))
        words = words.select(F.when(F.col("h") % slip == 0, shorter).otherwise(F.col("word")).alias("word")).where(F.length("word") >= least)
    return words.groupBy("word").agg(F.count("*").alias("n"))


# ---- the trie -------------------------------------------------------------------------------------


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """For words of one length, as rows of character codes: how many letters each group has."""
    groups = letters % GROUPS
    return np.stack([(groups == g).sum(axis=1, dtype=np.int32) for g in range(GROUPS)], axis=1)


def leaves(counts: np.ndarray, words: np.ndarray, surplus: int, deficit: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Search a trie with many words at once. ``counts`` are the letter counts of the trie's words in
    ascending order, ``words`` those of the searching ones. Each leaf is a range of the former with
    the places of the latter whose counts differ by no more than the budget.

    A node is a range of ``counts`` that begin alike. Each of its branches is entered by the words
    that can pay for the difference from what they have left."""
    n = len(words)
    waiting = [(0, 0, len(counts), np.arange(n), np.full(n, surplus, np.int32), np.full(n, deficit, np.int32))]
    while waiting:
        level, first, last, places, more, fewer = waiting.pop()
        if level == GROUPS or len(places) * (last - first) <= LEAF:
            yield first, last, places
            continue
        column = counts[first:last, level]
        bounds = np.concatenate([[0], np.flatnonzero(np.diff(column)) + 1, [last - first]])
        wanted = words[places, level]
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            change = column[a] - wanted
            left_more, left_fewer = more - np.maximum(change, 0), fewer - np.maximum(-change, 0)
            goes = (left_more >= 0) & (left_fewer >= 0)
            if goes.any():
                waiting.append((level + 1, first + a, first + b, places[goes], left_more[goes], left_fewer[goes]))


def _half_hashes(letters: np.ndarray, head: int, tail: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first ``head`` letters of each word and of those from ``tail`` on."""
    factors = np.cumprod(np.full(letters.shape[1], 0x9E3779B97F4A7C15, np.uint64))
    of = lambda part: (part * factors[: part.shape[1]]).sum(axis=1, dtype=np.uint64)
    return of(letters[:, :head]), of(letters[:, tail:])


def near_pairs(held: np.ndarray, asking: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs that are one letter apart, for rows of letters: of ``held`` in ascending
    order of their letter counts, and of ``asking``, which are as long or one letter shorter."""
    length, longer = asking.shape[1], held.shape[1] - asking.shape[1]
    # One change leaves the first or the second half of a word as it is.
    half = length // 2
    heads, tails = _half_hashes(held, half, half + longer)
    own_heads, own_tails = _half_hashes(asking, half, half)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for first, last, places in leaves(letter_counts(held), letter_counts(asking), 1, 1 - longer):
        step = max(1, (1 << 20) // (last - first))
        for at in range(0, len(places), step):
            here = places[at : at + step]
            alike = own_heads[here, None] == heads[first:last]
            alike |= own_tails[here, None] == tails[first:last]
            b, a = np.nonzero(alike)
            a, b = a + first, here[b]
            near = one_apart(asking[b], held[a])
            found.append((a[near], b[near]))
    a, b = map(np.concatenate, zip(*found))
    return a, b


def one_apart(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which rows of letters differ by one replaced letter or, if the right ones are longer, by one
    more letter on the right."""
    size = left.shape[1]
    if right.shape[1] == size:
        return (left != right).sum(axis=1) == 1
    same = np.ones((len(left), size + 2), dtype=bool)
    same[:, 1:-1] = left == right[:, :-1]
    same[:, -1] = False
    before = np.argmin(same, axis=1) - 1
    same[:, 1:-1] = (left == right[:, 1:])[:, ::-1]
    after = np.argmin(same, axis=1) - 1
    return before + after >= size


def _letters(words: np.ndarray, length: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), length)


def _search(part: pd.DataFrame) -> pd.DataFrame:
    """The near words of one part of a node: ``word``, ``near`` and the occurrences ``near_n`` of the
    latter, both ways."""
    word, n, home = (part[c].to_numpy() for c in ("word", "n", "home"))
    size = part["word"].str.len().to_numpy()
    held = np.flatnonzero(part["held"])
    pairs = [(held[:0], held[:0])]
    if len(held):
        letters = _letters(word[held], size[held[0]])
        order = np.lexsort(letter_counts(letters).T[::-1])
        held, letters = held[order], letters[order]
        for length in (size[held[0]] - 1, size[held[0]]):
            asking = np.flatnonzero(~part["held"].to_numpy() & (size == length))
            a, b = near_pairs(letters, _letters(word[asking], length))
            pairs.append((held[a], asking[b]))
    a, b = map(np.concatenate, zip(*pairs))
    # Two words of one node find each other.
    once = ~home[b] | (word[a] > word[b])
    a, b = np.concatenate([a[once], b[once]]), np.concatenate([b[once], a[once]])
    return pd.DataFrame({"word": word[a], "near": word[b], "near_n": n[b]})


def _group_count(word: Column, group: int) -> Column:
    """Letters of a group in a word, for letters of Latin-1."""
    letters = "".join(chr(c) for c in [*range(97, 123), *range(0xC0, 0x100)] if c % GROUPS == group)
    return F.length(word) - F.length(F.translate(word, letters, ""))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of different ``words`` (word, n) that are one inserted, deleted or replaced letter
    apart, both ways: ``word``, ``near`` and the occurrences of the latter, ``near_n``."""
    length = F.length("word")
    upper = [_group_count(F.col("word"), g).alias(f"c{g}") for g in range(UPPER)]
    own = words.select("word", "n", length.alias("size"), *upper)

    def node(longer: int, *changes: int) -> Column:
        at = [(F.col(f"c{g}") + changes.count(g + 1) - changes.count(-g - 1)).alias(f"c{g}") for g in range(UPPER)]
        return F.struct((F.col("size") + longer).alias("size"), *at)

    # Of two words as long as each other, the one with fewer letters of the first group that differs
    # looks for the other; of others, the shorter one.
    groups = range(1, UPPER + 1)
    same = [node(0, g) for g in groups] + [node(0, g, -k) for g in groups for k in groups if g < k]
    longer = [node(1), *(node(1, g) for g in groups)]
    visit = lambda at, held, home: F.struct(at.alias("node"), F.lit(held).alias("held"), F.lit(home).alias("home"))
    visits = [visit(node(0), True, False), visit(node(0), False, True), *(visit(at, False, False) for at in same + longer)]
    visits = stored(own.select("word", "n", F.explode(F.array(*visits)).alias("v")).select("word", "n", "v.*").where("node.c0 >= 0"), "trie-visits")

    parts = lambda rows: F.ceil(F.count_if(rows) / PART)
    nodes = visits.groupBy(F.col("node").alias("of")).agg(parts(F.col("held")).alias("rows"), parts(~F.col("held")).alias("columns"))
    chosen = lambda count: F.array(F.pmod(F.xxhash64("word"), F.col(count)))
    each = lambda count: F.sequence(F.lit(0), F.col(count) - 1).cast("array<bigint>")
    placed = (
        visits.join(nodes.where("rows > 0 AND columns > 0"), F.col("node") == F.col("of"))
        .withColumn("row", F.explode(F.when(F.col("held"), chosen("rows")).otherwise(each("rows"))))
        .withColumn("column", F.explode(F.when(F.col("held"), each("columns")).otherwise(chosen("columns"))))
    )
    # Else all parts of a node would stay in the task that joined them.
    spread = placed.select("node", "row", "column", "word", "n", "held", "home").repartition("node", "row", "column")
    return ship_for(spread).groupBy("node", "row", "column").applyInPandas(_search, "word string, near string, near_n long")


def _followed(forms: DataFrame) -> DataFrame:
    """``forms`` (word, form) with the end of each chain of forms, ``root``. Every step leads to a
    word many times as frequent, so chains are short and have an end."""
    ends = stored(forms.withColumn("root", F.col("form")), "forms")
    while True:
        step = ends.select(F.col("word").alias("at"), F.col("root").alias("next"))
        moved = stored(ends.join(step, F.col("root") == F.col("at"), "left").withColumn("root", F.coalesce("next", "root")), "forms")
        if moved.where("next IS NOT NULL").isEmpty():
            return moved.select("word", "root")
        ends = moved.drop("at", "next")


def variants(words: DataFrame) -> DataFrame:
    """For every row of ``words`` (word, n; words of lower-case letters up to ÿ, each once):

    - ``n_near``: how many others are one letter apart,
    - ``form`` and ``form_n``: the most frequent of those (of several the first by character codes)
      if it is at least ``TIMES`` times as frequent as the word, else null,
    - ``root``: where the forms of forms end; the word itself if it has none."""
    words = stored(words, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("least"), F.col("near")))
    near = near_words(words).groupBy(F.col("word").alias("of")).agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.least") >= TIMES * F.col("n")
    joined = words.join(near, F.col("word") == F.col("of"), "left").select(
        "word",
        F.when(is_form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.least")).alias("form_n"),
    )
    joined = stored(joined, "variants")
    roots = _followed(joined.where("form IS NOT NULL").select("word", "form")).withColumnRenamed("word", "of")
    return joined.join(roots, F.col("word") == F.col("of"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )

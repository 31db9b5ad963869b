"""Finding passages of benchmarks in documents.

A document holds an item if one of its windows, as long as the item, has nearly the same five-word
shingles. A window of a given similarity lacks a limited number of the item's shingles, so of any
set of more than that many it has at least one. Such a set of each item, of shingles that few items
share, is looked up among those of the documents, which misses no match. Around each one found, the
weighted shingles of every window, each counting as often as it occurs, are compared exactly.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auspex.llm.words import FOLD, SpanHasher, mixed, word_bounds
from auspex.session import ship_for

SHINGLE = 5
#: Texts are looked through together up to about this many shingles.
TOGETHER = 1 << 16
#: Bits of a hash that tell most shingles apart from those looked up.
SIEVE_BITS = 20
#: Items looked for at a time.
ITEMS_AT_ONCE = 2000

MATCH = "array<struct<item_id:bigint,similarity:double,start:bigint,words:int>>"


def shingles(text: str) -> np.ndarray:
    """Hashes of the text's runs of five words, letters A-Z in lower case."""
    data = text.encode().translate(FOLD)
    words = SpanHasher(data)(*word_bounds(data))
    if len(words) < SHINGLE:
        return np.zeros(0, np.uint64)
    runs = len(words) - SHINGLE + 1
    return mixed(sum(words[n : n + runs] * np.uint64(2 * n + 3) for n in range(SHINGLE)))


def likest_window(counts: Counter, hashes: list[int], length: int) -> tuple[float, int]:
    """Of the windows of ``length`` hashes, or of all if there are fewer, the highest weighted Jaccard
    similarity to ``counts`` (shared occurrences over all occurrences) and where the first such begins."""
    size, total = min(length, len(hashes)), counts.total()
    left, shared, most, start = Counter(counts), 0, -1, 0
    for n, new in enumerate(hashes):
        if n >= size and (old := hashes[n - size]) in counts:
            left[old] += 1
            shared -= left[old] > 0
        if new in counts:
            shared += left[new] > 0
            left[new] -= 1
        if n >= size - 1 and shared > most:
            most, start = shared, n - size + 1
    return most / (total + size - most), start


class Items:
    """Benchmark items (pairs of item_id and text), prepared for finding windows with a similarity of
    at least ``least``. Items of fewer than five words have no shingle and match nothing."""

    def __init__(self, items: list[tuple[int, str]], least: float):
        self.least = least
        self.items: list[tuple[int, Counter, int]] = []
        for item_id, text in items:
            hashes = shingles(text or "")
            if len(hashes):
                self.items.append((item_id, Counter(hashes.tolist()), len(hashes)))
        common = Counter(shingle for _, counts, _ in self.items for shingle in counts)
        self.having = defaultdict(list)
        for item, (_, counts, length) in enumerate(self.items):
            # A window with fewer of the item's shingles is less similar, however short it is.
            lacking = length - ceil(least * length - 1e-9)
            for shingle in sorted(counts, key=lambda x: (common[x], x)):
                self.having[shingle].append(item)
                lacking -= counts[shingle]
                if lacking < 0:
                    break
        self.keys = np.array(sorted(self.having), dtype=np.uint64)
        self.sieve = np.zeros(1 << SIEVE_BITS, dtype=bool)
        self.sieve[self.keys >> np.uint64(64 - SIEVE_BITS)] = True

    def matches(self, texts: Iterable[str]) -> Iterator[list[tuple[int, float, int, int]]]:
        """Items that each text holds: item_id, similarity, first word and words of the likest window."""
        group, size = [], 0
        for hashes in map(shingles, texts):
            group.append(hashes)
            size += len(hashes)
            if size >= TOGETHER:
                yield from self._matches(group)
                group, size = [], 0
        yield from self._matches(group)

    def _matches(self, group: list[np.ndarray]) -> list[list[tuple[int, float, int, int]]]:
        if not group:
            return []
        ends = np.cumsum([len(hashes) for hashes in group])
        together = np.concatenate(group)
        at = np.flatnonzero(self.sieve[together >> np.uint64(64 - SIEVE_BITS)])
        at = at[np.isin(together[at], self.keys)]
        places = defaultdict(list)
        for place, n in zip(at.tolist(), np.searchsorted(ends, at, side="right").tolist()):
            for item in self.having[int(together[place])]:
                places[n, item].append(place - int(ends[n]) + len(group[n]))
        best: list[dict[int, tuple[float, int, int]]] = [{} for _ in group]
        for (n, item), found in places.items():
            item_id, counts, length = self.items[item]
            # Stretches in which all windows with a shingle that was found lie; those that meet are one.
            cuts = np.flatnonzero(np.diff(found) >= length) + 1
            for near in np.split(np.array(found), cuts):
                # The last window of a text ends with it.
                begin = max(0, int(near[0]) - length + 1)
                alike, start = likest_window(counts, group[n][begin : int(near[-1]) + length].tolist(), length)
                if alike >= self.least:
                    best[n][item_id] = max(best[n].get(item_id, (0.0, 0, 0)), (alike, -begin - start, length + SHINGLE - 1))
        return [[(item_id, alike, -start, words) for item_id, (alike, start, words) in sorted(b.items())] for b in best]


def benchmark_matches(benchmark: DataFrame, text: Column, least: float = 0.8) -> Column:
    """The benchmark items that a text holds with a similarity of at least ``least``, as an array
    of structs of item_id, similarity, start and words (the likest window, in words from 0).

    Items are looked for in groups of a fixed size, so memory doesn't grow with the benchmark. A
    null text holds none; repeated items count once for each item_id."""

    def search(items: Items) -> Column:
        @F.pandas_udf(MATCH)
        def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series(list(items.matches(texts)))

        return found(F.coalesce(text, F.lit("")))

    groups, group = [], []
    for row in benchmark.select("item_id", "text").toLocalIterator():
        group.append((row["item_id"], row["text"]))
        if len(group) == ITEMS_AT_ONCE:
            groups.append(search(Items(group, least)))
            group = []
    return F.concat(*groups, search(Items(group, least)))


def contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """One row for each document and benchmark item that it holds: doc_id, item_id, similarity,
    start and words. Clean documents have no row."""
    found = ship_for(docs).select("doc_id", benchmark_matches(benchmark, F.col("text"), least).alias("found"))
    return found.select("doc_id", F.explode("found").alias("match")).select("doc_id", "match.*")


def without_benchmarks(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item, unchanged."""
    return ship_for(docs).where(F.size(benchmark_matches(benchmark, F.col("text"), least)) == 0)

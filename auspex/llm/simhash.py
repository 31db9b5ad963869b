"""Near-duplicate documents by SimHash fingerprints that differ in at most two bits.

The 64 bits form a ring of eight segments. If two fingerprints differ in two bits or fewer, then
from some segment on every chain of consecutive segments stays within its share of the two
(pigeonring principle): none in the first three, at most one in the first seven. So the first
three segments and one of the next two pairs of segments are equal, which are the 40 bits under
which fingerprints meet. Among those that meet, only differences within the chain's budgets are
looked up, and each is a full match.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auspex.llm.components import components
from auspex.llm.stored import stored
from auspex.llm.words import FOLD
from auspex.session import ship_for

SHINGLE = 3
MOST_BITS = 2
SEGMENTS = 8
#: Of a fingerprint turned to begin with the chain's first segment, the bits that meet.
MEETING = (0xFFFFFFFFFF000000, 0xFFFFFF0000FFFF00)
#: Up to so many prints that meet are compared with each other; of more, each looks up its neighbours.
FEW = 16


def fingerprint(text: str) -> int:
    """SimHash of the text's runs of three words, letters A-Z in lower case: a bit is 1 if it is
    set in over half of their XXH64 hashes. A shorter text is one run; one without words has 0."""
    words = text.encode().translate(FOLD).split()
    if not words:
        return 0
    data, runs = b" ".join(words), max(1, len(words) - SHINGLE + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[: runs - 1] + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(data[a:b], 42) for a, b in zip(starts.tolist(), ends[-runs:].tolist())], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for begin in range(0, runs, 1 << 14):
        part = hashes[begin : begin + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > runs, bitorder="little").view("<u8")[0])


def simhash(text: Column) -> Column:
    """The fingerprint's 64 bits as a bigint; a null text has that of an empty one."""

    @F.pandas_udf("bigint")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t) for t in texts], dtype=np.uint64).view(np.int64))

    return prints(F.coalesce(text, F.lit("")))


def _differences(meeting: int) -> np.ndarray:
    """Differences of one or two bits that stay within the chain's budgets outside the equal bits."""
    free = [b for b in range(64) if not meeting >> b & 1]
    last = [b for b in free if b < 64 // SEGMENTS]
    pairs = [(a, b) for a, b in combinations(free, 2) if a in last or b in last]
    return np.array([1 << b for b in free] + [1 << a | 1 << b for a, b in pairs], dtype=np.uint64)


_DIFFERENCES = tuple(_differences(m) for m in MEETING)


def _turned(prints: np.ndarray, segments: int) -> np.ndarray:
    """``prints`` with their first ``segments`` segments moved to the end."""
    bits = 8 * (segments % SEGMENTS)
    return prints << np.uint64(bits) | prints >> np.uint64(64 - bits) if bits else prints


def _tree(prints: np.ndarray, differences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between sorted distinct ``prints`` and the smallest one that they are connected with
    by ``differences``. Time and memory grow with the number of prints, not of pairs."""
    places = np.arange(len(prints))
    links = []
    for difference in differences:
        other = prints ^ difference
        at = np.minimum(np.searchsorted(prints, other), len(prints) - 1)
        here = np.flatnonzero((prints[at] == other) & (at < places))
        links.append(np.stack([here, at[here]]))
    a, b = np.concatenate(links, axis=1)
    root = places.copy()
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = np.flatnonzero(root != places)
    return moved, root[moved]


def _link_meetings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links among prints that meet, from rows sorted by ``chain`` and ``meeting``."""

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        chain, meeting, prints = (rows[c].to_numpy() for c in ("chain", "meeting", "print"))
        starts = np.flatnonzero(np.append(True, (chain[1:] != chain[:-1]) | (meeting[1:] != meeting[:-1])))
        sizes = np.diff(np.append(starts, len(rows)))
        prints = prints.view(np.uint64)
        few = np.repeat(np.where(sizes <= FEW, starts + sizes, 0), sizes)  # where a small group ends
        places, found = np.arange(len(rows)), []
        for step in range(1, FEW):
            at = np.flatnonzero(places + step < few)
            at = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= MOST_BITS]
            found.append(np.stack([prints[at], prints[at + step]]))
        for start, size in zip(starts[sizes > FEW], sizes[sizes > FEW]):
            turn, kind = divmod(int(chain[start]), len(MEETING))
            turned = np.sort(_turned(prints[start : start + size], turn))
            a, b = _tree(turned, _DIFFERENCES[kind])
            found.append(np.stack([_turned(turned[a], SEGMENTS - turn), _turned(turned[b], SEGMENTS - turn)]))
        a, b = np.concatenate([np.zeros((2, 0), np.uint64), *found], axis=1).view(np.int64)
        return pd.DataFrame({"a": a, "b": b})

    held = None
    for rows in batches:
        rows = rows if held is None else pd.concat([held, rows], ignore_index=True)
        if len(rows):
            # The last group may go on in the next batch.
            last = rows.iloc[-1]
            same = (rows["chain"].to_numpy() == last["chain"]) & (rows["meeting"].to_numpy() == last["meeting"])
            first = len(rows) - int(same.sum())
            if first:
                yield links(rows.iloc[:first])
            held = rows.iloc[first:]
    if held is not None:
        yield links(held)


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``a`` - ``b`` that connect all distinct ``print`` values at most two bits apart."""
    turned = [F.col("print") if n == 0 else F.shiftleft("print", 8 * n).bitwiseOR(F.shiftrightunsigned("print", 64 - 8 * n)) for n in range(SEGMENTS)]
    signed = [m - (1 << 64) if m >> 63 else m for m in MEETING]
    chains = F.array(
        *[
            F.struct(F.lit(n * len(MEETING) + kind).alias("chain"), turned[n].bitwiseAND(F.lit(m)).alias("meeting"))
            for n in range(SEGMENTS)
            for kind, m in enumerate(signed)
        ]
    )
    meetings = prints.select("print", F.explode(chains).alias("at")).select("at.*", "print")
    return (
        ship_for(meetings).repartition("chain", "meeting").sortWithinPartitions("chain", "meeting").mapInPandas(_link_meetings, "a bigint, b bigint")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Every document's doc_id with its fingerprint (16 hexadecimal digits) and component_id, the
    smallest doc_id that links of at most two differing bits lead to.

    Texts without words all have fingerprint 0 and are linked like others. Rows that repeat a
    doc_id are each returned; one without a doc_id is in a component but never names it, unless
    no document there has one."""
    found = stored(ship_for(docs).select("doc_id", simhash(F.col("text")).alias("print")), "simhashes")
    classes = found.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = stored(components(near_links(classes)), "near-roots")
    linked = classes.join(roots, F.col("print") == F.col("node"), "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    least = linked.groupBy(F.col("root").alias("of")).agg(F.min("first").alias("component_id"))
    named = linked.join(least, F.col("root") == F.col("of")).select(F.col("print").alias("class"), "component_id")
    return found.join(named, F.col("print") == F.col("class")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: of each component the document that names it stays. Rows
    without a doc_id stay."""
    copies = near_duplicates(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("copy"))
    return docs.join(stored(copies, "near-copies"), F.col("doc_id") == F.col("copy"), "left_anti")

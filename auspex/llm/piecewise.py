"""Fingerprints of documents that stay alike when part of a text changes.

A rolling hash over seven bytes decides where a text is cut (context-triggered piecewise
hashing), so an edit changes only the chunks around it. A fingerprint has a symbol for each
chunk, for chunks of a power of two bytes on average and for chunks of twice that size, and
fingerprints are compared by edit distance at a size that both have.
"""

from __future__ import annotations

import hashlib
from base64 import urlsafe_b64encode
from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auspex.llm.stored import stored
from auspex.session import ship_for

WINDOW = 7
#: About as many chunks at most.
CHUNKS = 64
#: Bytes hashed at a time.
PIECE = 1 << 20
#: So many rows or fewer are compared in one task.
ALONE = 2000

_FACTORS = [np.uint32(pow(0x2C1B3C6D, n + 1, 1 << 32)) for n in range(WINDOW)]


def _cuts(data: bytes, size_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Where chunks of about ``2**size_bits`` bytes end, and the rolling hash there. A stretch of
    equal hashes, as in a row of one character, ends one chunk only."""
    places, values = [], []
    for begin in range(0, len(data), PIECE):
        from_ = max(0, begin - WINDOW)
        codes = np.frombuffer(data, np.uint8, min(len(data), begin + PIECE) - from_, from_).astype(np.uint32)
        if len(codes) < WINDOW:
            break
        n = len(codes) - WINDOW + 1
        rolling = codes[:n] * _FACTORS[0]
        for place in range(1, WINDOW):
            rolling += codes[place : place + n] * _FACTORS[place]
        rolling ^= rolling >> np.uint32(15)
        rolling *= np.uint32(0x85EBCA6B)
        at = np.flatnonzero(rolling < np.uint32(1 << (32 - size_bits)))
        at = at[(at == 0) | (rolling[at] != rolling[at - 1])]
        # The first window of a later piece was the last of the one before.
        at = at[at > 0] if begin else at
        places.append(at + from_ + WINDOW)
        values.append(rolling[at])
    return np.concatenate([*places, np.zeros(0, np.int64)]), np.concatenate([*values, np.zeros(0, np.uint32)])


def _signature(data: bytes, ends: np.ndarray) -> str:
    """Two characters for each chunk; of more than three equal ones in a row three stay."""
    view, symbols, begin = memoryview(data), [], 0
    for end in [*ends.tolist(), len(data)]:
        if end > begin:
            symbol = crc32(view[begin:end]) >> 8
            if symbols[-3:] != [symbol] * 3:
                symbols.append(symbol)
        begin = end
    packed = np.array(symbols, dtype=">u4").view(np.uint8).reshape(-1, 4)[:, 1:]
    return "".join(urlsafe_b64encode(row.tobytes()).decode()[:2] for row in packed)


def fingerprint(text: str) -> str:
    """``size:chunks:chunks of twice the size``, size being the power of two of the chunks' mean bytes."""
    data = text.encode()
    size_bits = max(2, (max(1, len(data)) // CHUNKS).bit_length())
    ends, values = _cuts(data, size_bits)
    coarse = ends[values < np.uint32(1 << (31 - size_bits))]
    return f"{size_bits}:{_signature(data, ends)}:{_signature(data, coarse)}"


def _likeness(one: str, other: str) -> float:
    """One less the share of symbols that must be deleted or inserted to turn one into the other."""
    if one == other:
        return 1.0
    a, b = ([s[i : i + 2] for i in range(0, len(s), 2)] for s in (one, other))
    # The longest common subsequence, a row of the table at a time as the bits of a number.
    masks: dict[str, int] = {}
    for place, symbol in enumerate(a):
        masks[symbol] = masks.get(symbol, 0) | 1 << place
    full = (1 << len(a)) - 1
    row = full
    for symbol in b:
        met = row & masks.get(symbol, 0)
        row = (row + met | row - met) & full
    return 2 * (len(a) - row.bit_count()) / max(1, len(a) + len(b))


def likeness(one: str, other: str) -> float:
    """How alike two fingerprints are, from 0 to 1. Texts whose chunk sizes differ by more than a
    factor of two have nothing to compare and score 0."""
    (a, *signatures_a), (b, *signatures_b) = one.split(":"), other.split(":")
    sizes_a, sizes_b = ({int(n) + i: s for i, s in enumerate(x)} for n, x in ((a, signatures_a), (b, signatures_b)))
    return max((_likeness(sizes_a[n], sizes_b[n]) for n in sizes_a.keys() & sizes_b.keys()), default=0.0)


RESULT = "doc_id string, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compare_neighbours(batches: Iterator[pd.DataFrame], last_pass: bool) -> Iterator[pd.DataFrame]:
    """Results for every open row and the row after it. The first and last row of a partition are
    passed on with their text (``rest``), as their neighbours are elsewhere; on the last pass,
    when all rows are in one partition, the last row's neighbour is the first."""
    columns = [c.split()[0] for c in RESULT.split(", ")]

    def result(row, following) -> tuple:
        text, after = row[1], following[1]
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        own, new = print_of(row), fingerprint(edited)
        digest = hashlib.sha256(edited.encode()).hexdigest()
        return (row[0], len(text), digest, own, new, likeness(own, new), likeness(own, print_of(following)), None, False)

    def print_of(row) -> str:
        row[3] = row[3] or fingerprint(row[1])
        return row[3]

    def rest(row, open_: bool) -> tuple:
        return (row[0], *[None] * 6, row[1], open_)

    frame = lambda rows: pd.DataFrame(rows, columns=[*columns, "rest", "open"])
    first = previous = None
    for batch in batches:
        out = []
        for doc_id, text, open_ in zip(batch["doc_id"], batch["text"], batch["open"]):
            row = [doc_id, text, open_, None]
            if previous is not None and previous[2]:
                out.append(result(previous, row))
            first, previous = first or row, row
        yield frame(out)
    if previous is None:
        return
    if last_pass:
        yield frame([result(previous, first)] if previous[2] else [])
    elif previous is first:
        yield frame([rest(first, first[2])])
    else:
        yield frame([rest(first, False)] + [rest(previous, True)] * bool(previous[2]))


def compared_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document, of an edited form of it and of the next document.

    The next document is that with the next doc_id (after the last the first), and the edited form
    has its beginning in place of the text's second half. Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next (see ``likeness``).

    A null text is empty; rows with equal doc_ids follow one another by text, and rows without
    one come first."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.lit(True).alias("open"))
    results, count = [], docs.count()
    while True:
        last_pass = count <= ALONE
        if last_pass:
            ordered = rows.coalesce(1)
        elif not results:
            ordered = rows.repartitionByRange("doc_id")
        else:
            ordered = rows.repartitionByRange(2 * count // ALONE, "doc_id")
        # Python reads numbers as strings here, as it has no integer column with nulls.
        ordered = ship_for(ordered).sortWithinPartitions("doc_id", "text").withColumn("doc_id", F.col("doc_id").cast("string"))
        compare = lambda batches, last_pass=last_pass: _compare_neighbours(batches, last_pass)
        done = ordered.mapInPandas(compare, f"{RESULT}, rest string, open boolean")
        done = stored(done.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType)), "fingerprints")
        results.append(done.where("rest IS NULL").drop("rest", "open"))
        if last_pass:
            return reduce(DataFrame.union, results)
        # Two rows of each partition at most, which the next pass puts side by side.
        rows = done.where("rest IS NOT NULL").select("doc_id", F.col("rest").alias("text"), "open")
        count = rows.count()

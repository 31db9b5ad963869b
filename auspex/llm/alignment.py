"""Two tokenizers' tokens of the same texts, aligned, with how often each two ids meet.

The tokens of both cover a text from end to end. Sorted together by where they start, they fall
into groups: a new one begins where a token starts no earlier than all before it have ended. Inside a
group the tokens that share bytes are linked. How many links of the corpus hold a pair of ids tells
which id of the other tokenizer stands for an id best.

Texts are aligned in blocks. A block keeps its different pairs of ids once, so that only they, and
not all links, meet the counts of the corpus.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from auspex.llm.packed import Encoder, text_parts
from auspex.llm.stored import stored
from auspex.session import ship_for

#: Characters of texts aligned at a time.
GROUP = 1 << 18
#: Bytes for the remembered words of each tokenizer.
ROOM = 20 << 20
#: Links after which a block ends with the text that it is in.
BLOCK = 1 << 18
#: Pages are compressed whole, outside the heap, so one holds a single block instead of a hundred.
PAGES = {"parquet.page.row.count.limit": 1}
#: What follows an id in a text of groups: another id of its side, the other side, the next group, nothing.
_AFTER = (",", "|", ";", "")


class PieceEncoder(Encoder):
    """Pieces of whole texts that begin with a space, the one that the tokenizer itself puts there.

    No piece goes on after a space or line feed that follows another character, so a text's ids are
    those of its words with the white space before them. ``changed`` stands for a word that the
    tokenizer changes."""

    def __init__(self, model: bytes):
        dict.__init__(self)
        self.room = self.ROOM
        self.tokenizer = SentencePieceProcessor(model_proto=model)
        self.changed = self.tokenizer.vocab_size()
        self.bytes_of = [self._bytes(i) for i in range(self.changed)]

    def _bytes(self, i: int) -> bytes:
        piece = self.tokenizer.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.tokenizer.is_byte(i) else piece.replace("▁", " ").encode()

    def starts(self, codes: np.ndarray, texts: Sequence[str], bounds: np.ndarray) -> np.ndarray:
        blank = (codes == 32) | (codes == 10)
        cut = blank.copy()
        cut[1:] &= ~blank[:-1]
        return cut

    def of_words(self, words: list[bytes]) -> list[bytes]:
        new = [word for word in words if word not in self]
        # A line feed is a piece of its own: in front of a word it keeps the space away, and after an
        # empty one it brings the space.
        spaced = [word[:1] == b" " for word in new]
        texts = [word[1:].decode() + "\n" if first else word.decode() for word, first in zip(new, spaced)]
        fresh = {}
        for word, first, ids in zip(new, spaced, self.tokenizer.encode(texts, num_threads=1)):
            ids = ids[:-1] if first else ids[1:]
            same = b"".join(map(self.bytes_of.__getitem__, ids)) == word
            fresh[word] = array("I", ids if same else [self.changed]).tobytes()
        found = [fresh.get(word) or self[word] for word in words]
        for word, ids in fresh.items():
            self.keep(word, ids)
        return found


class Pair:
    """A byte-level tokenizer (A) and one of pieces (B), with the sizes of their tokens."""

    def __init__(self, tokenizer_json: str, pieces: bytes):
        self.a, self.b = Encoder(tokenizer_json), PieceEncoder(pieces)
        self.a.room = self.b.room = ROOM
        # Every character of a token in A's vocabulary stands for one byte.
        ids = {i: len(token) for token, i in self.a.tokenizer.get_vocab().items()}
        self.a_sizes = np.array([ids.get(i, 0) for i in range(max(ids) + 1)], np.int64)
        self.b_sizes = np.array([*map(len, self.b.bytes_of)], np.int64)
        self.names = [f"{i}{after}" for i in range(max(len(self.a_sizes), len(self.b_sizes))) for after in _AFTER]

    def tokens(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ids of A and those of B of all texts after a space, end to end, and how many of both
        each text has: none if it is empty or changed by B."""
        texts = [text and f" {text}" for text in texts]
        parts, whole = zip(*((part, n) for n, text in enumerate(texts) for part in text_parts(text)))
        found = []
        for encoder in (self.a, self.b):
            # One long text in parts takes no more memory than a block.
            several = [parts] if sum(map(len, parts)) <= 1 << 20 else [[part] for part in parts]
            ids, sizes = map(np.concatenate, zip(*map(encoder.encode, several)))
            found += [ids.astype(np.int64), np.bincount(whole, sizes, len(texts)).astype(np.int64)]
        a, n_a, b, n_b = found
        changed = np.zeros(len(texts), dtype=bool)
        changed[np.repeat(np.arange(len(texts)), n_b)[b == self.b.changed]] = True
        a, b = a[~np.repeat(changed, n_a)], b[~np.repeat(changed, n_b)]
        return a, b, np.where(changed, 0, n_a), np.where(changed, 0, n_b)


_pair = lru_cache(maxsize=1)(Pair)


def coalesced(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups and links of tokens that cover the same bytes, by their sizes. The tokens of A come
    before those of B. Returns them ordered by group and side, the group of each, and the places in
    A and in B that each link joins."""
    sizes = np.concatenate([a_sizes, b_sizes])
    ends = np.concatenate([np.cumsum(a_sizes), np.cumsum(b_sizes)])
    starts, side = ends - sizes, np.arange(len(sizes)) >= len(a_sizes)
    order = np.lexsort([side, starts])
    starts, side = starts[order], side[order]
    reach = np.maximum.accumulate(ends[order])
    opens = np.ones(len(order), dtype=bool)
    opens[1:] = starts[1:] >= reach[:-1]
    group = np.cumsum(opens) - 1
    # The newest token of either side at each place where one starts.
    last = np.ones(len(order), dtype=bool)
    last[:-1] = starts[1:] != starts[:-1]
    in_a, in_b = (np.maximum.accumulate(np.where(of, order, 0))[last] for of in (~side, side))
    by_side = np.argsort(2 * group + side, kind="stable")
    return order[by_side], group[by_side], in_a, in_b - len(a_sizes)


def aligned(pair: Pair, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
    """For each text the numbers of tokens of A and B, groups and links, and its groups as text
    (``a1,a2|b1;a3|b2,b3``); then the ids of A and B of all links, text after text."""
    a, b, n_a, n_b = pair.tokens(texts)
    order, group, in_a, in_b = coalesced(pair.a_sizes[a], pair.b_sizes[b])
    text_of_a = np.repeat(np.arange(len(texts)), n_a)
    n_links = np.bincount(text_of_a[in_a], minlength=len(texts))
    side, text_ends = order >= len(a), np.cumsum(n_a + n_b)
    after = np.full(len(order), 3)
    after[:-1] = np.where(group[1:] != group[:-1], 2, side[1:] != side[:-1])
    after[text_ends[text_ends > 0] - 1] = 3
    codes = (4 * np.concatenate([a, b])[order] + after).tolist()
    bounds = [0, *text_ends.tolist()]
    groups = ["".join(map(pair.names.__getitem__, codes[x:y])) for x, y in zip(bounds, bounds[1:])]
    n_groups = [int(group[y - 1] - group[x]) + 1 if x < y else 0 for x, y in zip(bounds, bounds[1:])]
    return np.stack([n_a, n_b, np.array(n_groups, np.int64), n_links], axis=1), groups, a[in_a], b[in_b]


# ---- the corpus -----------------------------------------------------------------------------------


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str | None], list[str]]]:
    """Documents' ids and texts, in groups of about ``GROUP`` characters."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            ids.append(doc_id.as_py())
            texts.append(text.as_py())
            size += len(texts[-1])
            if size >= GROUP:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _aligned_blocks(batches: Iterator[pa.RecordBatch], tokenizer_json: str, pieces: bytes) -> Iterator[pa.RecordBatch]:
    pair, block, held = _pair(tokenizer_json, pieces), TaskContext.get().partitionId() << 32, []

    def row() -> pa.RecordBatch:
        ids, digests, sizes, links = zip(*held)
        pairs, places, counts = np.unique(np.concatenate(links), return_inverse=True, return_counts=True)
        strings = lambda lists: pa.array([sum(lists, [])], pa.list_(pa.string()))
        numbers = lambda values: pa.ListArray.from_arrays([0, len(values)], pa.array(values, pa.int64()))
        columns = {
            "block": pa.array([block], pa.int64()),
            "doc_ids": strings(ids),
            "digests": strings(digests),
            "sizes": pa.array([np.concatenate(sizes).tobytes()]),
            "pairs": numbers(pairs),
            "counts": numbers(counts),
            "links": pa.array([places.astype("<u2" if len(pairs) <= 1 << 16 else "<u4").tobytes()]),
        }
        return pa.RecordBatch.from_pydict(columns)

    for ids, texts in _groups(batches):
        sizes, groups, a, b = aligned(pair, texts)
        held.append((ids, [text and sha256(text.encode()).hexdigest() for text in groups], sizes, a << 32 | b))
        if sum(len(links) for *_, links in held) >= BLOCK:
            yield row()
            block, held = block + 1, []
    if held:
        yield row()


_BLOCKS = "block long, doc_ids array<string>, digests array<string>, sizes binary, pairs array<bigint>, counts array<bigint>, links binary"


def _summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples():
            sizes = np.frombuffer(row.sizes, np.int64).reshape(-1, 4)
            totals = np.array([] if row.totals is None else row.totals, np.int64)
            links = np.frombuffer(row.links, "<u2" if len(totals) <= 1 << 16 else "<u4")
            # A pair that is its B id's most frequent has its total below zero.
            found = totals[links]
            ends = np.cumsum(sizes[:, 3])
            of_texts = lambda values: np.diff(np.append(0, np.cumsum(values))[np.append(0, ends)])
            yield pd.DataFrame(
                {
                    "doc_id": row.doc_ids,
                    **dict(zip(("n_a", "n_b", "n_groups", "n_links"), sizes.T)),
                    "n_best": of_texts(found < 0),
                    "count_sum": of_texts(np.abs(found)),
                    "groups_sha256": row.digests,
                }
            )


def alignment(docs: DataFrame, byte_tokenizer: str | None = None, piece_tokenizer: str | None = None) -> DataFrame:
    """Align the tokens of a byte-level tokenizer (A, of a space and the text) and of a piece
    tokenizer (B, which adds that space itself). Returns for every row of ``docs``

    - ``n_a``, ``n_b``: tokens, ``n_groups``: groups, ``n_links``: pairs of tokens that share bytes,
    - ``n_best``: links whose ids are linked in the corpus as often as the B id is with any other,
    - ``count_sum``: over the links, how many links of the corpus hold the same two ids,
    - ``groups_sha256``: of the groups' ids as text, see ``aligned``.

    A null or empty text, and one that a tokenizer changes (B replaces some characters), has no tokens:
    zeros, and an empty text for the last. The tokenizers are files, by default byte_bpe_50k.json and
    piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_tokenizer or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    with open(piece_tokenizer or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    id_type = docs.schema["doc_id"].dataType
    texts = ship_for(docs).select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = stored(texts.mapInArrow(lambda batches: _aligned_blocks(batches, tokenizer_json, pieces), _BLOCKS), "aligned-blocks", PAGES)

    held = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("at", "p")).select("block", "at", "p.*")
    totals = held.groupBy(F.col("pairs").alias("pair")).agg(F.sum("counts").alias("total"))
    # One B id meets at most all ids of A.
    most = F.max("total").over(Window.partitionBy(F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))))
    totals = totals.select("pair", F.when(F.col("total") == most, -F.col("total")).otherwise(F.col("total")).alias("total"))
    of_blocks = (
        held.join(totals, F.col("pairs") == F.col("pair"))
        .groupBy(F.col("block").alias("of"))
        .agg(F.sort_array(F.collect_list(F.struct("at", "total")))["total"].alias("totals"))
    )
    joined = blocks.drop("pairs", "counts").join(of_blocks, F.col("block") == F.col("of"), "left").drop("of")
    summed = joined.mapInPandas(
        _summed, "doc_id string, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    )
    return summed.withColumn("doc_id", F.col("doc_id").cast(id_type))

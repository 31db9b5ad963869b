"""Token ids of a corpus in binary files that give any token without decoding others.

A file is a row of records, each with the tokens of consecutive documents as directly addressable
codes: an id is split into bytes, lowest first, and only as many as it needs are kept. Level 0 has
the first byte of every id, level 1 the second byte of those that go on, and so on. A bitmap on
each level marks the ids that go on, and a directory of counts gives the place of an id on the
next level from its place on this one.

All numbers are little-endian. A record is

    "DAC2", documents (u32), ids (u64), levels (u32), bytes of the record (u64)
    doc_id (i64) of each document, and number of ids (u64) of each
    bitmap of the documents without a doc_id (lowest bit first), whose i64 is 0
    for each level: length (u64), bytes, bitmap (lowest bit first), and the marks before every
    512th place (u64)

followed by a line feed. Records and files are in ascending order of doc_id, and begin
with the documents that have none.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from auspex.llm.stored import new_folder, stored
from auspex.session import ship_for

MAGIC = b"DAC2"
HEAD = struct.Struct("<4sIQIQ")
BLOCK = 512
END = 2
#: Ids in a record, after which the next begins.
RECORD_IDS = 1 << 21
#: Records in a file, about 75 MB, as a file is read whole.
FILE_RECORDS = 16


def pack(doc_ids: Sequence[int | None], lengths: Sequence[int], ids: np.ndarray) -> bytes:
    """A record of the ``ids`` (unsigned 32-bit numbers) of documents laid end to end."""
    nameless = np.packbits([doc_id is None for doc_id in doc_ids], bitorder="little")
    parts = [np.array([doc_id or 0 for doc_id in doc_ids], "<i8").tobytes(), np.array(lengths, "<u8").tobytes(), nameless.tobytes()]
    rest, levels = ids.astype("<u4"), 0
    while levels == 0 or len(rest):
        goes_on = rest > 255
        bitmap = np.packbits(goes_on, bitorder="little")
        starts = np.arange(0, len(bitmap), BLOCK // 8)
        marks = np.add.reduceat(np.bitwise_count(bitmap), starts, dtype="<u8") if len(rest) else np.zeros(0, "<u8")
        before = np.cumsum(marks, dtype="<u8") - marks
        parts += [struct.pack("<Q", len(rest)), rest.astype(np.uint8).tobytes(), bitmap.tobytes(), before.tobytes()]
        rest = rest[goes_on] >> 8
        levels += 1
    size = HEAD.size + sum(map(len, parts))
    return b"".join([HEAD.pack(MAGIC, len(doc_ids), len(ids), levels, size), *parts])


class Record:
    """A packed record, read in place."""

    def __init__(self, data: bytes | memoryview):
        magic, documents, self.ids, levels, self.size = HEAD.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a record of packed token ids")
        at = HEAD.size
        self.doc_ids = np.frombuffer(data, "<i8", documents, at)
        self.lengths = np.frombuffer(data, "<u8", documents, at + 8 * documents)
        at += 16 * documents
        nameless = np.frombuffer(data, np.uint8, -(-documents // 8), at)
        self.nameless = np.unpackbits(nameless, count=documents, bitorder="little").view(bool)
        at += len(nameless)
        self.levels = []
        for _ in range(levels):
            (n,) = struct.unpack_from("<Q", data, at)
            codes = np.frombuffer(data, np.uint8, n, at + 8)
            bitmap = np.frombuffer(data, np.uint8, -(-n // 8), at + 8 + n)
            before = np.frombuffer(data, "<u8", -(-n // BLOCK), at + 8 + n + len(bitmap))
            self.levels.append((codes, bitmap, before))
            at += 8 + n + len(bitmap) + 8 * len(before)

    def __getitem__(self, place: int) -> int:
        """The id at ``place``, from at most one byte, one bitmap block and one count a level."""
        value = 0
        for level, (codes, bitmap, before) in enumerate(self.levels):
            value |= int(codes[place]) << 8 * level
            if not bitmap[place >> 3] >> (place & 7) & 1:
                break
            block = place // BLOCK
            inside = bitmap[block * BLOCK // 8 : place // 8]
            place = int(before[block]) + int(np.bitwise_count(inside).sum()) + (int(bitmap[place >> 3]) & (1 << (place & 7)) - 1).bit_count()
        return value

    def all_ids(self) -> np.ndarray:
        values = np.zeros(0, "<u4")
        for codes, bitmap, _ in reversed(self.levels):
            goes_on = np.unpackbits(bitmap, count=len(codes), bitorder="little").view(bool)
            here = codes.astype("<u4")
            here[goes_on] |= values << 8
            values = here
        return values


#: Bytes of texts encoded at a time.
GROUP = 1 << 20
#: A long text in parts of up to as many characters, the next of which begins with a space or line
#: feed after another character. Without such a place the rest is one part.
_PARTS = re.compile(rf"(?s).{{1,{GROUP}}}(?<!\s)(?=[ \n])|.+").findall
#: Other white space before a space or line feed may belong together with it.
_TOGETHER = re.compile(r"[^\S \n][ \n]").search
#: A single word of Latin letters needs no splitting, only its bytes merged.
_WORD = re.compile(rb" ?(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+").fullmatch
#: The characters that stand for bytes in a byte-level vocabulary: printable ones for themselves,
#: the others, in turn, those from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = {b: 256 + n for n, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}

_SPACE = chr(_BYTES[32])


def _marked(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


_BLANK = _marked(b" \n")
_LETTER = _marked(bytes(range(65, 91)) + bytes(range(97, 123)))
_SIGN = _marked(rb"""!"#$%&()*+,-./:;<=>?@[\]^_`{|}~""")
_VISIBLE = _marked(bytes(range(33, 127)))
#: Second bytes of the letters from À to ÿ; their first byte is 195.
_LATIN = _marked(bytes({*range(0x80, 0xC0)} - {0x97, 0xB7}))


def piece_starts(codes: np.ndarray) -> np.ndarray:
    """Marks the bytes before which a tokenizer always separates a text: a space or line feed that
    follows another character, an ASCII sign other than an apostrophe that follows a letter, and a
    visible character after a line feed that has no white space before it."""
    blank = _BLANK[codes]
    cut = np.zeros(len(codes), dtype=bool)
    cut[1:] = blank[1:] & ~blank[:-1]
    letter = _LETTER[codes]
    letter[1:] |= (codes[:-1] == 195) & _LATIN[codes[1:]]
    cut[1:] |= letter[:-1] & _SIGN[codes[1:]]
    cut[2:] |= (codes[1:-1] == 10) & ~blank[:-2] & _VISIBLE[codes[2:]]
    return cut


#: Masks for the first bytes of an eight-byte number, and odd numbers that spread them.
_FIRST = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], dtype=np.uint64)


def distinct_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of spans that stand for all equal ones, and which of those each span equals. Spans of
    over 24 bytes stand for themselves. ``data`` goes on for 32 bytes after the last span."""
    sizes = ends - starts
    at_any_byte = np.ndarray(len(data) - 7, "<u8", data, 0, (1,))
    words = [at_any_byte[np.minimum(starts + n, len(at_any_byte) - 1)] & _FIRST[np.clip(sizes - n, 0, 8)] for n in (0, 8, 16)]
    # Equal spans come next to each other; others that do are told apart by their bytes.
    order = np.argsort(sum((w * k for w, k in zip(words, _FACTORS)), sizes.astype(np.uint64)))
    new = np.ones(len(order), dtype=bool)
    new[1:] = sizes[order[1:]] > 24
    for values in (sizes, *words):
        values = values[order]
        new[1:] |= values[1:] != values[:-1]
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    return order[new], which


class Encoder(dict):
    """Byte-level BPE of whole texts, which encodes every different word once.

    The tokenizer splits texts into words before it merges bytes, so a text's ids are those of its
    words, one after another. Special tokens' strings in a text are ordinary text."""

    #: Bytes for remembered words; the frequent ones come up early, and others are encoded again.
    ROOM = 48 << 20

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.room = self.ROOM
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.merge = self.tokenizer.model.tokenize

    @staticmethod
    def characters() -> dict[int, int]:
        """The character that stands for each byte in the vocabulary."""
        return {b: b for b in _PRINTABLE} | _BYTES

    def __missing__(self, piece: bytes) -> bytes:
        if _WORD(piece):
            word = piece.decode().replace(" ", _SPACE) if piece.isascii() else piece.decode("latin-1").translate(_BYTES)
            ids = [token.id for token in self.merge(word)]
        else:
            ids = self.tokenizer.encode(piece.decode(), add_special_tokens=False).ids
        packed = array("I", ids).tobytes()
        self.keep(piece, packed)
        return packed

    def keep(self, word: bytes, ids: bytes) -> None:
        """Remember a word if there is room. Beside their bytes, both take about 160 as objects."""
        if self.room > 0 and len(word) <= 64:
            self[word] = ids
            self.room -= len(word) + len(ids) + 160

    def starts(self, codes: np.ndarray, texts: Sequence[str], bounds: np.ndarray) -> np.ndarray:
        """Marks the bytes ``codes`` of all ``texts``, which end at ``bounds``, before which to cut."""
        cut = piece_starts(codes)
        for n, text in enumerate(texts):
            if _TOGETHER(text):
                cut[bounds[n] : bounds[n + 1]] = False
        return cut

    def of_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as bytes."""
        return [self[word] for word in words]

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and how many each has."""
        parts = [text.encode() for text in texts]
        bounds = np.cumsum([0, *map(len, parts)])
        data = b"".join([*parts, bytes(32)])
        cut = self.starts(np.frombuffer(data, np.uint8, bounds[-1]), texts, bounds)
        cut[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], bounds[-1])[: len(starts)]
        chosen, which = distinct_spans(data, starts, ends)
        found = self.of_words([data[a:b] for a, b in zip(starts[chosen].tolist(), ends[chosen].tolist())])
        # The ids of the distinct pieces lie end to end; every piece copies its own from there.
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        offsets = (np.cumsum(sizes) - sizes)[which]
        sizes = sizes[which]
        after = np.append(0, np.cumsum(sizes))
        places = np.repeat(offsets - after[:-1], sizes) + np.arange(after[-1])
        ids = np.frombuffer(b"".join(found), "<u4")[places]
        return ids, np.diff(after[np.searchsorted(starts, bounds)])


def text_parts(text: str) -> list[str]:
    """Parts of a text, of about ``GROUP`` characters at most, whose ids make up those of the text."""
    return [text] if len(text) <= GROUP else _PARTS(text)


#: Kept from task to task, as a worker's next texts have many of the same words.
_encoder = lru_cache(maxsize=1)(Encoder)


def _groups(batches: Iterator[pd.DataFrame]) -> Iterator[list[tuple[int | None, str, bool]]]:
    """Documents' ids and texts in lists of about ``GROUP`` characters, and whether the document ends
    there: a longer text comes in parts."""
    group, size = [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            *first, last = text_parts(text)
            doc_id = None if doc_id is None else int(doc_id)
            for row in [*((doc_id, part, False) for part in first), (doc_id, last, True)]:
                group.append(row)
                size += len(row[1])
                if size >= GROUP:
                    yield group
                    group, size = [], 0
    if group:
        yield group


def _records(batches: Iterator[pd.DataFrame], tokenizer_json: str) -> Iterator[pd.DataFrame]:
    encoder = _encoder(tokenizer_json)
    doc_ids, ends, parts, total = [], [0], [], 0

    def record() -> pd.DataFrame:
        return pd.DataFrame({"record": [pack(doc_ids, np.diff(ends), np.concatenate(parts))]})

    for group in _groups(batches):
        found, texts, whole = zip(*group)
        ids, sizes = encoder.encode(texts)
        text_ends = np.cumsum(sizes)[list(whole)]
        parts.append(np.insert(ids, text_ends, END))
        doc_ids += [doc_id for doc_id, ended in zip(found, whole) if ended]
        ends += (total + text_ends + np.arange(1, len(text_ends) + 1)).tolist()
        total += len(parts[-1])
        if total >= RECORD_IDS and whole[-1]:
            yield record()
            doc_ids, ends, parts, total = [], [0], [], 0
    if doc_ids:
        yield record()


def write_tokens(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Encode the documents with the tokenizer file ``tokenizer``, end each with id 2, and write
    them to files in the new folder ``path`` in ascending order of doc_id (equal ones by text).

    A null text is empty. Documents without a doc_id come first, by text."""
    with open(tokenizer, encoding="utf-8") as file:
        tokenizer_json = file.read()
    ordered = (
        ship_for(docs)
        .select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        # The beginnings of texts spread rows of one doc_id, or of none, over several tasks.
        .repartitionByRange("doc_id", F.substring("text", 1, 64))
        .sortWithinPartitions("doc_id", "text")
        # As strings, since pandas makes inexact floats of numbers among which one is missing.
        .withColumn("doc_id", F.col("doc_id").cast("string"))
    )
    records = ordered.mapInPandas(lambda batches: _records(batches, tokenizer_json), "record binary")
    # Spark's text writer puts a string's bytes into the file as they are.
    records.select(F.col("record").cast("string").alias("value")).write.option("maxRecordsPerFile", FILE_RECORDS).text(path)


def _documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            at, start, view = 0, 0, memoryview(content)
            while at < len(view):
                record = Record(view[at:])
                ids, lengths = record.all_ids(), record.lengths.astype(np.int64)
                ends = np.cumsum(lengths)
                sums = [crc32(ids[a:b].tobytes()) for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                doc_ids = pd.arrays.IntegerArray(record.doc_ids.astype(np.int64), record.nameless)
                yield pd.DataFrame({"path": path, "doc_id": doc_ids, "start": start + ends - lengths, "n_tokens": lengths, "ids_crc32": sums})
                start += len(ids)
                at += record.size + 1


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """What the files in ``path`` hold of each document: doc_id, start (ids of all documents before
    it), n_tokens and ids_crc32 (of its ids as little-endian unsigned 32-bit numbers)."""
    files = ship_for(spark.read.format("binaryFile").load(path).select("path", "content"))
    found = stored(
        files.mapInPandas(_documents, "path string, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"), "packed-documents"
    )
    # One row for each file. Their numbers may outgrow the digits that names are padded to.
    number = lambda group: F.regexp_extract("file", r"part-(\d+)-.*?-c(\d+)[^/]*$", group).cast("long")
    ahead = Window.orderBy(number(1), number(2)).rowsBetween(Window.unboundedPreceding, -1)
    files = found.groupBy(F.col("path").alias("file")).agg(F.sum("n_tokens").alias("n")).select("file", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("ahead"))
    return found.join(files, F.col("path") == F.col("file")).select("doc_id", (F.col("start") + F.col("ahead")).alias("start"), "n_tokens", "ids_crc32")


def packed_tokens(docs: DataFrame, tokenizer: str | None = None, path: str | None = None) -> DataFrame:
    """Write the documents' token ids (see ``write_tokens``) and read the files back (see
    ``read_documents``). The tokenizer is a file, by default byte_bpe_50k.json in the folder that
    TOKENIZER_DIR names; the files go to a new folder under the shared checkpoint folder unless
    ``path`` names one."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = path or new_folder(docs.sparkSession, "tokens")
    write_tokens(docs, path, tokenizer)
    return read_documents(docs.sparkSession, path)

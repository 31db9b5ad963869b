"""Quality rules: texts that repeat themselves, or that hold no language at all, by how well they compress.

Prose has a narrow band of zstandard ratios (bytes before by bytes after), which rises with the
length of a text. Lists, templates and copied passages compress far better than prose; encoded
data and random characters hardly at all. The ratio is taken of the whole text, and of fixed
chunks of it, so that a long document can't hide a part of another kind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auspex.session import ship_for

#: For texts of up to so many bytes, the lowest and the highest ratio of prose at ``LEVEL``.
#: Very short texts don't compress, whatever they hold.
LIMITS = ((256, 0.0, 3.0), (1024, 1.1, 3.5), (4096, 1.3, 4.0), (16384, 1.4, 4.5), (float("inf"), 1.5, 5.0))
LEVEL = 3
CHUNK = 4096
#: A text is rejected if chunks outside the limits hold more than this share of its bytes.
ODD_SHARE = 0.2
#: Basic rules: at least so many words, and at most this percentage of them in repeated windows.
LEAST_WORDS = 10
REPEATED_PERCENT = 20
WINDOW = 5

_BLANK = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"
#: Odd numbers that make one hash of the hashes of a window's words.
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, low double, high double, odd_share double"
)


def limits(size: int) -> tuple[float, float]:
    return next((low, high) for most, low, high in LIMITS if size <= most)


def repeated_words(words: list[bytes]) -> int:
    """How many words are in a window of ``WINDOW`` words that the text has more than once."""
    if len(words) <= WINDOW:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    n = len(words) - WINDOW + 1
    windows = sum(hashes[k : k + n] * _FACTORS[k] for k in range(WINDOW))
    order = np.argsort(windows)
    same = np.diff(windows[order]) == 0
    if not same.any():
        return 0
    steps = np.zeros(len(words) + 1, dtype=np.int64)
    found = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    steps[found] += 1
    steps[found + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(steps)))


def _ratio(size: int, packed: bytes) -> float:
    return size / len(packed) if size else 1.0


def measured(text: str, compress) -> tuple:
    """The ``MEASURES`` of a text; ``compress`` packs bytes."""
    data = text.encode()
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(_BLANK)]
    odd = 0
    for start in range(0, len(data), CHUNK):
        chunk = data[start : start + CHUNK]
        low, high = limits(len(chunk))
        if not low <= _ratio(len(chunk), compress(chunk)) <= high:
            odd += len(chunk)
    return (
        len(words),
        len(text) - sum(map(text.count, _BLANK)),
        sum(map(text.count, _SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        _ratio(len(data), compress(data)),
        *limits(len(data)),
        odd / len(data) if data else 0.0,
    )


def _measures(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    compress = zstandard.ZstdCompressor(level=LEVEL).compress
    names = [field.split()[0] for field in MEASURES.split(", ")]
    for batch in texts:
        yield pd.DataFrame([measured(text or "", compress) for text in batch], columns=names)


def with_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``quality`` of the ``MEASURES`` of each text (null counts as empty) and

    - ``base_failed``: it has too few words or repeats too many of them,
    - ``reason``: why the text is to be dropped: ``few words``, ``repeated words``, ``repetitive``,
      ``incompressible``, ``odd chunks``; null if it is to stay.

    Every row gets its own result; other columns, a former ``quality`` apart, stay as they are."""
    measure = F.pandas_udf(_measures, MEASURES)
    found = ship_for(docs).withColumn("quality", measure(F.col("text")))
    of = lambda name: F.col(f"quality.{name}")
    few = of("n_words") < LEAST_WORDS
    repeated = 100 * of("n_repeat_words") > REPEATED_PERCENT * of("n_words")
    reason: Column = (
        F.when(few, "few words")
        .when(repeated, "repeated words")
        .when(of("ratio") > of("high"), "repetitive")
        .when(of("ratio") < of("low"), "incompressible")
        .when(of("odd_share") > ODD_SHARE, "odd chunks")
    )
    return found.withColumn(
        "quality", F.struct("quality.*", (few | repeated).alias("base_failed"), reason.alias("reason"))
    )


def prose(docs: DataFrame) -> DataFrame:
    """The documents that pass all rules, with their columns as they are."""
    kept = with_measures(docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), "text"))
    return kept.where("quality.reason IS NULL").select("doc.*")

"""Words of a text: runs of characters other than a space and the characters 9 to 13."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

#: Lower-cases the ASCII letters of a bytes object.
FOLD = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))

_ODD = np.uint64(0x9E3779B97F4A7C15)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    out = values ^ (values >> np.uint64(30))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


class SpanHasher:
    """64-bit hashes of any spans of one byte string, each in constant time.

    Prefix sums of byte times a power of an odd number, modulo 2**64, give the polynomial
    hash of a span after multiplying by the inverse power at its start."""

    #: Powers are kept from text to text for up to so many bytes.
    KEPT = 1 << 18
    _kept: tuple[np.ndarray, np.ndarray] | None = None

    def __init__(self, data: bytes):
        codes = np.frombuffer(data, dtype=np.uint8)
        powers, self._inverses = self._powers(len(codes) + 1)
        self._sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * powers[: len(codes)], out=self._sums[1:])

    @classmethod
    def _powers(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        """At least ``n`` powers of the odd number, and of its inverse."""
        if cls._kept is None or n > cls.KEPT:
            bases = int(_ODD), pow(int(_ODD), -1, 1 << 64)
            size = max(n, cls.KEPT)
            found = tuple(np.cumprod(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)]) for base in bases)
            if n > cls.KEPT:
                return found
            cls._kept = found
        return cls._kept

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverses[starts])


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in ``data``."""
    codes = np.frombuffer(data, dtype=np.uint8)
    inside = np.zeros(len(codes) + 2, dtype=np.int8)
    inside[1:-1] = (codes != 32) & ((codes < 9) | (codes > 13))
    steps = np.diff(inside)
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)

"""Scoring documents for quality with a small convolutional network over their bytes.

Each filter gives every stretch of eight bytes a response; a document's feature is the largest
response anywhere in it, and a logistic layer combines the features into one probability. Texts
are cut into overlapping chunks that cover all of them, so memory doesn't grow with a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auspex.llm.labelled import training_sample
from auspex.session import ship_for

WIDTH = 8
CHUNK = 1 << 14


def _joined(texts: list[bytes], limit: int = 1 << 18) -> Iterator[tuple[bytes, list[tuple[int, int, int]]]]:
    """Chunks of the texts laid end to end, up to about ``limit`` bytes at a time, with the number of
    each chunk's text and the first and last (exclusive) place of a filter in it. Chunks overlap by a
    filter's width less one, so each place of a text is in one chunk; zero bytes follow a text's end."""
    parts, places, at = [], [], 0
    for n, text in enumerate(texts):
        inside = len(text) - WIDTH + 1
        for begin in range(0, max(1, inside), CHUNK):
            part = text[begin : begin + CHUNK + WIDTH - 1]
            places.append((n, at, at + (CHUNK if begin + CHUNK < inside else len(part) + 1)))
            parts += [part, bytes(WIDTH)]
            at += len(part) + WIDTH
            if at >= limit:
                yield b"".join(parts), places
                parts, places, at = [], [], 0
    if parts:
        yield b"".join(parts), places


@dataclass
class ByteNetwork:
    """``letters`` embeds the 256 bytes, ``filters`` has a matrix for each of the eight places,
    and ``weights`` and ``bias`` combine the pooled responses."""

    letters: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def random(cls, seed: int, filters: int = 16, size: int = 8) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(size=shape).astype(np.float32)
        return cls(draw(256, size) * 0.5, draw(WIDTH, size, filters) * 0.3, np.zeros(filters, np.float32), draw(filters) * 0.3, 0.0)

    def responses(self, data: bytes) -> np.ndarray:
        """The filters' responses at every place of ``data``: one table look-up for each of the eight bytes."""
        codes = np.frombuffer(data, dtype=np.uint8)
        n = len(codes) - WIDTH + 1
        tables = self.letters @ self.filters
        out, part = np.empty((n, tables.shape[2]), np.float32), np.empty((n, tables.shape[2]), np.float32)
        tables[0].take(codes[:n], axis=0, out=out, mode="clip")
        for place in range(1, WIDTH):
            tables[place].take(codes[place : place + n], axis=0, out=part, mode="clip")
            out += part
        return out

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        best = np.full((len(texts), len(self.offsets)), -np.inf, np.float32)
        for data, places in _joined(texts):
            found = self.responses(data)
            for owner, begin, end in places:
                np.maximum(best[owner], found[begin:end].max(axis=0), out=best[owner])
        return best

    def score(self, texts: list[bytes]) -> np.ndarray:
        features = np.tanh(self.pooled(texts) + self.offsets)
        return 1 / (1 + np.exp(-(features @ self.weights + self.bias).astype(np.float64)))

    def gradient(self, texts: list[bytes], labels: np.ndarray) -> list[np.ndarray]:
        """Of the log loss by each parameter; only the places with the largest responses count."""
        count = len(self.offsets)
        best = np.full((len(texts), count), -np.inf, np.float32)
        seen = np.zeros((len(texts), count, WIDTH), np.uint8)
        for data, places in _joined(texts):
            found, codes = self.responses(data), np.frombuffer(data, dtype=np.uint8)
            for owner, begin, end in places:
                part = found[begin:end]
                at = part.argmax(axis=0)
                top = part[at, np.arange(count)]
                better = top > best[owner]
                best[owner][better] = top[better]
                seen[owner][better] = codes[(begin + at[better])[:, None] + np.arange(WIDTH)]
        features = np.tanh(best + self.offsets)
        error = (1 / (1 + np.exp(-(features @ self.weights + self.bias))) - labels)[:, None] / len(texts)
        by_response = (error * self.weights * (1 - features**2)).astype(np.float32)
        by_letters, by_filters = np.zeros_like(self.letters), np.zeros_like(self.filters)
        for place in range(WIDTH):
            by_table = np.zeros((256, count), np.float32)
            np.add.at(by_table, (seen[:, :, place], np.arange(count)), by_response)
            by_letters += by_table @ self.filters[place].T
            by_filters[place] = self.letters.T @ by_table
        return [by_letters, by_filters, by_response.sum(axis=0), (error * features).sum(axis=0), np.float64(error.sum())]


def train(texts: list[bytes], labels: np.ndarray, seed: int = 5, steps: int = 1600, batch: int = 32, rate: float = 0.01) -> ByteNetwork:
    """A network fitted to labels 0 and 1 by Adam, in mini-batches of a seeded order. Without both
    labels it scores their mean, or a half if there are none."""
    model, rng = ByteNetwork.random(seed), np.random.default_rng(seed)
    mean = float(np.mean(labels)) if len(labels) else 0.5
    model.bias = float(np.log((mean + 1e-3) / (1 - mean + 1e-3)))
    if len(set(labels)) < 2:
        model.weights[:] = 0
        return model
    names = ["letters", "filters", "offsets", "weights", "bias"]
    first, second = [0.0] * 5, [0.0] * 5
    order = np.concatenate([rng.permutation(len(texts)) for _ in range(-(-steps * batch // len(texts)))])
    for step in range(1, steps + 1):
        rows = order[(step - 1) * batch : step * batch]
        for i, by in enumerate(model.gradient([texts[r] for r in rows], labels[rows])):
            first[i] = 0.9 * first[i] + 0.1 * by
            second[i] = 0.99 * second[i] + 0.01 * by**2
            pace = rate * (1 - step / (steps + 1)) / (1 - 0.9**step)
            move = pace * first[i] / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
            setattr(model, names[i], (getattr(model, names[i]) - move).astype(np.float32) if i < 4 else model.bias - float(move))
    return model


def quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 3000) -> ByteNetwork:
    """Learn ``labels.quality`` from at most ``sample_rows`` labelled documents that aren't held out."""
    sample = training_sample(docs, labels, "quality", sample_rows)
    return train([t.encode() for t in sample["text"]], sample["label"].to_numpy(dtype=np.float64))


def quality_score(model: ByteNetwork, text: Column) -> Column:
    """Probability that a text is of good quality; a null text scores as an empty one."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score([t.encode() for t in texts]))

    return score(F.coalesce(text, F.lit("")))


def scored_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """``docs`` with a column ``score`` in place of any of that name."""
    model = quality_model(docs, labels, **options)
    return ship_for(docs).withColumn("score", quality_score(model, F.col("text")))

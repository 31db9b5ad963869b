"""Scoring documents for toxicity and finding the sentences that make them toxic.

Only whole documents are labelled, so sentences are scored by multiple-instance learning: a
document is toxic unless none of its sentences is (noisy-or), and the sentence model is fitted to
the documents' labels through that rule. A sentence's features are its words and their
beginnings, which also recognises words with unknown endings. They can only speak for toxicity, as
no polite word makes up for an insult, and only those with enough evidence do.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auspex.llm.labelled import training_sample
from auspex.llm.words import FOLD, SpanHasher, word_bounds
from auspex.session import ship_for

FEATURE_BITS = 18
#: Bytes of a word's beginning that are features beside the word itself.
STEMS = (4, 5)
#: Texts are read in pieces of about this many bytes.
PIECE = 1 << 20
#: Texts whose features are worked on at a time in training.
BLOCK = 250

_ENDS = np.zeros(256, dtype=bool)
_ENDS[[10, 33, 46, 63]] = True  # line feed ! . ?

_SPACE = b" \t\n\v\f\r"
_next_space = re.compile(rb"[\x20\x09-\x0D]").search


def _pieces(text: bytes) -> Iterator[tuple[int, bytes]]:
    """The text in pieces that end before a white space, with their offsets. No word is cut."""
    at = 0
    while len(text) - at > PIECE:
        end = max(text.rfind(space, at + 1, at + PIECE) for space in map(bytes, zip(_SPACE)))
        if end < 0:
            found = _next_space(text, at + PIECE)
            end = found.start() if found else len(text)
        yield at, text[at:end]
        at = end
    yield at, text[at:]


def sentence_features(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each word (a row of word and beginnings), the sentence it belongs to (numbers
    rise from 0, some may have no word) and the words' offsets in ``text``."""
    text = text.translate(FOLD)
    starts, ends = word_bounds(text)
    codes = np.frombuffer(text, dtype=np.uint8)
    sentence = np.cumsum(_ENDS[codes])[starts] if len(starts) else np.zeros(0, np.int64)
    ends = np.where(_ENDS[codes[ends - 1]] | (codes[ends - 1] == 44), ends - 1, ends) if len(ends) else ends
    ends = np.maximum(ends, starts)
    hashes = SpanHasher(text)
    spans = [ends, *(np.minimum(starts + n, ends) for n in STEMS)]
    shift = np.uint64(64 - FEATURE_BITS)
    kinds = [np.uint64(n * 0x9E37_79B9_7F4A_7C15 & (1 << 64) - 1) for n in range(len(spans))]
    return np.stack([(hashes(starts, e) ^ k) >> shift for e, k in zip(spans, kinds)], axis=1).astype(np.int64), sentence, starts


@dataclass
class SentenceModel:
    weights: np.ndarray
    bias: float

    def sentence_scores(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each sentence with a word, and the offset of its first word."""
        numbers, sums, offsets, ended = [], [], [], 0
        for at, piece in _pieces(text):
            features, sentence, starts = sentence_features(piece)
            if len(starts):
                first = np.flatnonzero(np.diff(sentence, prepend=-1))
                numbers.append(sentence[first] + ended)
                sums.append(np.add.reduceat(self.weights[features].sum(axis=1, dtype=np.float64), first))
                offsets.append(starts[first] + at)
            ended += int(np.count_nonzero(_ENDS[np.frombuffer(piece, dtype=np.uint8)]))
        if not numbers:
            return np.zeros(0), np.zeros(0, np.int64)
        # A sentence that goes on in the next piece has a sum in each.
        first = np.flatnonzero(np.diff(np.concatenate(numbers), prepend=-1))
        return np.add.reduceat(np.concatenate(sums), first) + self.bias, np.concatenate(offsets)[first]

    def score(self, text: bytes) -> float:
        """Probability that some sentence is toxic: one less the product of their complements."""
        return float(-np.expm1(-np.logaddexp(0, self.sentence_scores(text)[0]).sum()))


def _block(texts: list[bytes], place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features of ``texts`` that have a ``place``, as pairs of sentence and place, and the text
    of every sentence."""
    sentences, found, owners, count = [], [], [], 0
    for n, text in enumerate(texts):
        features, sentence, _ = sentence_features(text)
        if len(sentence):
            local = np.cumsum(np.diff(sentence, prepend=sentence[0]) > 0, dtype=np.int32)
            row, column = np.nonzero(place[features] >= 0)
            sentences.append(local[row] + np.int32(count))
            found.append(place[features[row, column]])
            owners.append(np.full(local[-1] + 1, n, np.int32))
            count += len(owners[-1])
    return tuple(np.concatenate([*x, np.zeros(0, np.int32)]) for x in (sentences, found, owners))


def train(texts: list[bytes], labels: np.ndarray, toxic_weight: float = 6.0, penalty: float = 8e-4, steps: int = 250, rate: float = 0.1) -> SentenceModel:
    """Fit the sentence model to document labels 0 and 1 by Adam on the noisy-or's log loss.

    A toxic document counts ``toxic_weight`` times, as missing one is worse than a false alarm.
    Weights are at least 0, and ``penalty`` on their sum keeps those at 0 that the labels of a few
    documents would raise by chance. Features in under three texts aren't looked at."""
    weights, bias = np.zeros(1 << FEATURE_BITS, np.float32), -6.0
    if len(set(labels)) < 2:
        return SentenceModel(weights, 40.0 if len(labels) and labels[0] else -40.0)
    seen = np.zeros(1 << FEATURE_BITS, np.int64)
    for text in texts:
        seen[np.unique(sentence_features(text)[0])] += 1
    used = np.flatnonzero(seen >= 3)
    place = np.full(1 << FEATURE_BITS, -1, np.int32)
    place[used] = np.arange(len(used))
    blocks = [_block(texts[n : n + BLOCK], place) for n in range(0, len(texts), BLOCK)]
    fitted = np.append(np.zeros(len(used)), bias)
    first, second = np.zeros_like(fitted), np.zeros_like(fitted)
    for step in range(1, steps + 1):
        by = np.zeros_like(fitted)
        for n, (sentences, found, owner) in enumerate(blocks):
            toxic = labels[n * BLOCK : (n + 1) * BLOCK] > 0
            odds = np.bincount(sentences, fitted[found], minlength=len(owner)) + fitted[-1]
            none = np.bincount(owner, np.logaddexp(0, odds), minlength=len(toxic))  # -log P(no sentence is toxic)
            by_none = np.where(toxic, -toxic_weight / np.expm1(np.clip(none, 1e-9, 500)), 1.0)
            by_odds = by_none[owner] / (1 + np.exp(-np.clip(odds, -500, 500))) / len(labels)
            by[:-1] += np.bincount(found, by_odds[sentences], minlength=len(used))
            by[-1] += by_odds.sum()
        first, second = 0.9 * first + 0.1 * by, 0.99 * second + 0.01 * by**2
        pace = rate * (1 - step / (steps + 1)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-7)
        fitted -= pace * first / (1 - 0.9**step)
        fitted[:-1] = np.maximum(fitted[:-1] - penalty * pace[:-1], 0)
    weights[used] = fitted[:-1]
    return SentenceModel(weights, float(fitted[-1]))


def toxicity_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000) -> SentenceModel:
    """Learn ``labels.toxic`` from at most ``sample_rows`` labelled documents that aren't held out."""
    sample = training_sample(docs, labels, "toxic", sample_rows)
    return train([t.encode() for t in sample["text"]], sample["label"].to_numpy(dtype=np.float64))


def toxicity_score(model: SentenceModel, text: Column) -> Column:
    """Probability that a text is toxic; a null text scores as an empty one, 0."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t.encode()) for t in texts], dtype="float64")

    return score(F.coalesce(text, F.lit("")))


def scored_toxicity(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """``docs`` with a column ``score`` in place of any of that name."""
    model = toxicity_model(docs, labels, **options)
    return ship_for(docs).withColumn("score", toxicity_score(model, F.col("text")))


def toxicity_findings(model: SentenceModel, text: Column, least: float = 0.5) -> Column:
    """A text's probability of being toxic, ``score``, and its toxic ``sentences`` with a score each:
    those of at least ``least``. If only several milder ones together make a text that toxic, it is the
    likeliest one. A null text has none."""

    @F.pandas_udf("struct<score:double,sentences:array<struct<score:double,sentence:string>>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = []
            for text in (t.encode() for t in texts):
                odds, starts = model.sentence_scores(text)
                score, ends = float(-np.expm1(-np.logaddexp(0, odds).sum())), np.append(starts[1:], len(text))
                scores = 1 / (1 + np.exp(-odds))
                toxic = np.flatnonzero(scores >= min(least, scores.max(initial=0.0))) if score >= least else []
                found.append((score, [(float(scores[i]), text[starts[i] : ends[i]].decode(errors="ignore").strip()) for i in toxic]))
            yield pd.DataFrame(found, columns=["score", "sentences"])

    return find(F.coalesce(text, F.lit("")))


def toxic_sentences(docs: DataFrame, model: SentenceModel, least: float = 0.5) -> DataFrame:
    """Where the toxic sentences are (see ``toxicity_findings``): doc_id, score and sentence."""
    found = toxicity_findings(model, F.col("text"), least)["sentences"]
    return ship_for(docs).select("doc_id", F.explode(found).alias("found")).select("doc_id", "found.*")

"""Language identification from averaged hashed subword embeddings.

Each text's overlapping byte sequences are hashed to embeddings, which are
averaged and fed to a linear softmax. As all of this is linear, scoring reads
one row of precomputed logits per subword.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm import text as t
from hirescope.llm.training import labelled_texts

BUCKETS = 1 << 15
DIMENSIONS = 16
TRAINING_ROWS = 1000  # of each language
#: Share of learned text that may be rejected as no known language.
REJECTED_SHARE = 0.005
UNKNOWN = "und"

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def subwords(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the three and of the four bytes from each position, and each text's start.

    Case and everything but letters is ignored. Sequences that would cross a
    text's end go to the unused bucket 2 * BUCKETS.
    """
    flat, offsets = t.utf8(pc.utf8_lower(column))
    codes = np.zeros(len(flat) + 3, np.uint32)
    codes[: len(flat)] = _LETTERS[flat]
    three = codes[:-3] | codes[1:-2] << np.uint32(8) | codes[2:-1] << np.uint32(16)
    four = three | codes[3:] << np.uint32(24)
    buckets = np.empty((len(flat), 2), np.int32)
    buckets[:, 0] = three * np.uint32(2654435761) >> np.uint32(17)
    buckets[:, 1] = (four * np.uint32(2246822519) >> np.uint32(17)) + np.uint32(BUCKETS)
    for back in (1, 2, 3):
        crossing = np.maximum(offsets[1:] - back, offsets[:-1])[offsets[1:] > offsets[:-1]]
        buckets[crossing, 1] = 2 * BUCKETS
        if back < 3:
            buckets[crossing, 0] = 2 * BUCKETS
    return buckets.ravel(), offsets * 2


@dataclass
class LanguageModel:
    languages: list[str]
    logits: np.ndarray  # a row per bucket; the unused bucket's is zero
    sharpness: float  # calibration: what averaged logits are multiplied by
    least: float  # probabilities below this are rejected

    def probabilities(self, column: pa.Array) -> np.ndarray:
        buckets, offsets = subwords(column)
        totals = t.per_document(np.add, self.logits[buckets], offsets)
        used = np.diff(np.concatenate([[0], np.cumsum(buckets < 2 * BUCKETS)])[offsets])
        return _softmax(totals / np.maximum(used, 1)[:, None] * self.sharpness)


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


def fit(texts: pa.Table, epochs: int = 3, rate: float = 0.5, seed: int = 7) -> LanguageModel:
    """Train by stochastic gradient descent; every fifth text is kept for calibration."""
    languages = sorted(set(texts.column("label").to_pylist()))
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((2 * BUCKETS + 1, 1), np.float32), 1.0, 0.0)
    random = np.random.default_rng(seed)
    texts = texts.take(pa.array(random.permutation(len(texts))))
    labels = np.searchsorted(languages, texts.column("label").to_pylist())
    column = texts.column("text").combine_chunks()
    calibration = np.arange(len(labels)) % 5 == 4
    embeddings = random.normal(0, 0.1, (2 * BUCKETS + 1, DIMENSIONS)).astype(np.float32)
    weights = random.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    counted = []
    for i in np.flatnonzero(~calibration):
        used, counts = np.unique(subwords(column.slice(i, 1))[0], return_counts=True)
        counts = counts[used < 2 * BUCKETS]
        if len(counts):
            counted.append((used[: len(counts)], (counts / counts.sum()).astype(np.float32), labels[i]))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(len(counted)):
            used, share, label = counted[i]
            average = share @ embeddings[used]
            error = _softmax(average @ weights)
            error[label] -= 1
            back = weights @ error
            weights -= step * np.outer(average, error)
            embeddings[used] -= (step * len(used)) ** 0.5 * share[:, None] * back
    logits = embeddings @ weights
    logits[-1] = 0
    model = LanguageModel(languages, logits, 1.0, 0.0)
    _calibrate(model, column.filter(pa.array(calibration)), labels[calibration])
    return model


def _calibrate(model: LanguageModel, column: pa.Array, labels: np.ndarray) -> None:
    """Choose the sharpness under which the true labels are likeliest, then the rejection limit."""
    if not len(labels):
        return

    def loss(sharpness: float) -> float:
        model.sharpness = sharpness
        return -np.log(model.probabilities(column)[np.arange(len(labels)), labels] + 1e-6).mean()

    model.sharpness = min((0.5, 1, 2, 4, 8, 16), key=loss)
    best = model.probabilities(column).max(1)
    model.least = float(np.quantile(best, REJECTED_SHARE, method="lower"))


def train(docs: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from at most ``rows`` documents of each ``lang``."""
    return fit(labelled_texts(docs, docs.select("doc_id", F.col("lang").alias("label")), rows, each_label=True))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred, its probability ``score``, and whether the text is ``rejected``.

    A null text or one without letters is ``und`` with score 0 and rejected;
    so is, under its likeliest language, text that resembles no language.
    Columns named like the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        model = shared.value
        column = batch.column("text")
        chances = model.probabilities(column)
        letters = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        score = np.where(letters, chances.max(1), 0.0).astype(float)
        named = np.where(letters, np.array(model.languages, object)[chances.argmax(1)], UNKNOWN)
        return [pa.array(named, pa.string()), pa.array(score), pa.array(~letters | (score < model.least))]

    return t.with_columns(docs, "lang_pred string, score double, rejected boolean", compute)


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents in a known language, with their own columns."""
    found = identify(t.packed(docs), model)
    return t.unpacked(found.where(~F.col("rejected")), docs.columns)

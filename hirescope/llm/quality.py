"""Text quality from how well good and bad examples help to compress a text.

Two zstandard dictionaries are built, from text labelled good and from text
labelled bad. Each text is compressed with both, in blocks, so that the
dictionaries matter as much at a long text's end as at its start. The
difference of the compressed sizes, relative to their sum, is calibrated to
the probability that the text is good.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm import text as t
from hirescope.llm.training import Logistic, labelled_texts

BLOCK_BYTES = 2048
DICTIONARY_BYTES = 65_536
TRAINING_ROWS = 3000  # of each label
LEVEL = 3


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    calibration: Logistic | None = None

    def features(self, column: pa.Array) -> np.ndarray:
        """Per text: the normalised size difference, the share of its size that is left, and their product."""
        compressors = [_compressor(content) for content in (self.good, self.bad)]
        flat, offsets = t.utf8(column)
        flat = memoryview(flat)
        sizes = np.zeros((len(column), 3))
        for row, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            blocks = [flat[at : min(at + BLOCK_BYTES, end)] for at in range(start, end, BLOCK_BYTES)]
            sizes[row] = [*(sum(len(c.compress(block)) for block in blocks) for c in compressors), end - start]
        good, bad, length = sizes.T
        difference = (bad - good) / np.maximum(good + bad, 1)
        left = (good + bad) / np.maximum(2 * length, 1)
        return np.column_stack([difference, left, difference * left])


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content) if content else None
    if dictionary:
        dictionary.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=dictionary, level=LEVEL, write_content_size=False, write_dict_id=False) if dictionary else zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary, or the examples themselves where they are too few to train one."""
    blocks = [text[at : at + BLOCK_BYTES] for text in texts for at in range(0, len(text), BLOCK_BYTES)]
    if sum(map(len, blocks)) < 16 * DICTIONARY_BYTES:
        return b"".join(blocks)[-DICTIONARY_BYTES:]
    return zstandard.train_dictionary(DICTIONARY_BYTES, blocks, k=256, d=8).as_bytes()


def train(docs: DataFrame, labelled: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn from at most ``rows`` documents of each label (``labelled``: doc_id, label 0 or 1).

    Every third example calibrates; the others build the dictionaries.
    """
    samples = {label: labelled_texts(docs, labelled.where(F.col("label") == label), rows).column("text").combine_chunks() for label in (1, 0)}
    for_calibration = {label: np.arange(len(texts)) % 3 == 2 for label, texts in samples.items()}
    model = QualityModel(*(_dictionary([x.encode() for x in texts.filter(pa.array(~for_calibration[label])).to_pylist()]) for label, texts in samples.items()))
    features, labels = [], []
    for label, texts in samples.items():
        kept = texts.filter(pa.array(for_calibration[label]))
        features.append(model.features(kept))
        labels.append(np.full(len(kept), float(label)))
    model.calibration = Logistic.fit(np.concatenate(features), np.concatenate(labels))
    _restore_shares(model.calibration, np.concatenate(labels), labelled)
    return model


def _restore_shares(calibration: Logistic, sampled: np.ndarray, labelled: DataFrame) -> None:
    """Undo the sampling of each label by itself: shift the odds to those among all labelled documents."""
    counts = dict(labelled.groupBy("label").count().collect())
    for label, sign in ((1, 1), (0, -1)):
        calibration.weights[0] += sign * np.log((counts.get(label, 0) + 1) / ((sampled == label).sum() + 1))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1; a null text scores like an empty one. A column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return t.with_columns(docs, "score double", lambda batch: [pa.array(shared.value.calibration.predict(shared.value.features(batch.column("text"))))])

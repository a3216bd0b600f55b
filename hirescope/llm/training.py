"""Bounded training samples and logistic calibration, shared by the text models."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Hashes of ids, by which samples are drawn, are below this.
PLACES = 1 << 31


def labelled_texts(docs: DataFrame, labelled: DataFrame, rows: int, most_bytes: int = 16_384, each_label: bool = False) -> pa.Table:
    """``label`` and ``text`` of at most ``rows`` labelled documents, or as many of each label, chosen by a hash of their ids.

    ``labelled`` has doc_id and label. Only texts of 1 to ``most_bytes`` bytes
    are chosen from, so the sample's size is bounded by ``rows * most_bytes``,
    for each label if so asked. Its order does not depend on partitioning.
    """
    docs = docs.select("doc_id", "text").where(F.octet_length("text").between(1, most_bytes))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(PLACES))
    usable = labelled.select("doc_id", "label").dropna().join(docs.select("doc_id"), "doc_id", "left_semi").withColumn("place", place)
    if each_label:
        # About twice the wanted rows of a frequent label are ranked, not all of them.
        counts = usable.groupBy("label").count()
        near = usable.join(F.broadcast(counts), "label").where(F.col("place") * F.col("count").cast("double") <= 2.0 * rows * PLACES)
        rank = F.row_number().over(Window.partitionBy("label").orderBy("place", "doc_id"))
        chosen = near.withColumn("rank", rank).where(F.col("rank") <= rows)
    else:
        chosen = usable.orderBy("place", "doc_id", "label").limit(rows)
    texts = docs.join(F.broadcast(chosen.select("doc_id", "label")), "doc_id").select("label", "text").toArrow()
    return texts.sort_by([("text", "ascending"), ("label", "ascending")])


@dataclass
class Logistic:
    """Probability of label 1 from a few features, which are standardised first."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 30) -> Logistic:
        """Newton's method; with one label or none, the smoothed share of label 1."""
        mean, scale = np.zeros(features.shape[1]), np.ones(features.shape[1])
        if len(features):
            mean, spread = features.mean(0), features.std(0)
            scale = np.where(spread > 1e-6, spread, 1.0)
        share = (labels.sum() + 1) / (len(labels) + 2)
        model = cls(mean, scale, np.concatenate([[np.log(share / (1 - share))], np.zeros(features.shape[1])]))
        if len(np.unique(labels)) < 2:
            return model
        design = model._design(features)
        penalty = np.diag([1e-6] + [ridge] * features.shape[1])
        for _ in range(steps):
            p = model.predict(features)
            slope = design.T @ (labels - p) - penalty @ model.weights
            model.weights = model.weights + np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + penalty, slope)
        return model

    def _design(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(features)), np.clip((features - self.mean) / self.scale, -8, 8)])

    def predict(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._design(features) @ self.weights, -30, 30)))

    def chance(self, features: list[Column]) -> Column:
        """``predict`` as a column, from columns of the features."""
        total = F.lit(float(self.weights[0]))
        for column, mean, scale, weight in zip(features, self.mean, self.scale, self.weights[1:]):
            total += F.greatest(F.least((column - float(mean)) / float(scale), F.lit(8.0)), F.lit(-8.0)) * float(weight)
        return 1 / (1 + F.exp(-total))

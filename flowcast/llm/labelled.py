"""Bounded samples of labelled documents, and the fitting of small models on them."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``(doc_id, label, text)`` of up to ``per_class`` documents of each class 0 and 1, chosen by a hash of the id.

    Only the sample is bounded; it is small enough to be sent to every task.
    Rows with a null id or label are left out, and an id counts once.
    """
    rows = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id IS NOT NULL")
    order = F.xxhash64(F.lit(11), "doc_id")
    picked = [rows.where(F.col("label") == k).dropDuplicates(["doc_id"]).orderBy(order, "doc_id").limit(per_class) for k in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id").select("doc_id", "label", "text")


def sigmoid(x: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def ascend(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, rate: float, steps: int) -> np.ndarray:
    """Gradient ascent with a step size for each weight, from running means of its gradient (Adam)."""
    w, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for k in range(1, steps + 1):
        g = gradient(w)
        mean = 0.9 * mean + 0.1 * g
        square = 0.99 * square + 0.01 * g * g
        w += rate * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    return w


def calibrate(scores: np.ndarray, labels: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and offset that turn scores into log odds of label 1, whose share among all labels is ``share``."""
    if len(set(labels.tolist())) < 2:
        return 1.0, 0.0
    centre, scale = scores.mean(), scores.std() or 1.0
    x = (scores - centre) / scale
    weight = np.where(labels == 1, share / max(labels.mean(), 1e-9), (1 - share) / max(1 - labels.mean(), 1e-9))

    def gradient(w: np.ndarray) -> np.ndarray:
        miss = weight * (labels - sigmoid(w[0] * x + w[1]))
        return np.array([(miss * x).mean() - 1e-3 * w[0], miss.mean()])

    slope, offset = ascend(gradient, np.zeros(2), 0.1, 400)
    return slope / scale, offset - slope * centre / scale

"""Fitting small classifiers on a bounded sample of labelled rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """Texts of at most `per_class` rows of each label: doc_id, label (0 or 1), half (0 or 1), text.

    `labels` holds doc_id and label; rows without either are ignored. The rows are
    those with the smallest hash of their id, so a sample is the same on each run.
    `half` splits it in two for fitting and calibrating on different rows. Only
    the sampled ids, whose number `per_class` bounds, are broadcast.
    """
    labels = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    order = F.xxhash64(F.col("doc_id"))
    picked = [
        labels.filter(F.col("label") == label).dropDuplicates(["doc_id"]).orderBy(order, "doc_id").limit(per_class)
        for label in (0, 1)
    ]
    ids = picked[0].union(picked[1]).select("doc_id", F.col("label").cast("int").alias("label"))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(ids), "doc_id").select(
        "doc_id", "label", F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)).cast("int").alias("half"), "text"
    )


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 0.01) -> np.ndarray:
    """Weights (intercept first) of a logistic regression with a ridge penalty, by Newton's method.

    If only one label occurs, the result is a constant near that label; without any
    rows it is 0.5.
    """
    x = np.column_stack([np.ones(len(features)), features]) if len(features) else np.ones((0, 1 + features.shape[1]))
    y = np.asarray(labels, float)
    weights = np.zeros(x.shape[1])
    if not len(y) or y.min() == y.max():
        weights[0] = 0.0 if not len(y) else 3.0 if y[0] else -3.0
        return weights
    ridge = np.full(x.shape[1], penalty)
    ridge[0] = 1e-6
    for _ in range(60):
        p = probability(x[:, 1:], weights)
        hessian = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(hessian, x.T @ (y - p) - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-7:
            break
    return weights


def probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weights[0] + features @ weights[1:], -30, 30)))

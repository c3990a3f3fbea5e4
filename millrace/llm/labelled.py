"""Bounded samples of labelled texts, and probability calibration for the classifiers fitted on them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column | str) -> Column:
    """One row in five, by the CRC-32 of its id as text; these rows never take part in a fit."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) if isinstance(doc_id, str) else F.crc32(doc_id.cast("string").cast("binary")), F.lit(0)) % 5 == 0


def pieces_of(text: Column | str, chars: int, pieces: int) -> Column:
    """A text of at most `chars` characters as it is; of a longer one so many equal pieces from start to end, joined by spaces."""
    size = max(1, (chars + 1) // pieces - 1)
    gap = (F.length(text) - size) / max(1, pieces - 1)
    parts = [F.substring(text, F.floor(gap * i).cast("int") + 1, F.lit(size)) for i in range(pieces)]
    return F.when(F.length(text) <= chars, F.col(text) if isinstance(text, str) else text).otherwise(F.concat_ws(" ", *parts))


def sample_labelled(docs: DataFrame, labels: DataFrame, label: str, per_class: int, chars: int, pieces: int = 1) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Texts, their 0/1 labels and class weights, for fitting on the driver.

    At most `per_class` rows of each class, chosen by a hash of their id among the
    rows that are not held out, and at most `chars` characters of each, from its
    start or in `pieces` from all of it: the bound on what reaches the driver. The weights restore the classes' real shares. Rows
    without a text, an id or a label are left out.
    """
    usable = labels.select(F.col("doc_id").alias("id"), F.col(label).cast("int").alias("y")).where(~held_out("id") & F.col("id").isNotNull())
    counts = {r.y: r["count"] for r in usable.where(F.col("y").isin(0, 1)).groupBy("y").count().collect()}
    texts, classes, weights = [], [], []
    for y in sorted(counts):
        order = [F.xxhash64("id"), F.col("id")]
        ids = usable.where(F.col("y") == y).select("id").distinct().orderBy(*order).limit(per_class)
        rows = (
            docs.select(F.col("doc_id").alias("id"), (pieces_of("text", chars, pieces) if pieces > 1 else F.left("text", F.lit(chars))).alias("text"))
            .where(F.length("text") > 0)
            .join(F.broadcast(ids), "id")
            .orderBy(*order, "text").limit(per_class).collect()
        )
        texts += [r.text for r in rows]
        classes += [y] * len(rows)
        weights += [counts[y] / max(1, len(rows))] * len(rows)
    weight = np.array(weights, float)
    return texts, np.array(classes, int), weight / weight.sum() if len(weight) else weight


def fit_probability(values: np.ndarray, classes: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that turns a value into the probability of class 1.

    Newton's method with a small penalty, so separable classes give a finite slope.
    Without values, every probability is one half.
    """
    if not len(values):
        return 0.0, 0.0
    scale = max(float(np.std(values)), 1e-9)
    x = np.column_stack([values / scale, np.ones(len(values))])
    share = weights / weights.sum()
    beta, penalty = np.zeros(2), np.diag([1e-3, 1e-6])
    loss = lambda b: np.sum(share * np.logaddexp(0, np.where(classes == 1, -1, 1) * (x @ b))) + b @ penalty @ b / 2
    for _ in range(60):
        p = probability(x @ beta, 1.0, 0.0)
        gradient = x.T @ (share * (p - classes)) + penalty @ beta
        step = np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + penalty, gradient)
        rate = 1.0
        while rate > 1e-6 and loss(beta - rate * step) > loss(beta):
            rate /= 2
        beta = beta - rate * step
        if np.abs(rate * step).max() < 1e-8:
            break
    return float(beta[0] / scale), float(beta[1])


def probability(values: np.ndarray, slope: float, offset: float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(slope * values + offset, -40, 40)))

"""Size-limited training samples of labelled documents, and probability calibration of classifier margins."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.llm.cluster import ScratchDir
from reelcast.llm.columns import deduplicate_by_key, text_or_empty


class LabelledSample(NamedTuple):
    """UTF-8 texts in random order, with 0/1 labels and sample weights (labelled documents represented per row)."""

    texts: list[bytes]
    labels: np.ndarray
    weights: np.ndarray

    def where(self, mask: np.ndarray) -> LabelledSample:
        """Filter the sample by a boolean mask."""
        return LabelledSample(
            [self.texts[i] for i in np.flatnonzero(mask)],
            self.labels[mask],
            self.weights[mask],
        )

    def folds(self, n_folds: int) -> np.ndarray:
        """Assign rows to stratified folds, round-robin within each label."""
        return (
            np.where(
                self.labels == 1, np.cumsum(self.labels), np.cumsum(1 - self.labels)
            )
            % n_folds
        )


class Calibration(NamedTuple):
    """Platt scaling: `probability = sigmoid(slope * margin + intercept)`."""

    slope: float
    intercept: float

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins.astype(np.float64) + self.intercept)

    @classmethod
    def fit(cls, margins: np.ndarray, sample: LabelledSample) -> Calibration:
        """Fit on the margins of held-out rows. With an empty sample, every probability is 0.5."""
        if not len(margins):
            return cls(0.0, 0.0)
        mean = float(margins.mean())
        std = float(margins.std()) or 1.0
        features = np.column_stack([(margins - mean) / std, np.ones(len(margins))])
        # Platt's smoothed targets keep the coefficients finite when the classes are separable or one is missing.
        n_pos = sample.labels.sum()
        targets = np.where(
            sample.labels == 1,
            (n_pos + 1) / (n_pos + 2),
            1 / (len(margins) - n_pos + 2),
        )
        weights = sample.weights / sample.weights.mean()
        coefs = np.zeros(2)
        for _ in range(200):
            probs = sigmoid(features @ coefs)
            hessian = (
                features.T * weights * probs * (1 - probs)
            ) @ features + 1e-6 * np.eye(2)
            step = np.linalg.solve(hessian, features.T @ (weights * (targets - probs)))
            coefs += step / max(1.0, np.abs(step).max())
            if np.abs(step).max() < 1e-8:
                break
        return cls(float(coefs[0] / std), float(coefs[1] - coefs[0] * mean / std))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def resolve_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one `label` per `doc_id`, dropping null IDs, values other than 0 or 1, and IDs with conflicting labels."""
    label = F.col(label_col).cast("int")
    valid_df = labels.where(label.isin(0, 1) & F.col("doc_id").isNotNull())
    label_ranges = valid_df.groupBy("doc_id").agg(
        F.min(label).alias("label"), F.max(label).alias("highest")
    )
    return label_ranges.where("label = highest").drop("highest")


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> LabelledSample:
    """Take a hash-based stratified sample of full texts, using `labels` from `resolve_labels`.

    Each label gets up to half of `max_rows` and half of `max_bytes`. Duplicate rows count once.
    Only the sampled texts are shuffled and collected.
    """
    scratch = ScratchDir(docs.sparkSession, "sample")
    hashed_df = docs.select("doc_id", text_or_empty().alias("text"))
    hashed_df = hashed_df.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text"))
    sizes = hashed_df.select(
        "doc_id", "draw", F.octet_length("text").alias("n_bytes")
    ).distinct()
    candidates = scratch.store(sizes.join(labels, "doc_id"))
    totals = dict(candidates.groupBy("label").count().collect())
    # Prefilter to about twice the required rows so the top-k merge stays small regardless of the partition count.
    class_size = F.lit([totals.get(0, 1), totals.get(1, 1)])[F.col("label")]
    top_k = (
        candidates.where(F.pmod("draw", class_size) < max_rows)
        .orderBy("draw")
        .limit(3 * max_rows)
        .toArrow()
    )
    row_budget = [max_rows // 2] * 2
    byte_budget = [max_bytes // 2] * 2
    mask = []
    for label, n_bytes in zip(top_k["label"].to_pylist(), top_k["n_bytes"].to_pylist()):
        mask.append(row_budget[label] > 0 and n_bytes <= byte_budget[label])
        row_budget[label] -= mask[-1]
        byte_budget[label] -= n_bytes * mask[-1]
    keys_df = docs.sparkSession.createDataFrame(
        top_k.filter(np.array(mask, bool)).select(["doc_id", "draw", "label"])
    )
    sample_df = deduplicate_by_key(
        hashed_df.join(F.broadcast(keys_df), ["doc_id", "draw"]), "draw", "doc_id"
    )
    rows = (
        sample_df.select("draw", "label", F.col("text").cast("binary"))
        .toArrow()
        .sort_by("draw")
    )
    scratch.discard(candidates)
    row_labels = rows["label"].to_numpy()
    weights = (
        np.array([totals.get(0, 0), totals.get(1, 0)])[row_labels]
        / np.bincount(row_labels, minlength=2)[row_labels]
    )
    return LabelledSample(rows["text"].to_pylist(), row_labels, weights)

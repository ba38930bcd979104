"""Toxicity scoring with a convolutional text classifier and per-language decision thresholds."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcast.llm.cluster import ScratchDir
from reelcast.llm.columns import (
    null_safe_key,
    deduplicate_by_key,
    flatten_row_struct,
    with_text_measures,
)
from reelcast.llm.labelled import (
    Calibration,
    LabelledSample,
    resolve_labels,
    sample_labelled_docs,
)
from reelcast.llm.text_cnn import TextCnn
from reelcast.operators.joins import lookup
from reelcast.runtime import SEED

CALIBRATION_FOLDS = 4
THRESHOLD_STEPS = 1000


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and its probability calibration. `network` is None if either class had too few examples."""

    network: TextCnn | None
    calibration: Calibration

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability that the text is toxic.

        The full text is the only input; null or empty text is scored like out-of-vocabulary text.
        The model's size is bounded by the training sample. It is broadcast, so no shuffle is required.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        return with_text_measures(
            docs,
            lambda texts: [broadcast_model.value.probabilities(texts)],
            "score double",
        )

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return the calibrated toxicity probability of each UTF-8 text."""
        return self.calibration(
            self.network.margins(texts) if self.network else np.zeros(len(texts))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    max_rows: int = 12_000,
    max_bytes: int = 32 << 20,
    seed: int = SEED,
) -> ToxicityModel:
    """Train and calibrate a model on a labelled sample capped at `max_rows` texts and `max_bytes` in total.

    `labels` must contain `doc_id` and `column`, where 1 means toxic. If either class has fewer than two
    examples, the model predicts a constant: the smoothed toxic rate, or 0.5 if the sample is empty.
    """
    return fit_toxicity_on_sample(
        sample_labelled_docs(
            docs, resolve_labels(labels, column), max_rows, max_bytes, seed
        ),
        seed,
    )


def fit_toxicity_on_sample(sample: LabelledSample, seed: int = SEED) -> ToxicityModel:
    """Fit the calibration using a 75/25 train/holdout split, then retrain the network on the full sample."""
    if np.bincount(sample.labels, minlength=2).min() < 2:
        return ToxicityModel(None, Calibration.fit(np.zeros(len(sample.texts)), sample))
    is_holdout = sample.folds(CALIBRATION_FOLDS) == 1
    train = sample.where(~is_holdout)
    holdout = sample.where(is_holdout)
    calibration = Calibration.fit(
        TextCnn.train(train.texts, train.labels, seed).margins(holdout.texts), holdout
    )
    return ToxicityModel(TextCnn.train(sample.texts, sample.labels, seed), calibration)


def tune_language_thresholds(
    scored: DataFrame,
    labels: DataFrame,
    default: float,
    column: str = "toxic",
    min_examples: int = 20,
) -> DataFrame:
    """Return the `threshold` on `score` that maximizes `f1` over all labelled documents of each `lang`.

    Ties are broken by the threshold closest to `default`. A null `lang` is treated as its own
    language. Languages with fewer than `min_examples` documents in either class are omitted.
    """
    labelled = scored.select("doc_id", "lang", "score").join(
        resolve_labels(labels, column), "doc_id"
    )
    score_bins = labelled.groupBy(
        "lang", F.floor(F.col("score") * THRESHOLD_STEPS).alias("step")
    ).agg(F.count("*").alias("n"), F.sum("label").alias("n_toxic"))
    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(F.desc("step"))
    n_toxic = F.sum("n_toxic").over(lang_window)
    n_total = F.sum("n").over(lang_window)
    # All thresholds between the next lower non-empty bin and this one flag the same documents.
    min_threshold = (F.lead("step", default=-1).over(desc_window) + 1) / THRESHOLD_STEPS
    candidates = score_bins.select(
        "lang",
        F.greatest(
            min_threshold, F.least(F.lit(default), F.col("step") / THRESHOLD_STEPS)
        ).alias("threshold"),
        (
            2
            * F.sum("n_toxic").over(desc_window)
            / (F.sum("n").over(desc_window) + n_toxic)
        ).alias("f1"),
        F.least(n_toxic, n_total - n_toxic).alias("n_examples"),
    )
    sort_key = F.struct(-F.col("f1"), F.abs(F.col("threshold") - default), "threshold")
    return deduplicate_by_key(
        candidates.where(F.col("n_examples") >= min_examples), "lang", sort_key
    ).drop("n_examples")


def flag_toxic(scored: DataFrame, thresholds: DataFrame, default: float) -> DataFrame:
    """Add `threshold` (looked up by `lang`, falling back to `default`) and `flagged` (`score` >= `threshold`)."""
    lang_thresholds = thresholds.select(
        null_safe_key(F.col("lang")).alias("language"), "threshold"
    )
    rows = scored.select(
        F.struct("*").alias("row"), null_safe_key(F.col("lang")).alias("language")
    )
    stored_thresholds = ScratchDir(scored.sparkSession, "thresholds").store(
        lang_thresholds
    )
    joined = lookup(
        rows, stored_thresholds, ["language"], spread_by=["row.doc_id"]
    ).fillna(default, ["threshold"])
    return flatten_row_struct(
        joined.select(
            "row",
            "threshold",
            (F.col("row.score") >= F.col("threshold")).alias("flagged"),
        )
    )

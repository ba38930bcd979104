"""A text quality classifier that compares compressed sizes under two zstandard dictionaries."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from reelcast.llm.columns import with_text_measures
from reelcast.llm.labelled import (
    Calibration,
    LabelledSample,
    resolve_labels,
    sample_labelled_docs,
)
from reelcast.runtime import SEED

DICTIONARY_BYTES = 1 << 18
# Compress in independent blocks, because the dictionary has little effect beyond the start of a long input.
BLOCK_BYTES = 1024
COMPRESSION_LEVEL = 3
# Smooth each margin with a prior worth this many bytes of typical text, because very short texts are noisy.
PRIOR_BYTES = 48
CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries for bad and good text, and a calibration from compression margin to probability."""

    dictionaries: tuple[bytes, bytes]
    typical_margin: float
    calibration: Calibration

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `margin` (bytes saved per input byte by the good dictionary relative to the bad one) and `score`.

        The score is the probability that the text is good. It depends only on the text, which is not truncated, so
        identical texts get identical scores. Null or empty texts get the typical margin, and empty input returns
        no rows. Existing columns with the same names are overwritten. No shuffle is required.
        """
        return with_text_measures(docs, self.measures, "margin double, score double")

    def measures(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the margins and scores of UTF-8 encoded texts."""
        margins = _smoothed_margins(
            _compression_savings(self.dictionaries, texts), texts, self.typical_margin
        )
        return [margins, self.calibration(margins)]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "quality",
    max_rows: int = 10_000,
    max_bytes: int = 24 << 20,
    seed: int = SEED,
) -> QualityModel:
    """Train and calibrate the model on a labelled sample capped at `max_rows` texts and `max_bytes` in total.

    `labels` must contain `doc_id` and `column`, where 1 means good. If only one class is present, every
    text is assigned that class; with no labels, every score is 0.5.

    If a class's texts fit in twice `DICTIONARY_BYTES`, they are used directly as its dictionary, because
    zstandard's trainer fails on very small inputs. Otherwise the trainer selects the most useful passages.
    """
    return fit_quality_on_sample(
        sample_labelled_docs(
            docs, resolve_labels(labels, column), max_rows, max_bytes, seed
        )
    )


def fit_quality_on_sample(sample: LabelledSample) -> QualityModel:
    """Fit the model on an existing sample, calibrating on out-of-fold margins."""
    if len(set(sample.labels)) < 2:
        return QualityModel(
            (b"", b""), 0.0, Calibration.fit(np.zeros(len(sample.texts)), sample)
        )
    savings = np.zeros(len(sample.texts))
    folds = sample.folds(CALIBRATION_FOLDS)
    for is_held_out in (folds == fold for fold in range(CALIBRATION_FOLDS)):
        savings[is_held_out] = _compression_savings(
            _train_dictionaries(sample.where(~is_held_out)),
            sample.where(is_held_out).texts,
        )
    savings_per_byte = savings / np.maximum([len(text) for text in sample.texts], 1)
    typical_margin = float(
        np.quantile(
            savings_per_byte, 0.5, weights=sample.weights, method="inverted_cdf"
        )
    )
    calibration = Calibration.fit(
        _smoothed_margins(savings, sample.texts, typical_margin), sample
    )
    return QualityModel(_train_dictionaries(sample), typical_margin, calibration)


def _split_into_blocks(text: bytes) -> list[bytes]:
    return [
        text[start : start + BLOCK_BYTES] for start in range(0, len(text), BLOCK_BYTES)
    ]


def _train_dictionaries(sample: LabelledSample) -> tuple[bytes, bytes]:
    """Train one dictionary per class, excluding lines found in both, which would favor whichever dictionary kept them."""
    bad_texts, good_texts = (
        [text.split(b"\n") for text in sample.where(sample.labels == label).texts]
        for label in (0, 1)
    )
    shared_lines = set(chain.from_iterable(bad_texts)).intersection(
        chain.from_iterable(good_texts)
    )

    def build_dictionary(split_texts: list[list[bytes]]) -> bytes:
        texts = [
            b"\n".join(line for line in lines if line not in shared_lines)
            for lines in split_texts
        ]
        if sum(map(len, texts)) <= 2 * DICTIONARY_BYTES:
            return b"\n".join(texts)
        blocks = [block for text in texts for block in _split_into_blocks(text)]
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, blocks, k=200, d=8, level=COMPRESSION_LEVEL
        ).as_bytes()

    return build_dictionary(bad_texts), build_dictionary(good_texts)


@lru_cache(4)
def _make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    )


def _compression_savings(
    dictionaries: tuple[bytes, bytes], texts: list[bytes]
) -> np.ndarray:
    blocks_per_text = [_split_into_blocks(text) for text in texts]
    bad_sizes, good_sizes = (
        np.array(
            [
                sum(map(len, map(compressor.compress, blocks)))
                for blocks in blocks_per_text
            ],
            float,
        )
        for compressor in map(_make_compressor, dictionaries)
    )
    return bad_sizes - good_sizes


def _smoothed_margins(
    savings: np.ndarray, texts: list[bytes], typical_margin: float
) -> np.ndarray:
    return (savings + PRIOR_BYTES * typical_margin) / (
        np.array([len(text) for text in texts]) + PRIOR_BYTES
    )

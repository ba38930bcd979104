"""A small convolutional text classifier (Kim, 2014) over hashed words, in NumPy."""

from __future__ import annotations

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from reelcast.llm.labelled import sigmoid
from reelcast.llm.words import Words, mix, sizes_to_offsets, expand_ranges

DIMENSIONS = 16
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 16
STEM_BYTES = 6
BLOCK_WORDS = 1 << 12

# Initialization: each bucket's class evidence is soft-thresholded at chance level and shrunk if the bucket is rare.
MIN_DOCUMENTS = 2
PRIOR_DOCUMENTS = 5
CHANCE_DEVIATIONS = 2
EVIDENCE_SCALE = 4
EMBEDDING_NOISE, FILTER_NOISE = 0.05, 0.1

BATCH_DOCUMENTS = 32
MIN_STEPS = 300
EPOCHS = 2
FILTER_RATE, EMBEDDING_RATE = 0.05, 2.0
WORD_DROPOUT = 0.25

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return two 32-bit hash buckets per word (full word and stem) and the offsets of the texts.

    Case and ASCII punctuation are ignored. Each text is right-padded with bucket 0 by the maximum
    filter width, so that no filter covers words from two texts.
    """
    words = Words(
        [
            text.decode(errors="replace")
            .lower()
            .encode()
            .translate(_PUNCTUATION_TO_SPACE)
            for text in texts
        ]
    )
    offsets = sizes_to_offsets(words.counts + _MAX_FILTER_WIDTH)
    buckets = np.zeros((2, offsets[-1]), np.uint32)
    positions = expand_ranges(offsets[:-1], words.counts)
    buckets[0, positions] = words.hashes() >> 32
    buckets[1, positions] = mix(words.hashes(STEM_BYTES)) >> 32
    return buckets, offsets


@dataclass
class TextCnn:
    """Text CNN with embeddings, filters of several widths, global max pooling and a linear output layer.

    Only `buckets` seen in training have their own row in `embeddings`; out-of-vocabulary buckets share
    the last row, which is all zeros. Narrower filters are zero-padded to the maximum width.
    """

    buckets: pd.Index
    embeddings: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    output: np.ndarray

    def margins(self, texts: list[bytes]) -> np.ndarray:
        """Return the log odds of label 1 for each text, assuming balanced classes."""
        buckets, offsets = hash_words(texts)
        rows = self.rows_of(buckets)
        pooled = np.full((len(self.biases), len(texts)), -np.inf, self.filters.dtype)
        for start in range(0, offsets[-1], BLOCK_WORDS):
            end = min(start + BLOCK_WORDS, offsets[-1])
            feature_maps = self._responses(rows, offsets, start, end)
            text_slice = slice(
                np.searchsorted(offsets, start, "right") - 1,
                np.searchsorted(offsets, end),
            )
            block_max = np.maximum.reduceat(
                feature_maps, np.maximum(offsets[text_slice] - start, 0), axis=1
            )
            pooled[:, text_slice] = np.maximum(pooled[:, text_slice], block_max)
        return (
            np.maximum(pooled.T + self.biases, 0) @ self.output[:-1].astype(float)
            + self.output[-1]
        )

    @classmethod
    def train(cls, texts: list[bytes], labels: np.ndarray, seed: int) -> TextCnn:
        """Train by minimizing log loss over class-balanced mini-batches. Both classes must be present."""
        rng = np.random.default_rng(seed)
        buckets = [
            hashes
            for start in range(0, len(texts), 256)
            for hashes in _hash_words_per_text(texts[start : start + 256])
        ]
        model = cls._initial(buckets, labels, rng)
        rows = [model.rows_of(hashes).astype(np.int32) for hashes in buckets]
        indices_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
        adagrad_sums = [
            np.full_like(weights, 1e-2)
            for weights in (model.filters, model.biases, model.output)
        ]
        for _ in range(max(MIN_STEPS, EPOCHS * len(texts) // BATCH_DOCUMENTS)):
            batch = np.concatenate(
                [
                    rng.choice(indices, BATCH_DOCUMENTS // 2)
                    for indices in indices_by_label
                ]
            )
            batch_rows = np.concatenate([rows[i] for i in batch], axis=1)
            batch_rows[:, rng.random(batch_rows.shape[1]) < WORD_DROPOUT] = -1
            offsets = sizes_to_offsets([rows[i].shape[1] for i in batch])
            *grads, (active_rows, embedding_grads) = model.gradients(
                batch_rows, offsets, labels[batch]
            )
            for weights, grad, adagrad_sum in zip(
                (model.filters, model.biases, model.output), grads, adagrad_sums
            ):
                adagrad_sum += grad**2
                weights -= FILTER_RATE * grad / np.sqrt(adagrad_sum)
            np.subtract.at(
                model.embeddings, active_rows, EMBEDDING_RATE * embedding_grads
            )
            model.embeddings[-1] = 0
        return model

    def gradients(
        self, rows: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> list:
        """Return mean log loss gradients for filters, biases and output, then for embeddings as (rows, gradients)."""
        feature_maps = self._responses(rows, offsets, 0, offsets[-1])
        max_positions = np.stack(
            [
                start + feature_maps[:, start:end].argmax(axis=1)
                for start, end in pairwise(offsets)
            ]
        )
        features = np.maximum(
            feature_maps[np.arange(len(feature_maps)), max_positions] + self.biases, 0
        )
        logit_grads = (
            sigmoid(features @ self.output[:-1] + self.output[-1]) - labels
        ) / len(labels)
        pooled_grads = np.outer(logit_grads, self.output[:-1]) * (features > 0)
        active_rows = rows[:, max_positions[..., None] + np.arange(_MAX_FILTER_WIDTH)]
        windows = (
            self.embeddings[active_rows].sum(axis=0).reshape(*max_positions.shape, -1)
        )
        filter_grads = (
            np.einsum("tf,tfw->fw", pooled_grads, windows) * _build_filter_masks()
        )
        embedding_grads = (
            (pooled_grads[..., None] * self.filters)
            .reshape(-1, DIMENSIONS)
            .astype(self.embeddings.dtype)
        )
        sparse_grads = active_rows.ravel(), np.tile(embedding_grads, (len(rows), 1))
        return [
            filter_grads,
            pooled_grads.sum(axis=0),
            np.append(logit_grads @ features, logit_grads.sum()),
            sparse_grads,
        ]

    def rows_of(self, buckets: np.ndarray) -> np.ndarray:
        """Return the embedding row index of each bucket."""
        return self.buckets.get_indexer(buckets.ravel()).reshape(buckets.shape)

    def _responses(
        self, rows: np.ndarray, offsets: np.ndarray, start: int, end: int
    ) -> np.ndarray:
        """Compute each filter's feature map for the windows starting at word positions [`start`, `end`)."""
        vectors = np.zeros(
            (end - start + _MAX_FILTER_WIDTH - 1, DIMENSIONS), self.embeddings.dtype
        )
        for indices in rows[:, start : end + _MAX_FILTER_WIDTH - 1]:
            vectors[: len(indices)] += self.embeddings.take(indices, axis=0)
        windows = sliding_window_view(vectors.ravel(), _MAX_FILTER_WIDTH * DIMENSIONS)[
            ::DIMENSIONS
        ]
        feature_maps = self.filters @ np.ascontiguousarray(windows).T
        cross_text_starts = (
            offsets[1:, None] - np.arange(1, _MAX_FILTER_WIDTH)
        ).ravel()
        feature_maps[
            :,
            cross_text_starts[(cross_text_starts >= start) & (cross_text_starts < end)]
            - start,
        ] = -np.inf
        return feature_maps

    @classmethod
    def _initial(
        cls, buckets: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator
    ) -> TextCnn:
        """Initialize one embedding dimension per bucket from its naive Bayes evidence (following Li et al., 2017).

        Max pooling backpropagates to only one window per text, so random initialization would be very
        slow to find the few discriminative words in long texts. Buckets use different dimensions,
        each with its own filters, so that evidence from several discriminative words accumulates.
        """
        unique_buckets = [np.unique(hashes[hashes > 0]) for hashes in buckets]
        vocab, doc_freq = np.unique(np.concatenate(unique_buckets), return_counts=True)
        positive_buckets = np.sort(
            np.concatenate([unique_buckets[i] for i in np.flatnonzero(labels)])
        )
        positive_freq = np.searchsorted(
            positive_buckets, vocab, "right"
        ) - np.searchsorted(positive_buckets, vocab)
        prior = (len(positive_buckets) + 1) / (doc_freq.sum() + 2)
        is_frequent = doc_freq >= MIN_DOCUMENTS
        embeddings = rng.normal(0, EMBEDDING_NOISE, (is_frequent.sum() + 1, DIMENSIONS))
        residual = positive_freq - prior * doc_freq
        threshold = CHANCE_DEVIATIONS * np.sqrt(doc_freq * prior * (1 - prior))
        evidence = (
            (residual - residual.clip(-threshold, threshold))
            / (doc_freq + PRIOR_DOCUMENTS)
            / (1 - prior)
        )
        embeddings[np.arange(is_frequent.sum()), vocab[is_frequent] % DIMENSIONS] += (
            EVIDENCE_SCALE * evidence[is_frequent]
        )
        embeddings[-1] = 0
        n_filters = len(_build_filter_masks())
        filters = np.tile(
            np.eye(DIMENSIONS)[np.arange(n_filters) % DIMENSIONS], _MAX_FILTER_WIDTH
        )
        filters += rng.normal(0, FILTER_NOISE, filters.shape)
        biases = -rng.uniform(0, 0.5, n_filters)
        weights = (
            embeddings,
            filters * _build_filter_masks(),
            biases,
            np.zeros(len(filters) + 1),
        )
        return cls(
            pd.Index(vocab[is_frequent]),
            *(array.astype(np.float32) for array in weights),
        )


def _hash_words_per_text(texts: list[bytes]) -> list[np.ndarray]:
    buckets, offsets = hash_words(texts)
    return np.split(buckets, offsets[1:-1], axis=1)


def _build_filter_masks() -> np.ndarray:
    """Return a boolean mask per filter, selecting its inputs from a flattened maximum-width window."""
    return (
        np.arange(_MAX_FILTER_WIDTH * DIMENSIONS)
        < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None] * DIMENSIONS
    )

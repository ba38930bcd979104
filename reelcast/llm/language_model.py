"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), to score texts by perplexity.

Spark counts every n-gram in the corpus, without pruning. The highest order is counted from the text,
and each lower order is derived from the one above it. All counts are sums keyed by n-gram, so frequent
words and contexts do not cause skew. Each order is stored as sorted hash arrays, which the scoring tasks
memory-map, so scoring needs no shuffle. Orders too large to replicate to every executor stay sharded,
and lookup keys are shuffled to their shards instead; the scores are the same. A large corpus is
aggregated and scored in sequential waves, each of which frees its disk space for the next.

Texts are tokenized into ASCII-lowercased words, followed by one end token.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelcast.llm.cluster import ScratchDir, lean_actions, shard_count
from reelcast.llm.columns import (
    text_key,
    flatten_row_struct,
    text_or_empty,
    with_text_measures,
)
from reelcast.llm.counting import PACKED_SCHEMA, ShardedSum, KeyedSums, hash_keys
from reelcast.llm.excerpts import Bundle, LookupSlice, Wave, split_into_waves
from reelcast.llm.hash_arrays import HashArrays, open_folder
from reelcast.llm.words import Words, sizes_to_offsets, expand_ranges, iter_text_chunks
from reelcast.operators.joins import salted_join
from reelcast.runtime import ship_package_to_workers

TOKENS_PER_SHARD = 1_000_000
COUNTING_CHUNK_BYTES = 6 << 20
SCORING_CHUNK_BYTES = 2 << 20
# Maximum total entries (about 5 GB) in the tables that every executor memory-maps in full.
MAX_MAPPED_ENTRIES = 1_000_000_000
# Discounts for n-gram counts of 1, 2 and 3+, used when the corpus is too small or atypical to estimate them.
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]

_END_HASH = np.uint64(0)
_START_ID, _FIRST_WORD_ID = 1, 2
# Each n-gram row holds its adjusted count. Below the highest order, it also holds the number of distinct
# following tokens with counts of 1, 2 and 3+, and the total count of the 3+ group.
_ROW_WIDTH = 5
_SCORE_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, perplexity double"
)
_COUNTS_OF_COUNTS = ["n1", "n2", "n3", "n4", "n_types", "total"]


@dataclass(frozen=True)
class LanguageModel:
    """Table locations and global statistics of a fitted model. Per-order lists start with unigrams."""

    vocabulary: HashArrays
    ngrams: list[HashArrays]
    discounts: list[list[float]]
    empty_context: list[int]
    n_tokens: int
    n_types: int
    n_ngrams: list[int] | None = None

    def score(self, docs: DataFrame, smoothing: float = 0.1) -> DataFrame:
        """Add `score`, the log10 probability of the whole text, and its per-token `perplexity`.

        Also adds `n_tokens`, `n_known` (tokens seen in training) and `base_score`, the log10 probability
        under a unigram model with additive `smoothing`. A null or empty text is scored as a single end token,
        and all unknown words share one vocabulary entry. Texts are never truncated, duplicate rows get the
        same scores, empty input returns no rows, and existing columns with these names are overwritten.

        The vocabulary and lowest orders are memory-mapped by every task, as far as they fit `MAX_MAPPED_ENTRIES`.
        Each executor keeps a local copy unless they are on a mounted file system. The remaining tables stay
        sharded, at the cost of shuffling the lookups.
        """
        tables = [self.vocabulary, *self.ngrams]
        sizes = self.n_ngrams or [self.n_tokens] * len(self.ngrams)
        n_mapped = sum(
            total <= MAX_MAPPED_ENTRIES for total in accumulate([self.n_types, *sizes])
        )
        for table in tables[:n_mapped]:
            table.distribute(docs.sparkSession)
        if n_mapped < len(tables):
            return self._score_by_excerpts(docs, smoothing, tables[n_mapped:])
        return with_text_measures(
            docs,
            partial(self._scores, smoothing),
            _SCORE_SCHEMA,
            chunk_bytes=SCORING_CHUNK_BYTES,
        )

    @staticmethod
    def load(folder: str) -> LanguageModel:
        """Load the model most recently saved to `folder`."""
        fs, path = open_folder(folder)
        with fs.open_input_stream(f"{path}/model.json") as stream:
            metadata = json.loads(stream.read())
        ngrams = [HashArrays(**table) for table in metadata.pop("ngrams")]
        return LanguageModel(
            HashArrays(**metadata.pop("vocabulary")), ngrams, **metadata
        )

    def _score_by_excerpts(
        self, docs: DataFrame, smoothing: float, sharded_tables: list[HashArrays]
    ) -> DataFrame:
        """Score each bundle of distinct texts using its own lookup slices of `sharded_tables`."""
        ship_package_to_workers(docs.sparkSession)
        scratch = ScratchDir(docs.sparkSession, "excerpts")
        schema = f"key binary, {_SCORE_SCHEMA}"
        column_names = StructType.fromDDL(schema).names
        tables_by_order = {
            length: table
            for length, table in enumerate(self.ngrams, 1)
            if table in sharded_tables
        }

        def get_ngram_lookup_keys(bundle: Bundle) -> Iterator[np.ndarray]:
            return map(
                _Tokens(
                    bundle.texts, bundle.view_of(self.vocabulary), len(self.ngrams)
                ).ngram_hashes,
                tables_by_order,
            )

        def score_bundle(bundle: Bundle) -> pa.Table:
            vocabulary, *ngrams = map(bundle.view_of, [self.vocabulary, *self.ngrams])
            scores = replace(self, vocabulary=vocabulary, ngrams=ngrams)._scores(
                smoothing, bundle.texts
            )
            return pa.table([bundle.rows["key"], *scores], names=column_names)

        def score_wave(wave: Wave) -> DataFrame:
            wave = (
                _with_vocabulary(wave, self.vocabulary)
                if self.vocabulary in sharded_tables
                else wave
            )
            return scratch.store(
                wave.fetching(
                    list(tables_by_order.values()), get_ngram_lookup_keys
                ).apply(score_bundle, schema)
            )

        scores = reduce(
            DataFrame.union,
            map(
                score_wave, split_into_waves(docs.select(text_or_empty().alias("text")))
            ),
        )
        keyed_docs = docs.select(F.struct("*").alias("row"), text_key().alias("key"))
        hashable_cols = [
            F.col("row")[name] for name, dtype in docs.dtypes if "map<" not in dtype
        ]
        return flatten_row_struct(
            salted_join(keyed_docs, scores, ["key"], hashable_cols, "left").drop("key")
        )

    def _scores(self, smoothing: float, texts: list[bytes]) -> list[np.ndarray]:
        tokens = _Tokens(texts, self.vocabulary, len(self.ngrams))
        probs = np.full(len(tokens.places), 1 / (self.n_types + 1))
        contexts = np.array([self.empty_context])
        context_idx = np.zeros(len(tokens.places), np.int64)
        for length, (table, discounts) in enumerate(
            zip(self.ngrams, self.discounts), 1
        ):
            _, n1, n2, n3_plus, n3_plus_total = contexts.T
            totals = (n1 + 2 * n2 + n3_plus_total)[context_idx]
            backoff_mass = (
                discounts[0] * n1 + discounts[1] * n2 + discounts[2] * n3_plus
            )[context_idx]
            rows, row_idx = table.lookup(tokens.ngram_hashes(length))
            discounted_counts = (
                rows[:, 0] - np.array([0, *discounts])[np.minimum(rows[:, 0], 3)]
            )
            np.divide(
                discounted_counts[row_idx[tokens.places]] + backoff_mass * probs,
                totals,
                out=probs,
                where=totals > 0,
            )
            contexts = rows
            context_idx = row_idx[tokens.places - 1]
        unigram_probs = (tokens.counts + smoothing) / (
            self.n_tokens + smoothing * (self.n_types + 1)
        )
        sum_per_text = partial(
            np.add.reduceat, indices=sizes_to_offsets(tokens.sizes)[:-1]
        )
        scores = sum_per_text(np.log10(probs))
        n_known = sum_per_text((tokens.counts > 0).astype(np.int64))
        return [
            tokens.sizes,
            n_known,
            sum_per_text(np.log10(unigram_probs)),
            scores,
            10 ** (-scores / tokens.sizes),
        ]


def fit_language_model(
    docs: DataFrame, order: int = 3, folder: str | None = None
) -> LanguageModel:
    """Fit a model on all texts, including duplicates, and save it to a shared `folder` (default: a new one).

    On empty input, the model contains only the unknown word, with probability 1.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = docs.sparkSession
    texts = docs.select(text_or_empty().alias("text"))
    ship_package_to_workers(spark)
    folder = str(folder or ScratchDir(spark, "language-model").root)
    vocabulary, n_tokens, n_types = _count_words(texts, folder)
    n_shards = shard_count(spark, n_tokens, TOKENS_PER_SHARD)
    ngrams = [
        HashArrays.create(
            folder,
            f"{length}-grams",
            n_shards,
            _ROW_WIDTH if length < order else 1,
            compact=length > 1,
        )
        for length in range(1, order + 1)
    ]
    _count_ngrams(texts, vocabulary, ngrams, mapped=n_types <= MAX_MAPPED_ENTRIES)
    count_stats = _counts_of_counts(spark, ngrams)
    n1, n2, _, _, n_unigrams, total = count_stats[0]
    empty_context = [0, n1, n2, n_unigrams - n1 - n2, total - n1 - 2 * n2]
    discounts = [_discounts(row[:4]) for row in count_stats]
    n_ngrams = [row[4] for row in count_stats]
    model = LanguageModel(
        vocabulary, ngrams, discounts, empty_context, n_tokens, n_types, n_ngrams
    )
    fs, path = open_folder(folder)
    with fs.open_output_stream(f"{path}/model.json") as stream:
        stream.write(json.dumps(asdict(model), indent=1).encode())
    return model


def _token_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words = Words([text.lower() for text in texts])
    return np.insert(words.hashes(), words.offsets[1:], _END_HASH), words.counts + 1


class _Tokens:
    """Token `ids` of texts, each left-padded with `order - 1` start tokens. `places` indexes the non-padding tokens."""

    def __init__(
        self, texts: list[bytes], vocabulary: HashArrays | LookupSlice, order: int
    ):
        hashes, self.sizes = _token_hashes(texts)
        rows, row_idx = vocabulary.lookup(hashes)
        offsets = sizes_to_offsets(self.sizes + order - 1)
        self.places = expand_ranges(offsets[:-1] + order - 1, self.sizes)
        self.counts = rows[:, 0][row_idx]
        self.ids = np.full(offsets[-1], _START_ID)
        self.ids[self.places] = rows[:, 1][row_idx]

    def ngram_hashes(self, length: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each position in `ids`."""
        return hash_keys([np.roll(self.ids, lag) for lag in reversed(range(length))])


def _with_vocabulary(wave: Wave, vocabulary: HashArrays) -> Wave:
    """Fetch the vocabulary slice that each bundle needs."""
    return wave.fetching([vocabulary], lambda bundle: [_token_hashes(bundle.texts)[0]])


def _count_words(texts: DataFrame, folder: str) -> tuple[HashArrays, int, int]:
    """Write each token's count and id. Return the vocabulary table and the total and distinct token counts."""
    spark = texts.sparkSession
    n_shards = shard_count(
        spark,
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0,
        4 * COUNTING_CHUNK_BYTES,
    )
    vocabulary = HashArrays.create(folder, "words", n_shards, 2)
    counter = ShardedSum(n_shards, key_type=np.uint64)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, chunk in iter_text_chunks(batch["text"], COUNTING_CHUNK_BYTES):
                hashes, counts = np.unique(_token_hashes(chunk)[0], return_counts=True)
                yield counter.deal([hashes], [counts])

    def write_vocabulary_shard(shard: int, sums: KeyedSums) -> pa.Table:
        # Interleave the per-shard frequency ranks so common words get small ids, which pack well.
        counts = sums.values[0]
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        vocabulary.write(
            shard, sums.hashes, [counts, _FIRST_WORD_ID + ranks * n_shards + shard]
        )
        return pa.table({"n_tokens": [counts.sum()], "n_types": [len(counts)]})

    shard_stats = counter.gather(
        texts.mapInArrow(count_batches, PACKED_SCHEMA),
        write_vocabulary_shard,
        "n_tokens long, n_types long",
    )
    with lean_actions(spark):
        ((n_tokens, n_types),) = shard_stats.groupBy().sum().fillna(0).collect()
    return vocabulary, n_tokens, n_types


def _count_ngrams(
    texts: DataFrame, vocabulary: HashArrays, ngrams: list[HashArrays], mapped: bool
) -> None:
    """Populate the n-gram tables, highest order first. If `mapped`, executors memory-map the full vocabulary."""
    order, n_shards = len(ngrams), ngrams[0].n_shards

    def count_highest_order(
        chunk: list[bytes], vocab_view: HashArrays | LookupSlice, copies: np.ndarray
    ) -> pa.RecordBatch:
        tokens = _Tokens(chunk, vocab_view, order)
        keys = [tokens.ids[tokens.places - lag] for lag in reversed(range(order))]
        return ShardedSum(n_shards, order).deal(keys, [np.repeat(copies, tokens.sizes)])

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, chunk in iter_text_chunks(batch["text"], COUNTING_CHUNK_BYTES):
                yield count_highest_order(
                    chunk, vocabulary, np.ones(len(chunk), np.uint8)
                )

    def count_bundle(bundle: Bundle) -> pa.Table:
        return pa.table(
            count_highest_order(
                bundle.texts,
                bundle.view_of(vocabulary),
                bundle.rows["copies"].to_numpy(),
            )
        )

    if mapped:
        vocabulary.distribute(texts.sparkSession)
        partial_counts = [texts.mapInArrow(count_batches, PACKED_SCHEMA)]
    else:
        partial_counts = [
            _with_vocabulary(wave, vocabulary).apply(count_bundle, PACKED_SCHEMA)
            for wave in split_into_waves(texts)
        ]
    for length in range(order, 0, -1):
        write_shard = partial(_store_ngram_shard, ngrams[length - 1])
        partial_counts = ShardedSum(n_shards, length).gather_in_waves(
            partial_counts, write_shard, PACKED_SCHEMA
        )
    for wave in partial_counts:
        with lean_actions(texts.sparkSession):
            wave.count()


def _store_ngram_shard(table: HashArrays, shard: int, sums: KeyedSums) -> pa.Table:
    """Write a shard and return its continuation counts and context statistics for the next lower order."""
    table.write(shard, sums.hashes, sums.values)
    if len(sums.keys) == 1:
        return pa.schema({"shard": pa.int64(), "block": pa.binary()}).empty_table()
    is_observed = sums.values[0] > 0
    keys = [column[is_observed] for column in sums.keys]
    counts = sums.values[0][is_observed]
    zeros = np.zeros(len(counts), np.uint8)
    lower_counter = ShardedSum(table.n_shards, len(keys) - 1)
    continuations = lower_counter.deal(
        keys[1:], [zeros + 1, zeros, zeros, zeros, zeros], shard
    )
    contexts = lower_counter.deal(
        keys[:-1],
        [zeros, counts == 1, counts == 2, counts > 2, counts * (counts > 2)],
        shard,
    )
    return pa.Table.from_batches([continuations, contexts])


def _counts_of_counts(spark: SparkSession, ngrams: list[HashArrays]) -> list[list[int]]:
    """Return, per order, the number of n-grams with each count from 1 to 4, the distinct count and the total count."""

    def summarise_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for length, table in enumerate(ngrams):
                rows, freqs = table.value_counts(shard)
                counts = rows[:, 0]
                stats = [
                    length,
                    *(freqs @ (counts == n) for n in range(1, 5)),
                    freqs @ (counts > 0),
                    freqs @ counts,
                ]
                yield pa.record_batch(
                    [[int(stat)] for stat in stats],
                    names=["length", *_COUNTS_OF_COUNTS],
                )

    schema = ", ".join(f"{name} long" for name in ["length", *_COUNTS_OF_COUNTS])
    totals = (
        spark.range(ngrams[0].n_shards)
        .mapInArrow(summarise_shards, schema)
        .groupBy("length")
        .sum(*_COUNTS_OF_COUNTS)
    )
    return [list(row[1:]) for row in sorted(totals.collect())]


def _discounts(count_freqs: list[int]) -> list[float]:
    if not all(count_freqs):
        return FALLBACK_DISCOUNTS
    ratio = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
    discounts = [
        count - (count + 1) * ratio * count_freqs[count] / count_freqs[count - 1]
        for count in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS

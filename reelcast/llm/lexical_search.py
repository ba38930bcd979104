"""Exact top-k search with an integer form of BM25, using bit-sliced Bloom signatures.

Signatures can only overestimate term presence and frequency, so a weighted sum of slices is an upper
bound on each document's score. A search first rescores the few documents with the highest bounds from
their full text. The k-th best of those scores is the pruning threshold: a document with a lower bound
cannot be in the top k. All other documents are rescored, so the result matches an exhaustive search.

Given N documents with at least one term and L terms in total, a term with document frequency df has weight
`w = floor(1000 ln((2N + 2) / (2 df + 1)))`. A document of n terms has length norm `m = 100 - b + (b n N) div L`,
and each query term with term frequency tf adds `w ((10^9 tf) div (1000 tf + k1 m))` to its score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass, replace
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcast.llm.cluster import ScratchDir
from reelcast.llm.columns import text_or_empty
from reelcast.llm.signatures import (
    BLOCK_SCHEMA,
    COUNT_LEVELS,
    TERM_PATTERN,
    Terms,
    compute_presence_bitmaps,
    compute_probe_hashes,
    sliced_blocks,
)
from reelcast.llm.words import (
    distinct_per_text,
    sizes_to_offsets,
    expand_ranges,
    iter_text_chunks,
)
from reelcast.operators.joins import lookup
from reelcast.runtime import ship_package_to_workers, create_local_dataframe

# Approximate number of terms per query block. Each block is sent to every task.
BLOCK_TERMS = 50_000
# Number of highest-bound documents rescored per requested result to set the pruning threshold.
SEEDS_PER_RESULT = 4

_MAX_GAIN = 10**6
_TERM_BATCH_SIZE = 256
_SUMMARY_SCHEMA = "checksum string, n_documents long, n_terms long, k1 long, b long"


@dataclass(frozen=True)
class BM25Params:
    """Corpus statistics and BM25 parameters, with `k1` in tenths and `b` in hundredths."""

    n_documents: int
    n_terms: int
    k1: int = 8
    b: int = 90

    def gains(self, counts: np.ndarray, doc_lengths: np.ndarray) -> np.ndarray:
        """Return unweighted term scores for the given term frequencies and document lengths, at most `_MAX_GAIN`."""
        unique_lengths, inverse = np.unique(doc_lengths, return_inverse=True)
        norms = [
            100 - self.b + self.b * length * self.n_documents // self.n_terms
            for length in unique_lengths.tolist()
        ]
        return (
            1000
            * _MAX_GAIN
            * counts
            // (1000 * counts + self.k1 * np.array(norms, np.int64)[inverse])
        )


@dataclass(frozen=True)
class LexicalIndex:
    """A search index over `docs`, with materialized signature `blocks` and a `vocabulary` of `(term, df)`."""

    docs: DataFrame
    blocks: DataFrame
    vocabulary: DataFrame
    scoring: BM25Params

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top `k` documents per `(query_id, text)` as `query_id`, 1-based `rank`, `doc_id` and `score`.

        Only positive scores are returned, so a query may get fewer rows, and a null or empty query gets none.
        Ties are broken by ascending id, nulls last. Query terms are deduplicated, and rows with the same
        `query_id`, including null, form one query. Texts are never truncated, and other columns are
        ignored. Each query block scans the signatures twice and the texts twice, but only candidate
        documents are tokenized.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        scratch = ScratchDir(queries.sparkSession, "search")
        lowercased = F.translate(
            text_or_empty(), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
        )
        tokens = F.regexp_extract_all(lowercased, F.lit(TERM_PATTERN), 0).cast(
            "array<binary>"
        )
        terms = scratch.store(
            queries.select("query_id", F.explode(tokens).alias("term")).distinct()
        )
        known_terms = lookup(
            self.vocabulary,
            terms.select("term").distinct(),
            ["term"],
            spread_by=["term"],
            how="semi",
        )
        idf = F.floor(
            1000 * F.log((2 * self.scoring.n_documents + 2) / (2 * F.col("df") + 1))
        )
        weights = scratch.store(
            known_terms.select("term", idf.alias("weight")).where("weight > 0")
        )
        weighted_terms = lookup(
            terms, weights, ["term"], spread_by=["query_id"], how="inner"
        )
        n_blocks = max(1, math.ceil(terms.count() / BLOCK_TERMS))
        blocks = [
            weighted_terms.where(F.pmod(F.xxhash64("query_id"), F.lit(n_blocks)) == i)
            for i in range(n_blocks)
        ]
        return reduce(
            DataFrame.union, [self._search_block(block, k, scratch) for block in blocks]
        )

    def extended(self, docs: DataFrame) -> LexicalIndex:
        """Return a new index with `docs` appended. Rankings match those of a full rebuild.

        Signatures don't depend on corpus statistics, so only the new texts are read.
        """
        new_index = build_lexical_index(docs, self.scoring.k1, self.scoring.b)
        doc_freqs = (
            self.vocabulary.union(new_index.vocabulary)
            .groupBy("term")
            .agg(F.sum("df").alias("df"))
        )
        scoring = replace(
            self.scoring,
            n_documents=self.scoring.n_documents + new_index.scoring.n_documents,
            n_terms=self.scoring.n_terms + new_index.scoring.n_terms,
        )
        vocabulary = ScratchDir(docs.sparkSession, "signatures").store(doc_freqs)
        return LexicalIndex(
            self.docs.union(new_index.docs),
            self.blocks.union(new_index.blocks),
            vocabulary,
            scoring,
        )

    def save(self, folder: str) -> None:
        """Save the index, without texts, to a new `folder`. The summary is written last so partial saves can't load."""
        summary = create_local_dataframe(
            self.docs.sparkSession,
            [(_checksum(self.docs), *astuple(self.scoring))],
            _SUMMARY_SCHEMA,
        )
        for name, table in {
            "blocks": self.blocks,
            "vocabulary": self.vocabulary,
            "summary": summary,
        }.items():
            table.write.parquet(f"{folder}/{name}", compression="zstd")

    @staticmethod
    def load(docs: DataFrame, folder: str) -> LexicalIndex:
        """Load a saved index. Scans `docs` once to verify the checksum, since stale bounds would miss matches."""
        read_parquet = docs.sparkSession.read.parquet
        keyed_docs = _with_row_key(docs)
        checksum, *params = read_parquet(f"{folder}/summary").first()
        if checksum != _checksum(keyed_docs):
            raise ValueError(f"{folder} is the index of other documents")
        return LexicalIndex(
            keyed_docs,
            read_parquet(f"{folder}/blocks"),
            read_parquet(f"{folder}/vocabulary"),
            BM25Params(*params),
        )

    def _search_block(
        self, weighted_terms: DataFrame, k: int, scratch: ScratchDir
    ) -> DataFrame:
        rows = weighted_terms.toArrow()
        query_ids = (
            rows["query_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        block = _QueryBlock.of(
            query_ids.indices.to_numpy(),
            rows["term"],
            rows["weight"].to_numpy(),
            self.scoring,
        )

        n_seeds = SEEDS_PER_RESULT * k
        bounds = self.blocks.mapInArrow(
            partial(block.highest_bounds, n_seeds), "query long, key long, bound long"
        )
        seeds = scratch.store(
            _top_k_per_query(bounds, n_seeds, F.desc("bound"), "key").select(
                "query", "key"
            )
        )
        thresholds = np.ones(len(query_ids.dictionary), np.int64)
        for row in scratch.store(
            self._best(block, seeds, k, scratch).where(F.col("rank") == k)
        ).collect():
            thresholds[row.query] = row.score
        candidates = self.blocks.mapInArrow(
            partial(block.reaching, thresholds), "query long, key long"
        )

        id_mapping = pa.table(
            {"query": np.arange(len(thresholds)), "query_id": query_ids.dictionary}
        )
        id_mapping_df = F.broadcast(
            weighted_terms.sparkSession.createDataFrame(id_mapping)
        )
        top_k = self._best(block, candidates, k, scratch).join(id_mapping_df, "query")
        return scratch.store(top_k.select("query_id", "rank", "doc_id", "score"))

    def _best(
        self, block: _QueryBlock, candidates: DataFrame, k: int, scratch: ScratchDir
    ) -> DataFrame:
        """Rescore `(query, key)` candidates and return the top `k` per query. Each document is read only once."""
        queries_by_doc = scratch.store(
            candidates.groupBy("key").agg(F.collect_set("query").alias("queries"))
        )
        texts = lookup(
            self.docs, queries_by_doc, ["key"], spread_by=["text"], how="inner"
        ).drop("key")
        scores = texts.mapInArrow(block.rescore, "query long, doc_id long, score long")
        return _top_k_per_query(scores, k, F.desc("score"), F.asc_nulls_last("doc_id"))


def build_lexical_index(
    docs: DataFrame, k1: int = BM25Params.k1, b: int = BM25Params.b
) -> LexicalIndex:
    """Index the full `text` of every row in a materialized table, which must not change while the index is in use.

    Every row is a document, even if its id is null or duplicated. Documents without terms are excluded from
    corpus statistics and results, and empty input gives an index with no matches. Texts are not shuffled.
    """
    if k1 < 0 or not 0 <= b <= 100:
        raise ValueError("k1 must be at least 0, and b from 0 to 100")
    ship_package_to_workers(docs.sparkSession)
    scratch = ScratchDir(docs.sparkSession, "signatures")
    keyed_docs = _with_row_key(docs)
    blocks = scratch.store(
        keyed_docs.drop("doc_id").mapInArrow(sliced_blocks, BLOCK_SCHEMA)
    )
    doc_freqs = keyed_docs.select("text").mapInArrow(
        _count_document_frequencies, "term binary, df long"
    )
    vocabulary = scratch.store(doc_freqs.groupBy("term").agg(F.sum("df").alias("df")))
    totals = (
        blocks.select(F.explode("n_terms").alias("n"))
        .agg(F.count("n"), F.zeroifnull(F.sum("n")))
        .first()
    )
    return LexicalIndex(keyed_docs, blocks, vocabulary, BM25Params(*totals, k1, b))


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Hash `doc_id` into a join `key`. Collisions are harmless: those rows are just rescored together."""
    doc_id = F.col("doc_id").cast("long")
    return docs.select(
        doc_id, F.xxhash64(doc_id).alias("key"), text_or_empty().alias("text")
    )


def _checksum(keyed_docs: DataFrame) -> str:
    """Return an order-independent checksum of all rows."""
    return str(
        keyed_docs.agg(F.sum(F.xxhash64("key", "text").cast("decimal(38)"))).first()[0]
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in iter_text_chunks(batch["text"], 4 << 20):
            terms = Terms(texts)
            encoded = terms.spelled().dictionary_encode()
            distinct_codes = distinct_per_text(
                encoded.indices.to_numpy(), terms.offsets
            )[0]
            yield pa.record_batch(
                {
                    "term": encoded.dictionary.cast(pa.binary()),
                    "df": np.bincount(distinct_codes),
                }
            )


def _top_k_per_query(rows: DataFrame, count: int, *order) -> DataFrame:
    """Return the top `count` rows per query with their `rank`. Spark limits each partition before the shuffle."""
    rank = F.row_number().over(Window.partitionBy("query").orderBy(*order))
    return rows.withColumn("rank", rank).where(F.col("rank") <= count)


@dataclass(frozen=True)
class _QueryBlock:
    """Queries numbered from 0. For query `q`, `codes[offsets[q]:offsets[q + 1]]` indexes `terms` and `weights`."""

    terms: list[bytes]
    weights: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray
    scoring: BM25Params

    @classmethod
    def of(
        cls,
        queries: np.ndarray,
        terms: pa.ChunkedArray,
        weights: np.ndarray,
        scoring: BM25Params,
    ) -> _QueryBlock:
        """Build a block from arrays with one entry per (query, term) pair."""
        encoded = terms.combine_chunks().dictionary_encode()
        codes = encoded.indices.to_numpy()
        term_weights = weights[np.unique(codes, return_index=True)[1]]
        offsets = sizes_to_offsets(np.bincount(queries))
        return cls(
            encoded.dictionary.to_pylist(),
            term_weights,
            codes[np.argsort(queries)],
            offsets,
            scoring,
        )

    def highest_bounds(
        self, count: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the `count` highest upper bounds per query within a partition."""
        top_by_query = {}
        for query, keys, bounds in self._bounds(batches):
            candidates = np.hstack(
                [top_by_query.get(query, np.zeros((2, 0), np.int64)), [keys, bounds]]
            )
            top_by_query[query] = candidates[
                :,
                np.argpartition(-candidates[1], min(count, candidates.shape[1]) - 1)[
                    :count
                ],
            ]
        for query, (keys, bounds) in top_by_query.items():
            yield pa.record_batch(
                {"query": np.full(len(keys), query), "key": keys, "bound": bounds}
            ).filter(bounds > 0)

    def reaching(
        self, thresholds: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield all (query, document) pairs whose upper bound is at least the query's threshold."""
        for query, keys, bounds in self._bounds(batches):
            if len(candidate_keys := keys[bounds >= thresholds[query]]):
                yield pa.record_batch(
                    {
                        "query": np.full(len(candidate_keys), query),
                        "key": candidate_keys,
                    }
                )

    def rescore(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each text's exact score for each of its `queries`, matching terms by value rather than by hash."""
        query_terms = pa.array(self.terms, pa.large_binary())
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"]):
                terms = Terms(texts)
                doc_queries = batch["queries"][rows]
                codes = (
                    pc.index_in(terms.spelled(), query_terms)
                    .fill_null(len(query_terms))
                    .to_numpy()
                )
                per_doc = zip(
                    np.split(codes, terms.offsets[1:-1]), doc_queries, strict=True
                )
                scores = np.concatenate(
                    [
                        self._scores(doc_codes, queries.values.to_numpy())
                        for doc_codes, queries in per_doc
                    ]
                )
                doc_ids = batch["doc_id"][rows].take(doc_queries.value_parent_indices())
                yield pa.record_batch(
                    {"query": doc_queries.flatten(), "doc_id": doc_ids, "score": scores}
                ).filter(scores > 0)

    def _scores(self, doc_codes: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Score one document against `queries`, given its dictionary-encoded terms."""
        codes, counts = np.unique(doc_codes, return_counts=True)
        gains = np.zeros(len(self.terms) + 1, np.int64)
        gains[codes] = self.scoring.gains(counts, np.array([len(doc_codes)]))
        sizes = self.offsets[queries + 1] - self.offsets[queries]
        query_codes = self.codes[expand_ranges(self.offsets[queries], sizes)]
        return np.add.reduceat(
            self.weights[query_codes] * gains[query_codes], sizes_to_offsets(sizes)[:-1]
        )

    @cached_property
    def _probes(self) -> np.ndarray:
        return compute_probe_hashes(self.terms)

    def _bounds(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield document keys and score upper bounds for each signature block and query.

        Each term frequency level adds the maximum extra gain for counts below the next level,
        multiplied by the total weight of the terms present in its slices.
        """
        for block in (row for batch in batches for row in batch.to_struct_array()):
            keys, doc_lengths = (
                block[name].values.to_numpy() for name in ("keys", "n_terms")
            )
            bitmaps = compute_presence_bitmaps(
                block["slices"].as_buffer(), block["width"].as_py(), self._probes
            )
            max_level_gains = self.scoring.gains(
                COUNT_LEVELS[1:, None] - 1, doc_lengths
            )
            gain_deltas = np.diff(max_level_gains, axis=0, prepend=0, append=_MAX_GAIN)
            for query, codes in enumerate(np.split(self.codes, self.offsets[1:])[:-1]):
                weight_sums = np.zeros(gain_deltas.shape, np.int64)
                for start in range(0, len(codes), _TERM_BATCH_SIZE):
                    batch_codes = codes[start : start + _TERM_BATCH_SIZE]
                    bits = np.unpackbits(
                        bitmaps[batch_codes], axis=2, count=len(keys)
                    ).reshape(len(batch_codes), -1)
                    # Weights are below 2^16, so float32 sums are exact at this batch size.
                    batch_sums = self.weights[batch_codes].astype(
                        np.float32
                    ) @ bits.astype(np.float32)
                    weight_sums += batch_sums.astype(np.int64).reshape(
                        gain_deltas.shape
                    )
                yield query, keys, (weight_sums * gain_deltas).sum(axis=0)

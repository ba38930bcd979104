"""Find and remove repeated passages in a corpus using sharded Aho-Corasick automata.

1. Each sliding window of words has an anchor: its minimum shingle hash. Identical windows have
   the same anchor, so partitioning by anchor produces independent shards.
2. Each shard compares the actual words to verify which passages repeat. These are its phrases.
3. Each shard compiles its phrases into an automaton, and the documents are streamed through the automata.
   A text segment is matched only against its anchor's automaton, and skipped if the anchor is unique, so
   the cost scales with corpus size rather than corpus size times the number of automata.

Hashes are used only for routing, never to decide that two passages are equal.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.llm.cluster import ScratchDir, shard_count
from reelcast.llm.columns import (
    deduplicate_by_key,
    text_key,
    flatten_row_struct,
    text_or_empty,
    with_text_measures,
)
from reelcast.llm.words import (
    Words,
    distinct_per_text,
    mark_run_starts,
    reduce_sliding_windows,
    iter_text_chunks,
)
from reelcast.operators.joins import SideTable, salted_join
from reelcast.runtime import ship_package_to_workers

ANCHOR_WORDS = 8
SHARD_BYTES = 6 << 20
WINDOWS_PER_SEGMENT = 128
# To avoid skew, when more than this many texts share an anchor, its windows are sharded by their own hashes.
HOT_ANCHOR_TEXTS = 2000

_LETTERS = 32
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_REMOVAL_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: int, end: int>>"


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that occurs more than once in the corpus.

    All occurrences are removed, including the first and those within one document or in duplicate rows.
    Repeats are detected on the original input. `text` is replaced by the remaining text with its whitespace; null
    texts and texts without repeats are unchanged. Adds or overwrites `n_words` (before removal), `n_removed`
    and `removed` (zero-based, end-exclusive word index ranges).
    Texts are never truncated, ids are ignored, and empty input returns no rows.
    """
    rows = docs.select(F.struct("*").alias("row"), text_key().alias("key"))
    salt_cols = [
        F.col("row")[name] for name, dtype in docs.dtypes if "map<" not in dtype
    ]
    joined = salted_join(rows, locate_repeats(docs, window), ["key"], salt_cols, "left")
    # If the UDF were deterministic, Spark would re-evaluate it, in a second worker per core, for any filter on its result.
    result = F.arrow_udf(_remove_word_ranges, _REMOVAL_SCHEMA).asNondeterministic()(
        F.col("row.text").cast("string"), "found"
    )
    return flatten_row_struct(
        joined.select("row", result.alias("result")).select("row", "result.*")
    )


def locate_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Return the `key` (see `text_key`) and matched word ranges (`found`) of each text that contains repeated phrases."""
    if window < 1:
        raise ValueError("window must be at least 1")
    spark = docs.sparkSession
    ship_package_to_workers(spark)
    scratch = ScratchDir(spark, "repeats")
    segments = _build_anchor_segments(
        docs.select(text_key().alias("key"), text_or_empty().alias("text")),
        window,
        scratch,
    )
    n_bytes = segments.agg(F.sum("n_bytes")).first()[0] or 0
    n_shards = shard_count(spark, n_bytes, SHARD_BYTES)
    sharded_segments = segments.withColumn(
        "shard", F.pmod(F.xxhash64("anchor"), F.lit(n_shards))
    )

    distinct_segments = sharded_segments.groupBy("shard", "anchor", "words").agg(
        F.sum("copies").alias("copies")
    )
    phrases = scratch.store(
        distinct_segments.groupBy("shard").applyInArrow(
            _make_phrase_verifier(window), "shard long, words binary"
        )
    )

    # Salt shards skewed by a very common phrase: each salt bucket (`lane`) builds the automaton and scans part of the text.
    bucket_bytes = 2 * max(math.ceil(n_bytes / n_shards), 1)
    bucket_counts = sharded_segments.groupBy("shard").agg(
        F.ceil(F.sum("n_bytes") / bucket_bytes).alias("lanes")
    )
    bucket_lookup = SideTable(scratch.store(bucket_counts), ["shard"])
    replicated_phrases = bucket_lookup.join_to(phrases, ["words"]).select(
        "shard",
        F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane"),
        "words",
    )
    salted_segments = bucket_lookup.join_to(sharded_segments, ["key", "start"]).select(
        "shard",
        F.pmod(F.xxhash64("key", "start"), F.col("lanes")).alias("lane"),
        "key",
        "start",
        "words",
    )
    cogrouped = replicated_phrases.groupBy("shard", "lane").cogroup(
        salted_segments.groupBy("shard", "lane")
    )
    matches_by_text = cogrouped.applyInArrow(
        _match_phrases, "key binary, start int, end int"
    ).groupBy("key")
    occurrences = scratch.store(
        matches_by_text.agg(F.collect_list(F.struct("start", "end")).alias("found"))
    )
    scratch.discard(segments, phrases)
    return occurrences


def _build_anchor_segments(
    texts: DataFrame, window: int, scratch: ScratchDir
) -> DataFrame:
    """Split distinct texts into segments of consecutive windows sharing an anchor, and store those whose anchor repeats."""
    with_anchors = with_text_measures(
        texts, partial(_count_anchors, window), "anchors array<long>, counts array<int>"
    )
    anchors_by_text = with_anchors.groupBy("key").agg(
        F.count("*").alias("copies"),
        F.first("anchors").alias("anchor"),
        F.first("counts").alias("count"),
    )
    materialized_anchors = scratch.store(anchors_by_text)
    anchors = materialized_anchors.select(
        "key", "copies", F.inline(F.arrays_zip("anchor", "count"))
    )
    anchor_counts = anchors.groupBy("anchor").agg(
        F.expr("sum(count * copies) as total"), F.count("*").alias("count")
    )
    repeated_anchors = scratch.store(anchor_counts.where("total > 1").drop("total"))
    hot_key_flags = repeated_anchors.select(
        "anchor", (F.col("count") > HOT_ANCHOR_TEXTS).alias("is_hot")
    )
    anchor_lists = salted_join(
        anchors,
        hot_key_flags,
        ["anchor"],
        ["key"],
        "inner",
        key_counts=repeated_anchors,
    ).groupBy("key")
    anchor_lists = anchor_lists.agg(
        F.first("copies").alias("copies"),
        F.collect_list("anchor").alias("recurring"),
        F.collect_list(F.when(F.col("is_hot"), F.col("anchor"))).alias("hot"),
    )

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, chunk in iter_text_chunks(batch["text"]):
                yield _split_into_segments(window, batch[row_slice], chunk)

    schema = (
        "key binary, copies long, anchor long, start int, words binary, n_bytes int"
    )
    segments = scratch.store(
        deduplicate_by_key(texts, "key", "key")
        .join(anchor_lists, "key")
        .mapInArrow(segment_batches, schema)
    )
    scratch.discard(materialized_anchors, repeated_anchors)
    return segments


def _shingle_hashes(words: Words, window: int) -> tuple[np.ndarray, int]:
    """Return the shingle hashes that anchors are selected from, and the number of shingles per window."""
    shingle_size = min(ANCHOR_WORDS, window)
    return (
        reduce_sliding_windows(words.hashes(), shingle_size).view(np.int64),
        window - shingle_size + 1,
    )


def _count_anchors(window: int, texts: list[bytes]) -> list[pa.Array]:
    """Return each text's distinct anchors and the number of positions at which each one anchors a window."""
    words = Words(texts)
    shingles, shingles_per_window = _shingle_hashes(words, window)
    starts = words.window_starts(window)
    anchors = np.full(len(shingles) + shingles_per_window - 1, np.iinfo(np.int64).min)
    anchors[starts + shingles_per_window - 1] = reduce_sliding_windows(
        shingles, shingles_per_window, np.minimum
    )[starts]
    # The anchors of windows containing a shingle never exceed its hash, so it is an anchor if it equals their maximum.
    positions = np.flatnonzero(
        reduce_sliding_windows(anchors, shingles_per_window, np.maximum) == shingles
    )
    values, counts, offsets = distinct_per_text(
        shingles[positions], np.searchsorted(positions, words.offsets)
    )
    return [
        pa.ListArray.from_arrays(offsets, values),
        pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
    ]


def _split_into_segments(
    window: int, batch: pa.RecordBatch, texts: list[bytes]
) -> pa.RecordBatch:
    words = Words([b" ".join(text.split()) for text in texts])
    shingles, shingles_per_window = _shingle_hashes(words, window)
    starts = words.window_starts(window)
    anchors = reduce_sliding_windows(shingles, shingles_per_window, np.minimum)[starts]
    is_repeated, is_hot = (
        _is_in(anchors, batch[name].flatten()) for name in ("recurring", "hot")
    )
    if is_hot.any():
        anchors[is_hot] = reduce_sliding_windows(shingles, shingles_per_window).view(
            np.int64
        )[starts[is_hot]]
    starts, anchors = starts[is_repeated], anchors[is_repeated]
    row_indices = words.owners()[starts]
    window_indices = np.arange(len(starts))
    is_segment_start = (
        mark_run_starts(anchors)
        | mark_run_starts(row_indices)
        | mark_run_starts(starts - window_indices)
    )
    is_segment_start |= (
        window_indices - np.maximum.accumulate(window_indices * is_segment_start)
    ) % WINDOWS_PER_SEGMENT == 0
    segment_starts = starts[is_segment_start]
    row_indices = row_indices[is_segment_start]
    passages = words.passages(
        segment_starts, starts[np.roll(is_segment_start, -1)] + window
    )
    return pa.record_batch(
        {
            "key": batch["key"].take(row_indices),
            "copies": batch["copies"].take(row_indices),
            "anchor": anchors[is_segment_start],
            "start": (segment_starts - words.offsets[row_indices]).astype(np.int32),
            "words": pa.array(passages, pa.binary()),
            "n_bytes": pa.array(map(len, passages), pa.int32()),
        }
    )


def _is_in(values: np.ndarray, value_set: pa.Array) -> np.ndarray:
    return pc.is_in(pa.array(values), value_set).to_numpy(zero_copy_only=False)


def _make_phrase_verifier(window: int) -> Callable[[pa.Table], pa.Table]:
    def verify_phrases(stretches: pa.Table) -> pa.Table:
        sorted_segments = stretches.sort_by("anchor")
        rows = zip(
            *(
                sorted_segments[name].to_pylist()
                for name in ("anchor", "words", "copies")
            )
        )
        phrases = set()
        for _, group in groupby(rows, itemgetter(0)):
            phrases.update(
                _find_repeated_phrases(
                    {words: copies for _, words, copies in group}, window
                )
            )
        shard = pa.repeat(stretches["shard"][0], len(phrases))
        return pa.table(
            {"shard": shard, "words": pa.array(sorted(phrases), pa.binary())}
        )

    return verify_phrases


def _find_repeated_phrases(
    segment_counts: dict[bytes, int], window: int
) -> Iterator[bytes]:
    """Yield the maximal runs of windows that each occur at least twice among one anchor's segments."""
    if min(segment_counts.values()) > 1:
        yield from segment_counts
        return
    window_counts, spans_by_segment = Counter(), {}
    for segment, n_copies in segment_counts.items():
        byte_offsets = list(
            accumulate([len(word) + 1 for word in segment.split()], initial=0)
        )
        spans_by_segment[segment] = [
            slice(start, end - 1)
            for start, end in zip(byte_offsets, byte_offsets[window:])
        ]
        window_counts.update(
            [segment[span] for span in spans_by_segment[segment]] * min(n_copies, 2)
        )
    for segment, spans in spans_by_segment.items():
        for is_repeated, run in groupby(
            spans, lambda span: window_counts[segment[span]] > 1
        ):
            if is_repeated:
                run = list(run)
                yield segment[run[0].start : run[-1].stop]


def _encode_words_as_chars(texts: list[bytes]) -> list[str]:
    """Hash each word to a single character, which makes the automata six times smaller than using the raw text."""
    words = Words(texts)
    char_codes = (words.hashes() % np.uint64(_LETTERS)).astype(np.uint8) + ord("A")
    return (
        np.insert(char_codes, words.offsets[1:], ord("\n"))
        .tobytes()
        .decode()
        .splitlines()
    )


def _match_phrases(phrases: pa.Table, stretches: pa.Table) -> pa.Table:
    """Build one shard's automaton and match its segments against it, scanning duplicate segments only once."""
    phrase_set = set(phrases["words"].to_pylist())
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for encoded_phrase in _encode_words_as_chars(list(phrase_set)):
        automaton.add_word(encoded_phrase)
    automaton.make_automaton()

    def find_matches(text: bytes, encoded_text: str) -> list[tuple[int, int]]:
        """Return the matches verified against the original words, excluding those contained in another match."""
        words, matches = text.split(), [(0, 0)]
        for start, neg_length in sorted(
            (last + 1 - length, -length)
            for last, length in automaton.iter(encoded_text)
        ):
            if (end := start - neg_length) > matches[-1][1] and b" ".join(
                words[start:end]
            ) in phrase_set:
                matches.append((start, end))
        return matches[1:]

    dictionary_encoded = stretches["words"].combine_chunks().dictionary_encode()
    texts = dictionary_encoded.dictionary.to_pylist()
    matches = pa.array(
        (
            map(find_matches, texts, _encode_words_as_chars(texts))
            if phrase_set
            else [[]] * len(texts)
        ),
        _SPANS_TYPE,
    )
    matches = matches.take(dictionary_encoded.indices)
    rows = stretches.select(["key", "start"]).take(matches.value_parent_indices())
    spans = matches.flatten()
    return pa.table(
        [rows["key"], *(pc.add(rows["start"], bound) for bound in spans.flatten())],
        ["key", "start", "end"],
    )


def _remove_word_ranges(texts: pa.Array, found: pa.Array) -> pa.Array:
    """Remove the word ranges in `found` from each text."""
    results = []
    for row_slice, chunk in iter_text_chunks(texts):
        words = Words(chunk)
        row_indices = np.repeat(
            np.arange(len(chunk)),
            found[row_slice].value_lengths().fill_null(0).to_numpy(),
        )
        row_indices, starts, ends = _merged(
            row_indices, *map(np.asarray, found[row_slice].flatten().flatten())
        )
        offsets = np.searchsorted(row_indices, np.arange(len(chunk) + 1))
        for row in np.unique(row_indices).tolist():
            range_slice = slice(offsets[row], offsets[row + 1])
            first_word = words.offsets[row]
            # Remove each word together with its trailing whitespace.
            byte_offsets = np.append(
                words.starts[first_word : first_word + words.counts[row]]
                - words.text_starts[row],
                len(chunk[row]),
            )
            retained_spans = zip(
                [0, *byte_offsets[ends[range_slice]]],
                [*byte_offsets[starts[range_slice]], byte_offsets[-1]],
            )
            chunk[row] = b"".join(
                chunk[row][start:end] for start, end in retained_spans
            ).strip()
        removed_ranges = pa.StructArray.from_arrays(
            [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
        )
        columns = {
            "text": pa.array(
                chunk,
                pa.string(),
                mask=texts[row_slice].is_null().to_numpy(zero_copy_only=False),
            ),
            "n_words": words.counts,
            "n_removed": np.bincount(row_indices, ends - starts, len(chunk)).astype(
                np.int64
            ),
            "removed": pa.ListArray.from_arrays(offsets, removed_ranges, _SPANS_TYPE),
        }
        results.append(pa.record_batch(columns).to_struct_array())
    return pa.concat_arrays(results)


def _merged(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges within each row and return them sorted."""
    starts = np.sort((row_indices << 32) + starts)
    ends = np.sort((row_indices << 32) + ends)
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = starts[1:] > ends[:-1]
    return (
        starts[is_range_start] >> 32,
        starts[is_range_start] & 0xFFFFFFFF,
        ends[np.roll(is_range_start, -1)] & 0xFFFFFFFF,
    )

"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
import uuid
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelcast.llm.columns import with_text_measures
from reelcast.llm.words import Words, sizes_to_offsets, expand_ranges

MAX_CACHED_WORDS = 2_000_000
TEXTS_PER_CALL = 10_000

_PIECES_SCHEMA = (
    "pieces array<struct<piece: int, start: long, length: long, ids: binary>>"
)
_PROBE_TEXT = (
    " It's  2 o'clock,\tΟΔΟΣ ΣΟΣ\n\né ́x 12 34 a-b .. .\r\n'll 中文\x0b!\x0c? "
)


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each row, append `end_id`, and split only the sequences longer than `max_length`.

    Returns `doc_id`, the zero-based `piece` index, its `start` offset in the document, its `length`, and
    its `ids` as little-endian unsigned 32-bit integers. Null or empty text yields only `end_id`, and
    duplicate rows yield duplicate pieces. `tokenizer_path` points to a `tokenizers` JSON file, which
    only needs to exist on the driver.
    """
    if max_length < 1:
        raise ValueError("max_length must be at least 1")
    tokenize = partial(
        _tokenize_batch,
        Path(tokenizer_path).read_text("utf-8"),
        uuid.uuid4(),
        max_length,
        end_id,
    )
    tokenized = with_text_measures(
        docs.select("doc_id", "text"), tokenize, _PIECES_SCHEMA, chunk_bytes=2 << 20
    )
    return tokenized.select("doc_id", F.inline_outer("pieces"))


class CachingEncoder:
    """Tokenizer wrapper that caches token ids by word hash when the tokenizer is whitespace-insensitive."""

    def __init__(self, definition: str, remembered_words: int = MAX_CACHED_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = np.array_equal(
            self._encoded([_PROBE_TEXT.encode()])[0],
            self._encoded(_PROBE_TEXT.encode().split())[0],
        )
        self.remembered_words = remembered_words
        self._forget()

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if not self.by_word:
            ids, sizes = self._encoded(texts)
            return ids, sizes_to_offsets(sizes)
        if (
            len(self._hashes) > self.remembered_words
            or len(self._ids) > 8 * self.remembered_words
        ):
            self._forget()
        words = Words(texts)
        hashes, inverse = np.unique(words.hashes(), return_inverse=True)
        word_indices = np.empty(len(hashes), np.int64)
        word_indices[inverse] = np.arange(len(inverse))
        cache_indices = np.searchsorted(self._hashes, hashes)
        is_miss = cache_indices == np.searchsorted(self._hashes, hashes, side="right")
        ids, sizes = self._encoded(
            words.passages(word_indices[is_miss], word_indices[is_miss] + 1)
        )
        self._hashes = np.insert(self._hashes, cache_indices[is_miss], hashes[is_miss])
        self._starts = np.insert(
            self._starts,
            cache_indices[is_miss],
            len(self._ids) + sizes_to_offsets(sizes)[:-1],
        )
        self._sizes = np.insert(self._sizes, cache_indices[is_miss], sizes)
        self._ids = np.concatenate([self._ids, ids])
        cache_indices += np.cumsum(is_miss) - is_miss
        starts = self._starts[cache_indices][inverse]
        sizes = self._sizes[cache_indices][inverse]
        return (
            self._ids[expand_ranges(starts, sizes)],
            sizes_to_offsets(sizes)[words.offsets],
        )

    def _encoded(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = []
        for start in range(0, len(texts), TEXTS_PER_CALL):
            batch = [
                text.decode(errors="replace")
                for text in texts[start : start + TEXTS_PER_CALL]
            ]
            ids_per_text += [
                encoding.ids
                for encoding in self.tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
        return np.fromiter(chain.from_iterable(ids_per_text), "<u4"), np.fromiter(
            map(len, ids_per_text), np.int32
        )

    def _forget(self) -> None:
        self._hashes, self._ids = np.zeros(0, np.uint64), np.zeros(0, "<u4")
        self._starts, self._sizes = np.zeros(0, np.int32), np.zeros(0, np.int32)


@lru_cache(1)
def _get_worker_encoder(definition: str, job: uuid.UUID) -> CachingEncoder:
    """Return the encoder shared by all of a job's tasks on this worker."""
    return CachingEncoder(definition)


def _tokenize_batch(
    definition: str, job: uuid.UUID, max_length: int, end_id: int, texts: list[bytes]
) -> list[pa.Array]:
    ids, offsets = _get_worker_encoder(definition, job).encode(texts)
    ids = np.insert(ids, offsets[1:], end_id)
    sizes = np.diff(offsets) + 1
    n_pieces = -(-sizes // max_length)
    piece_indices = expand_ranges(np.zeros_like(n_pieces), n_pieces)
    starts = piece_indices * max_length
    lengths = np.minimum(np.repeat(sizes, n_pieces) - starts, max_length)
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(lengths) * ids.itemsize),
        pa.py_buffer(ids),
    ]
    packed_ids = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )
    pieces = pa.record_batch(
        {
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": lengths,
            "ids": packed_ids,
        }
    )
    return [
        pa.ListArray.from_arrays(sizes_to_offsets(n_pieces), pieces.to_struct_array())
    ]

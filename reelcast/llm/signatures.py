"""Build and query bit-sliced Bloom signatures of document terms within a single task.

A document's signature is a Bloom filter of its terms, sized to the number of entries. Signatures of
equal width are stored transposed, in blocks: slice `i` is a bitmap holding bit `i` of every document.
ANDing a term's slices matches every document that contains it, plus a few false positives.

A term is inserted once for each threshold in `COUNT_LEVELS` that its count reaches, so the
slices also give an upper bound on term frequency.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from reelcast.llm.words import (
    Words,
    chain,
    distinct_per_text,
    sizes_to_offsets,
    iter_text_chunks,
)

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
COUNT_LEVELS = np.array([1, 2, 3, 6])
# This minimum number of bits per entry and this probe count limit the false positive rate to about 1%.
BITS_PER_ENTRY = 10
PROBES = 5
BLOCK_DOCUMENTS = 2048
BLOCK_BITS = 8 << 20
BLOCK_SCHEMA = "width long, keys array<long>, n_terms array<long>, slices binary"

_NORMALIZATION_TABLE = bytes(
    code if code > 0x7F or chr(code).isalnum() else 0x20 for code in range(256)
).lower()


class Terms(Words):
    """UTF-8 texts tokenized into terms matching `TERM_PATTERN`, with ASCII letters lowercased."""

    def __init__(self, texts: Sequence[bytes]):
        super().__init__([text.translate(_NORMALIZATION_TABLE) for text in texts])

    def spelled(self) -> pa.Array:
        """Return all terms as a flat Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(self.ends - self.starts)),
            pa.py_buffer(self.data.replace(b" ", b"")),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)


def sliced_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert `(key, text)` rows into signature blocks with `BLOCK_SCHEMA`, skipping texts without terms."""
    buffers_by_width = defaultdict(list)
    for batch in batches:
        for row_slice, texts in iter_text_chunks(batch["text"]):
            terms = Terms(texts)
            for key, n_terms, signature in zip(
                batch["key"][row_slice].to_pylist(),
                terms.counts,
                _build_signatures(terms),
            ):
                if n_terms:
                    buffer = buffers_by_width[len(signature)]
                    buffer.append((key, n_terms, signature))
                    if len(buffer) >= min(
                        BLOCK_DOCUMENTS, max(8, BLOCK_BITS // (8 * len(signature)))
                    ):
                        yield _block(buffers_by_width.pop(len(signature)))
    yield from map(_block, buffers_by_width.values())


def compute_probe_hashes(terms: Sequence[bytes]) -> np.ndarray:
    """Return the hashes that select each term's slices, indexed by term, level and probe."""
    return _probes(Terms(terms).hashes()[:, None], np.arange(len(COUNT_LEVELS)))


def compute_presence_bitmaps(
    slices: pa.Buffer, width: int, probes: np.ndarray
) -> np.ndarray:
    """Return a packed bitmap per term and level, marking the block's documents that may reach that term frequency."""
    bitmaps = np.frombuffer(slices, np.uint8).reshape(width, -1)
    first_probe, *remaining_probes = np.moveaxis(
        (probes & np.uint64(width - 1)).astype(np.int64), -1, 0
    )
    presence = bitmaps[first_probe]
    for probe in remaining_probes:
        presence &= bitmaps[probe]
    for level in range(1, len(COUNT_LEVELS)):
        presence[:, level] &= presence[:, level - 1]
    return presence


def _probes(hashes: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Generate probes by double hashing. The step is odd and widths are powers of two, so an entry's probes are distinct."""
    base_hashes = chain(hashes, levels)[..., None]
    return base_hashes + (base_hashes >> 32 | 1) * np.arange(PROBES, dtype=np.uint64)


def _build_signatures(terms: Terms) -> list[bytes]:
    """Build a Bloom filter for each text. Terms with colliding hashes are merged, which can only raise a frequency bound."""
    hashes, counts, offsets = distinct_per_text(terms.hashes(), terms.offsets)
    term_indices, levels = np.nonzero(counts[:, None] >= COUNT_LEVELS)
    n_entries = np.diff(np.searchsorted(term_indices, offsets))
    widths = 1 << np.ceil(np.log2(np.maximum(BITS_PER_ENTRY * n_entries, 512))).astype(
        np.int64
    )
    bit_offsets = sizes_to_offsets(widths)
    bit_positions = (
        _probes(hashes[term_indices], levels).view(np.int64)
        & np.repeat(widths - 1, n_entries)[:, None]
    )
    bits = np.zeros(bit_offsets[-1], bool)
    bits[bit_positions + np.repeat(bit_offsets[:-1], n_entries)[:, None]] = True
    return [
        signature.tobytes()
        for signature in np.split(np.packbits(bits), bit_offsets[1:-1] // 8)
    ]


def _block(documents: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    keys, n_terms, signatures = zip(*documents)
    bits = np.unpackbits(np.frombuffer(b"".join(signatures), np.uint8)).reshape(
        len(keys), -1
    )
    slices = np.packbits(bits, axis=0).T.tobytes()
    return pa.record_batch(
        {
            "width": [bits.shape[1]],
            "keys": [keys],
            "n_terms": [n_terms],
            "slices": [slices],
        }
    )

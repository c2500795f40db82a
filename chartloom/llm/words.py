"""Vectorized word hashing for batches of text.

A word is a lowercased run of ASCII letters, digits and non-ASCII characters.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartloom.llm.batches import lengths_to_offsets, concat_ranges, to_utf8_buffers

_IS_WORD_BYTE = np.isin(
    range(256), [*(string.ascii_letters + string.digits).encode(), *range(128, 256)]
)
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading it in 8-byte blocks."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def hash_blocks(positions: np.ndarray, byte_counts: np.ndarray) -> np.ndarray:
        return mix64(
            uint64_view[positions] & _PREFIX_BYTE_MASKS[np.minimum(byte_counts, 8)]
        )

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, extra_block_counts)
    offsets = 8 * concat_ranges(np.ones_like(extra_block_counts), extra_block_counts)
    block_hashes = hash_blocks(
        starts[span_indices] + offsets, lengths[span_indices] - offsets
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(block_hashes + offsets.astype(np.uint64)),
        lengths_to_offsets(extra_block_counts)[:-1],
    )
    return hashes


def find_word_spans(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the lowercased bytes, each word's start and length, and per-text word offsets."""
    data, offsets = to_utf8_buffers(pc.utf8_lower(texts))
    delimited_data = np.insert(data, offsets, 0)
    word_boundaries = np.flatnonzero(np.diff(_IS_WORD_BYTE[delimited_data])) + 1
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    return (
        delimited_data,
        starts,
        ends - starts,
        np.searchsorted(starts, offsets + np.arange(len(offsets))),
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in order and the per-text offsets into them."""
    *spans, offsets = find_word_spans(texts)
    return hash_spans(*spans), offsets

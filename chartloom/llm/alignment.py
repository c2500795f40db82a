"""Alignment-based similarity of shingle sequences.

Similarity is the fraction of matching columns in the optimal alignment: for sequences of lengths
`n` and `m` with a longest common subsequence (LCS) of length `c`, it is `c / (n + m - c)`. This
equals the Jaccard similarity of the shingles when order is preserved, and is lower when passages
are reordered.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np

_STRIP_ROWS = 128
_MIN_BAND_WIDTH = 16
_MAX_BITMAP_BITS = 1 << 16
_WORDS_PER_COMPARISON = 1 << 18


def min_required_matches(total_length, threshold: float):
    """Return the minimum matches for two sequences of this total length to meet the threshold."""
    return np.ceil(total_length * threshold / (1 + threshold) - 1e-9)


def count_banded_matches(shorter: np.ndarray, longer: np.ndarray, band: int) -> int:
    """Return the LCS length, computed within a diagonal band.

    The result is exact if some alignment leaves at most `band` elements of `shorter` unmatched, and
    a lower bound otherwise. Each row of the dynamic programming table is packed into one integer
    (Hyyrö, "Bit-Parallel LCS-length Computation Revisited", 2004), and only the columns near the
    diagonal are stored.
    """
    row = width = prev_left = prefix_matches = 0
    for top in range(0, len(shorter), _STRIP_ROWS):
        left = max(top - band, 0)
        shift = left - prev_left
        prefix_matches += shift - (row & (1 << shift) - 1).bit_count()
        columns = longer[left : top + _STRIP_ROWS + len(longer) - len(shorter) + band]
        full_mask = (1 << len(columns)) - 1
        row = row >> shift | full_mask >> width - shift << width - shift
        prev_left, width = left, len(columns)
        match_masks = np.packbits(
            shorter[top : top + _STRIP_ROWS, None] == columns, 1, bitorder="little"
        )
        for match_mask in match_masks.view(f"V{match_masks.shape[1]}").ravel().tolist():
            matched = row & int.from_bytes(match_mask, "little")
            row = (row + matched | row - matched) & full_mask
    return prefix_matches + width - row.bit_count()


def meets_similarity_threshold(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> bool:
    """Return whether the similarity meets the threshold, widening the band only as needed."""
    shorter, longer = sorted((left, right), key=len)
    min_matches = int(min_required_matches(len(left) + len(right), threshold))
    max_band = len(shorter) - min_matches
    band = _MIN_BAND_WIDTH
    if max_band < 0:
        return False
    while count_banded_matches(shorter, longer, min(band, max_band)) < min_matches:
        if band >= max_band:
            return False
        band *= 8
    return True


def build_parity_bitmap(labelled_shingles: np.ndarray) -> bytes:
    """Build a bitmap with two to four bits per labelled shingle, for filtering candidate pairs.

    Each bit is set if an odd number of shingles hash to it. Shared shingles cancel under XOR, so
    the Hamming distance between two bitmaps is a lower bound on the number of unshared shingles.
    """
    n_bits = min(
        max(1 << math.ceil(math.log2(2 * len(labelled_shingles))), 64), _MAX_BITMAP_BITS
    )
    return np.packbits(
        np.bincount((labelled_shingles % n_bits).astype(np.intp), minlength=n_bits) & 1
    ).tobytes()


def _xor_fold_bitmap(bitmap: bytes, size: int) -> bytes:
    if len(bitmap) == size:
        return bitmap
    return np.bitwise_xor.reduce(
        np.frombuffer(bitmap, np.uint8).reshape(-1, size)
    ).tobytes()


def iter_candidate_pairs(
    lengths: np.ndarray, bitmaps: Sequence[bytes], threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the pairs that pass the bitmap filter. Sequences must be sorted by ascending length.

    Each batch is three arrays: the lower index, the higher index, and a lower bound on the fraction
    of unshared shingles. There are no false negatives: every pair meeting the threshold is yielded.
    """
    sizes = [len(bitmap) for bitmap in bitmaps]
    for size in dict.fromkeys(sizes):
        start = sizes.index(size)
        stop = start + sizes.count(size)
        end = np.searchsorted(lengths, lengths[stop - 1] / threshold + 1e-6, "right")
        folded_bitmaps = b"".join(
            _xor_fold_bitmap(bitmap, size) for bitmap in bitmaps[start:end]
        )
        words = np.frombuffer(folded_bitmaps, np.uint64).reshape(end - start, -1)
        block_size = max(_WORDS_PER_COMPARISON // words.size, 1)
        for top in range(start, stop, block_size):
            remaining = words[top - start :]
            bottom = min(top + block_size, stop)
            distances = np.bitwise_count(
                remaining[: bottom - top, None] ^ remaining
            ).sum(axis=2, dtype=int)
            total_lengths = lengths[top:bottom, None] + lengths[top:end]
            rows, columns = np.nonzero(
                total_lengths - distances
                >= 2 * min_required_matches(total_lengths, threshold)
            )
            rows, columns = rows[rows < columns], columns[rows < columns]
            yield rows + top, columns + top, distances[rows, columns] / total_lengths[
                rows, columns
            ]

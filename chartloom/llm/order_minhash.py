"""Order MinHash sketches of word shingles.

See Marçais et al., "Locality-sensitive hashing for the edit distance", 2019. Each shingle is
labelled with its occurrence index. A sketch selects the few smallest labelled shingles under one
permutation and lists them in text order. The sketches of two texts match only if the texts share
those shingles, with the same occurrence indices and in the same order.
"""

import numpy as np
import pyarrow as pa

from chartloom.llm.words import mix64, hash_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_VALUES_PER_STEP = 1 << 20


def compute_shingle_hashes(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Hash each text's `width`-word shingles. A shorter text has one, or none if it has no words."""
    word_hashes, offsets = hash_words(texts)
    word_counts = np.diff(offsets)
    padded = np.insert(word_hashes, np.repeat(offsets[1:], width), 0)
    rolling_hashes = padded[:-width]
    for shift in range(1, width):
        rolling_hashes = (
            rolling_hashes * _HASH_MULTIPLIER + padded[shift : shift - width]
        )
    shingles = mix64(rolling_hashes)
    starts = offsets[:-1] + width * np.arange(len(texts))
    ends = starts + np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return [shingles[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle together with the number of its earlier occurrences."""
    order = np.argsort(shingles, kind="stable")
    sorted_shingles = shingles[order]
    occurrence_idx = np.empty(len(order), np.uint64)
    occurrence_idx[order] = np.arange(len(order)) - np.searchsorted(
        sorted_shingles, sorted_shingles
    )
    return mix64(shingles + occurrence_idx)


def generate_permutations(count: int, seed: int) -> np.ndarray:
    """Generate random odd multipliers, each of which permutes the 64-bit hash space."""
    return (
        np.random.default_rng(seed).integers(1 << 64, size=count, dtype=np.uint64) | 1
    )


def compute_sketch_keys(
    labelled_shingles: np.ndarray, multipliers: np.ndarray, sketch_size: int
) -> np.ndarray:
    """For each permutation, hash the `sketch_size` smallest labelled shingles in text order."""
    sketch_size = min(sketch_size, len(labelled_shingles))
    batch_size = max(_VALUES_PER_STEP // len(labelled_shingles), 1)
    min_indices = [
        np.sort(
            np.argpartition(batch[:, None] * labelled_shingles, sketch_size - 1)[
                :, :sketch_size
            ]
        )
        for batch in (
            multipliers[start : start + batch_size]
            for start in range(0, len(multipliers), batch_size)
        )
    ]
    sketches = labelled_shingles[np.vstack(min_indices)]
    return (
        sketches @ np.cumprod(np.full(sketch_size, _HASH_MULTIPLIER)) + multipliers
    ).view(np.int64)

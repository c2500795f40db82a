"""Test the NumPy helpers against pure-Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from chartloom.llm.batches import (
    iter_text_slices,
    to_utf8_buffers,
    build_sliding_windows,
)
from chartloom.llm.words import hash_words

TEXTS = st.lists(st.text("abAB1 .\né語😀\0", max_size=40), min_size=1, max_size=8)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


@HYPOTHESIS_SETTINGS
@given(TEXTS, st.integers(1, 60))
def test_slices_contain_each_text_exactly_once_without_splitting(texts, size):
    slices = list(iter_text_slices(pa.array(texts), size))
    assert [text for text_slice in slices for text in text_slice.to_pylist()] == texts
    assert (
        b"".join(to_utf8_buffers(text_slice)[0].tobytes() for text_slice in slices)
        == "".join(texts).encode()
    )


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_sliding_windows_reconstruct_each_text_without_crossing_boundaries(texts):
    windows, offsets = build_sliding_windows(
        *to_utf8_buffers(pa.array(texts)), stride=5, margin=2, padding=255
    )
    for text, text_windows in zip(texts, np.split(windows, offsets[1:-1])):
        padded = b"\xff" * 2 + text.encode() + b"\xff" * 9
        assert text_windows[:, 2:-2].tobytes().rstrip(b"\xff") == text.encode()
        assert [window.tobytes() for window in text_windows] == [
            padded[5 * n :][:9] for n in range(len(text_windows))
        ]


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_word_hashes_match_if_and_only_if_words_are_equal(texts):
    texts = pa.array(
        [*texts, "aaaaaaaabbbbbbbb1 aaaaaaaabbbbbbbb2 bbbbbbbbaaaaaaaa1 aaaaaaaa"]
    )
    expected = [
        re.findall(r"[^\x00-/:-`{-\x7f]+", text)
        for text in pc.utf8_lower(texts).to_pylist()
    ]
    (hashes, offsets), all_words = hash_words(texts), sum(expected, [])
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))

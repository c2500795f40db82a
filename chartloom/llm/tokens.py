"""Tokenize documents and split the token IDs into pieces that fit a training sequence."""

import json
import os
import string
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chartloom.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    map_texts,
    concat_ranges,
    to_struct_array,
    to_utf8_buffers,
)
from chartloom.llm.words import hash_spans

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_TOKEN_ID_DTYPE = np.dtype("<u4")
_MEMO_BYTES, _MEMO_SLOTS = 24 << 20, 1 << 21
_WORDS_PER_CALL = 1024

# Possible UTF-8 lead bytes of a Unicode whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_CUT_BEFORE, _CUT_BETWEEN = 1, 2


def build_safe_split_table(tokenizer_json: str) -> np.ndarray:
    """Build a lookup table of whether text can be safely split before or between each byte pair.

    A split is safe if it does not change the tokenization. A byte-level tokenizer starts a new
    pre-token at the whitespace before a word, after that whitespace unless it is a space, and
    after a word's last letter. For other tokenizers, no split is known to be safe.
    """
    split_table = np.zeros((256, 256), np.uint8)
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    special_tokens = [token["content"].encode() for token in added_tokens]
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or any(special.split() != [special] for special in special_tokens)
    ):
        return split_table
    word_start_bytes = np.setdiff1d(
        range(256), _WHITESPACE_LEAD_BYTES + [special[0] for special in special_tokens]
    )
    letters = list(string.ascii_letters.encode())
    split_table[ord(" "), word_start_bytes] = _CUT_BEFORE
    split_table[ord("\n"), word_start_bytes] = _CUT_BEFORE | _CUT_BETWEEN
    split_table[np.ix_(letters, np.setdiff1d(range(128), letters))] = _CUT_BETWEEN
    for special in special_tokens:
        split_table[list(special[:-1]), list(special[1:])] = 0
    return split_table


class CachingEncoder:
    """Tokenizer wrapper that caches token IDs per word without changing the output."""

    def __init__(self, tokenizer_json: str, split_table: np.ndarray):
        # Spark already runs one task per core, so a thread pool per task would only waste memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts = split_table.ravel()
        self._slots = np.zeros(_MEMO_SLOTS, np.int32)
        self._words = pa.array([""], pa.string())
        id_type = pa.from_numpy_dtype(
            np.min_scalar_type(self._tokenizer.get_vocab_size())
        )
        self._ids = pa.array([[]], pa.list_(id_type))

    def _learn(self, words: pa.Array) -> None:
        encoded_batches = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            encoded_batches.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays([self._ids, *encoded_batches])

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Look up token IDs for distinct words by hash, comparing text to detect collisions."""
        if self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            # Common words tend to be cached first, so evict the newer half.
            num_retained = len(self._words) // 2
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
            self._slots[self._slots >= num_retained] = 0
        data, offsets = to_utf8_buffers(words)
        slots = hash_spans(data, offsets[:-1], np.diff(offsets)) % _MEMO_SLOTS
        cache_indices = self._slots[slots]
        cache_misses = np.flatnonzero(
            pc.not_equal(self._words.take(cache_indices), words)
        )
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._learn(words.take(cache_misses))
        self._slots[slots] = cache_indices
        return self._ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the per-text offsets into them."""
        data, text_offsets = to_utf8_buffers(texts)
        split_flags = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_split = np.zeros(len(data) + 1, bool)
        is_split[text_offsets] = True
        # Ignore byte pairs that span the boundary between two texts.
        split_flags[is_split[1:-1]] = 0
        is_split[:-2] |= split_flags & _CUT_BEFORE > 0
        is_split[1:-1] |= split_flags & _CUT_BETWEEN > 0
        word_offsets = np.flatnonzero(is_split)
        buffers = pa.py_buffer(word_offsets.astype(np.int32)), pa.py_buffer(data)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, *buffers
        ).dictionary_encode()
        token_ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )


def _split_into_pieces(
    ids: np.ndarray, doc_offsets: np.ndarray, max_length: int, keep_ids: bool
) -> pa.Array:
    """Split each document's token IDs into a list of pieces of at most `max_length` tokens."""
    doc_lengths = np.diff(doc_offsets)
    piece_counts = -(-doc_lengths // max_length)
    piece_index = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    end = (
        np.repeat(doc_lengths - (piece_counts - 1) * max_length, piece_counts)
        + piece_index * max_length
    )
    start = np.maximum(end - max_length, 0)
    piece_offsets = lengths_to_offsets(end - start)
    checksums = [
        zlib.crc32(ids[lo:hi])
        for lo, hi in zip(piece_offsets.tolist(), piece_offsets[1:].tolist())
    ]
    fields = {
        "piece": piece_index.astype(np.int32),
        "start": start,
        "length": end - start,
        "ids_crc32": np.array(checksums, np.int64),
    }
    if keep_ids:
        fields["ids"] = to_list_array(piece_offsets, ids.astype(np.int32))
    return to_list_array(lengths_to_offsets(piece_counts), to_struct_array(**fields))


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 1024,
    eos_token_id: int = 2,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize each document, append EOS, and split it into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`,
    `ids_crc32` (over the IDs as little-endian 32-bit integers) and, if `keep_ids` is set, `ids`.
    The first piece holds the remainder, so all others are full. A null or empty text yields only
    `eos_token_id`, and duplicate rows each produce their own pieces. The tokenizer file defaults
    to the byte-level tokenizer in `TOKENIZER_DIR` and is only needed on the driver.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_json = path.read_text("utf-8")
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"from": (tokenizer_json, build_safe_split_table(tokenizer_json))}
    )

    def make_kernel():
        # Each worker retains its copy of a broadcast value, so its tasks share one encoder cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = CachingEncoder(
                *broadcast_state.value["from"]
            )
        encoder = broadcast_state.value["encoder"]

        def tokenize_batch(texts: pa.Array) -> pa.Array:
            ids, offsets = encoder.encode(texts)
            ids_with_eos = np.insert(
                ids.astype(_TOKEN_ID_DTYPE), offsets[1:], eos_token_id
            )
            return _split_into_pieces(
                ids_with_eos, offsets + np.arange(len(offsets)), capacity, keep_ids
            )

        return tokenize_batch

    piece_schema = (
        "piece:int,start:bigint,length:bigint,ids_crc32:bigint"
        + ",ids:array<int>" * keep_ids
    )
    pieces = map_texts(make_kernel, f"array<struct<{piece_schema}>>")
    return docs.select("doc_id", pieces.alias("pieces")).select(
        "doc_id", F.inline("pieces")
    )

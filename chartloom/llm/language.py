"""Language identification with a byte-level convolutional neural network."""

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.llm.batches import (
    Kernel,
    iter_batches,
    map_texts,
    to_struct_array,
    text_or_empty,
    to_utf8_buffers,
    build_sliding_windows,
)
from chartloom.llm.learning import Weights, optimize_with_adam, softmax
from chartloom.llm.rows import (
    unwrap_rows,
    wrap_rows,
    deterministic_uniform,
    with_struct_fields,
)

UNDETERMINED_LANGUAGE = "und"

_PREDICTION_SCHEMA = "lang_pred string, score double"
_FILTER_WIDTHS = np.repeat([1, 2, 3, 4], [8, 16, 20, 20])
_MAX_FILTER_WIDTH = 4
_STRIDE, _MARGIN = 124, 2
# 0xFF never appears in valid UTF-8, so it is safe to use as padding.
_PADDING_BYTE = 0xFF
_MAX_LANGUAGES = 2000
_EXCERPT_CHARS = 500
_WINDOWS_PER_STEP = 96
_WINDOWS_PER_BATCH = 256


def _build_byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return build_sliding_windows(
        *to_utf8_buffers(pc.utf8_lower(texts)), _STRIDE, _MARGIN, _PADDING_BYTE
    )


def convolve(filters: np.ndarray, batch: np.ndarray) -> np.ndarray:
    """Apply each filter at every window position. `filters` has shape (offset, byte, filter)."""
    num_positions = batch.shape[1] - _MAX_FILTER_WIDTH + 1
    return sum(
        filters[offset][batch[:, offset : offset + num_positions]]
        for offset in range(_MAX_FILTER_WIDTH)
    )


def predict_probabilities(weights: Weights, pooled: np.ndarray) -> np.ndarray:
    """Return each window's language probabilities from its max-pooled activations."""
    return softmax(
        np.maximum(pooled + weights["shift"], 0) @ weights["output"] + weights["prior"]
    )


def compute_gradients(
    weights: Weights, batch: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss over a batch of windows."""
    activations = convolve(weights["filters"], batch)
    max_positions = activations.argmax(axis=1)
    pooled = np.take_along_axis(activations, max_positions[:, None], axis=1)[:, 0]
    hidden = np.maximum(pooled + weights["shift"], 0)
    logit_grad = predict_probabilities(weights, pooled)
    logit_grad[np.arange(len(labels)), labels] -= 1
    logit_grad /= len(labels)
    hidden_grad = logit_grad @ weights["output"].T * (hidden > 0)
    filter_grad = np.zeros_like(weights["filters"])
    for offset in range(_MAX_FILTER_WIDTH):
        indices = np.take_along_axis(batch, max_positions + offset, axis=1), np.arange(
            pooled.shape[1]
        )
        np.add.at(filter_grad[offset], indices, hidden_grad * (offset < _FILTER_WIDTHS))
    return {
        "filters": filter_grad,
        "shift": hidden_grad.sum(axis=0),
        "output": hidden.T @ logit_grad,
        "prior": logit_grad.sum(axis=0),
    }


def init_weights(num_languages: int, rng: np.random.Generator) -> Weights:
    """Initialize small random weights. Offsets beyond a filter's width stay zero during training."""
    num_filters = len(_FILTER_WIDTHS)
    width_mask = np.arange(_MAX_FILTER_WIDTH)[:, None, None] < _FILTER_WIDTHS
    weights = {
        "filters": rng.normal(0, 0.1, (_MAX_FILTER_WIDTH, 256, num_filters))
        * width_mask,
        "shift": np.zeros(num_filters),
        "output": rng.normal(0, 0.1, (num_filters, num_languages)),
        "prior": np.zeros(num_languages),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def build_byte_pair_tables(filters: np.ndarray) -> np.ndarray:
    """Precompute filter activations for every byte pair at offsets 0 and 2 to halve the lookups."""
    return (filters[::2, :, None] + filters[1::2, None, :]).reshape(2, 256 * 256, -1)


def max_pool(tables: np.ndarray, batch: np.ndarray) -> np.ndarray:
    """Max-pool the `convolve` output over positions, using a running maximum for cache locality."""
    byte_pairs = np.ascontiguousarray(
        (batch[:, :-1].astype(np.intp) << 8 | batch[:, 1:]).T
    )
    pooled = np.full((len(batch), tables.shape[-1]), -np.inf, tables.dtype)
    for first_pair, second_pair in zip(byte_pairs, byte_pairs[2:]):
        activation = tables[0].take(first_pair, axis=0)
        activation += tables[1].take(second_pair, axis=0)
        np.maximum(pooled, activation, out=pooled)
    return pooled


@dataclass(frozen=True)
class LanguageClassifier:
    """A CNN with filters one to four bytes wide, max pooling and a softmax over `languages`."""

    languages: tuple[str, ...]
    weights: Weights

    def kernel(self) -> Kernel:
        """Return a function that maps texts to their `lang_pred` and `score`."""
        tables = build_byte_pair_tables(self.weights["filters"])
        language_codes = pa.array(self.languages)

        def predict(texts: pa.Array) -> pa.Array:
            windows, offsets = _build_byte_windows(texts)
            batches = iter_batches(windows, _WINDOWS_PER_BATCH)
            probabilities = np.vstack(
                [
                    predict_probabilities(self.weights, max_pool(tables, b))
                    for b in batches
                ]
            )
            window_weights = (windows != _PADDING_BYTE).sum(axis=1, keepdims=True) + 1.0
            votes = np.add.reduceat(probabilities * window_weights, offsets[:-1])
            predictions = language_codes.take(votes.argmax(axis=1))
            predictions = pc.if_else(
                pc.match_substring_regex(texts, r"\pL"),
                predictions,
                UNDETERMINED_LANGUAGE,
            )
            confidence = votes.max(axis=1) / votes.sum(axis=1)
            return to_struct_array(
                lang_pred=predictions,
                score=pc.if_else(
                    pc.equal(predictions, UNDETERMINED_LANGUAGE), 0.0, confidence
                ),
            )

        return predict


def _sample_excerpts(labelled_df: DataFrame, max_documents: int, seed: int) -> pa.Table:
    """Sample one random excerpt from each of up to `max_documents` texts, balanced by language."""
    examples_df = labelled_df.filter(F.col("lang").isNotNull()).select(
        "lang", text_or_empty().alias("text")
    )
    lang_counts = examples_df.groupBy("lang").count().take(_MAX_LANGUAGES + 1)
    if len(lang_counts) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} different values")
    sample_rates = [
        (lang, max_documents / len(lang_counts) / count) for lang, count in lang_counts
    ] or [("", 0.0)]
    sample_rate = F.create_map(*map(F.lit, chain.from_iterable(sample_rates)))[
        F.col("lang")
    ]
    max_offset = F.greatest(F.length("text") - _EXCERPT_CHARS, F.lit(0))
    start = (deterministic_uniform(seed + 1, "text") * max_offset).cast("int") + 1
    return (
        examples_df.filter(
            (deterministic_uniform(seed, "text") < sample_rate)
            & F.col("text").rlike(r"\p{L}")
        )
        .select("lang", F.substring("text", start, F.lit(_EXCERPT_CHARS)).alias("text"))
        .distinct()
        .orderBy(deterministic_uniform(seed + 2, "text"), "lang")
        .limit(max_documents)
        .toArrow()
    )


def train_language_classifier(
    labelled_df: DataFrame, max_documents: int = 8000, steps: int = 400, seed: int = 0
) -> LanguageClassifier:
    """Train a classifier to predict `lang` from up to `max_documents` 500-character `text` excerpts.

    Rows with a null language or no letters are excluded, and excerpts are deduplicated. If the
    training sample is empty, the classifier always predicts `und`.
    """
    sample = _sample_excerpts(labelled_df, max_documents, seed)
    rng = np.random.default_rng(seed)
    if not sample.num_rows:
        return LanguageClassifier((UNDETERMINED_LANGUAGE,), init_weights(1, rng))
    languages, language_ids = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows, offsets = _build_byte_windows(sample["text"].combine_chunks())
    labels = np.repeat(language_ids, np.diff(offsets))
    weights = init_weights(len(languages), rng)

    def compute_batch_gradients() -> Weights:
        batch_indices = rng.integers(len(windows), size=_WINDOWS_PER_STEP)
        return compute_gradients(weights, windows[batch_indices], labels[batch_indices])

    optimize_with_adam(weights, compute_batch_gradients, steps, rate=0.02)
    return LanguageClassifier(tuple(languages), weights)


def identify_language(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Add `lang_pred` and `score` columns, predicted from `text` only.

    The full text is lowercased and split into 128-byte windows. The score, from 0 to 1, is the
    predicted language's probability averaged over the windows, so for mixed-language text it
    approximates the proportion of the dominant language. Text that is null or has no letters is
    labelled `und` with a score of 0.
    """
    return with_struct_fields(docs, map_texts(classifier.kernel, _PREDICTION_SCHEMA))


def filter_by_language_score(
    docs: DataFrame, classifier: LanguageClassifier, min_score: float = 0.35
) -> DataFrame:
    """Keep rows for which `identify_language` detects a language scoring at least `min_score`.

    Rows are returned unchanged. The default threshold accepts bilingual text and rejects text that
    resembles no known language.
    """
    scored_df = wrap_rows(docs, found=map_texts(classifier.kernel, _PREDICTION_SCHEMA))
    is_identified = F.col("found.lang_pred") != UNDETERMINED_LANGUAGE
    return unwrap_rows(
        scored_df.filter(is_identified & (F.col("found.score") >= min_score))
    )

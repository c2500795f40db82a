"""Toxicity severity scoring using ordinal regression on bag-of-words features.

A text's terms are its words and their prefix stems, which let the model generalize to rare or
unseen word forms. Each term has two binary features: one for occurring and one for repeating.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.llm.batches import (
    to_list_array,
    map_texts,
    concat_ranges,
    to_struct_array,
)
from chartloom.llm.ordinal import (
    SparseBinaryMatrix,
    exceedance_probabilities,
    fit_ordinal,
)
from chartloom.llm.rows import deterministic_uniform, with_struct_fields
from chartloom.llm.words import hash_spans, mix64, find_word_spans
from chartloom.storage.workspace import materialize

_STEM_BYTES = (4, 6, 8)
# Keep a feature if its documents are more toxic than average by this many standard errors.
_MIN_EVIDENCE = 4.0
# A feature is a toxicity marker if at least this share of the documents containing it are flagged.
_MARKER_MIN_TOXIC_SHARE = 0.8


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash (with the low bit cleared) and text index of each term occurrence."""
    data, starts, lengths, offsets = find_word_spans(texts)
    word_text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    hashes = [hash_spans(data, starts, lengths)]
    text_indices = [word_text_indices]
    for stem_length in _STEM_BYTES:
        long_words = np.flatnonzero(lengths >= stem_length)
        hashes.append(
            mix64(
                hash_spans(
                    data, starts[long_words], np.full(len(long_words), stem_length)
                )
            )
        )
        text_indices.append(word_text_indices[long_words])
    return np.concatenate(hashes).view(np.int64) & ~1, np.concatenate(text_indices)


def _terms_to_features(
    terms: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return features and their text indices, sorted by text. Repeated terms also emit hash + 1."""
    unique_terms, term_indices = np.unique(terms, return_inverse=True)
    text_term_keys, counts = np.unique(
        text_indices << 32 | term_indices, return_counts=True
    )
    capped_counts = np.minimum(counts, 2)
    text_term_keys = np.repeat(text_term_keys, capped_counts)
    return (
        unique_terms[text_term_keys & 0xFFFFFFFF]
        + concat_ranges(np.zeros_like(capped_counts), capped_counts),
        text_term_keys >> 32,
    )


def _group_by_text(
    values: np.ndarray, text_indices: np.ndarray, texts: pa.Array
) -> pa.Array:
    return to_list_array(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)), values
    )


def _extract_features(texts: pa.Array) -> pa.Array:
    return _group_by_text(*_terms_to_features(*_hash_terms(texts)), texts)


def vectorize_texts(texts: pa.Array, vocabulary: np.ndarray) -> SparseBinaryMatrix:
    """Build a binary document-feature matrix over the sorted `vocabulary`."""
    terms, text_indices = _hash_terms(texts)
    matched_indices = np.flatnonzero(
        pc.is_in(pa.array(terms), pa.array(vocabulary & ~1))
    )
    features, text_indices = _terms_to_features(
        terms[matched_indices], text_indices[matched_indices]
    )
    in_vocabulary = np.isin(features, vocabulary)
    column_indices = np.searchsorted(vocabulary, features[in_vocabulary])
    return SparseBinaryMatrix(
        text_indices[in_vocabulary], column_indices, (len(texts), len(vocabulary))
    )


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with a weight per `vocabulary` feature and thresholds between `grades`."""

    vocabulary: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Compute the output columns of `score_toxicity` for a batch of texts."""
        scores = vectorize_texts(texts, self.vocabulary).row_sums(self.weights)
        exceedance_probs = exceedance_probabilities(scores, self.thresholds)
        grade_probs = -np.diff(exceedance_probs, axis=1, prepend=1, append=0)
        median_grade = self.grades[(exceedance_probs >= 0.5).sum(axis=1)]
        return to_struct_array(
            severity=grade_probs @ self.grades,
            grade=median_grade.astype(np.int32),
            toxic_chance=np.clip(grade_probs @ (self.grades > 0), 0, 1),
            toxic=median_grade > 0,
        )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, grade: Column, limit: int, seed: int
) -> DataFrame:
    """Sample up to `limit` labelled documents with their `grade` and `text`."""
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(grade).alias("grade"))
        .dropna()
        .orderBy(deterministic_uniform(seed, "doc_id"))
        .limit(limit)
    )
    labelled_docs = (
        docs.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    return materialize(
        labelled_docs.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))
    )


def _select_vocabulary(examples: DataFrame, max_features: int) -> np.ndarray:
    """Select up to `max_features` features most associated with toxicity or higher grades."""

    def z_score(value: Column) -> Column:
        mean, stddev = examples.agg(
            F.avg(value), F.round(F.stddev_pop(value), 9)
        ).first()
        return F.try_divide(
            (F.avg(value) - F.lit(mean)) * F.sqrt(F.count("*")), F.lit(stddev)
        )

    max_z_score = F.greatest(z_score(F.col("grade")), z_score(F.sign("grade")))
    top_features_df = (
        examples.select(
            "grade",
            map_texts(lambda: _extract_features, "array<long>").alias("features"),
        )
        .select("grade", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(max_z_score.alias("evidence"))
        .filter(F.col("evidence") > _MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), "feature")
        .limit(max_features)
    )
    return np.sort(top_features_df.toArrow()["feature"].to_numpy())


def _build_training_set(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, SparseBinaryMatrix, np.ndarray]:
    """Return the vocabulary, feature matrix and grades for the training examples."""
    vocabulary = _select_vocabulary(examples, max_features)

    def to_feature_indices(texts: pa.Array) -> pa.Array:
        matrix = vectorize_texts(texts, vocabulary)
        return _group_by_text(matrix.columns, matrix.rows, texts)

    indices_col = map_texts(lambda: to_feature_indices, "array<long>").alias("used")
    table = examples.select("doc_id", "grade", indices_col).toArrow().sort_by("doc_id")
    feature_indices = table["used"].combine_chunks()
    coordinates = (
        feature_indices.value_parent_indices().to_numpy(),
        feature_indices.flatten().to_numpy(),
    )
    return (
        vocabulary,
        SparseBinaryMatrix(*coordinates, (len(feature_indices), len(vocabulary))),
        table["grade"].to_numpy(),
    )


def _compute_toxic_share(
    features: SparseBinaryMatrix, grades: np.ndarray
) -> np.ndarray:
    """Return each feature's share of documents graded above 0, smoothed by one harmless example."""
    return features.column_sums(grades > 0) / (
        features.column_sums(np.ones(len(grades))) + 1
    )


def _fit_severity_model(
    vocabulary: np.ndarray, features: SparseBinaryMatrix, grades: np.ndarray, steps: int
) -> SeverityModel:
    levels, level_indices = np.unique(grades, return_inverse=True)
    # Regularize features more strongly when they also occur in harmless documents.
    penalties = 0.05 / (_compute_toxic_share(features, grades) ** 6 + 1e-4)
    weights, thresholds = fit_ordinal(features, level_indices, penalties, steps)
    return SeverityModel(
        vocabulary, weights, thresholds, levels if len(levels) else np.zeros(1)
    )


def train_on_grades(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str = "grade",
    max_documents: int = 20_000,
    max_features: int = 8192,
    steps: int = 600,
    seed: int = 0,
) -> SeverityModel:
    """Train on the integer `grade_col` of `labels`, where 0 is harmless and higher is more toxic.

    Training uses the full text of up to `max_documents` sampled labelled documents and keeps up to
    `max_features` features. Null IDs, grades and texts are dropped, and a document with multiple
    labels gets the highest. With only one distinct grade the model always predicts that grade, and
    with no examples it predicts 0.
    """
    examples = _sample_examples(
        docs, labels, F.col(grade_col).cast("int"), max_documents, seed
    )
    return _fit_severity_model(*_build_training_set(examples, max_features), steps)


def train_on_flags(
    docs: DataFrame,
    labels: DataFrame,
    flag_col: str = "toxic",
    max_documents: int = 20_000,
    max_features: int = 8192,
    steps: int = 600,
    seed: int = 0,
) -> SeverityModel:
    """Train like `train_on_grades`, but from binary toxicity labels.

    Unflagged documents get grade 0. Flagged documents get grade 2 if they have more toxicity
    markers than the median flagged document, and grade 1 otherwise.
    """
    examples = _sample_examples(
        docs, labels, F.col(flag_col).cast("boolean").cast("int"), max_documents, seed
    )
    vocabulary, features, flags = _build_training_set(examples, max_features)
    marker_counts = features.row_sums(
        _compute_toxic_share(features, flags) >= _MARKER_MIN_TOXIC_SHARE
    )
    median_count = np.median(marker_counts[flags > 0]) if flags.any() else 0
    return _fit_severity_model(
        vocabulary, features, flags * (1 + (marker_counts > median_count)), steps
    )


def score_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add each document's expected `severity` and median `grade`, scored on its full text.

    `toxic_chance` is the probability of a grade above 0, and `toxic` is true if it is at least 0.5.
    Null and empty texts score the same as any text with no features in the vocabulary.
    """
    output_schema = "severity double, grade int, toxic_chance double, toxic boolean"
    return with_struct_fields(docs, map_texts(lambda: model.predict, output_schema))

"""Score texts with byte-level prediction by partial matching (PPM) and a unigram baseline.

The model is never collected to the driver, so it can be of any size, and the texts are never
shuffled. A first pass counts byte n-grams and words, and Spark converts the counts to log scores
(the `price` column). A second pass sums the scores of the most frequent ones, using a broadcast
table of bounded size, and lists each text's remaining ones, which are scored with a join.

An n-gram is encoded as one integer: its context bytes, oldest first, then the predicted byte. The
trie is stored as one table per depth, where a node's parent is the node without its oldest byte.
"""

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions import alias_columns
from chartloom.functions.measures import coalesce_false, coalesce_zero, total
from chartloom.llm.batches import (
    configure_arrow_batch_size,
    to_list_array,
    map_texts,
    iter_text_slices,
    to_struct_array,
    text_or_empty,
    to_utf8_buffers,
)
from chartloom.storage.workspace import materialize

# Neither byte occurs in UTF-8, so they are safe sentinels for start padding and end of text.
START, END = 0xFE, 0xFF
ALPHABET_SIZE = 256
# Words never contain whitespace, so this token cannot collide with one.
END_OF_TEXT_TOKEN = " "

_MAX_ORDER = 6
_SLICE_BYTES = 3 << 20
_COUNTS_PER_MERGE = 1_000_000
_COUNTS_SCHEMA = pa.schema(
    {"gram": pa.int64(), "word": pa.string(), "count": pa.int64()}
)


def extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Return the n-gram ending at each byte and each end marker, and the offsets of each text."""
    data, offsets = to_utf8_buffers(texts)
    terminated = np.insert(data, offsets[1:], END)
    ngram_offsets = offsets + np.arange(len(offsets))
    padded = np.concatenate([np.zeros(7, np.uint8), terminated])
    ngrams = np.ndarray(len(terminated), ">i8", padded, strides=(1,)) & (
        ALPHABET_SIZE ** (order + 1) - 1
    )
    for depth in range(order):
        leading_idx = ngram_offsets[:-1][np.diff(offsets) >= depth] + depth
        modulus = ALPHABET_SIZE ** (depth + 1)
        ngrams[leading_idx] = (
            ngrams[leading_idx] % modulus
            + int.from_bytes([START] * (order - depth)) * modulus
        )
    return pa.array(ngrams), ngram_offsets


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split the texts into lowercased words, and return them with the offsets of each text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    nonempty_idx = pc.indices_nonzero(pc.binary_length(tokens.values))
    return tokens.values.take(nonempty_idx), np.searchsorted(
        nonempty_idx.to_numpy(), tokens.offsets.to_numpy()
    )


def _count_slice(texts: pa.Array, weight: int, order: int) -> Iterator[pa.Table]:
    for key, (units, _) in (
        ("gram", extract_byte_ngrams(texts, order)),
        ("word", _words(texts)),
    ):
        values, counts = pc.value_counts(units).flatten()
        yield pa.table({key: values, "count": pc.multiply(counts, weight)})
    yield pa.table({"word": [END_OF_TEXT_TOKEN], "count": [weight * len(texts)]})


def _merge_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    combined = pa.concat_tables(
        [_COUNTS_SCHEMA.empty_table(), *counts], promote_options="default"
    )
    summed = combined.group_by(["gram", "word"], use_threads=False).aggregate(
        [("count", "sum")]
    )
    return summed.rename_columns(_COUNTS_SCHEMA.names).to_batches()


def _count_ngrams_and_words(docs: DataFrame, order: int) -> DataFrame:
    """Return every `gram` and `word` in any document, with its `count` in the training set."""
    configure_arrow_batch_size()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            for is_train in (False, True):
                selected_texts = batch["text"].filter(
                    pc.equal(batch["trains"], is_train)
                )
                for texts in iter_text_slices(selected_texts, _SLICE_BYTES):
                    pending += _count_slice(texts, int(is_train), order)
                    if sum(map(len, pending)) > _COUNTS_PER_MERGE:
                        yield from _merge_counts(pending)
                        pending = []
        yield from _merge_counts(pending)

    partial_counts = docs.select("text", "trains").mapInArrow(
        count_partition, "gram long, word string, count long"
    )
    return partial_counts.groupBy("gram", "word").agg(F.sum("count").alias("count"))


def _log_prob_with_escape(
    count: Column, total_count: Column, num_distinct: Column, backoff_log_prob: Column
) -> Column:
    """Return a symbol's log10 probability in a context, with one escape count per distinct symbol."""
    return (
        F.when(count > 0, F.log10(count / (total_count + num_distinct)))
        .when(
            num_distinct > 0,
            F.log10(num_distinct / (total_count + num_distinct)) + backoff_log_prob,
        )
        .otherwise(backoff_log_prob)
    )


def compute_ngram_log_probs(counts: DataFrame, order: int) -> DataFrame:
    """Add each `gram`'s log10 probability as `price`, even where its training `count` is 0.

    This is PPM method C with exclusion: after an escape, the shorter context excludes the symbols
    that the longer one would have predicted. A node has at most 256 symbols and 256 children,
    which bounds the rows per window partition and per join key.
    """
    levels = [counts]
    for depth in range(order, 0, -1):
        suffix = (F.col("gram") % ALPHABET_SIZE**depth).alias("gram")
        levels.append(levels[-1].groupBy(suffix).agg(F.sum("count").alias("count")))
    count = F.col("count")
    context_window = Window.partitionBy(F.shiftright("gram", 8))
    context_stats = alias_columns(
        total=F.sum(count).over(context_window),
        kinds=F.count_if(count > 0).over(context_window),
    )
    scored = levels.pop().select("gram", count, *context_stats)
    scored = scored.withColumn("after_escape", -F.log10(ALPHABET_SIZE - F.col("kinds")))
    for depth in range(1, order + 1):
        parents = scored.select(
            F.col("gram").alias("suffix"), F.struct("*").alias("parent")
        )
        excluded_count = F.sum(
            F.when(count > 0, F.col("parent.count")).otherwise(0)
        ).over(context_window)
        parent_log_prob = _log_prob_with_escape(
            F.col("parent.count"),
            F.col("parent.total") - F.col("excluded"),
            F.col("parent.kinds") - F.col("kinds"),
            F.col("parent.after_escape"),
        )
        scored = (
            levels.pop()
            .join(parents, F.col("gram") % ALPHABET_SIZE**depth == F.col("suffix"))
            .select(
                "gram",
                count,
                *context_stats,
                "parent",
                excluded_count.alias("excluded"),
            )
            .withColumn("after_escape", F.when(count == 0, parent_log_prob))
            .drop("parent", "excluded")
        )
    log_prob = _log_prob_with_escape(
        count, F.col("total"), F.col("kinds"), F.col("after_escape")
    )
    return scored.select("gram", "count", log_prob.alias("price"))


def _collect_most_frequent(unit_scores: DataFrame, limit: int) -> pa.Table:
    """Collect `unit` and `price` for at most `limit` top units, using a power-of-two count cutoff."""
    count_bucket = F.floor(F.log2(F.col("count") + 1))
    bucket_sizes = sorted(
        unit_scores.groupBy(count_bucket).count().collect(), reverse=True
    )
    cumulative_sizes = accumulate(size for _, size in bucket_sizes)
    top_buckets = [
        bucket
        for (bucket, _), num_units in zip(bucket_sizes, cumulative_sizes)
        if num_units <= limit
    ]
    return (
        unit_scores.filter(count_bucket.isin(top_buckets))
        .select("unit", "price")
        .toArrow()
        .combine_chunks()
    )


def _score_frequent_units(
    units: pa.Array, offsets: np.ndarray, frequent: pa.Table
) -> pa.Array:
    """Return each text's unit count, totals over its `frequent` units, and remaining `rare` units."""
    lookup_idx = (
        pc.index_in(units, frequent["unit"]).fill_null(len(frequent)).to_numpy()
    )
    scores = np.append(frequent["price"].to_numpy(), 0)[
        np.append(lookup_idx, len(frequent))
    ]
    rare_idx = np.flatnonzero(lookup_idx == len(frequent))
    sizes = np.diff(offsets)
    return to_struct_array(
        size=sizes,
        price=np.add.reduceat(scores, offsets[:-1]) * (sizes > 0),
        positive=np.diff(np.searchsorted(np.flatnonzero(scores > 0), offsets)),
        rare=to_list_array(np.searchsorted(rare_idx, offsets), units.take(rare_idx)),
    )


def _sum_document_log_probs(
    docs: DataFrame,
    ngram_scores: DataFrame,
    word_scores: DataFrame,
    order: int,
    max_broadcast_units: int,
) -> DataFrame:
    """Aggregate each document's `grams` and `words`: `size`, total `price` and `positive` count."""
    spark = docs.sparkSession
    frequent_units = spark.sparkContext.broadcast(
        [
            _collect_most_frequent(unit_scores, max_broadcast_units)
            for unit_scores in (ngram_scores, word_scores)
        ]
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        return to_struct_array(
            grams=_score_frequent_units(
                *extract_byte_ngrams(texts, order), frequent_units.value[0]
            ),
            words=_score_frequent_units(*_words(texts), frequent_units.value[1]),
        )

    schema_template = "struct<size:long,price:double,positive:long,rare:array<%s>>"
    partial_scores = map_texts(
        lambda: score_batch,
        f"grams {schema_template % 'long'}, words {schema_template % 'string'}",
        _SLICE_BYTES,
    )
    with_row_ids = docs.select(
        "doc_id",
        "trains",
        *alias_columns(row=F.monotonically_increasing_id(), parts=partial_scores),
    )
    scored = materialized = materialize(
        with_row_ids.select("doc_id", "trains", "row", "parts.*")
    )
    for unit_col, unit_scores in (("grams", ngram_scores), ("words", word_scores)):
        rare_units = materialized.select(
            "row", F.explode(f"{unit_col}.rare").alias("unit")
        ).join(unit_scores, "unit")
        rare_totals = rare_units.groupBy("row").agg(
            *alias_columns(price=F.sum("price"), positive=F.expr("count_if(price > 0)"))
        )
        sums = {
            name: F.col(unit_col)[name] + coalesce_zero(name)
            for name in ("price", "positive")
        }
        combined = F.struct(f"{unit_col}.size", *alias_columns(**sums))
        scored = (
            scored.join(rare_totals, "row", "left")
            .withColumn(unit_col, combined)
            .drop(*sums)
        )
    return scored


def score_texts(
    docs: DataFrame,
    is_train: Column,
    order: int = 4,
    max_broadcast_units: int = 500_000,
) -> DataFrame:
    """Score each full text with models trained on the documents for which `is_train` is true.

    Returns, for each row, its `doc_id`, the training flag as `trains`, and:

    - `score`: the log10 probability of its bytes and end marker, with contexts of up to `order`
      bytes; `bits_per_byte`: the corresponding code length per symbol.
    - `n_tokens`: its word count (split on ASCII whitespace, A to Z lowercased) plus one end token;
      `n_known`: how many of those occur in training; `train_tokens`: the training token count.
    - `base_score`: the tokens' log10 probability under a unigram model with add-one smoothing and
      one extra entry for all out-of-vocabulary words.

    A null text is treated as empty and a null `is_train` as false. Duplicate rows are each counted
    and scored. With no training data, all 256 bytes are equally likely. `max_broadcast_units` caps
    the number of n-grams and of words that are broadcast, and does not affect the scores.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be from 0 to {_MAX_ORDER}")
    texts = docs.select(
        "doc_id", *alias_columns(text=text_or_empty(), trains=coalesce_false(is_train))
    )
    counts = materialize(_count_ngrams_and_words(texts, order))
    ngram_counts, word_counts = (
        counts.select(key, "count").dropna() for key in ("gram", "word")
    )
    count = F.col("count")
    aggregates = (
        total(count),
        F.count_if(count > 0),
        total(F.when(F.col("word") == END_OF_TEXT_TOKEN, count)),
    )
    train_tokens, vocab_size, train_docs = word_counts.agg(*aggregates).first()
    ngram_scores = materialize(
        compute_ngram_log_probs(ngram_counts, order).withColumnRenamed("gram", "unit")
    )
    word_scores = word_counts.selectExpr(
        "word AS unit", "count", "log10(count + 1) AS price"
    )
    n_tokens = F.col("words.size") + 1
    log_count_sum = F.col("words.price") + math.log10(train_docs + 1)
    return _sum_document_log_probs(
        texts, ngram_scores, word_scores, order, max_broadcast_units
    ).select(
        "doc_id",
        "trains",
        *alias_columns(
            n_tokens=n_tokens,
            n_known=F.col("words.positive") + int(train_docs > 0),
            train_tokens=F.lit(train_tokens).cast("long"),
            base_score=log_count_sum
            - n_tokens * math.log10(train_tokens + vocab_size + 1),
            score="grams.price",
            bits_per_byte=-F.col("grams.price") / math.log10(2) / F.col("grams.size"),
        ),
    )

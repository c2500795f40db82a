"""Deduplicate runs of lines using content-defined chunking and long-passage matching.

1. Count lines by hash. A line that is unique in the corpus cannot be part of a duplicate chunk, so
   only the runs between unique lines are processed further.
2. Split each run into chunks with a rolling hash. Boundaries depend only on nearby lines of the
   run, so a passage is chunked the same way wherever it appears, including at its edges.
3. Within a longer run, a chunk may combine part of a passage with the surrounding lines. Each run
   therefore also emits overlapping spans of just over `passage_words` words, which cover every
   passage of that length.
4. Group chunks and spans by exact content and keep only the first occurrence in each group.

Both groupings are plain aggregations and both joins use the document key, so very frequent lines or
passages do not cause data skew.
"""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions import alias_columns
from chartloom.llm.rows import unwrap_rows, document_key

_HASH_MODULUS = (1 << 31) - 1
_HASH_BASE = 1_000_003


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for splitting runs of lines into chunks.

    A rolling hash is computed over the hashes of the last `window` lines. A chunk ends where that
    hash is lower than at every other line fewer than `min_lines` away, so each chunk has at least
    `min_lines` lines. A passage is one or more whole lines totalling more than `passage_words`
    words, and is detected regardless of chunk boundaries.
    """

    window: int = 2
    min_lines: int = 2
    passage_words: int = 50

    def __post_init__(self):
        if self.window < 1 or self.min_lines < 2:
            raise ValueError("window must be at least 1 and min_lines at least 2")


def _split_lines() -> Column:
    return F.split("text", "\n")


def _is_non_blank(text: Column) -> Column:
    return text.rlike(r"\S")


def _encode_span(start: Column, end: Column) -> Column:
    """Pack the line range [start, end) into a long, as set operations on structs are quadratic."""
    # Store the length, not the end: a long hashes to the XOR of its halves, so a start and an end
    # would cancel out and cause hash collisions.
    return F.shiftleft(start.cast("long"), 32) + (end - start)


def _span_start(span: Column) -> Column:
    return F.shiftright(span, 32).cast("int")


def _span_length(span: Column) -> Column:
    return span.bitwiseAND((1 << 32) - 1).cast("int")


def _span_end(span: Column) -> Column:
    return _span_start(span) + _span_length(span)


def _span_line_numbers(span: Column) -> Column:
    return F.sequence(_span_start(span), _span_end(span) - 1)


def _span_lines(span: Column) -> Column:
    return F.slice("lines", _span_start(span) + 1, _span_length(span))


def _indices_except(array_col: str, excluded_col: str) -> Column:
    """Return the indices of `array_col` not in `excluded_col`. `array_except` is linear on integers."""
    return F.array_except(
        F.transform(array_col, lambda _, i: i), F.coalesce(excluded_col, F.array())
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap `expr` in a generator so that Spark cannot inline it and re-evaluate it for each line."""
    return F.explode(F.array(expr))


def _find_unique_lines(docs: DataFrame) -> DataFrame:
    """Return, per document `key`, the sorted numbers of the lines that are `unique` in the corpus."""
    lines_df = docs.select(document_key().alias("key"), "text").select(
        "key.*",
        F.posexplode(F.transform(_split_lines(), lambda x: F.xxhash64(x))).alias(
            "line", "hash"
        ),
    )
    location_aggs = (
        F.min(name).alias(name) for name in ("doc_id", "text_hash", "line")
    )
    return (
        lines_df.groupBy("hash")
        .agg(F.count("*").alias("count"), *location_aggs)
        .filter(F.col("count") == 1)
        .groupBy(F.struct("doc_id", "text_hash").alias("key"))
        .agg(F.sort_array(F.collect_list("line")).alias("unique"))
    )


def _repeated_line_spans(min_lines: int) -> Column:
    """Return the spans of at least `min_lines` lines between `unique` lines."""
    starts = F.array_prepend(F.transform("unique", lambda line: line + 1), 0)
    spans = F.zip_with(starts, F.array_append("unique", F.size("lines")), _encode_span)
    runs = F.filter(spans, lambda run: _span_length(run) >= min_lines)
    return F.when(F.col("lines").isNotNull(), runs)


def _cuts(chunking: ChunkingConfig, run: Column) -> Column:
    """Return the run's chunk boundaries: the first line of each chunk, then the end of the run."""
    start = _span_start(run)
    end = _span_end(run)
    min_lines = chunking.min_lines

    def rolling_hash(window_end: Column) -> Column:
        window_lines = (window_end - offset for offset in range(1, chunking.window + 1))
        terms = (
            F.when(line >= start, F.get("hashes", line)).otherwise(0)
            for line in window_lines
        )
        return reduce(
            lambda acc, term: (acc * _HASH_BASE + term) % _HASH_MODULUS, terms
        )

    def is_boundary(line: Column) -> Column:
        neighbor_hashes = (
            rolling_hash(line + offset)
            for offset in range(1 - min_lines, min_lines)
            if offset
        )
        is_local_min = line.between(start + min_lines, end - min_lines) & (
            rolling_hash(line) < F.least(*neighbor_hashes)
        )
        return (line == start) | (line == end) | is_local_min

    return F.filter(F.sequence(start, end), is_boundary)


def _chunk_spans(chunking: ChunkingConfig) -> Column:
    """Return the non-blank chunk spans of every run that has at least two non-blank lines."""

    def boundaries_to_spans(boundaries: Column) -> Column:
        num_chunks = F.size(boundaries) - 1
        return F.zip_with(
            F.slice(boundaries, 1, num_chunks),
            F.slice(boundaries, 2, num_chunks),
            _encode_span,
        )

    def has_multiple_non_blank_lines(run: Column) -> Column:
        return F.size(F.filter(_span_lines(run), _is_non_blank)) > 1

    boundaries = F.transform(
        F.filter(
            _repeated_line_spans(chunking.min_lines), has_multiple_non_blank_lines
        ),
        partial(_cuts, chunking),
    )
    spans = F.flatten(F.transform(boundaries, boundaries_to_spans))
    return F.filter(spans, lambda span: F.exists(_span_lines(span), _is_non_blank))


def _passage_spans(words: int) -> Column:
    """Return the shortest spans of more than `words` words that start or end at each repeated line.

    Spans that cross blank lines are included to connect paragraphs. Any longer passage is therefore
    covered, from its first non-blank line to its last, by spans that lie within it and do not depend
    on the surrounding text.
    """

    def map_words_to_lines(run: Column) -> Column:
        def repeat_per_word(line: Column) -> Column:
            word_count = F.regexp_count(F.get("lines", line), F.lit(r"\S+"))
            # Cap the count: a line that fills a span by itself yields the same spans at any length.
            return F.array_repeat(line, F.least(word_count, F.lit(words + 1)))

        return F.flatten(F.transform(_span_line_numbers(run), repeat_per_word))

    def build_spans(word_lines: Column) -> Column:
        line_of_word = partial(F.get, word_lines)

        def span_from_word(first_line: Column, word_index: Column) -> Column:
            last_line = line_of_word(word_index + words)
            starts_line = ~first_line.eqNullSafe(line_of_word(word_index - 1))
            ends_line = ~last_line.eqNullSafe(line_of_word(word_index + words + 1))
            precedes_blank = line_of_word(word_index + 1) > first_line + 1
            return F.when(
                starts_line | ends_line | precedes_blank,
                _encode_span(first_line, last_line + 1),
            )

        return F.filter(
            F.transform(word_lines, span_from_word), lambda span: span.isNotNull()
        )

    return F.flatten(
        F.transform(
            F.transform(_repeated_line_spans(1), map_words_to_lines), build_spans
        )
    )


def _with_spans(docs: DataFrame, spans: Column) -> DataFrame:
    """Wrap each document in a `row` struct and add its `key`, `lines` and `spans`."""
    unique_lines_df = _find_unique_lines(docs).alias("found")
    # Cast explicitly: an implicit cast in this join would stop the next one reusing its partitioning.
    join_key = document_key().cast(unique_lines_df.schema["key"].dataType)
    # Wrap rows only after the join so that both downstream consumers can share one shuffle.
    joined_df = docs.alias("doc").join(
        unique_lines_df, join_key == F.col("found.key"), "left"
    )
    split_df = joined_df.select(
        *alias_columns(
            row=F.struct("doc.*"), key=join_key, lines=_evaluate_once(_split_lines())
        ),
        F.coalesce("found.unique", F.array()).alias("unique"),
    )
    line_hashes = F.transform(
        "lines", lambda line: F.pmod(F.xxhash64(line), _HASH_MODULUS)
    )
    return split_df.withColumn("hashes", line_hashes).select(
        "row", "key", "lines", _evaluate_once(spans).alias("spans")
    )


def _explode_span_contents(chunked_df: DataFrame) -> DataFrame:
    # Spans overlap, so explode first to avoid building all their contents in a single row.
    spans_df = chunked_df.select(
        "key", "lines", F.posexplode("spans").alias("chunk", "span")
    )
    return spans_df.withColumn(
        "content", F.concat_ws("\n", _span_lines(F.col("span")))
    ).drop("lines")


def extract_line_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return one row per rolling-hash chunk with its document `key`, `chunk` index and `content`."""
    return _explode_span_contents(_with_spans(docs, _chunk_spans(chunking))).drop(
        "span"
    )


def _find_first_occurrences(chunked_df: DataFrame) -> DataFrame:
    """Return, per document, the spans that are the first occurrence of their content in the corpus."""
    return (
        _explode_span_contents(chunked_df)
        .groupBy("content")
        .agg(F.min(F.struct("key", "span")).alias("first"))
        .groupBy(F.col("first.key").alias("key"))
        .agg(F.collect_list("first.span").alias("originals"))
    )


def _include_overlapping_spans(words: int, span: Column) -> Column:
    """Return `span` and the identical spans starting inside it, whose removal would truncate it."""
    first_line = F.get("lines", _span_start(span))
    starts = F.filter(
        _span_line_numbers(span), lambda line: F.get("lines", line) == first_line
    )
    # Only passage spans can overlap a duplicate, and they have at most `words + 1` non-blank lines.
    shifted_spans = F.transform(
        F.slice(starts, 1, words + 1),
        lambda start: _encode_span(start, start + _span_length(span)),
    )
    return F.filter(
        shifted_spans, lambda candidate: _span_lines(candidate) == _span_lines(span)
    )


def _remove_duplicate_spans(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return wrapped documents with their `lines`, `removed` line numbers and deduplicated `text`."""
    words = chunking.passage_words
    chunked_df = _with_spans(
        docs, F.array_union(_chunk_spans(chunking), _passage_spans(words))
    )
    retained_spans = F.flatten(
        F.transform("originals", partial(_include_overlapping_spans, words))
    )
    duplicate_spans = F.array_except("spans", F.coalesce(retained_spans, F.array()))
    removed_indices = F.array_distinct(
        F.flatten(F.transform(duplicate_spans, _span_line_numbers))
    )
    marked_df = chunked_df.join(
        _find_first_occurrences(chunked_df), "key", "left"
    ).withColumn("removed", _evaluate_once(removed_indices))
    retained_lines = F.transform(
        _indices_except("lines", "removed"), lambda line: F.get("lines", line)
    )
    text = F.when(F.size("removed") > 0, F.concat_ws("\n", retained_lines)).otherwise(
        F.col("row.text")
    )
    return marked_df.withColumn("text", text)


def _array_size_or_zero(array_col: str) -> Column:
    return F.coalesce(F.array_size(array_col), F.lit(0)).cast("long")


def remove_repeated_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove from `text` every chunk and passage that is an exact duplicate of an earlier one.

    Occurrences are ordered by document id, then by position in the document, so every distinct line
    is retained at least once. A passage that overlaps its own first occurrence is not treated as a
    duplicate. Adds `n_lines` and `removed_lines` columns.

    Lines are split on line feeds. Whitespace-only chunks are retained, as are single short lines
    regardless of frequency. Null text stays null and has zero lines; text with all its lines removed
    becomes an empty string. Repeated rows of the same document get the same result and do not count
    as duplicates of each other.
    """
    deduplicated_df = _remove_duplicate_spans(docs, chunking)
    return unwrap_rows(
        deduplicated_df,
        text="text",
        n_lines=_array_size_or_zero("lines"),
        removed_lines=_array_size_or_zero("removed"),
    )


def drop_repeated_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Like `remove_repeated_chunks`, but omit the counts and drop rows that become blank."""
    should_keep = (_array_size_or_zero("removed") == 0) | _is_non_blank(F.col("text"))
    return unwrap_rows(
        _remove_duplicate_spans(docs, chunking).filter(should_keep), text="text"
    )

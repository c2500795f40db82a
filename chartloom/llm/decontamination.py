"""Detect benchmark contamination in training documents using a broadcast set of n-gram hashes.

A word is a run of ASCII letters, digits and non-ASCII characters, with only A-Z lowercased. A
window is an n-gram of `width` words from a benchmark item, or the whole item if it is shorter.
"""

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions import alias_columns
from chartloom.llm.rows import unwrap_rows, document_key, wrap_rows
from chartloom.storage.workspace import materialize

# All non-alphanumeric ASCII characters.
_SEPARATOR_CHARS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

# Roughly 100 MB as a hash table.
MAX_BROADCAST_HASHES = 2_000_000


def _words() -> Column:
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


def _explode_window_starts(length: Column | int) -> Column:
    """Explode to one row per start index at which a window of `length` fits in `words`."""
    last_start = F.size("words") - length
    return F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start))).alias(
        "start"
    )


def _window_phrase() -> Column:
    return F.concat_ws(
        " ", F.slice("words", F.col("start") + 1, F.col("length"))
    ).alias("phrase")


def _with_window_hashes(positions: DataFrame, lengths: list[int]) -> DataFrame:
    """Return one row per position and window `length`, with the `hash` of the n-gram at `start`.

    Each hash is chained from the hash of the next shorter length, so no word is read twice.
    """
    prev_hash = F.lit(0)
    for prev_length, length in zip([0, *lengths], lengths):
        new_words = (
            F.get("words", F.col("start") + i) for i in range(prev_length, length)
        )
        positions = positions.withColumn(
            f"hash_{length}", F.xxhash64(prev_hash, *new_words)
        )
        prev_hash = F.col(f"hash_{length}")
    hashes = (
        F.struct(*alias_columns(length=F.lit(n), hash=f"hash_{n}")) for n in lengths
    )
    return positions.select("*", F.inline(F.array(*hashes)))


def build_benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Return the distinct windows (`item_id`, `length`, `phrase`), skipping items with no words."""
    return (
        benchmark.filter(F.col("text").rlike(_WORD_PATTERN))
        .select("item_id", _words().alias("words"))
        .withColumn("length", F.least(F.size("words"), F.lit(width)))
        .select("*", _explode_window_starts(F.col("length")))
        .select("item_id", "length", _window_phrase())
        .distinct()
    )


def _find_candidate_matches(
    docs: DataFrame, windows: DataFrame, max_hashes: int
) -> DataFrame:
    """Return the document spans whose hash matches a benchmark window, along with their phrases.

    The corpus is never shuffled: a hash set larger than `max_hashes` is split into buckets, and one
    bucket is broadcast per scan.
    """
    n_windows, lengths = windows.agg(
        F.count("*"), F.sort_array(F.collect_set("length"))
    ).first()
    lengths = lengths or [1]
    phrases = windows.select(
        F.split("phrase", " ").alias("words"), F.lit(0).alias("start")
    )
    hashes = (
        _with_window_hashes(phrases, lengths)
        .filter(F.col("length") == F.size("words"))
        .select("hash")
    )
    tokenized = docs.select(document_key().alias("key"), _words().alias("words"))
    probes = _with_window_hashes(
        tokenized.select("*", _explode_window_starts(lengths[0])), lengths
    )

    def match_hashes(hash_set: DataFrame) -> DataFrame:
        end = F.least(F.col("start") + F.col("length"), F.size("words"))
        return probes.join(
            F.broadcast(hash_set.distinct()), "hash", "left_semi"
        ).select(
            "key", _window_phrase(), F.struct("start", end.alias("end")).alias("span")
        )

    n_buckets = math.ceil(n_windows / max_hashes)
    if n_buckets <= 1:
        return match_hashes(hashes)
    scans = (
        match_hashes(hashes.filter(F.pmod("hash", n_buckets) == i))
        for i in range(n_buckets)
    )
    return reduce(DataFrame.union, map(materialize, scans))


def _verify_matches(candidates: DataFrame, windows: DataFrame) -> DataFrame:
    """Discard hash collisions and return each document's `item_ids` and merged `hit_spans`."""
    occurrences = candidates.groupBy("key", "phrase").agg(
        F.collect_set("span").alias("spans")
    )
    matches = (
        occurrences.join(windows, "phrase")
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias(
                "item_ids"
            ),
            F.flatten(F.collect_set("spans")).alias("spans"),
        )
        .withColumns(
            {"starts": F.sort_array("spans.start"), "ends": F.sort_array("spans.end")}
        )
    )
    # Merge overlapping or adjacent spans. With starts and ends sorted independently, there is a gap
    # wherever a start exceeds the previous end.
    span_starts = F.filter(
        "starts", lambda start, i: (i == 0) | (start > F.get("ends", i - 1))
    )
    span_ends = F.filter(
        "ends", lambda end, i: F.coalesce(end < F.get("starts", i + 1), F.lit(True))
    )
    merged_spans = F.zip_with(
        span_starts,
        span_ends,
        lambda start, end: F.struct(*alias_columns(start=start, end=end)),
    )
    return matches.select("key", "item_ids", merged_spans.alias("hit_spans"))


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, width: int, max_hashes: int
) -> DataFrame:
    """Return the wrapped documents with `item_ids` and `hit_spans`, both null if unmatched."""
    if width < 1:
        raise ValueError("width must be at least 1")
    windows = materialize(build_benchmark_windows(benchmark, width))
    # Materialize the small match set so the planner knows its size before it decides whether to
    # shuffle the documents.
    matches = materialize(
        _verify_matches(_find_candidate_matches(docs, windows, max_hashes), windows)
    )
    return wrap_rows(docs, key=document_key()).join(matches, "key", "left")


def _word_count() -> Column:
    return F.regexp_count(F.coalesce("row.text", F.lit("")), F.lit(_WORD_PATTERN)).cast(
        "long"
    )


def _matched_word_count() -> Column:
    total = F.aggregate(
        "hit_spans", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return F.coalesce(total, F.lit(0)).cast("long")


def _is_contaminated(n_matched: Column, n_words: Column, percent: int) -> Column:
    return (n_matched > 0) & (100 * n_matched >= percent * n_words)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 13,
    percent: int = 5,
    max_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with `benchmark` (`item_id`, `text`).

    Adds `n_words`; `hit_spans`, the word ranges covered by matching windows (zero-based, end
    exclusive); `n_hit`, their total length; `item_ids`, the matching item IDs as sorted strings;
    and `contaminated`, true if there is a match and at least `percent`% of the words are matched.

    Null and empty texts have no words in either input. Duplicate items count once, and duplicate
    documents each get the same result. An item with a null ID can match but is not in `item_ids`.
    """
    with_counts = _with_matches(docs, benchmark, width, max_hashes).withColumns(
        {"n_words": _word_count(), "n_hit": _matched_word_count()}
    )
    return unwrap_rows(
        with_counts,
        n_words="n_words",
        n_hit="n_hit",
        hit_spans=F.coalesce("hit_spans", F.array()),
        item_ids=F.coalesce("item_ids", F.array()),
        contaminated=_is_contaminated(F.col("n_hit"), F.col("n_words"), percent),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 13,
    percent: int = 5,
    max_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, leaving the rest unchanged."""
    annotated = _with_matches(docs, benchmark, width, max_hashes)
    return unwrap_rows(
        annotated.filter(
            ~_is_contaminated(_matched_word_count(), _word_count(), percent)
        )
    )


def remove_benchmark_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 13,
    max_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Remove matched words and their trailing separators from `text`.

    All rows are kept, and null text stays null.
    """
    text = F.col("row.text")
    has_match = F.col("hit_spans").isNotNull()
    tokens = F.when(
        has_match,
        F.regexp_extract_all(text, F.lit(f"{_WORD_PATTERN}[{_SEPARATOR_CHARS}]*"), 0),
    )
    unmatched_segments = F.zip_with(
        F.array_prepend("hit_spans.end", 0),
        F.array_append("hit_spans.start", F.size("pieces")),
        lambda start, end: F.slice("pieces", start + 1, end - start),
    )
    cleaned_text = F.concat_ws(
        "",
        F.regexp_extract(text, f"^[{_SEPARATOR_CHARS}]*", 0),
        F.flatten(unmatched_segments),
    )
    annotated = _with_matches(docs, benchmark, width, max_hashes).withColumn(
        "pieces", tokens
    )
    return unwrap_rows(annotated, text=F.when(has_match, cleaned_text).otherwise(text))

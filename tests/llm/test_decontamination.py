"""Test benchmark decontamination against a brute-force search."""

import re

import pytest
from pyspark.sql import functions as F

from chartloom.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_benchmark_spans,
)
from tests.compare import values
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents,
    random_text,
    with_colliding_columns,
)

REPORT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def make_benchmark(spark, texts, ids=None):
    return make_documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_report(text: str | None, items: list) -> tuple:
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in enumerate(map(words, items)):
        ngram_size = min(len(item_words), 13)
        ngrams = [
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
            if ngram_size
        ]
        for start in range(len(doc_words)):
            if doc_words[start : start + ngram_size] in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(str(item_id))
    return (
        len(doc_words),
        len(hit_positions),
        sorted(matched_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words),
    )


@pytest.mark.parametrize("max_hashes", [10**6, 60])
def test_report_matches_brute_force_regardless_of_max_hashes(spark, draw, max_hashes):
    items = [
        random_text(draw, size, "abÉé1😀")
        for size in (1, 2, 5, 12, 13, 14, 30, 30, 40, 40, 60)
    ]
    items += [items[6], items[7][20:], "", None, "?!"]
    texts = [None, ""]
    for _ in range(60):
        excerpts = (
            draw.choice(items[:11]).split()[draw.choice((0, 0, 3)) :][:25]
            for _ in range(2)
        )
        filler = random_text(draw, draw.choice((0, 5, 300)))
        texts.append(
            f" {filler} ".join(
                draw.choice(" _\n,").join(excerpt) for excerpt in excerpts
            ).title()
        )
    report_df = find_contamination(
        make_documents(spark, texts),
        make_benchmark(spark, items),
        max_hashes=max_hashes,
    )
    expected = [
        (doc_id, *reference_report(text, items)) for doc_id, text in enumerate(texts)
    ]
    assert values(report_df, *REPORT_COLUMNS) == expected and any(
        row[-1] for row in expected
    )


def test_overlapping_ngrams_count_each_word_once(spark, draw):
    item_words = random_text(draw, 40).split()
    text = " ".join(
        [
            *item_words[:20],
            "gap",
            *item_words[10:],
            *item_words[:13],
            "gap",
            *item_words[:12],
        ]
    ).upper()
    benchmark_df = make_benchmark(spark, [" ".join(item_words)])
    (row,) = find_contamination(make_documents(spark, [text]), benchmark_df).collect()
    assert (row.n_hit, [tuple(span) for span in row.hit_spans]) == (
        63,
        [(0, 20), (21, 64)],
    )


def test_hash_collisions_do_not_count_as_matches(spark, monkeypatch):
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: F.length(columns[-1]).cast("long")
    )
    report_df = find_contamination(
        make_documents(spark, ["a b", "a c"]), make_benchmark(spark, ["a b"])
    )
    assert values(report_df, "doc_id", "n_hit") == [(0, 2), (1, 0)]


def test_five_percent_contamination_threshold_is_inclusive(spark):
    docs_df = make_documents(
        spark, ["needle" + " hay" * 19, "needle" + " hay" * 20, None]
    )
    assert values(
        drop_contaminated(docs_df, make_benchmark(spark, ["Needle!"])), "doc_id"
    ) == [1, 2]


def test_removes_matched_spans_and_preserves_remaining_text(spark):
    docs_df = make_documents(
        spark, ["  Keep É, RED-fox! and\nthis: red fox.", "red fox", " fox ", None]
    )
    cleaned_df = remove_benchmark_spans(docs_df, make_benchmark(spark, ["red fox"]))
    assert values(cleaned_df) == [
        (0, "  Keep É, and\nthis: "),
        (1, ""),
        (2, " fox "),
        (3, None),
    ]


def test_handles_edge_case_rows_and_empty_inputs(spark):
    texts = ["a b", "a b", "c", "c " * 300_000 + "a b"]
    docs_df = with_colliding_columns(
        make_documents(spark, texts, [None, None, None, 1])
    )
    benchmark_df = with_colliding_columns(
        make_benchmark(spark, ["a b", "a b", "c"], [7, 7, None])
    )
    report_df = find_contamination(docs_df, benchmark_df)
    assert values(report_df, *REPORT_COLUMNS) == [
        (None, 1, 1, [], True),
        *[(None, 2, 2, ["7"], True)] * 2,
        (1, 300_002, 300_002, ["7"], True),
    ]
    assert_colliding_columns_preserved(report_df.collect())
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 4
    assert find_contamination(docs_df.limit(0), benchmark_df).isEmpty()

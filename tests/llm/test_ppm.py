"""Tests for prediction by partial matching (PPM) against a reference trie implementation."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from chartloom.llm.ppm import compute_ngram_log_probs, score_texts
from tests.compare import values
from tests.llm.corpus import make_documents, random_text, with_colliding_columns


def context_symbol_pairs(text: str | None, order: int) -> list[tuple[bytes, int]]:
    data = b"\xfe" * order + (text or "").encode() + b"\xff"
    return [(data[i - order : i], data[i]) for i in range(order, len(data))]


def reference_scores(train_texts: list, texts: list, order: int) -> list[float]:
    trie = defaultdict(Counter)
    for context, symbol in (
        pair for text in train_texts for pair in context_symbol_pairs(text, order)
    ):
        for start in range(order + 1):
            trie[context[start:]][symbol] += 1

    def probability(context: bytes, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(order + 1):
            counts = {
                s: n for s, n in trie[context[start:]].items() if s not in excluded
            }
            total = sum(counts.values()) + len(counts)
            if symbol in counts:
                return escape_prob * counts[symbol] / total
            escape_prob *= len(counts) / total if counts else 1
            excluded.update(counts)
        return escape_prob / (256 - len(excluded))

    return [
        sum(
            math.log10(probability(*pair)) for pair in context_symbol_pairs(text, order)
        )
        for text in texts
    ]


@pytest.mark.parametrize(
    ("order", "max_common"), [(0, 10**6), (2, 0), (4, 100), (6, 10**6)]
)
def test_scores_match_reference_trie(spark, draw, order, max_common):
    texts = [
        None,
        "",
        "a",
        "ab\0",
        *(random_text(draw, draw.randint(1, 30), "abcé") for _ in range(60)),
    ]
    texts += ["seen", "😀 never seen", "seen", random_text(draw, 40)]
    scored_df = score_texts(
        make_documents(spark, texts), F.col("doc_id") % 2 == 0, order, max_common
    )
    scores = [score for _, score in values(scored_df, "doc_id", "score")]
    assert scores == pytest.approx(
        reference_scores(texts[::2], texts, order), rel=1e-11
    )


def test_byte_probabilities_sum_to_one_in_any_context(spark, draw):
    train_counts = Counter(
        context + bytes([byte])
        for context, byte in context_symbol_pairs(random_text(draw, 200), 2)
    )
    contexts = [int.from_bytes(context) for context in (b"ab", b"za", b"zz")]
    counts = dict.fromkeys(
        (256 * context + byte for context in contexts for byte in range(256)), 0
    )
    counts |= {int.from_bytes(ngram): count for ngram, count in train_counts.items()}
    log_probs_df = compute_ngram_log_probs(
        spark.createDataFrame(counts.items(), "gram long, count long"), 2
    )
    log_probs = dict(values(log_probs_df, "gram", "price"))
    for context in contexts:
        assert sum(
            10 ** log_probs[256 * context + byte] for byte in range(256)
        ) == pytest.approx(1)


def test_baseline_counts_words_and_end_tokens(spark):
    texts = ["A a\tÉ", "A a\tÉ", " a\x0bé\xa0b\x1c ", None, "a " * 1_500_000]
    docs = with_colliding_columns(make_documents(spark, texts, [1, 1, 2, None, 3]))
    scored_df = score_texts(docs, F.col("doc_id") == 1, order=1)
    logp_a, logp_end, logp_unknown = (math.log10(count / 12) for count in (5, 3, 1))
    assert values(
        scored_df, "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
    ) == [
        (None, 1, 1, 8, pytest.approx(logp_end)),
        *[(1, 4, 4, 8, pytest.approx(2 * logp_a + 2 * logp_end))] * 2,
        (2, 3, 2, 8, pytest.approx(logp_a + logp_unknown + logp_end)),
        (3, 1_500_001, 1_500_001, 8, pytest.approx(1_500_000 * logp_a + logp_end)),
    ]


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scored_df = score_texts(make_documents(spark, ["abc"]), F.lit(False), order=1)
    assert values(scored_df, "bits_per_byte", "train_tokens", "base_score") == [
        (pytest.approx(8), 0, 0)
    ]
    assert score_texts(make_documents(spark, []), F.lit(True), order=1).isEmpty()

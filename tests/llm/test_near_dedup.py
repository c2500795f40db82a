"""Test Order MinHash, banded alignment and near-duplicate clustering against brute force."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from chartloom.llm import near_dedup
from chartloom.llm.alignment import (
    meets_similarity_threshold,
    count_banded_matches,
    build_parity_bitmap,
    iter_candidate_pairs,
)
from chartloom.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from chartloom.llm.order_minhash import (
    label_occurrences,
    generate_permutations,
    compute_sketch_keys,
)
from tests.compare import values
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents,
    random_text,
    with_colliding_columns,
)


def reference_match_count(left, right) -> int:
    dp_row = np.zeros(len(right) + 1, int)
    right = np.array(right)
    for token in left:
        dp_row[1:] = np.maximum.accumulate(
            np.maximum(dp_row[1:], dp_row[:-1] + (right == token))
        )
    return int(dp_row[-1])


def reference_is_similar(left, right) -> bool:
    matches = reference_match_count(left, right)
    return Fraction(matches, len(left) + len(right) - matches) >= Fraction(4, 5)


def apply_random_edits(
    rng: random.Random, tokens: list, num_edits: int, make_token
) -> list:
    tokens = list(tokens)
    for _ in range(num_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + rng.randint(0, 1)] = [
            make_token() for _ in range(rng.randint(len(tokens) < 2, 2))
        ]
    return tokens


def generate_sequences(
    rng: random.Random, count: int, length: int, vocab_size: int
) -> list[np.ndarray]:
    def make_token() -> int:
        return rng.randrange(vocab_size)

    base = [make_token() for _ in range(length)]
    variants = (
        apply_random_edits(rng, base, rng.randint(0, length // 5 + 1), make_token)
        for _ in range(count)
    )
    return sorted((np.array(variant, np.uint64) << 20 for variant in variants), key=len)


@pytest.mark.parametrize(
    ("length", "symbols"), [(3, 4), (40, 3), (250, 1000), (600, 5)]
)
def test_banded_alignment_and_bitmap_filter_agree_with_full_lcs(draw, length, symbols):
    sequences = generate_sequences(draw, 14, length, symbols)
    bitmaps = [
        build_parity_bitmap(label_occurrences(sequence)) for sequence in sequences
    ]
    candidate_batches = iter_candidate_pairs(
        np.array(list(map(len, sequences))), bitmaps, 0.8
    )
    candidate_pairs = {
        pair
        for left_indices, right_indices, _ in candidate_batches
        for pair in zip(left_indices, right_indices)
    }
    for (i, left), (j, right) in itertools.combinations(enumerate(sequences), 2):
        matches = reference_match_count(left, right)
        is_similar = reference_is_similar(left, right)
        assert count_banded_matches(left, right, len(left) - matches) == matches
        assert count_banded_matches(left, right, 0) <= matches
        assert meets_similarity_threshold(left, right, 0.8) == is_similar and (
            (i, j) in candidate_pairs or not is_similar
        )


def test_band_widens_for_large_shift_and_threshold_is_inclusive():
    sequence = np.arange(9000, dtype=np.uint64)
    assert meets_similarity_threshold(
        sequence, sequence + 1000, 0.8
    ) and not meets_similarity_threshold(sequence, sequence + 1001, 0.8)


def test_sketches_are_sensitive_to_order_and_repetition():
    def collision_rate(left: np.ndarray, right: np.ndarray) -> float:
        keys = (
            compute_sketch_keys(label_occurrences(x), generate_permutations(2000, 0), 4)
            for x in (left, right)
        )
        return np.equal(*keys).mean()

    sequence = np.random.default_rng(0).integers(2**63, size=1000, dtype=np.uint64)
    assert collision_rate(sequence[:900], sequence[100:]) == pytest.approx(
        0.8**4, abs=0.04
    )
    assert collision_rate(sequence, sequence[::-1]) == 0
    assert collision_rate(sequence, np.tile(sequence, 2)) == pytest.approx(
        0.5**4, abs=0.03
    )


def reference_clusters(texts: list[str]) -> list[tuple[int, int, int]]:
    shingles = [
        [hash(ngram) for ngram in zip(*(text.split()[offset:] for offset in range(5)))]
        for text in texts
    ]
    cluster_ids = list(range(len(texts)))
    for (i, left), (j, right) in itertools.combinations(enumerate(shingles), 2):
        if (
            cluster_ids[i] != cluster_ids[j]
            and set(left) & set(right)
            and reference_is_similar(left, right)
        ):
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return [
        (doc_id, cluster_id, cluster_ids.count(cluster_id))
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


@pytest.fixture(scope="module")
def families():
    rng, texts = random.Random(3), []
    for num_variants, length in ((60, 120), (20, 60), (6, 400), (2, 30)):
        base = random_text(rng, length).split()
        for _ in range(num_variants):
            texts.append(
                apply_random_edits(
                    rng, base, rng.randint(0, length // 25), lambda: random_text(rng, 1)
                )
            )
    source_words = random_text(rng, 300).split()
    texts += [source_words[start : start + 100] for start in range(0, 200, 8)]
    texts += [source_words[:60] + random_text(rng, 20).split() for _ in range(30)]
    rng.shuffle(texts)
    texts = list(map(" ".join, texts))
    return texts, reference_clusters(texts)


@pytest.mark.parametrize("block_rows", [512, 3])
def test_clusters_match_all_pairs_alignment(spark, families, block_rows):
    texts, expected = families
    clusters_df = cluster_near_duplicates(
        make_documents(spark, texts), SimilarityConfig(block_rows=block_rows)
    )
    assert values(clusters_df) == expected


@pytest.mark.parametrize("crowded_from", [0, 1000])
def test_second_pass_finds_edges_missed_by_first_pass(
    spark, families, monkeypatch, crowded_from
):
    texts, expected = families
    monkeypatch.setattr(near_dedup, "_CROWDED_BLOCKS", crowded_from)
    original = near_dedup.spanning_forest
    monkeypatch.setattr(
        near_dedup,
        "spanning_forest",
        lambda *args: itertools.islice(original(*args), 1),
    )
    clusters_df = cluster_near_duplicates(
        make_documents(spark, texts), SimilarityConfig(block_rows=8)
    )
    assert values(clusters_df) == expected


def test_large_near_duplicate_cluster_needs_few_alignments(spark, draw, monkeypatch):
    aligned_dfs = []
    original = near_dedup._aligned
    base = random_text(draw, 100)

    def spy(*args):
        aligned_dfs.append(original(*args))
        return aligned_dfs[-1]

    monkeypatch.setattr(near_dedup, "_aligned", spy)
    docs_df = make_documents(spark, [f"{base} {i % 2000}" for i in range(4000)])
    assert set(values(cluster_near_duplicates(docs_df), "class_id", "class_size")) == {
        (0, 4000)
    }
    assert sum(pairs_df.count() for pairs_df in aligned_dfs) < 20 * 2000


def test_dissimilar_documents_sharing_a_passage_avoid_all_pairs_comparison(
    spark, draw, monkeypatch
):
    tile_dfs = []
    original = near_dedup._against_other_classes
    passage = random_text(draw, 70)

    def spy(*args):
        tile_dfs.append(original(*args))
        return tile_dfs[-1]

    monkeypatch.setattr(near_dedup, "_against_other_classes", spy)
    docs_df = make_documents(
        spark, [f"{passage} {random_text(draw, 30)}" for _ in range(3000)]
    )
    assert set(
        values(
            cluster_near_duplicates(docs_df, SimilarityConfig(block_rows=4)),
            "class_size",
        )
    ) == {1}
    assert tile_dfs[0].count() < 3000


def test_handles_edge_case_rows(spark, draw):
    long_text = random_text(draw, 150_000)
    rows = [
        (None, "x y", None),
        (1, "X, y!", None),
        (2, None, 2),
        (3, None, 3),
        (4, "", 4),
        (5, "", 4),
        (6, "?!", 6),
        (7, "twice", 7),
        (7, "twice", 7),
        (8, long_text, 8),
        (9, f"start {long_text} end", 8),
        (10, f"{long_text[:200_000]} {random_text(draw, 120_000)}", 10),
    ]
    ids, texts, expected = zip(*rows)
    docs_df = with_colliding_columns(make_documents(spark, texts, ids))
    cluster_sizes = Counter(expected)
    assert values(cluster_near_duplicates(docs_df)) == [
        (i, c, cluster_sizes[c]) for i, c in zip(ids, expected)
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and values(
        deduplicated_df, "doc_id"
    ) == list(cluster_sizes)
    assert_colliding_columns_preserved(deduplicated_df.collect())
    assert drop_near_duplicates(docs_df.limit(0)).isEmpty()

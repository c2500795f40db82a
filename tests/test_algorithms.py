"""Tests for the general-purpose operators against brute-force references."""

import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartloom.models.evaluation import compute_roc_auc
from chartloom.operators import neighbors
from chartloom.operators.graph import (
    connected_components,
    group_pagerank,
    count_distinct_partners,
)
from chartloom.operators.network import explode_artist_pairs
from chartloom.operators.ordering import number_runs, running_total
from chartloom.operators.set_similarity import find_similar_sets
from tests.compare import values


@pytest.fixture
def draw():
    return random.Random(5)


def make_memberships(spark, groups):
    group_counts = Counter(map(frozenset, groups))
    rows = [
        (group_id, len(group), group_counts[group], node)
        for group_id, group in enumerate(group_counts)
        for node in group
    ]
    return spark.createDataFrame(rows, "group int, size int, strength int, node int")


def test_running_totals_carry_across_blocks(spark, draw):
    rows = [
        (draw.choice("aaab"), pos * 10**15, draw.randint(-3, 9))
        for pos in range(-40, 80)
    ]
    df = spark.createDataFrame(rows, "key string, at bigint, n int")
    totals_df = running_total(df, "key", "at", "n", "total", blocks=13)
    assert values(totals_df, "key", "at", "total") == sorted(
        (
            key,
            pos,
            sum(
                n
                for other_key, other_pos, n in rows
                if other_key == key and other_pos <= pos
            ),
        )
        for key, pos, _ in rows
    )


def test_runs_continue_across_blocks(spark, draw):
    random_states = [draw.choice((None, None, 1, 2)) for _ in range(70)]
    states = {"a": [1] * 50 + random_states, "b": [None] * 30}
    rows = [
        (key, pos, state) for key in states for pos, state in enumerate(states[key])
    ]
    df = spark.createDataFrame(rows, "key string, at int, state int")
    runs_df = number_runs(df, "key", "at", "state", "run", blocks=17)
    assert [run for _, _, run in values(runs_df, "key", "at", "run")] == [
        run
        for key in states
        for run, (_, run_states) in enumerate(itertools.groupby(states[key]), 1)
        for _ in run_states
    ]


def test_connected_components_handles_chains_hubs_and_isolated_nodes(spark, draw):
    shuffled = draw.sample(range(1000, 1300), 300)
    components = [list(range(200)), shuffled, list(range(2000, 2200)), [5000]]
    edges = [
        *itertools.pairwise(components[0]),
        *itertools.pairwise(shuffled),
        *((2100, node) for node in components[2] * 2),
        (5000, 5000),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    expected = [
        (node, min(nodes), len(nodes)) for nodes in components for node in nodes
    ]
    assert values(components_df) == sorted(expected)


def test_partner_counts_avoid_pair_explosion_in_large_group(spark, draw):
    small_groups = [draw.sample(range(-15, 15), draw.randint(1, 4)) for _ in range(40)]
    large_group = range(50_000)
    adjacency = defaultdict(set)
    for group in small_groups:
        for node in group:
            adjacency[node].update(group)
    expected = dict.fromkeys(large_group, len(large_group) - 1) | {
        node: len(partners.union(large_group) if node in large_group else partners) - 1
        for node, partners in adjacency.items()
    }
    assert (
        dict(
            count_distinct_partners(
                make_memberships(spark, [*small_groups, large_group])
            ).collect()
        )
        == expected
    )


def test_partner_counts_handle_overlapping_groups_of_any_size(spark, draw):
    groups = [
        draw.sample(range(400), size) for size in (2, 3, 16, 17, 40, 300, 300) * 2
    ]
    expected = {
        node: len({other for group in groups if node in group for other in group}) - 1
        for node in itertools.chain(*groups)
    }
    # Exploding these two groups into pairs would produce billions of rows.
    large_groups = range(1000, 61_000), range(21_000, 81_000)
    for node in range(1000, 81_000):
        expected[node] = (
            79_999 if all(node in group for group in large_groups) else 59_999
        )
    assert (
        dict(
            count_distinct_partners(
                make_memberships(spark, [*groups, *large_groups])
            ).collect()
        )
        == expected
    )


def test_artist_pairs_of_large_lineup_are_spread_across_partitions(spark):
    lineups_df = spark.range(0, 2000, 1000).select(
        "id", F.sequence("id", F.col("id") + 2999).alias("line_up")
    )
    partition_counts = values(
        explode_artist_pairs(lineups_df).groupBy("id", F.spark_partition_id()).count(),
        "count",
    )
    pairs_per_lineup = 3000 * 2999 // 2
    assert (
        sum(partition_counts) == 2 * pairs_per_lineup
        and max(partition_counts) < pairs_per_lineup / 4
    )


def test_group_pagerank_matches_matrix_power_iteration(spark, draw):
    groups = [
        *(draw.sample(range(15), draw.randint(2, 5)) for _ in range(12)),
        *zip(range(20)),
    ]
    groups += groups[:3] * 2
    weights = np.zeros((20, 20))
    for a, b in (pair for group in groups for pair in itertools.permutations(group, 2)):
        weights[a, b] += 1
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / 20
    )
    expected = np.full(20, 1 / 20)
    for _ in range(6):
        expected = 0.15 / 20 + 0.85 * expected @ transition_matrix
    results = values(group_pagerank(make_memberships(spark, groups), 6, 0.85))
    assert [weight for _, weight, _ in results] == out_weights.ravel().tolist()
    assert [score for _, _, score in results] == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize("threshold", [Fraction(1, 10), Fraction(3, 10), Fraction(1)])
def test_similar_sets_match_brute_force_jaccard(spark, draw, threshold):
    sets = {
        set_id: {0, 1, *draw.sample(range(40), draw.randint(0, 15))}
        for set_id in range(50)
    }
    sets |= {100: set(range(100, 106)), 101: set(range(103, 110)), 102: sets[0]}
    rows = [(set_id, item) for set_id in sets for item in sets[set_id]] * 2
    pairs_df = find_similar_sets(
        spark.createDataFrame(rows, "o int, i int"), "o", "i", threshold
    )
    assert values(pairs_df, "a", "b", "size_a", "shared") == [
        (a, b, len(sets[a]), len(sets[a] & sets[b]))
        for a, b in itertools.combinations(sets, 2)
        if Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])) >= threshold
    ]


def compute_neighbors(spark, points: np.ndarray):
    rows = [(str(i), point) for i, point in enumerate(points.tolist())]
    df = spark.createDataFrame(rows, "id string, point array<double>")
    return (
        neighbors.nearest_neighbors(df)
        .toPandas()
        .astype({"id": int, "neighbor_id": int})
    )


def test_neighbors_handle_duplicates_dense_cluster_and_outlier(spark):
    rng = np.random.default_rng(3)
    uniform = rng.random((20_000, 5))
    dense = 0.3 + rng.normal(0, 1e-3, (4_000, 5))
    points = np.vstack(
        [uniform, dense, np.full((12_000, 5), 0.5), np.full((1, 5), -500.0)]
    )
    result = compute_neighbors(spark, points)
    assert Counter(result.place) == dict.fromkeys(range(1, 11), len(points))
    assert not result.duplicated(["id", "neighbor_id"]).any() and all(
        result.id != result.neighbor_id
    )
    exact_distances = np.linalg.norm(
        points[result.id] - points[result.neighbor_id], axis=1
    )
    np.testing.assert_allclose(result.distance, exact_distances, atol=1e-12)
    for query_ids in (
        range(0, 20_000, 100),
        range(20_000, 24_000, 40),
        range(24_000, 36_000, 500),
    ):
        kth_distances = {
            i: np.sort(np.linalg.norm(points - points[i], axis=1))[10]
            for i in query_ids
        }
        sampled = result[result.id.isin(kth_distances)]
        assert (
            sampled.distance <= sampled.id.map(kth_distances) + 1e-12
        ).mean() >= 0.95


def test_neighbors_do_not_depend_on_block_size_or_partitioning(spark, monkeypatch):
    points = np.random.default_rng(4).random((9000, 5)).round(1)
    df = spark.createDataFrame(
        [(str(i), point) for i, point in enumerate(points.tolist())], ["id", "point"]
    )
    results = []
    for block_size, num_partitions in ((1, 16), (10**6, 1)):
        monkeypatch.setattr(neighbors, "_STRETCHES_PER_BLOCK", block_size)
        results.append(
            values(
                neighbors.nearest_neighbors(df.repartition(num_partitions), reach=48)
            )
        )
    assert results[0] == results[1]


@pytest.mark.parametrize("size", [1, 4])
def test_neighbors_return_all_pairs_for_small_inputs(spark, size):
    result = compute_neighbors(spark, np.ones((size, 5)))
    assert sorted(zip(result.id, result.neighbor_id)) == list(
        itertools.permutations(range(size), 2)
    )


def test_roc_auc_counts_ties_as_half(spark, draw):
    rows = [("mixed", draw.randint(0, 1), draw.randint(0, 6)) for _ in range(90)]
    positives, negatives = (
        [score for _, label, score in rows if label == target] for target in (1, 0)
    )
    expected = np.mean(
        [(pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives]
    )
    df = spark.createDataFrame(
        [*rows, ("all hits", 1, 3)], "part string, label int, s int"
    )
    auc_by_group = dict(compute_roc_auc(df, "part", area=F.col("s")).collect())
    assert auc_by_group == {"mixed": pytest.approx(expected), "all hits": None}

"""Tests for inverted multi-index nearest neighbor search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chartloom.llm import neighbors
from chartloom.llm.multi_index import iter_cells_by_distance
from tests.compare import values
from tests.llm.corpus import with_colliding_columns


def search(
    spark, vectors: list, ids: list | None = None, every: int = 20, partitions: int = 3
):
    table = pa.table(
        {
            "vec_id": pa.array(range(len(vectors)) if ids is None else ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        }
    )
    df = with_colliding_columns(spark.createDataFrame(table).repartition(partitions))
    return values(neighbors.find_nearest_neighbors(df, F.col("vec_id") % every == 0))


def exact_neighbors(vectors: np.ndarray, query_id: int) -> dict[int, float]:
    scores = np.cumsum(vectors.astype(float) * vectors[query_id], axis=1)[:, -1]
    order = np.argsort(-scores, kind="stable")
    return {vec_id: scores[vec_id] for vec_id in order[order != query_id].tolist()}


def test_all_cells_are_yielded_in_order_of_summed_distance():
    first_distances, second_distances = np.random.default_rng(0).normal(size=(2, 9))
    expected = np.add.outer(first_distances, second_distances).argsort(axis=None)
    assert (
        list(iter_cells_by_distance(first_distances, second_distances))
        == expected.tolist()
    )


@pytest.mark.parametrize("shape", ["uniform", "clustered with varied lengths"])
def test_search_has_high_recall_and_exact_scores(spark, shape):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4000, 33))
    if shape != "uniform":
        vectors += 2 * rng.normal(size=(30, 33))[rng.integers(30, size=4000)]
        vectors *= rng.lognormal(0, 0.3, (4000, 1))
    vectors = vectors.astype(np.float32)
    results, hits = search(spark, vectors.tolist()), 0
    assert [row[:2] for row in results] == [
        (q, r) for q in range(0, 4000, 20) for r in range(1, 21)
    ]
    for offset in range(0, len(results), 20):
        expected = exact_neighbors(vectors, results[offset][0])
        actual = {
            vec_id: score for _, _, vec_id, score in results[offset : offset + 20]
        }
        assert list(actual.items()) == [
            item for item in expected.items() if item[0] in actual
        ]
        hits += len(actual.keys() & list(expected)[:20])
    assert hits / len(results) >= 0.9


def test_ties_are_broken_by_id_regardless_of_partitioning(spark, monkeypatch):
    vectors = np.random.default_rng(2).normal(size=(1500, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[::3] = vectors[0]
    results = search(spark, vectors.tolist())
    assert [vec_id for query_id, _, vec_id, _ in results if query_id == 60] == [
        *range(0, 60, 3)
    ]
    assert [vec_id for query_id, _, vec_id, _ in results if query_id == 0] == [
        *range(3, 63, 3)
    ]
    monkeypatch.setattr(neighbors, "_QUERIES_PER_TASK", 10)
    monkeypatch.setattr(neighbors, "_FEWEST_SHARDS", 5)
    assert search(spark, vectors.tolist(), partitions=7) == results


def test_invalid_vectors_are_ignored(spark):
    invalid = [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [1, 1, 1],
        [9, 9],
    ]
    valid = [[1, 0], [2, 1], [2, 1], [-1, 0]]
    results = search(spark, valid + invalid, [0, 1, 1, 2, *range(3, 10), None], every=2)
    assert results == [
        (0, 1, 1, 2.0),
        (0, 2, 2, -1.0),
        (2, 1, 0, -1.0),
        (2, 2, 1, -2.0),
    ]


@pytest.mark.parametrize("vectors", [[], [None], [[1.0]]])
def test_too_few_vectors_return_no_rows(spark, vectors):
    assert search(spark, vectors) == []

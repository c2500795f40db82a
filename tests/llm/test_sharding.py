"""Tests for stratified sharding."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chartloom.llm.rows import deterministic_uniform, with_rank
from chartloom.llm.sharding import assign_shards, write_shards
from tests.compare import values
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents,
    executed_plan,
    with_colliding_columns,
)

MIXTURE = {"web": 5000, "books": 1203, "code": 160, None: 333}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [*Counter(MIXTURE).elements(), *(f"blog {i}" for i in range(800))]
    return make_documents(spark, ["text"] * len(sources), source=sources)


def test_range_partitioned_ranks_match_single_sort(spark):
    df = spark.range(9000).select(
        "id", F.nullif(F.col("id") % 3, F.lit(0)).alias("kind")
    )
    df = df.withColumn("draw", deterministic_uniform(1, "id"))
    ranked_df = with_rank(df, F.col("kind"), F.col("draw"), ["id"], 9000)
    sorted_rows = values(ranked_df, "kind", "draw", "rank", "group_size")
    assert [row[2:] for row in sorted_rows] == [
        (rank, 3000) for rank in range(3000)
    ] * 3


def test_shards_preserve_source_mixture_and_have_contiguous_slots(docs):
    sharded_df = assign_shards(docs)
    rows = values(sharded_df, "shard", "slot", "source")
    sizes = Counter(shard for shard, _, _ in rows)
    assert len(sizes) == 16 and max(sizes.values()) - min(sizes.values()) == 1
    assert [row[:2] for row in rows] == [
        (s, slot) for s in range(16) for slot in range(sizes[s])
    ]
    source_counts = Counter(
        (shard, source if source in MIXTURE else "blog") for shard, _, source in rows
    )
    for shard in range(16):
        assert 25 < source_counts[shard, "blog"] < 75
        for source, count in MIXTURE.items():
            assert source_counts[shard, source] == pytest.approx(
                count / 16, rel=0.05, abs=2
            )
    assert "Python" not in executed_plan(sharded_df)


def test_mixture_is_within_rounding_error_without_small_sources(docs):
    large_sources_df = docs.filter("source IS NULL OR source NOT LIKE 'blog%'")
    counts = values(assign_shards(large_sources_df).groupBy("shard", "source").count())
    assert len(counts) == 64 and all(
        abs(n - MIXTURE[source] / 16) < 2 for _, source, n in counts
    )


def test_shard_assignment_depends_on_seed_but_not_partitioning(docs):
    baseline = values(assign_shards(docs), "doc_id", "shard", "slot")
    assert baseline == values(
        assign_shards(docs.repartition(11)), "doc_id", "shard", "slot"
    )
    reseeded = values(assign_shards(docs, seed=1), "doc_id", "shard", "slot")
    assert sum(a[1] == b[1] for a, b in zip(baseline, reseeded)) < len(baseline) / 8


def test_edge_case_and_duplicate_rows_are_all_assigned(spark):
    texts = [None, "", "x" * 3_000_000, "same", "same"]
    ids = [None, 1, 2, 3, 3]
    docs = with_colliding_columns(
        make_documents(spark, texts, ids, source=[None] * 5, shard=["old"] * 5)
    )
    rows = assign_shards(docs).collect()
    assert len({row.shard for row in rows}) == 5 and {row.slot for row in rows} == {0}
    assert Counter(row.text for row in rows) == Counter(texts)
    assert_colliding_columns_preserved(rows)
    assert assign_shards(docs.limit(0)).isEmpty()


def test_written_shards_read_back_in_slot_order(docs, out):
    write_shards(assign_shards(docs, shards=2), str(out))
    files = sorted((out / "shard=1").glob("part-*"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(docs.count() // 2))

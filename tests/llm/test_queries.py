"""Tests for the corpus queries against reference implementations, using the sample tables."""

import hashlib
import math
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chartloom.definitions import get_sql_definition
from chartloom.llm import queries
from chartloom.llm.pii_rules import PII_KINDS, rule_spans
from chartloom.llm.sharding import assign_shards
from tests.compare import assert_same_table, values
from tests.faults import simulate_executor_loss


@pytest.fixture(scope="module")
def texts(sample):
    table = pq.read_table(f"{sample}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def test_contamination_matches_sql_definition(spark, sample):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample}/{name}.parquet").create_view(name)
        expected = pa.table(
            connection.sql(get_sql_definition(queries.benchmark_contamination))
        )
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(
        queries.benchmark_contamination(spark, sample).toArrow(), expected
    )


def test_shard_manifest_lists_size_and_checksum_of_every_document(spark, sample, texts):
    manifest = values(
        queries.stratified_shards(spark, sample), "doc_id", "size", "text_crc32"
    )
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    assert manifest == [
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded.items()
    ]


def test_shard_manifest_is_computed_from_sharded_output(
    spark, sample, texts, monkeypatch
):
    def assign_shards_with_suffix(df, **kwargs):
        return assign_shards(df, **kwargs).withColumn(
            "text", F.concat("text", F.lit("!"))
        )

    monkeypatch.setattr(queries, "assign_shards", assign_shards_with_suffix)
    manifest = values(
        queries.stratified_shards(spark, sample), "doc_id", "size", "text_crc32"
    )
    suffixed = {doc_id: f"{text}!".encode() for doc_id, text in texts.items()}
    assert manifest == [
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in suffixed.items()
    ]


def test_pii_spans_are_counted_and_hashed(spark, sample, texts):
    rows = queries.personal_data_spans(spark, sample).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = rule_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span.kind == kind for span in spans) for kind in PII_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_baseline_is_trained_with_one_seventh_held_out(spark, sample, texts):
    tokens = {
        doc_id: [*text.encode().lower().split(), None] for doc_id, text in texts.items()
    }
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    counts = Counter(
        token for doc_id in texts.keys() - held_out for token in tokens[doc_id]
    )
    total = counts.total() + len(counts) + 1

    def log_prob(token: bytes | None) -> float:
        return math.log10((counts[token] + 1) / total)

    scores = values(
        queries.partial_match_scores(spark, sample), "doc_id", "held_out", "base_score"
    )
    assert scores == [
        (doc_id, doc_id in held_out, pytest.approx(sum(map(log_prob, doc_tokens))))
        for doc_id, doc_tokens in tokens.items()
    ]


@pytest.mark.parametrize("query", [queries.sequence_packing, queries.near_duplicates])
def test_results_are_unchanged_after_executor_loss(spark, sample, query):
    result_df = query(spark, sample)
    rows_before = values(result_df)
    simulate_executor_loss(spark)
    assert rows_before and values(result_df) == rows_before

"""End-to-end tests for the five pipeline stages, on a corpus with one test case per stage."""

from pyspark.sql import functions as F

import corpus_pipeline
from chartloom.storage.workspace import materialize
from tests.compare import values
from tests.llm.corpus import make_documents, random_text, with_colliding_columns


def write_corpus(spark, data_dir, texts, ids, benchmark_texts):
    docs = make_documents(
        spark, texts, ids, lang=["xx"] * len(texts), source=[None] * len(texts)
    )
    docs = with_colliding_columns(
        docs.withColumn("n_chars", F.length("text").cast("long"))
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    make_documents(spark, benchmark_texts).toDF("item_id", "text").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return docs


def test_each_stage_removes_only_its_target_documents(spark, draw, tmp_path):
    passage = "\n".join(random_text(draw, 6) for _ in range(40))
    line = random_text(draw, 200)
    benchmark_text = random_text(draw, 20)
    rows = [
        (None, random_text(draw, 50)),
        (0, passage),
        (1, line),
        *[(2, random_text(draw, 2000))] * 2,
        (3, f"{random_text(draw, 300)}\n{passage}"),
        (10, None),
        (11, "12345"),
        (20, passage),
        (30, f"{line} more"),
        (40, f"{random_text(draw, 30)} {benchmark_text}"),
    ]
    ids, texts = zip(*rows)
    docs = write_corpus(spark, tmp_path, texts, ids, [benchmark_text])
    columns, remaining_ids = docs.columns, set(ids)
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{10, 11}, {20}, {30}, {40}]
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        remaining_ids = remaining_ids - removed_ids
        assert docs.columns == columns and set(values(docs, "doc_id")) == remaining_ids
    text_by_id = dict(values(docs.filter("n_chars = length(text)"), "doc_id", "text"))
    assert len(text_by_id.pop(3)) < len(texts[5]) - len(
        passage
    ) // 2 and text_by_id == dict(rows[:5])
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert values(packed_df.filter("piece = 0"), "doc_id") == [None, 0, 1, 2, 3]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [], [])
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.isEmpty() and packed_df.columns[-2:] == ["sequence_id", "offset"]

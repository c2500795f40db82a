"""Queries that run each operator with its production settings on a corpus directory.

The directory contains `documents.parquet` (doc_id, text, lang, source), `benchmark.parquet`
(item_id, text), `labels.parquet` (doc_id, toxic) and `embeddings.parquet` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions import alias_columns
from chartloom.llm.decontamination import find_contamination
from chartloom.llm.language import (
    LanguageClassifier,
    identify_language,
    train_language_classifier,
)
from chartloom.llm.line_dedup import remove_repeated_chunks
from chartloom.llm.near_dedup import cluster_near_duplicates
from chartloom.llm.neighbors import find_nearest_neighbors
from chartloom.llm.packing import pack_pieces
from chartloom.llm.pii import detect_pii, label_by_rules, train_span_tagger
from chartloom.llm.pii_rules import PII_KINDS
from chartloom.llm.ppm import score_texts
from chartloom.llm.sharding import assign_shards
from chartloom.llm.tokens import tokenize_into_pieces
from chartloom.llm.toxicity import score_toxicity, train_on_flags


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _sha256_digest(parts: Column | str) -> Column:
    return F.sha2(F.concat_ws(",", parts), 256)


def _is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold, based on the CRC32 of its ID."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(2)


def train_corpus_language_classifier(docs: DataFrame) -> LanguageClassifier:
    """Train the language classifier on the labelled documents, holding out a quarter of them."""
    return train_language_classifier(docs.filter(~_is_held_out(4)))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, flagging the `held_out` documents for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    return identify_language(
        docs.select("doc_id", "text"), train_corpus_language_classifier(docs)
    ).select("doc_id", _is_held_out(4).alias("held_out"), "lang_pred", "score")


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards with balanced row counts, stratified by source.

    `size` is the text's UTF-8 byte length plus one, with null text treated as empty. `law` names
    the balancing criterion. `grown_shard` is null because adding a shard would reassign all rows.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    size = F.octet_length(text_bytes).cast("long") + 1
    checksum = F.crc32(text_bytes)
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        "text",
        *alias_columns(input_crc32=checksum, input_size=size),
    )
    # Identify rows by checksum and size to avoid shuffling extra copies of the text.
    return assign_shards(docs, identity=("doc_id", "input_crc32", "input_size")).select(
        "doc_id",
        *alias_columns(size=size, text_crc32=checksum),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def line_chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate multi-line chunks across the corpus, keeping the first occurrence of each."""
    return remove_repeated_chunks(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and flag contamination at 5%."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        *alias_columns(
            n_items=F.size("item_ids").cast("long"),
            items_sha256=_sha256_digest("item_ids"),
        ),
        "contaminated",
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity on a scale of 0 (harmless), 1 (mild), 2 (severe)."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_on_flags(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).drop("text")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans (email, IP address, card, phone) as kind:start:end.

    The counts and `base_sha256` cover only the strict rule-based matches. `spans` also includes
    those detected by the neural tagger.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tagger = train_span_tagger(label_by_rules(docs))

    def format_spans(spans_col: str) -> Column:
        return F.expr(
            f"transform({spans_col}, s -> concat_ws(':', s.kind, s.start, s.end))"
        )

    count_exprs = (
        f"bigint(size(filter(rule_spans, s -> s.kind = '{kind}'))) AS n_{kind}"
        for kind in PII_KINDS
    )
    return detect_pii(docs, tagger).select(
        "doc_id",
        *map(F.expr, count_exprs),
        *alias_columns(
            base_sha256=_sha256_digest(format_spans("rule_spans")),
            spans=F.concat_ws(",", format_spans("spans")),
        ),
    )


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for every twentieth vector."""
    return find_nearest_neighbors(
        read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Map each document piece to its position in a packed 1,024-token sequence."""
    return pack_pieces(tokenize_into_pieces(docs, keep_ids=False))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences using the minimum bin slack heuristic."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def partial_match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with a byte-level PPM model and a unigram baseline, holding out a seventh."""
    scored_df = score_texts(read_table(spark, data_dir, "documents"), ~_is_held_out(7))
    return scored_df.withColumn("trains", ~F.col("trains")).withColumnRenamed(
        "trains", "held_out"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have an alignment score of at least 0.8."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))

"""Cluster near-duplicate documents with Order MinHash and verify matches by banded alignment.

Two texts match if they share a sketch and their alignment meets the similarity threshold. A cluster
(`class` in column names) is a connected component of the match graph. Exact duplicates are collapsed
first. Texts that share a sketch form a bucket, and two passes avoid expanding buckets into all pairs:

1. Split each bucket into random blocks and emit only a spanning forest of each block's most similar
   texts as candidate pairs. This takes linear time and connects nearly all near duplicates.
2. In buckets that still contain multiple clusters, compare the texts outside the largest cluster
   with the rest, block by block, and emit every pair that the bitmap filter cannot rule out. The
   resulting clusters are the same as from aligning all pairs in every bucket.

A passage shared by many unrelated texts would make the second pass quadratic. Members of such
oversized buckets are therefore first rebucketed by their rarest shingles, which separates unrelated
texts and is guaranteed to keep every similar pair together.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions import alias_columns
from chartloom.llm.alignment import (
    meets_similarity_threshold,
    build_parity_bitmap,
    iter_candidate_pairs,
)
from chartloom.llm.batches import map_texts, iter_text_slices, text_or_empty
from chartloom.llm.order_minhash import (
    label_occurrences,
    generate_permutations,
    compute_shingle_hashes,
    compute_sketch_keys,
)
from chartloom.llm.rows import unwrap_rows, wrap_rows
from chartloom.operators.graph import connected_components
from chartloom.operators.grouping import top_n_per_key
from chartloom.operators.joins import lookup_join
from chartloom.storage.workspace import materialize

_SKETCH_TYPE = pa.struct(
    {"length": pa.int64(), "bitmap": pa.binary(), "keys": pa.list_(pa.int64())}
)

# Above this many blocks outside a bucket's largest cluster, rebucketing is cheaper than comparing all.
_CROWDED_BLOCKS = 8

PairIterator = Iterator[tuple[int, int]]


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching and candidate generation.

    A pair exactly at `threshold` collides in a given sketch with a probability of about
    `threshold ** sampled`. With the defaults, the probability that all `sketches` miss it is 1 in
    38,000. `block_rows` limits how many texts a task compares at once and does not affect recall.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sampled: int = 4
    sketches: int = 20
    block_rows: int = 512
    seed: int = 0


def _text_hash() -> Column:
    """Return the text's SHA-256 truncated to 128 bits, the node id shared by its exact duplicates."""
    return F.substring(F.unhex(F.sha2("text", 256)), 1, 16)


def _document_id() -> Column:
    return F.struct("doc_id", _text_hash().alias("node"))


def _compute_sketch(similarity: SimilarityConfig) -> Column:
    """Compute each text's shingle count, bitmap and bucket keys, or null if it has no words."""
    multipliers = generate_permutations(similarity.sketches, similarity.seed)

    def sketch_shingles(shingles: np.ndarray) -> tuple | None:
        if not len(shingles):
            return None
        labelled_shingles = label_occurrences(shingles)
        bucket_keys = compute_sketch_keys(
            labelled_shingles, multipliers, similarity.sampled
        )
        return len(shingles), build_parity_bitmap(labelled_shingles), bucket_keys

    def sketch_texts(texts: pa.Array) -> pa.Array:
        sequences = compute_shingle_hashes(texts, similarity.shingle_words)
        return pa.array(
            [sketch_shingles(shingles) for shingles in sequences], _SKETCH_TYPE
        )

    return map_texts(
        lambda: sketch_texts, "length long, bitmap binary, keys array<long>"
    )


def _get_bucket_members(texts: DataFrame) -> DataFrame:
    """Return one row per text and `bucket`, with the bucket's `size`, excluding singleton buckets."""
    bucketed_df = texts.select("node", F.explode("sketch.keys").alias("bucket"))
    shared_buckets_df = (
        bucketed_df.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    return lookup_join(bucketed_df, shared_buckets_df, "bucket", "inner")


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """Yield a dict of column arrays for each group of consecutive rows with the same `tile`."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }
        starts = [0, *(np.flatnonzero(np.diff(columns["tile"])) + 1).tolist()]
        for start, end in zip(starts, starts[1:]):
            yield {name: values[start:end] for name, values in columns.items()}
        pending = batch[starts[-1] :]
    if pending is not None:
        yield {
            name: pending[name].to_numpy(zero_copy_only=False)
            for name in pending.schema.names
        }


def _generate_candidate_pairs(
    placed: DataFrame,
    texts: DataFrame,
    select_pairs: Callable[[dict, float], PairIterator],
    threshold: float,
) -> DataFrame:
    """Apply `select_pairs` to each tile in `placed` and return the distinct (`low`, `high`) pairs."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pairs = (
            sorted((tile["node"][left], tile["node"][right]))
            for tile in _iter_tiles(batches)
            for left, right in select_pairs(tile, threshold)
        )
        for pair_batch in batched(pairs, 10_000):
            yield pa.record_batch(
                list(map(pa.array, zip(*pair_batch))), ["low", "high"]
            )

    sketches_df = texts.select("node", "sketch.length", "sketch.bitmap")
    tiled_df = placed.join(sketches_df, "node").repartition("tile")
    sorted_df = tiled_df.sortWithinPartitions("tile", "length", "node")
    return sorted_df.mapInArrow(process_partition, "low binary, high binary").distinct()


def spanning_forest(tile: dict, threshold: float) -> PairIterator:
    """Yield a minimum spanning forest of a tile's candidate pairs, using Kruskal's algorithm."""
    candidates = iter_candidate_pairs(tile["length"], tile["bitmap"], threshold)
    left_indices, right_indices, distances = map(np.concatenate, zip(*candidates))
    order = np.argsort(distances, kind="stable")
    left_indices = left_indices[order]
    right_indices = right_indices[order]
    components = np.arange(len(tile["node"]))
    while len(left_indices):
        for left, right in zip(
            left_indices[: len(components)].tolist(),
            right_indices[: len(components)].tolist(),
        ):
            if components[left] != components[right]:
                components[components == components[left]] = components[right]
                yield left, right
        is_disconnected = components[left_indices] != components[right_indices]
        left_indices = left_indices[is_disconnected]
        right_indices = right_indices[is_disconnected]


def class_bridges(tile: dict, threshold: float) -> PairIterator:
    """Yield a tile's cross-cluster candidate pairs, including same-block pairs only if `at_home`."""
    for left_indices, right_indices, _ in iter_candidate_pairs(
        tile["length"], tile["bitmap"], threshold
    ):
        mask = (tile["block"][left_indices] != tile["block"][right_indices]) | tile[
            "at_home"
        ][left_indices]
        mask &= tile["class"][left_indices] != tile["class"][right_indices]
        yield from zip(left_indices[mask].tolist(), right_indices[mask].tolist())


def _random_block_id(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node", "bucket"), blocks)


def _assign_random_blocks(members: DataFrame, block_rows: int) -> DataFrame:
    block_id = _random_block_id(F.ceil(F.col("size") / block_rows))
    return members.select("node", F.xxhash64("bucket", block_id).alias("tile"))


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    """Keep members of multi-cluster buckets and add each bucket's `size` and `largest` cluster."""
    mixed_buckets_df = (
        members.groupBy("bucket", "class")
        .count()
        .groupBy("bucket")
        .agg(
            *alias_columns(
                largest=F.max(F.struct("count", "class")), size=F.sum("count")
            )
        )
        .filter(F.col("size") > F.col("largest.count"))
    )
    return lookup_join(
        members.select("bucket", "node", "class"), mixed_buckets_df, "bucket", "inner"
    )


def _rebucket_by_rare_shingles(
    members: DataFrame, contents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each member to one `bucket` per rare shingle, using prefix filtering.

    With shingles sorted by ascending frequency, two similar texts must share a shingle early enough
    that both have enough shingles remaining to reach the threshold.
    """

    def label_shingles(texts: pa.Array) -> pa.Array:
        sequences = compute_shingle_hashes(texts, similarity.shingle_words)
        return pa.array(
            [label_occurrences(shingles).view(np.int64) for shingles in sequences]
        )

    shingles_df = materialize(
        contents.join(members.select("node", "class").distinct(), "node")
        .select(
            "node",
            "class",
            map_texts(lambda: label_shingles, "array<long>").alias("labels"),
        )
        .select(
            "node",
            "class",
            *alias_columns(length=F.size("labels"), bucket=F.explode("labels")),
        )
    )
    frequency_window = Window.partitionBy("node").orderBy("count", "bucket")
    remaining = F.col("left") + 1e-6
    threshold = similarity.threshold
    prefix_df = (
        lookup_join(shingles_df, shingles_df.groupBy("bucket").count(), "bucket")
        .withColumn("left", F.col("length") + 1 - F.row_number().over(frequency_window))
        .filter((F.col("count") > 1) & (remaining >= threshold * F.col("length")))
    )
    min_lengths_df = prefix_df.groupBy("bucket").agg(F.min("length").alias("shortest"))
    min_overlap = (F.col("length") + F.col("shortest")) * threshold / (1 + threshold)
    return lookup_join(prefix_df, min_lengths_df, "bucket").filter(
        remaining >= min_overlap
    )


def _get_unresolved_members(
    members: DataFrame, contents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of multi-cluster buckets, rebucketing those in oversized buckets."""
    mixed_df = materialize(_filter_mixed_buckets(members))
    is_oversized = (
        F.col("size") - F.col("largest.count") > _CROWDED_BLOCKS * similarity.block_rows
    )
    rebucketed_df = materialize(
        _rebucket_by_rare_shingles(mixed_df.filter(is_oversized), contents, similarity)
    )
    return mixed_df.filter(~is_oversized).unionByName(
        _filter_mixed_buckets(rebucketed_df)
    )


def _against_other_classes(members: DataFrame, block_rows: int) -> DataFrame:
    """Assign members of multi-cluster buckets to two-block tiles covering all cross-cluster pairs.

    Texts outside a bucket's largest cluster fill the first blocks, and the largest cluster fills the
    rest. Two blocks of the largest cluster never share a tile.
    """
    num_other_blocks = F.ceil((F.col("size") - F.col("largest.count")) / block_rows)
    num_largest_blocks = F.ceil(F.col("largest.count") / block_rows)
    in_largest_cluster = F.col("class") == F.col("largest.class")
    num_paired_blocks = F.when(in_largest_cluster, num_other_blocks).otherwise(
        num_other_blocks + num_largest_blocks
    )
    block_pairs_df = members.select(
        "node",
        "class",
        "bucket",
        F.when(
            in_largest_cluster, num_other_blocks + _random_block_id(num_largest_blocks)
        )
        .otherwise(_random_block_id(num_other_blocks))
        .alias("block"),
        F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)).alias("mate"),
    )
    tile_id = F.xxhash64(
        "bucket", F.least("block", "mate"), F.greatest("block", "mate")
    )
    return block_pairs_df.filter("block != mate").select(
        "node",
        "class",
        "block",
        *alias_columns(tile=tile_id, at_home=F.col("mate") == F.col("block") + 1),
    )


def _aligned(
    pairs: DataFrame, contents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Align each pair's texts and set `alike` to whether they meet the similarity threshold."""

    def iter_shingle_sequences(texts: pa.Array) -> Iterator[np.ndarray]:
        for text_slice in iter_text_slices(texts):
            yield from compute_shingle_hashes(text_slice, similarity.shingle_words)

    @F.arrow_udf("boolean")
    def is_similar(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        sequence_pairs = zip(
            iter_shingle_sequences(left_texts), iter_shingle_sequences(right_texts)
        )
        return pa.array(
            [
                meets_similarity_threshold(left, right, similarity.threshold)
                for left, right in sequence_pairs
            ]
        )

    text_pairs_df = pairs.join(contents.toDF("low", "one"), "low").join(
        contents.toDF("high", "other"), "high"
    )
    return materialize(
        text_pairs_df.select("low", "high", is_similar("one", "other").alias("alike"))
    )


def _with_cluster_id(
    rows: DataFrame, components_df: DataFrame, node: str, output_col: str
) -> DataFrame:
    """Set `output_col` to the cluster id of the `node` column, defaulting to the node's own id."""
    joined_df = lookup_join(
        rows, components_df.select(F.col("node").alias(node), "component"), node
    )
    return joined_df.withColumn(output_col, F.coalesce("component", node)).drop(
        "component"
    )


def _cluster_texts(
    docs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Cluster the distinct `texts`, setting `class` to each cluster's representative node."""
    members = materialize(_get_bucket_members(texts))
    threshold = similarity.threshold
    block_rows = similarity.block_rows
    # Fetch each text from its first document to avoid skew from shuffling all duplicates to one task.
    candidate_ids_df = texts.join(members, "node", "left_semi").select("first")
    raw_df = docs.select(*alias_columns(first=_document_id(), text=text_or_empty()))
    candidate_docs_df = raw_df.join(
        candidate_ids_df, "first", "left_semi"
    ).dropDuplicates(["first"])
    contents = materialize(candidate_docs_df.select("first.node", "text"))

    forest_pairs_df = _generate_candidate_pairs(
        _assign_random_blocks(members, block_rows), texts, spanning_forest, threshold
    )
    compared_pairs_df = _aligned(forest_pairs_df, contents, similarity)
    initial_components_df = materialize(
        connected_components(compared_pairs_df.filter("alike").select("low", "high"))
    )

    unresolved_df = _get_unresolved_members(
        _with_cluster_id(members, initial_components_df, "node", "class"),
        contents,
        similarity,
    )
    tiled_df = _against_other_classes(unresolved_df, block_rows)
    cross_cluster_pairs_df = _generate_candidate_pairs(
        tiled_df, texts, class_bridges, threshold
    )
    edges_df = _aligned(
        cross_cluster_pairs_df.join(compared_pairs_df, ["low", "high"], "left_anti"),
        contents,
        similarity,
    )
    edges_df = edges_df.filter("alike").select("low", "high")
    for endpoint_col in edges_df.columns:
        edges_df = _with_cluster_id(
            edges_df, initial_components_df, endpoint_col, endpoint_col
        )
    merged_components_df = connected_components(edges_df)
    return _with_cluster_id(
        _with_cluster_id(texts, initial_components_df, "node", "class"),
        merged_components_df,
        "class",
        "class",
    )


def _get_cluster_memberships(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: `doc_id` and `node` per row, and `keeper` and `class_size` per node."""
    sketched_df = materialize(
        docs.select(
            "doc_id",
            *alias_columns(node=_text_hash(), sketch=_compute_sketch(similarity)),
        )
    )
    texts = materialize(
        sketched_df.dropna(subset="node")
        .groupBy("node")
        .agg(
            *alias_columns(
                sketch=F.first("sketch"),
                first=F.min(F.struct("doc_id", "node")),
                rows=F.count("*"),
            )
        )
    )
    clustered_df = materialize(_cluster_texts(docs, texts, similarity).drop("sketch"))
    cluster_stats_df = clustered_df.groupBy("class").agg(
        *alias_columns(keeper=F.min("first"), class_size=F.sum("rows"))
    )
    memberships_df = lookup_join(clustered_df, cluster_stats_df, "class").select(
        "node", "keeper", "class_size"
    )
    return sketched_df.drop("sketch"), memberships_df


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the `doc_id`, `class_id` and `class_size` of each input row.

    `class_id` is the smallest document id in the cluster and `class_size` is its row count. Identical
    texts always share a cluster. A text shorter than one shingle matches only texts with the same
    words, a text with no words matches only its exact duplicates, and null text never matches. Texts
    are aligned in full, regardless of length.
    """
    doc_nodes_df, memberships_df = _get_cluster_memberships(docs, similarity)
    cluster_id = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(
        F.col("keeper.doc_id")
    )
    return lookup_join(doc_nodes_df, memberships_df, "node").select(
        "doc_id",
        *alias_columns(
            class_id=cluster_id, class_size=F.coalesce("class_size", F.lit(1))
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, plus all rows with null text.

    Rows are returned unchanged. If a cluster's representative document appears more than once, only
    one of its rows is kept.
    """
    _, memberships_df = _get_cluster_memberships(docs, similarity)
    representatives_df = memberships_df.filter(
        F.col("node") == F.col("keeper.node")
    ).select("keeper")
    non_null_df = docs.filter(F.col("text").isNotNull())
    wrapped_df = wrap_rows(non_null_df, keeper=_document_id())
    unique_docs_df = top_n_per_key(
        wrapped_df, "keeper", [F.xxhash64(F.to_json("row"))], 1
    )
    deduplicated_df = unwrap_rows(
        unique_docs_df.join(representatives_df, "keeper", "left_semi")
    )
    return deduplicated_df.union(docs.filter(F.col("text").isNull()))

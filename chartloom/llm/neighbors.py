"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Entries are ordered by cell and split into equal-sized shards, so a large cell spans several
shards. Each query is routed to the shards of the cells it probes, and is scored exactly against
those cells' entries within each shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions import alias_columns
from chartloom.llm.batches import (
    lengths_to_offsets,
    iter_batches,
    to_list_array,
    concat_ranges,
    to_struct_array,
)
from chartloom.llm.multi_index import MultiIndex
from chartloom.llm.rows import deterministic_uniform
from chartloom.operators.grouping import top_n_per_key
from chartloom.storage.workspace import materialize

_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_ENTRIES_PER_CELL = 32
_MAX_CENTROIDS = 1024
_MAX_SHARD_ROWS, _FEWEST_SHARDS = 8192, 24
_QUERIES_PER_TASK, _QUERIES_PER_STEP = 8192, 256
_CELL_PROBES_PER_STEP = 1_000_000


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _filter_valid_embeddings(
    embeddings: DataFrame, is_query: Column
) -> tuple[DataFrame, int]:
    """Return the valid embeddings, deduplicated by `vec_id`, and their row count."""
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    rows = materialize(
        embeddings.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(*alias_columns(embedding=F.max("embedding"), is_query=F.max(is_query)))
    )
    dim = F.size("embedding")
    modal_dim = (
        rows.groupBy(dim.alias("size")).count().orderBy(F.desc("count"), "size").first()
    )
    return (
        (rows.filter(dim == modal_dim["size"]), modal_dim["count"])
        if modal_dim
        else (rows, 0)
    )


def _sample_rows(rows: DataFrame, limit: int, seed: int) -> pa.Table:
    """Sample at most `limit` rows. The pre-filter stops each task from returning `limit` rows."""
    sample_key = deterministic_uniform(seed, "vec_id")
    return (
        rows.filter(sample_key * rows.count() < limit)
        .orderBy(sample_key, "embedding")
        .limit(limit)
        .toArrow()
    )


def _select_top_k(
    queries: pa.Table, entries: pa.Table, approx_scores: np.ndarray, k: int
) -> pa.Table:
    """Return the top `k` entries per query. `approx_scores` is -inf for pairs to exclude.

    Rounding in a matrix product varies by position, so those scores only select candidates. The
    candidates are rescored with a fixed summation order, so that equal vectors tie exactly.
    """
    query_ids = queries["vec_id"].to_numpy()
    entry_ids = entries["vec_id"].to_numpy()
    query_matrix = _to_matrix(queries["embedding"])
    entry_matrix = _to_matrix(entries["embedding"])
    approx_scores[query_ids[:, None] == entry_ids] = -np.inf
    kth = max(len(entry_ids) - k, 0)
    tolerance = 1e-12 * np.abs(query_matrix).sum(axis=1) * np.abs(entry_matrix).max()
    threshold = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance
    query_idx, entry_idx = np.nonzero(
        (approx_scores >= threshold[:, None]) & (approx_scores > -np.inf)
    )
    scores = np.zeros(len(query_idx))
    for query_component, entry_component in zip(query_matrix.T, entry_matrix.T):
        scores += query_component[query_idx] * entry_component[entry_idx]
    order = np.lexsort((entry_ids[entry_idx], -scores, query_idx))
    order = order[np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k]
    return pa.table(
        [query_ids[query_idx[order]], entry_ids[entry_idx[order]], scores[order]],
        ["query_id", "vec_id", "score"],
    )


def _rank_neighbors(found: DataFrame, k: int) -> DataFrame:
    top_k = top_n_per_key(found, "query_id", [F.desc("score"), "vec_id"], k, "rank")
    return top_k.select("query_id", "rank", "vec_id", "score")


def find_exact_neighbors(entries: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Find the exact `k` nearest entries for a small set of `queries` by brute force."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            approx_scores = (
                _to_matrix(queries["embedding"]) @ _to_matrix(batch["embedding"]).T
            )
            yield from _select_top_k(
                queries, pa.table(batch), approx_scores, k
            ).to_batches()

    return _rank_neighbors(
        entries.select("vec_id", "embedding").mapInArrow(score_batches, _MATCH_SCHEMA),
        k,
    )


def _estimate_probe_count(
    index: MultiIndex,
    entries: DataFrame,
    trial_queries: pa.Table,
    k: int,
    recall: float,
) -> int:
    """Estimate how many cells to probe to reach the target `recall` on `trial_queries`."""
    vectors, first_indices = np.unique(
        _to_matrix(trial_queries["embedding"]), axis=0, return_index=True
    )
    trial_queries = trial_queries.take(first_indices)
    ground_truth = find_exact_neighbors(entries, trial_queries, k).join(
        entries.select("vec_id", "cell"), "vec_id"
    )
    cells_by_query = dict(
        ground_truth.groupBy("query_id").agg(F.collect_list("cell")).collect()
    )
    probe_counts = [1]
    for query_id, vector in zip(trial_queries["vec_id"].to_pylist(), vectors):
        cells = cells_by_query.get(query_id, [])
        target_cells = set(cells)
        hits = (
            (cell, rank)
            for rank, cell in enumerate(index.traverse(vector), 1)
            if cell in target_cells
        )
        probe_counts += map(dict(islice(hits, len(target_cells))).get, cells)
    return int(np.quantile(probe_counts, recall, method="higher"))


@dataclass(frozen=True)
class _ShardRouter:
    """Routes queries to the shards and cells they probe. `bounds` holds the cells' row offsets."""

    index: MultiIndex
    bounds: np.ndarray
    shard_rows: int
    visits: int
    min_entries: int

    def place(self, cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Assign each entry, by its hash, to one of the shards that its cell spans."""
        return (
            self.bounds[cells] + hashes % np.diff(self.bounds)[cells]
        ) // self.shard_rows

    def _visited(self, query: np.ndarray, cell_sizes: np.ndarray) -> np.ndarray:
        probe_order = self.index.traverse(query)
        cells = list(islice(probe_order, self.visits))
        num_candidates = cell_sizes[cells].sum()
        while num_candidates < min(self.min_entries, self.bounds[-1]):
            cells.append(next(probe_order))
            num_candidates += cell_sizes[cells[-1]]
        cells = np.sort(cells)
        return cells[cell_sizes[cells] > 0]

    def route(self, queries: pa.Array) -> pa.Array:
        """Return each query's list of shards, with the cells to probe in each shard."""
        cell_sizes, routes = np.diff(self.bounds), []
        for query in _to_matrix(queries):
            cells = self._visited(query, cell_sizes)
            first_shards = self.bounds[cells] // self.shard_rows
            shards_per_cell = (
                (self.bounds[cells + 1] - 1) // self.shard_rows - first_shards + 1
            )
            shards, counts = np.unique(
                concat_ranges(first_shards, shards_per_cell), return_counts=True
            )
            shard_cells = to_list_array(
                lengths_to_offsets(counts),
                np.repeat(cells, shards_per_cell).astype(np.int32),
            )
            routes.append(to_struct_array(shard=shards, cells=shard_cells))
        return to_list_array(
            lengths_to_offsets([len(route) for route in routes]),
            pa.concat_arrays(routes),
        )


def _prune_duplicate_vectors(entries: pa.Table, k: int) -> pa.Table:
    """Keep the `k + 1` smallest ids per vector, as no others can be returned, and sort by cell."""
    _, group_ids = np.unique(
        _to_matrix(entries["embedding"]), axis=0, return_inverse=True
    )
    order = np.lexsort((entries["vec_id"].to_numpy(), group_ids))
    rank_in_group = np.arange(len(order)) - np.searchsorted(
        group_ids[order], group_ids[order]
    )
    return entries.take(order[rank_in_group <= k]).sort_by("cell")


def _rerank(queries: pa.Table, entries: pa.Table, k: int) -> Iterator[pa.Table]:
    """Yield each query's top `k` entries among the cells it probes in one shard."""
    entries = _prune_duplicate_vectors(entries, k)
    entry_matrix = _to_matrix(entries["embedding"])
    entry_cells = entries["cell"].to_numpy()
    for batch in queries.combine_chunks().to_batches(_QUERIES_PER_STEP):
        query_matrix = _to_matrix(batch["embedding"])
        probed_cells = batch["cells"].flatten().to_numpy()
        order = np.argsort(probed_cells)
        query_indices = np.repeat(
            np.arange(len(query_matrix)), batch["cells"].value_lengths()
        )[order]
        cells, first_indices = np.unique(probed_cells[order], return_index=True)
        cell_slices = map(
            slice,
            np.searchsorted(entry_cells, cells),
            np.searchsorted(entry_cells, cells, "right"),
        )
        approx_scores = np.full((len(query_matrix), len(entry_matrix)), -np.inf)
        for cell_queries, cell_slice in zip(
            np.split(query_indices, first_indices[1:]), cell_slices
        ):
            approx_scores[cell_queries, cell_slice] = (
                query_matrix[cell_queries] @ entry_matrix[cell_slice].T
            )
        yield _select_top_k(pa.table(batch), entries, approx_scores, k)


def _search_shards(entries: DataFrame, router: _ShardRouter, k: int) -> DataFrame:
    """Return each query's top `k` matches from every shard it probes."""

    @F.arrow_udf("array<struct<shard:bigint,cells:array<int>>>")
    def route_queries(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_size = max(_CELL_PROBES_PER_STEP // router.visits, 1)
        for queries in batches:
            yield from map(router.route, iter_batches(queries, batch_size))

    @F.arrow_udf("long")
    def assign_shard(cells: pa.Array, hashes: pa.Array) -> pa.Array:
        return pa.array(router.place(cells.to_numpy(), hashes.to_numpy()))

    def rerank_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
        if not queries.num_rows or not shard.num_rows:
            return pa.table({})
        return pa.concat_tables(_rerank(queries, shard, k))

    routed = entries.filter("is_query").select(
        "vec_id", "embedding", route_queries("embedding").alias("stops")
    )
    probes = materialize(routed).select("vec_id", "embedding", F.inline("stops"))
    # Limit skew by replicating hot shards and salting their queries across the replicas.
    num_replicas = F.ceil(F.count("*") / _QUERIES_PER_TASK).alias("copies")
    replica_counts = materialize(probes.groupBy("shard").agg(num_replicas))
    salted_probes = probes.join(replica_counts, "shard").withColumn(
        "copy", F.pmod(F.xxhash64("vec_id"), "copies")
    )
    shards = (
        entries.withColumn("shard", assign_shard("cell", F.xxhash64("vec_id")))
        .join(replica_counts.toDF("shard", "copies"), "shard", "left")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    )
    cogrouped = salted_probes.groupBy("shard", "copy").cogroup(
        shards.groupBy("shard", "copy")
    )
    return cogrouped.applyInArrow(rerank_shard, _MATCH_SCHEMA)


def find_nearest_neighbors(
    embeddings: DataFrame,
    is_query: Column,
    k: int = 20,
    recall: float = 0.96,
    max_training_rows: int = 32_768,
    max_trial_queries: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate `k` nearest other rows for each row where `is_query` is true.

    Returns `query_id`, `rank` (1-based), `vec_id` and `score`, the exact inner product in double
    precision. Ties go to the smaller id, and a query gets fewer than `k` rows only if no more
    exist. The codebooks are fitted on at most `max_training_rows` rows, and then every row is
    indexed. At most `max_trial_queries` queries are answered by brute force to find how many cells
    must be probed to reach the target `recall`, and that probe count is used for all queries.

    A row is excluded if its `vec_id` is null, or its `embedding` is null, all zero, has a null or
    non-finite component or does not have the most common dimension. Rows are deduplicated by id,
    keeping the greatest vector.
    """
    rows, row_count = _filter_valid_embeddings(embeddings, is_query)
    trial_queries = _sample_rows(rows.filter("is_query"), max_trial_queries, seed)
    if not trial_queries.num_rows:
        return _rank_neighbors(
            embeddings.sparkSession.createDataFrame([], _MATCH_SCHEMA), k
        )
    training_vectors = np.unique(
        _to_matrix(_sample_rows(rows, max_training_rows, seed)["embedding"]), axis=0
    )
    num_centroids = min(
        math.ceil(math.sqrt(row_count / _ENTRIES_PER_CELL)), _MAX_CENTROIDS
    )
    index = MultiIndex.fit(training_vectors, num_centroids, seed)

    @F.arrow_udf("int")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(index.cells(_to_matrix(vectors)), pa.int32())

    entries = materialize(rows.withColumn("cell", assign_cell("embedding")))
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(index.cell_count, np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    shard_rows = min(math.ceil(row_count / _FEWEST_SHARDS), _MAX_SHARD_ROWS)
    num_probes = _estimate_probe_count(index, entries, trial_queries, k, recall)
    return _rank_neighbors(
        _search_shards(
            entries,
            _ShardRouter(
                index, lengths_to_offsets(cell_sizes), shard_rows, num_probes, k + 1
            ),
            k,
        ),
        k,
    )

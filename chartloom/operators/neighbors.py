"""Approximate nearest neighbor search for low-dimensional points in linear time.

Points are sorted along several shifted Z-order curves, which preserve locality, and each point is
compared with those around it on every curve (Zhang, Li and Jestes, "Efficient Parallel kNN Joins
for Large Data in MapReduce", 2012). Sorting balances the load regardless of skew: a dense region or
a heavily duplicated point simply spans more tasks. Each curve is split into fixed-size blocks that
overlap at their boundaries, so the result equals that of a single pass over the whole curve, on any
cluster.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.operators.ordering import running_total
from chartloom.storage.workspace import materialize

_STRETCHES_PER_BLOCK = 32

# A Z-order key has three words, each holding twelve bits of every coordinate. This grid is fine
# enough that an outlier does not collapse all other points into a single cell.
_WORDS, _BITS = 3, 12

_CANDIDATES_SCHEMA = (
    "id string, candidates array<struct<distance double, neighbor_id string>>"
)


def _with_z_order(
    points: DataFrame, num_dims: int, origin: float, width: float
) -> DataFrame:
    """Prepend each point's Z-order key within a bounding cube, most significant word first."""
    scale = 2 ** (_WORDS * _BITS) / width
    bit_fields = {
        f"part_{word}_{axis}": F.expr(
            f"(coalesce(floor((point[{axis}] - {origin!r}D) * {scale!r}D), 0) >> {word * _BITS})"
            f" & {2**_BITS - 1}"
        )
        for word in range(_WORDS)
        for axis in range(num_dims)
    }
    bits_df = points.withColumns(bit_fields)
    # Spread progressively shorter runs of bits until single bits are `num_dims` positions apart.
    for run_length in (8, 4, 2, 1):
        mask = sum(
            1 << (bit // run_length * run_length * num_dims + bit % run_length)
            for bit in range(_BITS)
        )
        shift = run_length * (num_dims - 1)
        bits_df = bits_df.withColumns(
            {
                name: F.expr(f"({name} | {name} << {shift}) & {mask}")
                for name in bit_fields
            }
        )
    word_exprs = [
        " | ".join(f"part_{word}_{axis} << {axis}" for axis in range(num_dims))
        + f" AS word_{word}"
        for word in reversed(range(_WORDS))
    ]
    return bits_df.selectExpr(*word_exprs, "point", "id")


def _make_block_searcher(count: int, reach: int) -> Callable:
    """Build a UDF that compares each chunk of `reach` points with itself and both adjacent chunks.

    The UDF is self-contained, so executors need NumPy and Arrow but not this package.
    """

    def search_block(block: pa.Table) -> pa.Table:
        (batch,) = block.sort_by("position").combine_chunks().to_batches()
        query_indices = np.flatnonzero(batch["is_own"].to_numpy(zero_copy_only=False))
        k = min(count, len(batch) - 1)
        if not len(query_indices) or not k:
            return pa.table({})
        query_start = query_indices[0]
        query_stop = query_indices[-1] + 1
        points = batch["point"].flatten().to_numpy().reshape(len(batch), -1)
        chunk_results = []
        for start in range(query_start, query_stop, reach):
            stop = min(start + reach, query_stop)
            window_start = max(start - reach, 0)
            chunk = points[start:stop] - points[start]
            window = points[window_start : stop + reach] - points[start]
            # Squared distance, omitting a term that is constant across a point's candidates.
            scores = np.einsum("ij,jk->ik", chunk, -2 * window.T.copy()) + (
                window**2
            ).sum(axis=1)
            scores[np.arange(stop - start), np.arange(start, stop) - window_start] = (
                np.inf
            )
            chunk_results.append(
                np.argpartition(scores, k - 1, axis=1)[:, :k] + window_start
            )
        neighbor_indices = np.concatenate(chunk_results)
        distances = np.sqrt(
            (
                (points[query_start:query_stop, None] - points[neighbor_indices]) ** 2
            ).sum(axis=2)
        )
        candidates = pa.StructArray.from_arrays(
            [distances.ravel(), batch["id"].take(neighbor_indices.ravel())],
            ["distance", "neighbor_id"],
        )
        offsets = np.arange(len(neighbor_indices) + 1, dtype=np.int32) * k
        candidate_lists = pa.ListArray.from_arrays(offsets, candidates)
        return pa.table(
            [batch["id"][query_start:query_stop], candidate_lists], ["id", "candidates"]
        )

    return search_block


def _assign_overlapping_blocks(placed: DataFrame, reach: int) -> DataFrame:
    """Assign each point to a `block` of its curve, copying boundary points to the adjacent block."""
    numbered_df = running_total(
        placed.withColumn("one", F.lit(1)), "curve", "place", "one", "position"
    )
    own_block, *adjacent_blocks = (
        F.floor((F.col("position") - 1 + shift) / (reach * _STRETCHES_PER_BLOCK))
        for shift in (0, -reach, reach)
    )
    replicated_df = numbered_df.withColumn(
        "block", F.explode(F.array_distinct(F.array(own_block, *adjacent_blocks)))
    )
    is_own = (F.col("block") == own_block).alias("is_own")
    return replicated_df.select(
        "curve", "block", "position", is_own, "place.id", "place.point"
    )


def nearest_neighbors(
    points: DataFrame, count: int = 10, num_curves: int = 4, reach: int = 192
) -> DataFrame:
    """Find the `count` nearest neighbors of each `id` by Euclidean distance between `point` arrays.

    Points must have two to five finite coordinates. Returns `id`, `neighbor_id`, the neighbor's
    rank as `place`, and the exact `distance`. Increasing `num_curves` or `reach` improves recall.
    """
    points = materialize(points.select("id", "point"))
    num_points, num_dims, min_coord, max_coord = points.agg(
        F.count("*"),
        F.max(F.array_size("point")),
        F.min(F.array_min("point")),
        F.max(F.array_max("point")),
    ).first()
    min_coord, width = (
        (min_coord, max_coord - min_coord or 1.0) if num_points else (0.0, 1.0)
    )

    def project_onto_curve(curve: int) -> DataFrame:
        # Shift by fractions with an odd denominator so the curves' cell boundaries never align.
        origin = min_coord - width * curve / (num_curves | 1)
        z_order_df = _with_z_order(points, num_dims or 2, origin, 2 * width)
        return z_order_df.select(
            F.lit(curve).alias("curve"), F.struct("*").alias("place")
        )

    reach = max(reach, count)
    sorted_candidates = F.sort_array(
        F.array_distinct(F.flatten(F.collect_list("candidates")))
    )
    return (
        _assign_overlapping_blocks(
            reduce(DataFrame.union, map(project_onto_curve, range(num_curves))), reach
        )
        .groupBy("curve", "block")
        .applyInArrow(_make_block_searcher(count, reach), _CANDIDATES_SCHEMA)
        .groupBy("id")
        .agg(F.slice(sorted_candidates, 1, count).alias("nearest"))
        .select("id", F.posexplode("nearest").alias("index", "found"))
        .select(
            "id",
            "found.neighbor_id",
            (F.col("index") + 1).alias("place"),
            "found.distance",
        )
    )

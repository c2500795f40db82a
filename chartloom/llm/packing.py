"""Pack token pieces into training sequences using the minimum bin slack heuristic.

Pieces of equal length are interchangeable, so packing is planned on the length histogram, whose
size is bounded by the capacity. Spark then ranks the pieces of each length and assigns them to the
planned slots. This packs the whole corpus globally, regardless of its size.
"""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.llm.rows import unwrap_rows, wrap_rows, deterministic_uniform, with_rank
from chartloom.storage.workspace import materialize

_PLACEMENT_SCHEMA = (
    "length long, first_rank long, end_rank long, copies long, "
    "first_sequence long, first_offset long"
)


def find_best_fit_combination(available: dict[int, int], capacity: int) -> Counter:
    """Return the piece counts by length that best fill `capacity`, using bitset subset sum.

    Long pieces are tried first and the search stops at an exact fit, which saves the short pieces
    for the gaps that only they can fill.
    """
    reachable, capacity_mask = 1, (2 << capacity) - 1
    history = []
    for length in sorted(
        (length for length in available if length <= capacity), reverse=True
    ):
        for _ in range(min(available[length], capacity // length)):
            history.append((length, reachable))
            reachable |= (reachable << length) & capacity_mask
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def plan_sequences(
    histogram: dict[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield combinations of lengths, each with the number of sequences that use it.

    A sequence takes the longest remaining piece and the combination that best fills the rest. That
    combination stays optimal until its pieces run out, so it is applied as many times as possible
    in one step. Each step at least halves some count and leaves it below `capacity`, which bounds
    the number of steps.
    """
    remaining = +Counter(histogram)
    while remaining:
        longest = max(remaining)
        available = {**remaining, longest: remaining[longest] - 1}
        combination = find_best_fit_combination(
            available, capacity - longest
        ) + Counter([longest])
        num_sequences = min(
            remaining[length] // copies for length, copies in combination.items()
        )
        remaining -= {
            length: copies * num_sequences for length, copies in combination.items()
        }
        yield combination, num_sequences


def _iter_placements(histogram: dict[int, int], capacity: int) -> Iterator[tuple]:
    """Yield `_PLACEMENT_SCHEMA` rows that map each length's rank ranges to sequences and offsets."""
    assigned, sequence_id = Counter(), 0
    for combination, num_sequences in plan_sequences(histogram, capacity):
        offset = 0
        for length, copies in sorted(combination.items(), reverse=True):
            yield length, assigned[length], assigned[
                length
            ] + copies * num_sequences, copies, sequence_id, offset
            assigned[length] += copies * num_sequences
            offset += copies * length
        sequence_id += num_sequences


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 1024,
    key_columns: tuple[str, ...] = ("doc_id", "piece", "ids_crc32"),
    seed: int = 0,
) -> DataFrame:
    """Add each piece's `sequence_id` and `offset` in that sequence, both 0-based and contiguous.

    Every `length` must be between 1 and `capacity`, as in the output of `tokenize_into_pieces`.
    Pieces of equal length are assigned in the order of a seeded hash of their `key_columns`, and
    duplicate rows each get their own slot.
    """
    wrapped = materialize(
        wrap_rows(pieces, length="length", identity=F.struct(*key_columns))
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(wrapped.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    placements = pieces.sparkSession.createDataFrame(
        list(_iter_placements(histogram, capacity)), _PLACEMENT_SCHEMA
    )
    ranked = with_rank(
        wrapped,
        F.col("length"),
        deterministic_uniform(seed, "identity"),
        ["identity"],
        sum(histogram.values()),
    )
    placed = ranked.join(F.broadcast(placements), "length").filter(
        "rank >= first_rank and rank < end_rank"
    )
    return unwrap_rows(
        placed,
        sequence_id=F.expr("first_sequence + (rank - first_rank) div copies"),
        offset=F.expr("first_offset + (rank - first_rank) % copies * length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its token `ids` and pieces' `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )

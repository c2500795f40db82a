"""Helpers for running NumPy kernels over Arrow batches of text in size-bounded slices."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Kernel = Callable[[pa.Array], pa.Array]


def text_or_empty() -> Column:
    """Return the `text` column as kernels expect it: valid UTF-8, with null replaced by ''."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, each about `slice_bytes` plus at most one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    _, starts = np.unique((np.cumsum(sizes) - sizes) // slice_bytes, return_index=True)
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end]
        # Arrow's allocator would otherwise retain its peak memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()


def configure_arrow_batch_size() -> None:
    """Limit Arrow batches sent to Python to 8 MB, unless the session already sets a limit."""
    conf = SparkSession.active().conf
    if conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        conf.set(_MAX_BATCH_BYTES_KEY, "8m")


def map_texts(
    make_kernel: Callable[[], Kernel], result_type: str, slice_bytes=SLICE_BYTES
) -> Column:
    """Map a kernel over `text` with an Arrow UDF. Each task builds it once for all its slices."""
    configure_arrow_batch_size()

    @F.arrow_udf(result_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for texts in batches:
            kernel = kernel or make_kernel()
            yield from map(kernel, iter_text_slices(texts, slice_bytes))

    # Mark the UDF nondeterministic so the optimizer does not rerun it for a filter on its result.
    return apply_kernel.asNondeterministic()(text_or_empty())


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and their start offsets, plus the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_batches[T: (np.ndarray, pa.Array)](values: T, batch_size: int) -> Iterator[T]:
    """Yield the values in batches of at most `batch_size`."""
    return (
        values[start : start + batch_size]
        for start in range(0, len(values), batch_size)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def build_sliding_windows(
    symbols: np.ndarray, offsets: np.ndarray, stride: int, margin: int, padding: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text into windows of `stride` symbols with `margin` context symbols on each side.

    Returns one row per window, padded at the text boundaries, and the row offsets of each text.
    An empty text produces one window.
    """
    counts = np.maximum(-(-np.diff(offsets) // stride), 1)
    row_offsets = lengths_to_offsets(counts)
    width = stride + 2 * margin
    padded_offsets = lengths_to_offsets(counts * stride + 2 * margin)
    padded = np.full(padded_offsets[-1], padding, symbols.dtype)
    for padded_start, start, end in zip(
        (padded_offsets + margin).tolist(), offsets.tolist(), offsets[1:].tolist()
    ):
        padded[padded_start : padded_start + end - start] = symbols[start:end]
    starts = np.repeat(padded_offsets[:-1], counts) + stride * concat_ranges(
        np.zeros_like(counts), counts
    )
    return np.lib.stride_tricks.sliding_window_view(padded, width)[starts], row_offsets


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))

"""Run a streaming query over all available input, resuming from its checkpoint."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from chartloom.storage.folder import Folder
from chartloom.storage.keyed_table import KeyedTable


def run_available_batches(
    stream: DataFrame,
    job_dir: Folder,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Pass each available micro-batch to `write_batch`, checkpointing under `job_dir`.

    After an interruption Spark replays the last batch with the same id, so `write_batch` must be
    idempotent per batch id.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", (job_dir / "checkpoint").path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def upsert_stream(
    stream: DataFrame,
    job_dir: Folder,
    reduce_batch: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Reduce each micro-batch to one row per key, upsert the result and return the job's table.

    All state lives in the table, so the query keeps no per-key state on the executors.
    """
    table = KeyedTable(job_dir / "table", reduce_batch(stream).schema, combine)
    run_available_batches(
        stream,
        job_dir,
        lambda batch_df, batch_id: table.upsert(batch_id, reduce_batch(batch_df)),
    )
    return table.read()

"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from chartloom.storage.folder import Folder

log = logging.getLogger(__name__)


def _get_workspace_root(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="chartloom-"))
        root = sc.getCheckpointDir()
    return Folder(spark, root)


def _new_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    return _get_workspace_root(spark) / f"chartloom-{purpose}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> Folder:
    """Return a job's output folder: `out_dir` if given, or a new one in the shared workspace."""
    if out_dir:
        return Folder(spark, str(out_dir))
    folder = _new_scratch_folder(spark, "output")
    log.info("No output folder was given; writing to %s", folder.path)
    return folder


def _write_scratch_table(rows: DataFrame, divided_by: str | None = None) -> Folder:
    table = _new_scratch_folder(rows.sparkSession, "scratch")
    rows.write.parquet(table.path, partitionBy=divided_by)
    file_system, path = table.hadoop()
    file_system.deleteOnExit(path)
    return table


def materialize(rows: DataFrame, divided_by: str | None = None) -> DataFrame:
    """Write `rows` to a scratch table on shared storage and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics. The scratch table is deleted when the application exits.
    """
    return _write_scratch_table(rows, divided_by).read(rows.schema)


class IterationCheckpointer:
    """Checkpoints an iterative computation in which each state is only needed to compute the next."""

    def __init__(self):
        self._state: Folder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows`, then delete the previous checkpoint."""
        previous, self._state = self._state, _write_scratch_table(rows)
        if previous:
            previous.discard()
        return self._state.read(rows.schema)

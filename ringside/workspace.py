"""Intermediate tables stored in the cluster's shared directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_scoped_folders: ContextVar[list[str]] = ContextVar("made_in_scope")
_written_by_this_run: set[str] = set()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ringside-"))
    return sc.getCheckpointDir()


def create_temp_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory under the checkpoint directory, deleted on application exit."""
    temp_dir = f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
    file_system, path = _locate(spark, temp_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    _scoped_folders.get([]).append(temp_dir)
    return temp_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the temporary directories created in the block. For long-running jobs."""
    temp_dirs: list[str] = []
    token = _scoped_folders.set(temp_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for temp_dir in temp_dirs:
            file_system, path = _locate(spark, temp_dir)
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


def save(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    df.write.parquet(path, mode="overwrite", partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(
    df: DataFrame, purpose: str, partition_by: str | None = None
) -> DataFrame:
    """Write the DataFrame to a temporary table to compute it once and truncate its lineage.

    Unlike ``checkpoint``, a Parquet table is compressed, supports column pruning, and gives the
    planner accurate size statistics.
    """
    return save(df, f"{create_temp_dir(df.sparkSession, purpose)}/rows", partition_by)


def write_managed_folder(df: DataFrame, folder: str) -> None:
    """Write a Parquet folder and register it as managed by this run.

    ``list_committed_folders`` will list it, and ``delete_managed_folder`` can delete it.
    """
    # A folder counts as committed once it has its _SUCCESS marker, which some clusters disable.
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.parquet(folder, mode="overwrite")
    _written_by_this_run.add(folder)


def delete_managed_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder only if this run wrote it with ``write_managed_folder``."""
    if folder in _written_by_this_run:
        file_system, path = _locate(spark, folder)
        file_system.delete(path, True)
        _written_by_this_run.remove(folder)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's estimate of a table's size, which for a scan is the size of its files."""
    return int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def can_broadcast(df: DataFrame, times: int = 1) -> bool:
    """Check if the estimated size multiplied by ``times`` is within the broadcast threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return times * estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def exists(spark: SparkSession, location: str) -> bool:
    """Check if a file or directory exists at ``location``."""
    file_system, path = _locate(spark, location)
    return file_system.exists(path)


def list_committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """List the names of the folders directly under ``parent`` that have a ``_SUCCESS`` marker."""
    file_system, marker_glob = _locate(spark, f"{parent}/*/_SUCCESS")
    return [
        status.getPath().getParent().getName()
        for status in file_system.globStatus(marker_glob)
    ]


def _locate(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

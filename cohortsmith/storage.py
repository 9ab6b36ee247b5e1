"""Shared working directory utilities and crash-safe replacement of output directories.

All I/O uses the Hadoop FileSystem API, so paths may be local, on HDFS or in an object store.
Replaced outputs are moved to an archive directory and never deleted.
"""

from __future__ import annotations

import json
import logging
import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cohortsmith.session import run_concurrently

log = logging.getLogger(__name__)

SUPERSEDED_DIR_CONF = "spark.cohortsmith.supersededDir"
STAGING_DIR = "_staging"

_SETUP_LOCK = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave it unset; it gets a temporary folder.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        checkpoint_dir = sc.getCheckpointDir()
        shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortsmith-"))
            shared_dir = sc.getCheckpointDir()
        elif not checkpoint_dir:
            sc.setCheckpointDir(shared_dir)
    if shared_dir.startswith("file:") and _locate(spark, "/")[0].getScheme() == "file":
        shared_dir = "/" + shared_dir.removeprefix("file:").lstrip("/")
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/cohortsmith/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, preserving its partitioning."""
    if not df.sparkSession.sparkContext.getCheckpointDir():
        get_shared_dir(df.sparkSession)
    return df.checkpoint()


def get_checkpoint_bytes(checkpointed_df: DataFrame) -> int:
    """Return the on-disk size of a DataFrame returned by :func:`checkpoint`."""
    path = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    return get_dir_bytes(checkpointed_df.sparkSession, path)


def materialize(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a temporary Parquet table in the shared directory and read it back.

    This is cheaper than a checkpoint for large tables whose later reads benefit from column
    pruning. Each table gets its own directory, which is deleted when the application exits.
    """
    path = new_scratch_path(df.sparkSession, "scratch/table")
    df.write.partitionBy(*by).parquet(path)
    _delete_on_exit(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Materialize ``df`` bucketed by ``key``, so a join on that key shuffles only the other side.

    The write does not shuffle either, so each task should hold few distinct keys. Spark reads
    bucketing metadata from the catalog, so an external table is created and immediately dropped.
    """
    spark = df.sparkSession
    table_name = f"cohortsmith_{uuid.uuid4().hex}"
    path = new_scratch_path(spark, "scratch/table")
    num_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    fs, hadoop_path = _locate(spark, path)
    writer = df.write.bucketBy(min(int(num_partitions), max_buckets), key)
    writer.saveAsTable(
        table_name, "parquet", path=fs.makeQualified(hadoop_path).toString()
    )
    _delete_on_exit(spark, path)
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def save_table(df: DataFrame, path: str, by: Sequence[str] = ()) -> DataFrame:
    """Replace the Parquet table at ``path`` and read it back."""
    with replacing(df.sparkSession, path) as staging_path:
        df.write.partitionBy(*by).parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_table_by_values(
    df: DataFrame, path: str, by: str, values: Sequence[str]
) -> DataFrame:
    """Like :func:`save_table`, partitioned by a column with only a few path-safe ``values``.

    ``partitionBy`` would sort all rows and spill when a task's rows exceed memory. This writes
    each partition in a separate pass instead, so ``df`` should be cheap to recompute.
    """
    with replacing(df.sparkSession, path) as staging_path:
        partitions = {
            f"{staging_path}/{by}={value}": df.filter(df[by] == value).drop(by)
            for value in values
        }
        writers = (
            partial(part_df.write.parquet, part_dir)
            for part_dir, part_df in partitions.items()
        )
        run_concurrently(df.sparkSession, *writers)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def load_table(spark: SparkSession, path: str) -> DataFrame | None:
    """Load the Parquet table at ``path``, or return ``None`` if it does not exist."""
    recover_interrupted_swap(spark, path)
    return spark.read.parquet(path) if exists(spark, path) else None


def load_for_update(spark: SparkSession, path: str) -> DataFrame | None:
    """Load a table that the caller will replace, first completing any interrupted swap."""
    _commit_staged_output(spark, path)
    return load_table(spark, path)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces ``path`` if the block succeeds.

    Readers never see partial output, and a failed write leaves the previous output in place.
    A single rename marks the new output as ready; if the job stops after that,
    :func:`recover_interrupted_swap` completes the swap. Only one job at a time may replace a path.
    """
    _commit_staged_output(spark, path)
    staging_path = _get_staging_path(path, uuid.uuid4().hex[:12])
    try:
        yield staging_path
    except BaseException:
        fs, hadoop_path = _locate(spark, staging_path)
        fs.delete(hadoop_path, True)
        raise
    _move(
        spark,
        staging_path,
        _get_staging_path(path, "ready") if exists(spark, path) else path,
    )
    _commit_staged_output(spark, path)


def archive_output(spark: SparkSession, path: str) -> None:
    """Move a superseded output to the archive directory, if the output still exists."""
    if exists(spark, path):
        _move(spark, path, _get_archive_path(spark, path))


def recover_interrupted_swap(spark: SparkSession, path: str) -> None:
    """Commit the staged output if a job stopped after archiving the previous one."""
    if not exists(spark, path):
        _commit_staged_output(spark, path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def get_local_path(spark: SparkSession, path: str) -> str | None:
    """Resolve ``path`` to a local file system path, or return ``None`` if it is not local."""
    fs, hadoop_path = _locate(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def get_dir_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Return the sorted entry names starting with ``prefix``, or ``[]`` if ``path`` is missing."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if name.startswith(prefix))


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON document to a new file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any | None:
    """Read a small JSON document, or return ``None`` if the file is missing or truncated."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def _locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _delete_on_exit(spark: SparkSession, scratch_path: str) -> None:
    fs, hadoop_path = _locate(spark, scratch_path)
    fs.deleteOnExit(hadoop_path)


def _get_staging_path(path: str, suffix: str) -> str:
    """Return a path on the same file system as ``path``, in a directory Spark readers ignore."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}{STAGING_DIR}/{name}-{suffix}"


def _commit_staged_output(spark: SparkSession, path: str) -> None:
    ready_path = _get_staging_path(path, "ready")
    if exists(spark, ready_path):
        archive_output(spark, path)
        _move(spark, ready_path, path)


def _get_archive_path(spark: SparkSession, path: str) -> str:
    """Return the archive path for a replaced output.

    It is kept apart from the new output because averaging two noised releases weakens the noise.
    """
    archive_dir = spark.conf.get(
        SUPERSEDED_DIR_CONF, f"{get_shared_dir(spark)}/cohortsmith/superseded"
    )
    fs, hadoop_path = _locate(spark, path)
    if not fs.getUri().equals(_locate(spark, archive_dir)[0].getUri()):
        archive_dir = (
            f"{fs.makeQualified(hadoop_path).getParent().toString()}/_superseded"
        )
        log.warning(
            "Do not share %s; set %s to a path on its file system",
            archive_dir,
            SUPERSEDED_DIR_CONF,
        )
    return f"{archive_dir}/{hadoop_path.getName()}-{uuid.uuid4().hex[:12]}"


def _move(spark: SparkSession, source: str, destination: str) -> None:
    fs, target_path = _locate(spark, destination)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(_locate(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {destination}")

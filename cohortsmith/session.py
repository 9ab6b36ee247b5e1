"""SparkSession setup, size thresholds and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SMALL_TABLE_BYTES_CONF = "spark.cohortsmith.smallBytes"
MAX_ROWS_PER_TASK_CONF = "spark.cohortsmith.taskRows"
MAX_INLINE_CATEGORIES_CONF = "spark.cohortsmith.shortListEntries"

_MAX_CONCURRENT_JOBS = 8
_SPLIT_BYTES = 4 * 2**20
_GENERATED_ROWS_PER_TASK = 4_000_000

_RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Audits run many short stages, so these settings reduce the fixed overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.ui.explainMode": "simple",
    # Only tables measured to be small use a single partition, so ignore Spark's size estimate.
    "spark.sql.maxSinglePartitionBytes": str(2**63 - 1),
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. Any other session also works."""
    builder = SparkSession.builder.appName("cohortsmith")
    if master:
        builder = builder.master(master)
    return builder.config(map=_RECOMMENDED_CONFIG | (settings or {})).getOrCreate()


def get_small_table_bytes(spark: SparkSession) -> int:
    """Return the maximum on-disk size for broadcasting a table or processing it in one task."""
    return int(spark.conf.get(SMALL_TABLE_BYTES_CONF, str(4 * 2**20)))


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a group is split across multiple tasks."""
    return int(spark.conf.get(MAX_ROWS_PER_TASK_CONF, "250000"))


def get_max_inline_categories(spark: SparkSession) -> int:
    """Return the maximum cardinality for inlining a column's dictionary in the query plan."""
    return int(spark.conf.get(MAX_INLINE_CATEGORIES_CONF, "128"))


def generate_id_range(spark: SparkSession, count: int, step: int = 1) -> DataFrame:
    """Generate every ``step``-th ``id`` from 1 to ``count``, partitioned for ``count`` rows."""
    if count < 0:
        raise ValueError(f"Cannot make {count} rows")
    return spark.range(1, count + 1, step, get_num_generation_tasks(spark, count))


def get_num_generation_tasks(spark: SparkSession, num_rows: int) -> int:
    """Return the number of tasks to use for generating ``num_rows`` rows."""
    return max(
        spark.sparkContext.defaultParallelism, num_rows // _GENERATED_ROWS_PER_TASK
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input across all cores if it is too small to yield one split per core.

    Use before expensive per-row work. Larger inputs are returned unchanged, without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return df.repartition(num_cores) if size_bytes < num_cores * _SPLIT_BYTES else df


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently so that short stages do not leave cores idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]

"""Idempotent ``foreachBatch`` sinks backed by plain Parquet folders.

Spark replays any micro-batch whose commit was not recorded. These sinks publish each batch's
output with a single atomic rename and skip batches that have already been written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cohortsmith.functions.sql import aggregate, with_expressions, quote_identifiers
from cohortsmith.operators.grouping import null_safe_join
from cohortsmith.storage import exists, get_dir_bytes, list_names, replacing

MAX_LIVE_FOLDERS = 16


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``process_batch`` on every micro-batch, checkpointing to ``<folder>/checkpoint``.

    With a trigger ``interval`` such as ``"1 minute"`` the query runs indefinitely. Without one, it
    processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    return writer.option("checkpointLocation", f"{folder}/checkpoint").start()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch while it is written to multiple outputs, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def append_batch_idempotently(
    rows: DataFrame, path: str, batch_id: int, by: Sequence[str] = ()
) -> None:
    """Write a batch to ``<path>/batch=<id>``, unless that partition already exists."""
    batch_path = f"{path}/batch={batch_id}"
    if not exists(rows.sparkSession, batch_path):
        with replacing(rows.sparkSession, batch_path) as staging_path:
            rows.write.partitionBy(*by).parquet(staging_path)


def read_appended_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all batches that :func:`append_batch_idempotently` has written to ``path``, if any."""
    df = spark.read.schema(schema).parquet(*([path] if exists(spark, path) else []))
    return df.select(*StructType.fromDDL(schema).names)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table in which new rows for a key replace all of the key's earlier rows.

    Each batch writes only its own changes. If the folder count would exceed ``live_folders``, it
    compacts the latest folders instead, including an older one only once they reach half its size.
    A large snapshot is therefore rarely rewritten, and compacted folders can be expired. If
    ``version`` columns are given, the highest version of a key wins regardless of arrival order.
    Otherwise the latest batch wins.
    """

    path: str
    schema: str
    keys: Sequence[str]
    version: Sequence[str] = ()
    live_folders: int = MAX_LIVE_FOLDERS

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a batch's rows. Replaying a batch is a no-op."""
        spark = rows.sparkSession
        batch_prefix = f"batch-{batch_id:012d}"
        folders = self._live_folders(spark)
        if folders and folders[-1] >= batch_prefix:
            return
        rows = with_expressions(rows, _batch=f"{batch_id}L")
        kind = "changes"
        if len(folders) >= self.live_folders:
            n_retained = self._folders_to_keep(spark, folders)
            compacted_df = self._newest(
                self._scan(spark, folders[n_retained:]).unionByName(rows)
            )
            rows = compacted_df.orderBy(
                *quote_identifiers(self.keys),
                xxhash64(*quote_identifiers(compacted_df.columns)),
            )
            kind = f"after-{n_retained}" if n_retained else "snapshot"
        elif self.version:
            rows = self._newest(rows)
        with replacing(spark, f"{self.path}/{batch_prefix}-{kind}") as staging_path:
            rows.write.parquet(staging_path)

    def read(self, spark: SparkSession, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``only`` on a subset of the keys.

        Snapshots are sorted by key, so filtering on the key range of ``only`` skips most of their data.
        """
        folders = self._live_folders(spark)
        df = self._scan(spark, folders)
        if only is not None:
            key_columns = quote_identifiers(only.columns)
            key_ranges = only.selectExpr(
                *(f"array(min({key}), max({key}))" for key in key_columns)
            )
            for key, (lower, upper) in zip(key_columns, key_ranges.collect()[0]):
                df = df.filter(col(key).between(lower, upper) | col(key).isNull())
            df = null_safe_join(df, only, only.columns, "left_semi")
        return (self._newest(df) if len(folders) > 1 else df).drop("_batch")

    def _folders_to_keep(self, spark: SparkSession, folders: Sequence[str]) -> int:
        *sizes, compacted_bytes = (
            get_dir_bytes(spark, f"{self.path}/{name}") for name in folders
        )
        while sizes and 2 * compacted_bytes >= sizes[-1]:
            compacted_bytes += sizes.pop()
        return len(sizes)

    def _live_folders(self, spark: SparkSession) -> list[str]:
        """List live folders. A snapshot supersedes all earlier ones, ``after-<n>`` all but the first ``n``."""
        folders = []
        for name in list_names(spark, self.path, "batch-"):
            _, _, kind, *suffix = name.split("-")
            if kind != "changes":
                del folders[int(suffix[0]) if suffix else 0 :]
            folders.append(name)
        return folders

    def _scan(self, spark: SparkSession, folders: Sequence[str]) -> DataFrame:
        reader = spark.read.schema(f"{self.schema}, _batch BIGINT")
        return reader.parquet(*(f"{self.path}/{name}" for name in folders))

    def _newest(self, rows: DataFrame) -> DataFrame:
        versioned_df = with_expressions(
            rows,
            _stamp=f"struct({', '.join(quote_identifiers([*self.version, '_batch']))})",
        )
        latest_versions = aggregate(versioned_df, self.keys, _stamp="max(_stamp)")
        return null_safe_join(
            versioned_df, latest_versions, [*self.keys, "_stamp"], "left_semi"
        ).drop("_stamp")

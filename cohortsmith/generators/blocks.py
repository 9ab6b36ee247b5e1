"""Parallel sampling of any number of rows, with reproducible results on any cluster."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortsmith.session import get_num_generation_tasks, generate_id_range

BLOCK_ROWS = 4096

BlockGenerator = Callable[[int, np.random.Generator], Sequence[pa.Array]]


def sample_blocks(
    spark: SparkSession,
    rows: int | DataFrame,
    seed: int,
    generate_block: BlockGenerator,
    schema: str,
) -> DataFrame:
    """Return the sample key columns plus the columns from ``generate_block(size, rng)``.

    ``rows`` is either a row count or a DataFrame with the ``request_id`` and ``n_rows`` of several
    independent samples; see :func:`get_sample_key_columns` for the resulting key. Each block is
    seeded by its request and offset, so its output does not depend on task assignment, retries or
    other requests.
    """
    key_columns = get_sample_key_columns(rows)
    output_schema = StructType.fromDDL(
        ", ".join([*(f"{name} BIGINT" for name in key_columns), schema])
    )
    column_names = output_schema.names

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *request_key, start_id, last_id in zip(*batch.to_pydict().values()):
                size = (
                    min(BLOCK_ROWS, last_id - start_id + 1)
                    if request_key
                    else BLOCK_ROWS
                )
                rng = np.random.default_rng(
                    [
                        seed,
                        start_id,
                        *(request_id % 2**64 for request_id in request_key),
                    ]
                )
                ids = [
                    *(np.full(size, request_id) for request_id in request_key),
                    start_id + np.arange(size),
                ]
                yield pa.record_batch(
                    [*ids, *generate_block(size, rng)], column_names
                ).slice(0, last_id - start_id + 1)

    return _plan_blocks(spark, rows).mapInArrow(generate_batches, output_schema)


def get_sample_key_columns(rows: int | DataFrame) -> list[str]:
    """Return the columns that identify a sampled row. ``sample_id`` starts at 1 in each request."""
    return ["request_id", "sample_id"] if isinstance(rows, DataFrame) else ["sample_id"]


def _plan_blocks(spark: SparkSession, rows: int | DataFrame) -> DataFrame:
    """Return one row per block, with the block's first row ID and its sample's last row ID.

    The blocks of a large request are distributed across partitions.
    """
    if not isinstance(rows, DataFrame):
        return generate_id_range(spark, rows, BLOCK_ROWS).selectExpr(
            "id", f"{rows}L AS n_rows"
        )
    start_ids_expr = f"explode(sequence(1L, n_rows, {BLOCK_ROWS})) AS id"
    blocks_df = rows.filter("n_rows > 0").selectExpr(
        "request_id", start_ids_expr, "n_rows"
    )
    total_rows = rows.selectExpr("nvl(sum(n_rows), 0)").first()[0]
    return blocks_df.repartition(
        get_num_generation_tasks(spark, total_rows), "request_id", "id"
    )

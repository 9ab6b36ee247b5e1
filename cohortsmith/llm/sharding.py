"""Deterministically shuffle rows into shards using a Feistel permutation of global row numbers.

The permutation and its inverse depend only on the row number, row count and seed. A data loader can
therefore locate any row, or resume from any slot, without an index.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    count,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from cohortsmith.functions.sql import quote_identifiers
from cohortsmith.llm.documents import settle, pack_row_struct
from cohortsmith.llm.words import lengths_to_offsets
from cohortsmith.storage import save_table

_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class Feistel:
    """A seeded permutation of ``range(size)``.

    The network's domain size is a power of four below ``4 * size``. Cycle walking reapplies the
    cipher to out-of-range values until they are back in range (Black and Rogaway, 2002).
    """

    size: int
    seed: int

    def forward(self, row_numbers: Sequence[int]) -> np.ndarray:
        """Map row numbers to their positions in the shuffled order."""
        return self._walk(row_numbers, self._encrypt)

    def backward(self, positions: Sequence[int]) -> np.ndarray:
        """Map positions back to row numbers. Slot ``i`` of shard ``s`` is ``i * num_shards + s``."""
        return self._walk(positions, self._decrypt)

    def _walk(self, indices: Sequence[int], cipher: Callable) -> np.ndarray:
        values = np.array(indices, np.int64).view(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only numbers from 0 to {self.size - 1} can be permuted")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        pending = np.arange(len(values))
        while len(pending):
            left, right = cipher(
                values[pending] >> half_bits, values[pending] % 2**half_bits, half_bits
            )
            values[pending] = (left << half_bits) | right
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)

    def _encrypt(self, left: np.ndarray, right: np.ndarray, half_bits: int) -> tuple:
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ self._scramble(right, round_index, half_bits)
        return left, right

    def _decrypt(self, left: np.ndarray, right: np.ndarray, half_bits: int) -> tuple:
        for round_index in reversed(range(_FEISTEL_ROUNDS)):
            left, right = right ^ self._scramble(left, round_index, half_bits), left
        return left, right

    def _scramble(
        self, half: np.ndarray, round_index: int, half_bits: int
    ) -> np.ndarray:
        mixed = half + np.uint64(
            xxhash.xxh3_64_intdigest(f"{self.seed}:{round_index}".encode())
        )
        # Shifts and multipliers are from the SplitMix64 finaliser.
        mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
        return mixed >> (64 - half_bits)


def assign_shards(
    df: DataFrame, num_shards: int, key: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add ``row_number`` (ordered by ``key``), ``shard`` and ``slot`` (position within the shard).

    All three are zero-based and contiguous, and shard sizes differ by at most one row. The result
    is independent of partitioning. Null keys sort first, ties are broken by a hash of the row's
    content, and duplicate rows each get their own slot. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError(f"Cannot make {num_shards} shards")
    numbered_df, row_count = _assign_row_numbers(df, key)
    permutation = Feistel(row_count, seed)

    @arrow_udf("long")
    def permute_udf(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    return numbered_df.withColumn("position", permute_udf("row_number")).selectExpr(
        "row.*",
        "row_number",
        f"int(position % {num_shards}) AS shard",
        f"position DIV {num_shards} AS slot",
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write one directory per shard. Reading its files in name order yields rows in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    return save_table(sorted_df, path, by=["shard"])


def _assign_row_numbers(df: DataFrame, key: Sequence[str]) -> tuple[DataFrame, int]:
    """Return a DataFrame of ``row`` structs with their global ``row_number``, and the row count.

    Rows are range-partitioned and sorted in parallel, and only partition sizes are collected. The
    input partition id is the last sort key, so many identical rows can still span several tasks.
    """
    row_struct = pack_row_struct(df, "row_number", "shard", "slot")
    sort_key = struct(
        *quote_identifiers(key), xxhash64(to_json(row_struct)), spark_partition_id()
    )
    keyed_df = df.select(row_struct.alias("row"), sort_key.alias("order"))
    sorted_df = keyed_df.repartitionByRange("order").sortWithinPartitions("order")
    id_exprs = [
        "spark_partition_id() AS part",
        "monotonically_increasing_id() AS place",
    ]
    materialized_df = settle(sorted_df.selectExpr("row", *id_exprs))
    partition_stats = materialized_df.groupBy("part").agg(
        count("*").alias("size"), F.min("place").alias("first")
    )
    partition_stats = partition_stats.toArrow().sort_by("part")
    partition_offsets = lengths_to_offsets(partition_stats["size"].to_numpy())
    id_shifts = pa.table(
        {
            "part": partition_stats["part"],
            "shift": partition_offsets[:-1] - partition_stats["first"].to_numpy(),
        }
    )
    joined_df = materialized_df.join(
        broadcast(df.sparkSession.createDataFrame(id_shifts)), "part"
    )
    return joined_df.selectExpr("row", "place + shift AS row_number"), int(
        partition_offsets[-1]
    )

"""Skew-tolerant lookup joins, group totals and running totals.

Each operator uses a simple plan for tables measured to be small and a distributed plan otherwise.
Null is treated as a regular key value throughout.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from cohortsmith.functions.sql import (
    ROWS_BEFORE_CURRENT,
    ROWS_THROUGH_CURRENT,
    aggregate,
    all_of,
    with_expressions,
    over,
    quote_identifier,
    quote_identifiers,
)
from cohortsmith.session import get_small_table_bytes, get_max_rows_per_task
from cohortsmith.storage import checkpoint, get_checkpoint_bytes, materialize

_SAMPLED_ROWS_PER_TASK = 100


class SizedTable(NamedTuple):
    """A materialized DataFrame and whether it is below the small-table size threshold."""

    frame: DataFrame
    is_small: bool

    def as_lookup(self, left: SizedTable | None = None) -> DataFrame:
        """Return the table as the right side of a join, with a broadcast hint only if it is small.

        A large table uses a sort-merge join, where adaptive query execution splits skewed keys.
        That also needs a hint, since Spark would estimate both sides from their compressed source
        files. If this table and ``left`` are both small, they are joined in a single task, which
        avoids a broadcast job.
        """
        if self.is_small and left and left.is_small:
            return left.beside(self.frame)
        return broadcast(self.frame) if self.is_small else self.frame.hint("merge")

    def beside(self, derived_df: DataFrame) -> DataFrame:
        """Prepare a filter or aggregate of this table as the right side of a join back to it."""
        return (
            derived_df.hint("shuffle_hash")
            if self.is_small
            else broadcast_if_small(derived_df)
        )

    def derived_lookup(self, derived_df: DataFrame) -> DataFrame:
        """Prepare a filter or aggregate of this table as a lookup.

        The size check is skipped if this table is small.
        """
        return (
            broadcast(derived_df) if self.is_small else broadcast_if_small(derived_df)
        )

    def summary(self, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
        """Aggregate the table by ``keys`` and return the result as a lookup."""
        return self.reduced(keys, **aggregates).as_lookup()

    def reduced(self, keys: Sequence[str], /, **aggregates: str) -> SizedTable:
        """Aggregate the table by ``keys``, skipping the size check if it is already small."""
        aggregated_df = aggregate(self.frame, keys, **aggregates)
        return (
            SizedTable(aggregated_df, True)
            if self.is_small
            else checkpoint_and_measure(aggregated_df)
        )

    def chunking(self, keys: Sequence[str], chunk_expr: str) -> str | None:
        """Return ``chunk_expr`` if any group is too large for one task, else ``None``."""
        if self.is_small:
            return None
        return chunk_if_skewed(
            aggregate(self.frame, keys, _rows="count(*)"), "_rows", chunk_expr
        )


def checkpoint_and_measure(df: DataFrame) -> SizedTable:
    """Checkpoint ``df`` and compare its actual size with the small-table threshold."""
    checkpointed_df = checkpoint(df)
    if get_checkpoint_bytes(checkpointed_df) < get_small_table_bytes(df.sparkSession):
        return SizedTable(checkpointed_df.coalesce(1), True)
    return SizedTable(checkpointed_df, False)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Prepare ``df`` as the right side of a join, broadcasting only if it is measured as small."""
    return checkpoint_and_measure(df).as_lookup()


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: str = "true",
) -> DataFrame:
    """Equi-join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{index}" for index, key in enumerate(keys)}
    condition = all_of(
        f"{quote_identifier(key)} <=> {alias}" for key, alias in aliases.items()
    )
    joined_df = left.join(
        right.withColumnsRenamed(aliases), expr(f"{condition} AND {also}"), how
    )
    return joined_df.drop(*aliases.values())


def join_skewed(
    rows: DataFrame,
    facts: SizedTable,
    keys: Sequence[str],
    how: str = "inner",
    also: str = "true",
) -> DataFrame:
    """Join possibly skewed ``rows`` to ``facts`` on ``keys`` and the extra condition ``also``.

    A small ``facts`` table is broadcast. Otherwise, rows with a skewed key are salted by source
    partition ID across as many tasks as needed, and the matching facts are replicated per salt.
    """
    right, skewed_keys = facts.as_lookup(), (
        None if facts.is_small else _find_skewed_keys(rows, keys)
    )
    if skewed_keys is not None:
        rows, right = (
            with_expressions(
                null_safe_join(side, skewed_keys, keys, "left"), _salt=salt_expr
            ).drop("_salts")
            for side, salt_expr in (
                (rows, "nvl(spark_partition_id() % _salts, 0)"),
                (right, "explode(sequence(0L, nvl(_salts, 1) - 1))"),
            )
        )
        right, keys = right.hint("merge"), [*keys, "_salt"]
    return null_safe_join(rows, right, keys, how, also).drop("_salt")


def _find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return a lookup of keys that need multiple ``_salts``, if any, estimated from a sample."""
    max_rows_per_task = get_max_rows_per_task(rows.sparkSession)
    samples_per_task = min(max_rows_per_task, _SAMPLED_ROWS_PER_TASK)
    salt_counts = aggregate(
        rows.sample(samples_per_task / max_rows_per_task, 0),
        keys,
        _salts=f"ceil(count(*) / {samples_per_task})",
    )
    skewed_keys = checkpoint_and_measure(salt_counts.filter("_salts > 1"))
    return None if skewed_keys.frame.isEmpty() else skewed_keys.as_lookup()


class BucketedTable(NamedTuple):
    """A table partitioned on disk by a hash of its keys, so key lookups can prune partitions."""

    frame: DataFrame
    keys: Sequence[str]
    bucket: str

    @classmethod
    def store(cls, df: DataFrame, keys: Sequence[str]) -> BucketedTable:
        """Write ``df`` to shared storage, with roughly one task's worth of rows per bucket."""
        num_buckets = df.count() // get_max_rows_per_task(df.sparkSession) + 1
        bucket_expr = (
            f"pmod(xxhash64({', '.join(quote_identifiers(keys))}), {num_buckets})"
        )
        bucketed_df = with_expressions(df, _bucket=bucket_expr).hint(
            "rebalance", "_bucket"
        )
        return cls(materialize(bucketed_df, by=["_bucket"]), keys, bucket_expr)

    def rows_for(self, keys_df: DataFrame) -> SizedTable:
        """Return the rows whose keys occur in ``keys_df``. Only bucket IDs are collected."""
        distinct_keys = checkpoint_and_measure(
            keys_df.select(*quote_identifiers(self.keys)).distinct()
        )
        bucket_ids = [
            bucket_id
            for (bucket_id,) in distinct_keys.frame.selectExpr(self.bucket)
            .distinct()
            .collect()
        ]
        pruned_df = self.frame.filter(
            f"_bucket IN ({', '.join(map(str, [-1, *bucket_ids]))})"
        )
        return checkpoint_and_measure(
            null_safe_join(
                pruned_df.drop("_bucket"),
                distinct_keys.as_lookup(),
                self.keys,
                "left_semi",
            )
        )


def join_lookup(
    rows: DataFrame, facts: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Enrich ``rows`` with the columns of ``facts``, a lookup table with one row per key.

    If ``keys`` is empty, ``facts`` must be a single row, which is added to every row.
    """
    if keys:
        return null_safe_join(rows, broadcast_if_small(facts), keys, how)
    scalar_subquery = checkpoint(facts).selectExpr("struct(*)").scalar()
    return rows.withColumn("_facts", scalar_subquery).select(
        *quote_identifiers(rows.columns), "_facts.*"
    )


def with_group_totals(
    table: SizedTable, keys: Sequence[str], /, **totals: str
) -> DataFrame:
    """Add group-level aggregates to each row."""
    if table.is_small:
        return with_expressions(
            table.frame, **{name: f"{sql} {over(keys)}" for name, sql in totals.items()}
        )
    return null_safe_join(table.frame, table.summary(keys, **totals), keys)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    chunk_expr: str | None,
    /,
    inclusive: bool = True,
    **value_exprs: str,
) -> DataFrame:
    """Add a per-group cumulative sum of each expression, including the current row by default.

    ``chunk_expr`` must be non-decreasing along ``order_by``. Each chunk is sorted separately and
    then offset by the total of the preceding chunks, so no task has to process a whole group.
    Pass ``None`` only when every group is known to fit in one task.
    """
    if chunk_expr is None:
        window = over(
            keys, order_by, ROWS_THROUGH_CURRENT if inclusive else ROWS_BEFORE_CURRENT
        )
        return with_expressions(
            df,
            **{
                k: f"coalesce(sum({sql}) {window}, 0)" for k, sql in value_exprs.items()
            },
        )
    chunk_keys = [*keys, "_chunk"]
    chunked_df = with_expressions(df, _chunk=chunk_expr)
    local_totals = checkpoint(
        with_running_totals(
            chunked_df, chunk_keys, order_by, None, inclusive, **value_exprs
        )
    )
    offset_columns = {name: f"_before_{name}" for name in value_exprs}
    chunk_sums = aggregate(
        local_totals,
        chunk_keys,
        **{offset_columns[k]: f"sum({v})" for k, v in value_exprs.items()},
    )
    offsets = with_running_totals(
        chunk_sums,
        keys,
        "_chunk",
        None,
        False,
        **{c: c for c in offset_columns.values()},
    )
    total_exprs = {
        name: f"{name} + {offset}" for name, offset in offset_columns.items()
    }
    return with_expressions(
        join_lookup(local_totals, offsets, chunk_keys), **total_exprs
    ).drop("_chunk", *offset_columns.values())


def chunk_if_skewed(
    group_sizes: DataFrame, size_expr: str, chunk_expr: str
) -> str | None:
    """Return ``chunk_expr`` if any group is too large for one task, else ``None``."""
    return (
        None
        if group_sizes.filter(
            f"{size_expr} > {get_max_rows_per_task(group_sizes.sparkSession)}"
        ).isEmpty()
        else chunk_expr
    )


def with_range_partitioned_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_columns: Sequence[str],
    /,
    **value_exprs: str,
) -> DataFrame:
    """Add running totals over ascending columns of any type, chunked by range partitioning."""
    checkpointed_df, is_small = checkpoint_and_measure(df)
    order_by = ", ".join(quote_identifiers(order_columns))
    if is_small:
        return with_running_totals(checkpointed_df, keys, order_by, None, **value_exprs)
    partitioned_df = checkpointed_df.repartitionByRange(
        *quote_identifiers([*keys, *order_columns])
    )
    chunked_df = checkpoint(
        with_expressions(partitioned_df, _range="spark_partition_id()")
    )
    return with_running_totals(
        chunked_df, keys, order_by, "_range", **value_exprs
    ).drop("_range")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return each group's first ``n`` rows with their ``position``, limited before the shuffle."""
    return with_expressions(df, position=f"row_number() {over(keys, order_by)}").filter(
        f"position <= {n}"
    )


def repartition_by_content(df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition rows by a hash of their content, so the result is the same on any cluster.

    Duplicate rows are distributed round-robin, and each partition keeps one row with its number of
    ``copies``. The ``worker`` column holds the partition ID.
    """
    quoted_columns = quote_identifiers(df.columns)
    row_counts = aggregate(df, df.columns, _n="count(*)")
    exploded_df = with_expressions(
        row_counts, _turn=f"explode(sequence(0L, least(_n, {num_partitions}) - 1))"
    )
    return exploded_df.selectExpr(
        *quoted_columns,
        f"(_n - _turn - 1) DIV {num_partitions} + 1 AS copies",
        f"int((pmod(xxhash64({', '.join(quoted_columns)}), {num_partitions}) + _turn) % {num_partitions}) AS worker",
    ).repartitionById(num_partitions, "worker")

"""Category-balanced training batches sampled from a full table.

The GAN samples from the same distribution within each shard. This job returns one epoch as a
DataFrame, for inspection or for training outside Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortsmith import defaults
from cohortsmith.functions.draws import choice, uniform
from cohortsmith.functions.sql import aggregate, with_expressions, quote_identifier
from cohortsmith.generators.marginals import bucket_intervals, add_weighted_intervals
from cohortsmith.operators.columns import count_categories, unpivot_categorical
from cohortsmith.operators.grouping import (
    chunk_if_skewed,
    broadcast_if_small,
    checkpoint_and_measure,
    with_running_totals,
)
from cohortsmith.session import generate_id_range, get_max_rows_per_task


def sample_balanced_batches(
    df: DataFrame,
    key: str,
    categorical_columns: Sequence[str],
    batch_size: int = defaults.BATCH_SIZE,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Return ``(batch_no, draw_no, column_name, category, key)`` for one epoch of full batches.

    Each draw selects a column uniformly, a category with weight ``ln(1 + row count)``, and a row of
    that category uniformly, with replacement. The categorical columns must not contain nulls.
    """
    spark, row_count = df.sparkSession, df.count()
    counts_df = checkpoint_and_measure(count_categories(df, categorical_columns)).frame
    intervals_df = add_weighted_intervals(
        with_expressions(counts_df, weight="bigint(ln(1 + n) * 1e6)"), "weight"
    )
    cardinalities_df = aggregate(counts_df, ["column_name"], n="count(*)")
    num_buckets = cardinalities_df.selectExpr("coalesce(max(n), 1)").collect()[0][0]

    draws_df = generate_id_range(
        spark, max(row_count // batch_size, min(row_count, 1)) * batch_size
    ).selectExpr(
        f"(id - 1) DIV {batch_size} + 1 AS batch_no",
        f"int((id - 1) % {batch_size} + 1) AS draw_no",
        f"{choice(uniform(seed, 'batch/column', 'id'), categorical_columns)} AS column_name",
        f"{uniform(seed, 'batch/category', 'id')} AS level",
        f"{uniform(seed, 'batch/row', 'id')} AS depth",
    )
    candidates_df = with_expressions(
        draws_df, cell=f"floor(level * {num_buckets})"
    ).join(
        broadcast_if_small(bucket_intervals(intervals_df, num_buckets)),
        ["column_name", "cell"],
    )
    selected_df = with_expressions(
        candidates_df.filter("lower_edge <= level AND level < upper_edge"),
        place="floor(depth * n) + 1",
    )

    group_keys = ["column_name", "category"]
    chunk_expr = f"pmod(xxhash64({quote_identifier(key)}), {row_count // get_max_rows_per_task(spark) + 1})"
    numbered_df = with_running_totals(
        unpivot_categorical(df, categorical_columns, [key]),
        group_keys,
        f"{chunk_expr}, {quote_identifier(key)}",
        chunk_if_skewed(counts_df, "n", chunk_expr),
        place="1",
    )
    return selected_df.join(numbered_df, [*group_keys, "place"]).select(
        "batch_no", "draw_no", *group_keys, quote_identifier(key)
    )

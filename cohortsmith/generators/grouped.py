"""Per-group Gaussian copulas, fitted and sampled in one pass over a large number of groups.

Model parameters are stored as DataFrame rows and are never collected to the driver. A group that
is too large for one task is randomly split into shards. Each shard is fitted independently and
generates a proportional share of the group's sample, so every training row is used and task size
stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from cohortsmith import defaults
from cohortsmith.functions.draws import random_int64
from cohortsmith.functions.numeric import to_wide_decimal
from cohortsmith.functions.sql import (
    ROWS_THROUGH_CURRENT,
    aggregate,
    with_expressions,
    over,
    quote_identifier,
    quote_identifiers,
)
from cohortsmith.generators.blocks import BLOCK_ROWS
from cohortsmith.generators.copula import (
    GRID_PERCENTS,
    sample_correlated_uniforms,
    compute_cholesky_factor,
    to_normal_scores,
)
from cohortsmith.operators.columns import ColumnKinds
from cohortsmith.operators.grouping import (
    null_safe_join,
    join_skewed,
    checkpoint_and_measure,
)
from cohortsmith.operators.profiling import MAX_DECIMAL_PLACES
from cohortsmith.session import get_num_generation_tasks
from cohortsmith.storage import load_for_update, save_table

SHARD_ROWS = 100_000

# Numeric columns store a quantile grid and their decimal places. Categorical columns store their
# categories and the upper edge of each category's interval. All-null columns have empty ``points``.
_MARGINAL_TYPE = pa.struct(
    {
        "points": pa.list_(pa.float64()),
        "places": pa.int32(),
        "categories": pa.list_(pa.string()),
    }
)
_PARAMETERS_SCHEMA = pa.schema(
    {
        "n_rows": pa.int64(),
        "marginals": pa.list_(_MARGINAL_TYPE),
        "factor": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class GroupedCopulas:
    """Fitted copulas, with one row in ``parameters`` per group (column ``by``) and ``shard``.

    The marginals contain real data values; treat the table as sensitive.
    """

    parameters: DataFrame
    kinds: ColumnKinds
    by: str

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        kinds: ColumnKinds,
        by: str,
        key_columns: Sequence[str],
        shard_rows: int = SHARD_ROWS,
    ) -> GroupedCopulas:
        """Fit a separate copula to each group of ``df``, whose rows ``key_columns`` identify.

        Numeric columns must be doubles and categorical columns strings. Within a group, a column
        must have no nulls or be entirely null; all-null columns stay null in the group's samples.
        """
        shard_counts = checkpoint_and_measure(
            aggregate(df, [by], shards=f"ceil(count(*) / {shard_rows})")
        )
        shard_expr = f"pmod({random_int64(defaults.SEED, 'shard', *quote_identifiers(key_columns))}, shards) AS shard"
        sharded_df = join_skewed(df, shard_counts, [by]).selectExpr(
            quote_identifier(by), shard_expr, *quote_identifiers(kinds.names)
        )
        schema = StructType(
            [*sharded_df.schema[:2], *from_arrow_schema(_PARAMETERS_SCHEMA)]
        )
        # Set the partition count explicitly so AQE does not coalesce partitions: small groups cost
        # more to fit than their size in bytes suggests.
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        shards = sharded_df.repartition(
            num_partitions, quote_identifier(by), "shard"
        ).groupBy(quote_identifier(by), "shard")

        def fit_shard(shard: pa.Table) -> pa.Table:
            return _fit_shard(shard, kinds)

        return cls(shards.applyInArrow(fit_shard, schema), kinds, by)

    def sample(self, sizes_df: DataFrame, seed: int = defaults.SEED) -> DataFrame:
        """Sample ``n_samples`` rows for each group in ``sizes_df``, with a 1-based ``sample_id``.

        Draws depend only on the seed and the group, not on the cluster or on other groups.
        """
        by = quote_identifier(self.by)
        total_samples = sizes_df.selectExpr("nvl(sum(n_samples), 0)").first()[0]
        weights_df = self.parameters.select(by, "shard", "n_rows")
        cumulative_rows = to_wide_decimal(
            f"sum(n_rows) {over([self.by], 'shard', ROWS_THROUGH_CURRENT)}"
        )
        sampling_ratio = f"n_samples DIV sum(n_rows) {over([self.by])}"
        id_ranges_df = null_safe_join(
            weights_df, sizes_df.select(by, "n_samples"), [self.by]
        ).selectExpr(
            *(by, "shard", f"xxhash64({by}, shard) AS stream"),
            f"({cumulative_rows} - n_rows) * {sampling_ratio} + 1 AS first_id",
            f"{cumulative_rows} * {sampling_ratio} AS last_id",
        )
        requests_df = null_safe_join(id_ranges_df, self.parameters, [self.by, "shard"])
        schema = StructType([requests_df.schema[0]]).add("sample_id", "long")
        for name in self.kinds.names:
            schema.add(name, "double" if name in self.kinds.numbers else "string")
        partitioned_df = requests_df.repartition(
            get_num_generation_tasks(sizes_df.sparkSession, total_samples), "stream"
        )
        return partitioned_df.mapInArrow(
            partial(_sample_batches, self.kinds, seed), schema
        )


@dataclass(frozen=True)
class CopulaStore:
    """A table of saved copulas at ``path``, keyed by group and ``fingerprint``.

    The fingerprint is a caller-supplied hash of every input that affects the fit.
    """

    path: str
    by: str

    def mark_saved(self, groups_df: DataFrame) -> DataFrame:
        """Add ``is_saved``, which is true if a saved copula matches the group and fingerprint."""
        saved_df = load_for_update(groups_df.sparkSession, self.path)
        join_keys = [self.by, "fingerprint"]
        if saved_df is None:
            return with_expressions(groups_df, is_saved="false")
        saved_keys_df = with_expressions(
            saved_df.select(*quote_identifiers(join_keys)).distinct(), is_saved="true"
        )
        return with_expressions(
            null_safe_join(groups_df, saved_keys_df, join_keys, "left"),
            is_saved="is_saved IS NOT NULL",
        )

    def update(self, fitted: GroupedCopulas, groups_df: DataFrame) -> GroupedCopulas:
        """Upsert the fitted copulas for the groups in ``groups_df``; return all saved copulas."""
        saved_df = load_for_update(groups_df.sparkSession, self.path)
        if saved_df is None or not groups_df.isEmpty():
            fingerprints_df = groups_df.select(quote_identifier(self.by), "fingerprint")
            updated_df = null_safe_join(fitted.parameters, fingerprints_df, [self.by])
            if saved_df is not None:
                updated_df = updated_df.unionByName(
                    null_safe_join(saved_df, fingerprints_df, [self.by], "left_anti")
                )
            saved_df = save_table(updated_df, self.path)
        return replace(fitted, parameters=saved_df)


def _fit_shard(shard: pa.Table, kinds: ColumnKinds) -> pa.Table:
    """Compute a shard's marginals and the Cholesky factor of its normal-score correlations."""
    marginals = []
    scores = np.zeros((len(kinds.names), len(shard)))
    for name, column_scores in zip(kinds.names, scores):
        distinct_values = pc.unique(shard[name]).drop_null().sort()
        if not len(distinct_values):
            marginals.append({"points": []})
            continue
        codes = pc.index_in(shard[name], distinct_values).to_numpy()
        counts = np.bincount(codes)
        upper_edges = counts.cumsum() / len(shard)
        if len(distinct_values) > 1:
            raw_scores = to_normal_scores(upper_edges - counts / (2 * len(shard)))[
                codes
            ]
            column_scores[:] = (raw_scores - raw_scores.mean()) / raw_scores.std()
        if name in kinds.numbers:
            values = distinct_values.to_numpy()
            quantiles = np.percentile(values[codes], GRID_PERCENTS)
            marginals.append(
                {"points": quantiles, "places": _infer_decimal_places(values)}
            )
        else:
            marginals.append(
                {"points": upper_edges, "categories": distinct_values.to_pylist()}
            )
    correlations = scores @ scores.T / len(shard)
    np.fill_diagonal(correlations, 1)
    parameters = [
        [len(shard)],
        [marginals],
        [compute_cholesky_factor(correlations).ravel()],
    ]
    columns = (
        shard.slice(0, 1).columns[:2]
        + pa.table(parameters, schema=_PARAMETERS_SCHEMA).columns
    )
    return pa.table(columns, shard.column_names[:2] + _PARAMETERS_SCHEMA.names)


def _infer_decimal_places(values: np.ndarray) -> int | None:
    lossless_places = (
        k for k in range(MAX_DECIMAL_PLACES + 1) if (values.round(k) == values).all()
    )
    return next(lossless_places, None)


def _sample_batches(
    kinds: ColumnKinds, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    is_number = [name in kinds.numbers for name in kinds.names]
    for batch in batches:
        column_names = [batch.column_names[0], "sample_id", *kinds.names]
        for index, group in enumerate(batch[0]):
            [request] = batch.slice(index, 1).to_pylist()
            factor = np.reshape(request["factor"], (len(kinds.names), -1))
            rng = np.random.default_rng([seed, request["stream"] % 2**64])
            for start_id in range(
                request["first_id"], request["last_id"] + 1, BLOCK_ROWS
            ):
                ids = np.arange(
                    start_id, min(start_id + BLOCK_ROWS, request["last_id"] + 1)
                )
                uniforms = sample_correlated_uniforms(factor, len(ids), rng)
                columns = map(
                    _invert_marginal_cdf, is_number, request["marginals"], uniforms
                )
                yield pa.record_batch(
                    [pa.repeat(group, len(ids)), ids, *columns], column_names
                )


def _invert_marginal_cdf(
    is_number: bool, marginal: dict, levels: np.ndarray
) -> pa.Array:
    """Evaluate a column's inverse CDF at the cumulative probabilities in ``levels``."""
    if not marginal["points"]:
        return pa.nulls(len(levels), pa.float64() if is_number else pa.string())
    if not is_number:
        return pa.array(marginal["categories"]).take(
            np.searchsorted(marginal["points"], levels)
        )
    values = np.interp(100 * levels, GRID_PERCENTS, marginal["points"])
    return pa.array(
        values if marginal["places"] is None else values.round(marginal["places"])
    )

"""Gaussian copula: per-column marginal distributions linked by correlated normal variables.

Fitting uses aggregations and sampling uses map operations, so neither shuffles the raw rows. The
marginals contain real data values; treat a saved model as sensitive.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortsmith import defaults
from cohortsmith.generators.blocks import sample_blocks, get_sample_key_columns
from cohortsmith.generators.dependence import score_correlations
from cohortsmith.generators.marginals import (
    PERCENTS,
    compute_category_intervals,
    map_draws_to_categories,
)
from cohortsmith.generators.metadata import ColumnSpec, infer_column_specs
from cohortsmith.operators.columns import infer_column_kinds
from cohortsmith.operators.dictionaries import InlineLookup, collect_inline_lookups
from cohortsmith.operators.grouping import checkpoint_and_measure
from cohortsmith.operators.quantiles import (
    interpolate_quantiles,
    compute_order_statistics,
)
from cohortsmith.session import run_concurrently
from cohortsmith.storage import checkpoint, read_json, write_json

# Extra grid points in the tails. Without them, a single outlier would distort 1% of sampled rows.
_TAIL_PERCENTS = (0.01, 0.1, 0.2, 0.5, 99.5, 99.8, 99.9, 99.99)
GRID_PERCENTS = tuple(sorted(PERCENTS + _TAIL_PERCENTS))

_NORMAL_SCORE_GRID = np.linspace(-8, 8, 4001)
_NORMAL_CDF_GRID = np.array([NormalDist().cdf(score) for score in _NORMAL_SCORE_GRID])


@dataclass(frozen=True)
class GaussianCopula:
    """A fitted Gaussian copula model.

    ``quantiles`` holds each numeric column's grid of ``[percent, quantile]``, ``intervals`` the
    categorical marginals, and ``correlations`` one row per pair of columns.
    """

    specs: tuple[ColumnSpec, ...]
    quantiles: dict[str, list[list[float]]]
    intervals: DataFrame
    correlations: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, specs: Sequence[ColumnSpec] | None = None
    ) -> GaussianCopula:
        """Fit all columns of ``df``. Missing values are excluded, but null rates are preserved."""
        kinds = infer_column_kinds(df)
        column_specs, order_stats_df, intervals_df = run_concurrently(
            df.sparkSession,
            lambda: tuple(specs or infer_column_specs(df)),
            lambda: checkpoint_and_measure(
                compute_order_statistics(df, kinds.numbers, GRID_PERCENTS)
            ).frame,
            lambda: checkpoint_and_measure(
                compute_category_intervals(df, kinds.categories)
            ).frame,
        )
        quantiles = {}
        for name, percent, _, quantile in sorted(
            interpolate_quantiles(order_stats_df).collect()
        ):
            quantiles.setdefault(name, []).append([percent, quantile])
        correlations_df = checkpoint(
            score_correlations(df, kinds, order_stats_df, intervals_df)
        )
        return cls(column_specs, quantiles, intervals_df, correlations_df)

    def sample(
        self, rows: int | DataFrame = defaults.SAMPLE_ROWS, seed: int = defaults.SEED
    ) -> DataFrame:
        """Sample rows with a 1-based ``sample_id`` and the training columns.

        Results are identical on any cluster. ``rows`` may also be a DataFrame of requests; see
        :func:`sample_blocks`. Small category lookups are serialized with the tasks, and large ones
        are joined.
        """
        aliases = {spec.name: f"_{index}" for index, spec in enumerate(self.specs)}
        categorical_columns = [spec.name for spec in self.specs if not spec.is_number]
        inline_lookups = collect_inline_lookups(
            self.intervals, categorical_columns, "upper_edge"
        )
        generate_block = partial(
            _sample_block, self.specs, self._factor(), self.quantiles, inline_lookups
        )
        ddl_fields = (
            f"{aliases[name]} {'STRING' if name in inline_lookups else 'DOUBLE'}"
            for name in aliases
        )
        draws_df = sample_blocks(
            self.intervals.sparkSession,
            rows,
            seed,
            generate_block,
            ", ".join(ddl_fields),
        )
        aliases_to_join = {
            name: aliases[name]
            for name in categorical_columns
            if name not in inline_lookups
        }
        sampled_df = map_draws_to_categories(draws_df, self.intervals, aliases_to_join)
        return sampled_df.selectExpr(
            *get_sample_key_columns(rows),
            *(s.restore(aliases[s.name]) for s in self.specs),
        )

    def save(self, path: str) -> None:
        """Write the model parameters to a new directory."""
        self.intervals.write.parquet(f"{path}/intervals")
        self.correlations.write.parquet(f"{path}/correlations")
        column_metadata = {
            "specs": [asdict(spec) for spec in self.specs],
            "quantiles": self.quantiles,
        }
        write_json(self.intervals.sparkSession, f"{path}/columns.json", column_metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> GaussianCopula:
        """Load a model written by :meth:`save`."""
        column_metadata = read_json(spark, f"{path}/columns.json")
        return cls(
            tuple(ColumnSpec(**spec) for spec in column_metadata["specs"]),
            column_metadata["quantiles"],
            spark.read.parquet(f"{path}/intervals"),
            spark.read.parquet(f"{path}/correlations"),
        )

    def _factor(self) -> np.ndarray:
        column_index = {spec.name: index for index, spec in enumerate(self.specs)}
        matrix = np.eye(len(column_index))
        for pair in self.correlations.collect():
            i = column_index[pair.column_a]
            j = column_index[pair.column_b]
            matrix[i, j] = matrix[j, i] = pair.correlation or 0.0
        return compute_cholesky_factor(matrix)


def compute_cholesky_factor(matrix: np.ndarray) -> np.ndarray:
    """Return the Cholesky factor of an estimated correlation matrix.

    The estimate may not be positive definite, so its eigenvalues are clipped first. Rounding
    removes floating-point noise that depends on summation order.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(matrix.round(6))
    factor = np.linalg.cholesky(
        (eigenvectors * np.maximum(eigenvalues, 1e-9)) @ eigenvectors.T
    )
    return factor / np.linalg.norm(factor, axis=1, keepdims=True)


def to_normal_scores(probabilities: np.ndarray) -> np.ndarray:
    """Convert cumulative probabilities to standard normal quantiles."""
    return np.interp(probabilities, _NORMAL_CDF_GRID, _NORMAL_SCORE_GRID)


def sample_correlated_uniforms(
    factor: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw ``size`` uniforms per column, with normal scores correlated according to ``factor``."""
    return np.interp(
        factor @ rng.standard_normal((len(factor), size)),
        _NORMAL_SCORE_GRID,
        _NORMAL_CDF_GRID,
    )


def _sample_block(
    specs: Sequence[ColumnSpec],
    factor: np.ndarray,
    quantiles: Mapping[str, list[list[float]]],
    listed: Mapping[str, InlineLookup],
    size: int,
    rng: np.random.Generator,
) -> list[pa.Array]:
    """Sample one block by applying each column's inverse CDF to correlated uniform draws.

    Categorical columns without an inline lookup in ``listed`` keep their uniform draws, which are
    mapped to categories by a later join.
    """
    columns = []
    for spec, uniforms in zip(specs, sample_correlated_uniforms(factor, size, rng)):
        null_mask = rng.random(size) < spec.null_rate
        if spec.name in listed:
            categories, upper_edges = listed[spec.name]
            indices = pa.array(np.searchsorted(upper_edges, uniforms), mask=null_mask)
            columns.append(pa.array(categories, pa.string()).take(indices))
        elif spec.name in quantiles:
            values = np.interp(100 * uniforms, *np.transpose(quantiles[spec.name]))
            columns.append(pa.array(values, mask=null_mask))
        else:
            columns.append(pa.array(uniforms, mask=null_mask))
    return columns

"""Measure the trade-off between privacy budget and fidelity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortsmith import defaults
from cohortsmith.functions.sql import (
    aggregate,
    with_expressions,
    double_array,
    quote_identifiers,
)
from cohortsmith.operators.columns import unpivot_numeric
from cohortsmith.operators.noise import LaplaceNoise, validate_epsilon
from cohortsmith.operators.pair import TablePair
from cohortsmith.operators.quality import js_numeric
from cohortsmith.operators.shapes import ks_complement
from cohortsmith.session import run_concurrently, repartition_small_input
from cohortsmith.storage import checkpoint, materialize


def fidelity_by_epsilon(
    df: DataFrame,
    key_columns: Sequence[str],
    numeric_columns: Sequence[str],
    epsilons: Sequence[float],
    seed: int = defaults.SEED,
) -> DataFrame:
    """Add Laplace noise once per epsilon and score each non-empty column against the original.

    ``zero_share`` is the fraction of values clipped to 0, ``shape_score`` is one minus the
    Kolmogorov-Smirnov statistic, and ``fidelity`` is one minus the Jensen-Shannon distance.
    """
    for epsilon in epsilons or [0]:
        validate_epsilon(epsilon)
    trials_expr = f"explode({double_array(set(epsilons))})"
    original_df = df.select(*quote_identifiers([*key_columns, *numeric_columns]))
    replicated_df = with_expressions(
        repartition_small_input(original_df), trial=trials_expr
    )
    budgets = with_expressions(
        df.sparkSession.sql(f"SELECT {trials_expr} AS trial"), epsilon="trial"
    )
    mechanism = LaplaceNoise.calibrate(
        replicated_df, numeric_columns, by=["trial"], budgets=budgets
    )
    noised_df = mechanism.apply(
        replicated_df, ["trial", *key_columns], secret=str(seed)
    )
    pair = TablePair.align(
        original_df, materialize(noised_df.drop("epsilon", *key_columns)), "trial"
    )

    join_keys = ["trial", "column_name"]
    shape_scores, js_distances = run_concurrently(
        df.sparkSession,
        lambda: checkpoint(ks_complement(pair)),
        lambda: checkpoint(js_numeric(pair)),
    )
    values = unpivot_numeric(pair.synthetic, numeric_columns, ["trial"]).filter(
        "value IS NOT NULL"
    )
    zero_shares = aggregate(
        values,
        join_keys,
        n_values="count(*)",
        zero_share="count_if(value = 0) / count(*)",
    )
    metrics = (
        zero_shares.join(mechanism.budget(), join_keys)
        .join(shape_scores, join_keys)
        .join(js_distances, join_keys)
    )
    return metrics.selectExpr(
        "trial AS epsilon",
        "column_name",
        "n_values",
        "noise_scale",
        "zero_share",
        "score AS shape_score",
        "1 - js_distance AS fidelity",
    )

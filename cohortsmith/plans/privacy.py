"""Jobs that add noise to synthetic rows and detect copies of real patient records."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortsmith.defaults import EPSILON, NUMERIC_COLUMNS, PATIENT_COLUMNS, SEED
from cohortsmith.functions.sql import aggregate, with_expressions
from cohortsmith.generators.store import GeneratorStore
from cohortsmith.operators import copies, nearest, noise
from cohortsmith.operators.copies import CopyIndex
from cohortsmith.operators.grouping import join_lookup
from cohortsmith.operators.kdtree import APPROX_SEARCH
from cohortsmith.operators.membership import membership_attack
from cohortsmith.operators.noise import LaplaceNoise
from cohortsmith.operators.splitting import train_test_split
from cohortsmith.operators.tradeoff import fidelity_by_epsilon
from cohortsmith.plans.inputs import (
    ID_COLUMNS,
    load_imputed_rows,
    load_patient_pair,
    load_real_rows,
    synthetic_rows,
)
from cohortsmith.session import run_concurrently, repartition_small_input
from cohortsmith.sources.csv_files import write_release
from cohortsmith.sources.tables import read_table
from cohortsmith.storage import materialize, new_scratch_path, save_table

log = logging.getLogger(__name__)

_KEY_COLUMNS = ["row_id"]


def noised_release(
    spark: SparkSession,
    data_dir: str,
    *,
    epsilon: float = EPSILON,
    output_dir: str | None = None,
) -> DataFrame:
    """Add Laplace noise to each model's numeric columns and return the noised rows.

    The same rows are written to ``release`` as CSV. The ``privacy_budget`` table lists the noised
    columns and their share of ``epsilon``.
    """
    output_dir = output_dir or new_scratch_path(spark, "release")
    synthetic_df = synthetic_rows(spark, data_dir, "row_id", "model")
    mechanism = LaplaceNoise.calibrate(
        synthetic_df, NUMERIC_COLUMNS, epsilon, ["model"]
    )
    noised_df = mechanism.apply(
        repartition_small_input(synthetic_df), _KEY_COLUMNS
    ).drop("epsilon")
    run_concurrently(
        spark,
        lambda: save_table(mechanism.budget(), f"{output_dir}/privacy_budget"),
        lambda: write_release(
            noised_df.drop(*_KEY_COLUMNS), f"{output_dir}/release", "model"
        ),
    )
    log.info(
        "Noised %s with epsilon %g each, %g in all",
        NUMERIC_COLUMNS,
        epsilon / len(NUMERIC_COLUMNS),
        epsilon,
    )
    return noised_df


def privacy_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sensitivity, epsilon share and noise scale per sampling run and numeric column."""
    return _calibrate_noise_by_run(spark, data_dir).budget()


def laplace_noise_by_run(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Add Laplace noise to all sampling runs, using each run's own budget and value ranges.

    Runs with an invalid budget are excluded from the result and listed in ``refused_runs``.
    """
    mechanism = _calibrate_noise_by_run(spark, data_dir)
    save_table(
        mechanism.refused(),
        f"{output_dir or new_scratch_path(spark, 'noise')}/refused_runs",
    )
    noised_df = mechanism.apply(
        synthetic_rows(spark, data_dir, "row_id", "run_id"), _KEY_COLUMNS
    )
    return noised_df.selectExpr("row_id", "run_id", "epsilon", *PATIENT_COLUMNS)


def noise_impact(
    spark: SparkSession, data_dir: str, *, epsilon: float = EPSILON, seed: int = SEED
) -> DataFrame:
    """Measure how noise shifts the mean and spread of each model's numeric columns.

    No release is written.
    """
    synthetic_df = synthetic_rows(spark, data_dir, "row_id", "model")
    mechanism = LaplaceNoise.calibrate(
        synthetic_df, NUMERIC_COLUMNS, epsilon, ["model"]
    )
    noised_df = mechanism.apply(
        repartition_small_input(synthetic_df), _KEY_COLUMNS, secret=str(seed)
    )
    impact_df = noise.measure_noise_impact(
        synthetic_df, noised_df, NUMERIC_COLUMNS, ["model"]
    )
    return impact_df.join(mechanism.budget(), ["model", "column_name"]).select(
        "model", "column_name", "n_values", "noise_scale", *impact_df.columns[3:]
    )


def epsilon_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    epsilons: Sequence[float] = (0.1, 0.5, 1, 2, 5, 10),
    seed: int = SEED,
) -> DataFrame:
    """Measure the fidelity of each real numeric column after adding noise at each epsilon."""
    real_df = load_real_rows(spark, data_dir, "patient_id")
    return fidelity_by_epsilon(real_df, ["patient_id"], NUMERIC_COLUMNS, epsilons, seed)


def privacy_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance: float = copies.TOLERANCE,
    threshold: float = copies.RISK_THRESHOLD,
) -> DataFrame:
    """Score each model's privacy risk by the share of its rows that match a real patient."""
    return copies.privacy_risk(
        load_patient_pair(spark, data_dir), _KEY_COLUMNS, tolerance, threshold
    )


def privacy_risk_estimate(
    spark: SparkSession, data_dir: str, *, sample_rows: int = 20_000
) -> DataFrame:
    """Estimate each model's copy risk from a random sample of its rows."""
    return copies.estimate_privacy_risk(
        load_patient_pair(spark, data_dir), _KEY_COLUMNS, sample_rows
    )


def new_row_share_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sampling run's share of novel rows to detect memorization of real patients."""
    return copies.privacy_risk(
        load_patient_pair(spark, data_dir, "run_id"), _KEY_COLUMNS
    ).selectExpr(
        "run_id",
        "synthetic_rows",
        "synthetic_rows - matched_rows AS new_rows",
        "novelty",
        "status",
    )


def release_without_copies(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write rows that match no real patient to ``release`` as CSV, and the rest to ``withheld``."""
    output_dir = output_dir or new_scratch_path(spark, "screen")
    pair = load_patient_pair(spark, data_dir)
    synthetic_df = repartition_small_input(
        pair.synthetic.selectExpr("row_id", "model", *PATIENT_COLUMNS)
    )
    flagged_df = materialize(
        CopyIndex.build(pair.real, pair.kinds).flag(synthetic_df, _KEY_COLUMNS)
    )
    release_df = flagged_df.filter("NOT is_copy").drop("is_copy")
    run_concurrently(
        spark,
        lambda: save_table(
            flagged_df.filter("is_copy").drop("is_copy"), f"{output_dir}/withheld"
        ),
        lambda: write_release(
            release_df.drop(*_KEY_COLUMNS), f"{output_dir}/release", "model"
        ),
    )
    return release_df


def exposed_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the real patients copied by each model, with counts of matching rows and runs."""
    pair = load_patient_pair(spark, data_dir)
    index = CopyIndex.build(pair.real, pair.kinds)
    return index.exposures("patient_id", pair.synthetic, "model", "run_id")


def nearest_record_novelty(
    spark: SparkSession, data_dir: str, *, radius: float = nearest.NOVELTY_RADIUS
) -> DataFrame:
    """Score each model by the share of rows within ``radius`` of a real patient's numeric values."""
    return nearest.nearest_record_novelty(
        load_patient_pair(spark, data_dir), *ID_COLUMNS, radius
    )


def nearest_record_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distance from each synthetic row to its nearest real patient."""
    return nearest.find_nearest_records(
        load_patient_pair(spark, data_dir), *ID_COLUMNS
    ).selectExpr(
        "row_id",
        "model",
        "distance",
        f"{nearest.is_novel()} AS is_novel",
        "nearest_id AS nearest_patient_id",
    )


def nearest_record_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find an approximate nearest neighbor among the real patients for each synthetic row.

    The returned distance exceeds the exact nearest distance by at most 10% plus 0.005.
    """
    neighbors_df = nearest.find_nearest_records(
        load_patient_pair(spark, data_dir), *ID_COLUMNS, APPROX_SEARCH
    )
    return neighbors_df.selectExpr(
        "row_id", "model", "nearest_id AS near_patient_id", "distance"
    )


def membership_inference(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = "gaussian",
    store_dir: str | None = None,
) -> DataFrame:
    """Fit a generator on 80% of the patients and run a membership inference attack on its output."""
    imputed_df = load_imputed_rows(spark, data_dir, "patient_id")
    split_df = materialize(train_test_split(imputed_df, ["patient_id"]))
    train_df = split_df.filter("split = 'train'").select(*PATIENT_COLUMNS)
    sample_df = (
        GeneratorStore(spark, store_dir).fit(model, train_df).sample(train_df.count())
    )
    return membership_attack(
        split_df, "patient_id", materialize(sample_df), "sample_id"
    )


def membership_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a membership inference attack on each model's existing synthetic rows."""
    real_df = load_real_rows(spark, data_dir, "patient_id")
    synthetic_df = synthetic_rows(spark, data_dir, "row_id", "model")
    members_df = with_expressions(
        read_table(spark, data_dir, "training_members").distinct(), split="'train'"
    )
    models_df = aggregate(synthetic_df, [], models="collect_set(model)")
    targets_df = with_expressions(
        join_lookup(real_df, models_df, []), model="explode(models)"
    ).drop("models")
    split_df = targets_df.join(members_df, ["patient_id", "model"], "left").fillna(
        {"split": "test"}
    )
    return membership_attack(
        materialize(split_df), "patient_id", synthetic_df, "row_id", "model"
    )


def _calibrate_noise_by_run(spark: SparkSession, data_dir: str) -> LaplaceNoise:
    synthetic_df = read_table(spark, data_dir, "synthetic_patients")
    runs_df = read_table(spark, data_dir, "synthesis_runs")
    return LaplaceNoise.calibrate(
        synthetic_df, NUMERIC_COLUMNS, by=["run_id"], budgets=runs_df
    )

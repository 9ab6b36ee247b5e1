"""Jobs that run all four audits, on existing synthetic rows or end to end from raw exports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortsmith import catalog
from cohortsmith.defaults import (
    BATCH_SIZE,
    EPOCHS,
    LABEL_COLUMN,
    NUMERIC_COLUMNS,
    PATIENT_COLUMNS,
    SENSITIVE_COLUMNS,
)
from cohortsmith.generators.store import MODELS, GeneratorStore
from cohortsmith.generators.training import TrainingSettings
from cohortsmith.operators import audit
from cohortsmith.operators.audit import AuditMethods, ReleasePlan
from cohortsmith.plans.inputs import (
    load_customer_orders,
    load_exports,
    load_imputed_rows,
    load_patient_pair,
)
from cohortsmith.plans.utility import ml_utility_test, utility_gap
from cohortsmith.serving import serve_requests
from cohortsmith.sites import SiteSettings, synthesize_exports
from cohortsmith.sources.tables import read_table
from cohortsmith.storage import new_scratch_path
from cohortsmith.synthesis import Synthesis, SynthesisSettings, synthesize_table

RELEASE_PLANS = {
    "no_origin": ReleasePlan(
        [name for name in PATIENT_COLUMNS if name not in ("race", "ethnicity")],
        AuditMethods("js_quality", "privacy_risk"),
    ),
    "billing": ReleasePlan(
        ["gender", "race", "healthcare_expenses", "healthcare_coverage"],
        AuditMethods("quality_report", "nearest_record_novelty"),
    ),
}
ORDER_SETTINGS = SynthesisSettings(
    rows=None,
    train_fraction=0.7,
    noised=("o_totalprice", "c_acctbal", "age"),
    signed=("c_acctbal",),
    methods=AuditMethods("js_quality", "nearest_record_novelty"),
    label="o_orderstatus",
    sensitive=("c_mktsegment", "race"),
)
# Default catalog: table name -> (source table, {output column: source column}).
CATALOG = {
    "people": (
        "patients",
        {"label": "gender", "side": "race", "dataset": "marital", "age.years": "age"},
    ),
    "runs": (
        "synthesis_runs",
        {"model": "model", "epsilon": "epsilon", "sample_id": "n_samples"},
    ),
    "flags": ("lineitem", {"split": "l_returnflag", "side": "l_linestatus"}),
}
CATALOG_SETTINGS = SynthesisSettings(
    rows=None,
    methods=AuditMethods("js_quality", "nearest_record_novelty"),
    label="label",
    sensitive=("side",),
)


def scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each model's ten-metric scorecard from its synthetic rows and classifier scores."""
    pair = load_patient_pair(spark, data_dir)
    audits = audit.run_audits(
        pair,
        ["row_id"],
        LABEL_COLUMN,
        SENSITIVE_COLUMNS,
        lambda: utility_gap(spark, data_dir),
    )
    return audit.build_scorecard(audits, pair.by)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each model's existing synthetic rows and rank the models by quality."""
    pair = load_patient_pair(spark, data_dir)
    audits = audit.run_audits(
        pair,
        ["row_id"],
        LABEL_COLUMN,
        SENSITIVE_COLUMNS,
        lambda: ml_utility_test(spark, data_dir),
    )
    return audit.build_leaderboard(audits, pair.by)


def synthesize_and_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: SynthesisSettings = SynthesisSettings(),
    output_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Generate a noised synthetic release from the raw exports and return its audit summary."""
    exports = load_exports(spark, data_dir)
    return Synthesis(spark, exports, settings, output_dir, store_dir).release()


def compare_models(
    spark: SparkSession,
    data_dir: str,
    *,
    models: Sequence[str] = MODELS,
    settings: SynthesisSettings = SynthesisSettings(rows=None),
    output_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Release, audit and rank a cohort-sized sample from each generator, loading the input once."""
    exports = load_exports(spark, data_dir)
    return Synthesis(spark, exports, settings, output_dir, store_dir).compare(models)


def synthesis_report(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: SynthesisSettings = SynthesisSettings(),
    output_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Analyze one synthesis run, from real data profiling to noise impact; return its scorecard."""
    exports = load_exports(spark, data_dir)
    return Synthesis(spark, exports, settings, output_dir, store_dir).study()


def audit_release_plans(
    spark: SparkSession,
    data_dir: str,
    *,
    plans: Mapping[str, ReleasePlan] = RELEASE_PLANS,
) -> DataFrame:
    """Audit each model's synthetic rows using only the columns in each release plan."""
    return audit.audit_plans(
        load_patient_pair(spark, data_dir),
        ["row_id"],
        plans,
        LABEL_COLUMN,
        SENSITIVE_COLUMNS,
    )


def synthesize_own_table(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = "gaussian",
    settings: SynthesisSettings = ORDER_SETTINGS,
    output_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Generate, audit and return a noised synthetic release of orders joined to their customers."""
    orders_df = load_customer_orders(spark, data_dir, "o_orderkey")
    return synthesize_table(
        orders_df, ["o_orderkey"], settings, model, output_dir, store_dir
    )


def synthesize_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Mapping[str, tuple[str, Mapping[str, str]]] = CATALOG,
    settings: SynthesisSettings = CATALOG_SETTINGS,
    output_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Release and audit several unrelated tables, and return control totals for every column."""
    input_dfs = {
        name: read_table(spark, data_dir, source_table)
        .select(*column_mapping.values())
        .toDF(*column_mapping)
        for name, (source_table, column_mapping) in tables.items()
    }
    report = catalog.synthesize_catalog(
        spark, input_dfs, settings, "gaussian", output_dir, store_dir
    )
    metric_columns = (
        "quality",
        "privacy_risk",
        "real_bias_score",
        "synthetic_bias_score",
    )
    return report.columns.join(
        report.summary.select("table_name", *metric_columns), "table_name"
    )


def synthesize_by_site(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: SiteSettings = SiteSettings(),
    csv_path: str | None = None,
    output_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Build a generator, noised release and audit per site, using only its latest export."""
    exports = load_exports(spark, data_dir, csv_path)
    return synthesize_exports(exports, settings, output_dir, store_dir)


def serve_sampling_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    epochs: int = EPOCHS,
    batch_size: int = BATCH_SIZE,
    force_retrain: bool = False,
    output_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Sample a separate noised release from the saved generators for each ``synthesis_runs`` row."""
    store = GeneratorStore(spark, store_dir)
    settings = TrainingSettings(epochs, batch_size)
    saved_models = store.fit_together(
        load_imputed_rows(spark, data_dir), MODELS, settings, force_retrain
    )
    generators = {model.name: model.generator for model in saved_models}
    requests_df = read_table(spark, data_dir, "synthesis_runs")
    return serve_requests(
        requests_df,
        generators,
        NUMERIC_COLUMNS,
        output_dir or new_scratch_path(spark, "served"),
    )

"""Synthesize, release and audit a catalog of independent tables in a single job."""

from __future__ import annotations

import urllib.parse
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, inline, lit
from pyspark.sql.types import StructType

from cohortsmith.defaults import SEED
from cohortsmith.functions.sql import aggregate, array, literal_array, text
from cohortsmith.generators.store import check_models
from cohortsmith.operators.columns import count_categories, infer_column_kinds
from cohortsmith.operators.namespace import Namespace
from cohortsmith.session import run_concurrently
from cohortsmith.sources.cohort import Cohort
from cohortsmith.sources.csv_files import read_csv, read_release
from cohortsmith.storage import list_names, load_table, new_scratch_path, save_table
from cohortsmith.synthesis import Synthesis, SynthesisSettings

MIN_ROWS = 2

_SKIPPED_SCHEMA = "table_name STRING, reason STRING, detail STRING"
_COLUMNS_SCHEMA = (
    "table_name STRING, column_name STRING, released_rows BIGINT, share DOUBLE"
)
_SUMMARY_SCHEMA = """table_name STRING, quality_method STRING, quality DOUBLE, privacy_method STRING,
    privacy_risk DOUBLE, status STRING, tstr_accuracy DOUBLE, trtr_accuracy DOUBLE,
    utility_gap DOUBLE, real_bias_score DOUBLE, synthetic_bias_score DOUBLE,
    bias_reduction_pct DOUBLE, output_path STRING"""


class CatalogReport(NamedTuple):
    """Results of a catalog synthesis run.

    ``summary`` holds the audit metrics and output path of each release. ``columns`` holds control
    totals computed from the written files: ``released_rows``, and the ``share`` of those rows equal
    to 0 (numeric columns) or to the real column's mode (all other columns). ``skipped`` holds the
    ``reason`` for each table that was not released.
    """

    summary: DataFrame
    columns: DataFrame
    skipped: DataFrame


class _SkippedTable(NamedTuple):
    table_name: str
    reason: str
    detail: str


class _ReleasedTable(NamedTuple):
    summary: DataFrame
    columns: DataFrame


def read_catalog(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read each ``<name>.parquet`` and ``<name>.csv`` file or directory in ``path`` as a table."""
    tables = {}
    readers = {"parquet": spark.read.parquet, "csv": partial(read_csv, spark)}
    for entry in list_names(spark, path, ""):
        name, _, extension = entry.rpartition(".")
        if name and extension in readers:
            tables[entry if name in tables else name] = readers[extension](
                f"{path}/{entry}"
            )
    if not tables:
        raise FileNotFoundError(f"There is no Parquet or CSV table in {path}")
    return tables


def synthesize_catalog(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    settings: SynthesisSettings = SynthesisSettings(rows=None),
    model: str = "gaussian",
    output_dir: str | None = None,
    store_dir: str | None = None,
) -> CatalogReport:
    """Fit a generator, write a noised release and audit it for each flat table, concurrently.

    Tables need no primary key and may have arbitrary column names. Each table is cleaned first and
    skipped if too few rows remain. Audit metrics are null when a table lacks the label, sensitive
    or numeric columns they require. Generators are saved individually, so a restarted job does not
    refit those already saved.

    Each table's release and detailed reports are written to ``table-<name>`` under ``output_dir``,
    using the :class:`Synthesis` layout. The returned DataFrames are saved under ``reports``.
    """
    check_models([model])
    output_dir = output_dir or new_scratch_path(spark, "catalog")
    release_table = partial(_release_table, settings, model, output_dir, store_dir)
    results = run_concurrently(
        spark, *(partial(release_table, *item) for item in tables.items())
    )
    released = [result for result in results if isinstance(result, _ReleasedTable)]
    skipped = [
        result._asdict() for result in results if isinstance(result, _SkippedTable)
    ]

    def save_report(name: str, schema: str, dfs: Sequence[DataFrame]) -> DataFrame:
        empty_df = _create_literal_df(spark, [], schema)
        report_df = reduce(
            DataFrame.union, (df.select(empty_df.columns) for df in dfs), empty_df
        )
        return save_table(report_df.hint("rebalance"), f"{output_dir}/reports/{name}")

    return CatalogReport(
        *run_concurrently(
            spark,
            partial(
                save_report,
                "summary",
                _SUMMARY_SCHEMA,
                [table.summary for table in released],
            ),
            partial(
                save_report,
                "columns",
                _COLUMNS_SCHEMA,
                [table.columns for table in released],
            ),
            partial(
                save_report,
                "skipped",
                _SKIPPED_SCHEMA,
                [_create_literal_df(spark, skipped, _SKIPPED_SCHEMA)],
            ),
        )
    )


def _release_table(
    settings: SynthesisSettings,
    model: str,
    output_dir: str,
    store_dir: str | None,
    name: str,
    table: DataFrame,
) -> _ReleasedTable | _SkippedTable:
    spark = table.sparkSession
    table_dir = f"{output_dir}/table-{urllib.parse.quote(name, safe='')}"
    if schema_error := _find_schema_error(table):
        return _SkippedTable(name, "unusable_columns", schema_error)
    cohort = Cohort.of_complete_rows(
        table, f"{table_dir}/real", SEED, settings.train_fraction
    )
    split_counts = dict(cohort.full.groupBy("split").count().collect())
    row_count = sum(split_counts.values())
    if row_count < MIN_ROWS or "train" not in split_counts:
        return _SkippedTable(
            name, "too_few_rows", f"Cleaning leaves {row_count} row(s)"
        )
    table_settings = replace(settings, rows=settings.rows or row_count)
    Synthesis(spark, cohort, table_settings, table_dir, store_dir).release_rows(model)

    release_path = f"{table_dir}/release-{model}"
    name_column = {"table_name": lit(name)}
    extra_columns = {"quality": col("overall"), "output_path": lit(release_path)}
    summary_df = load_table(spark, f"{table_dir}/reports/summary").withColumns(
        name_column | extra_columns
    )
    totals_df = save_table(
        _compute_control_totals(cohort, release_path),
        f"{table_dir}/reports/control_totals",
    )
    return _ReleasedTable(summary_df, totals_df.withColumns(name_column))


def _find_schema_error(table: DataFrame) -> str | None:
    try:
        Namespace.of(table.columns)
        infer_column_kinds(table)
    except (TypeError, ValueError) as exc:
        return str(exc)
    return None if table.columns else "The table has no columns"


def _compute_control_totals(cohort: Cohort, path: str) -> DataFrame:
    """Read a release back and compute its row count and each column's share of reference values.

    The reference value is 0 for numeric columns and the real data's mode for categorical columns.
    """
    kinds = cohort.kinds
    real_df = cohort.full.select(*cohort.kinds.names)
    counts_df = count_categories(real_df, kinds.categories)
    modes_df = aggregate(
        counts_df, ["column_name"], category="min(struct(-n, category)).category"
    )
    match_flags = {name: col(name) == 0 for name in kinds.numbers}
    for name, category in modes_df.collect():
        match_flags[name] = coalesce(col(name).cast("string"), lit("")) == category
    flags_df = read_release(real_df.sparkSession, path, real_df.schema).withColumns(
        match_flags
    )
    totals_expr = array(
        f"struct({text(name)} AS column_name, count(*) AS released_rows, avg(int({name})) AS share)"
        for name in kinds.names
    )
    totals_df = flags_df.selectExpr(f"{totals_expr} AS entries").selectExpr(
        "inline(entries)"
    )
    return cohort.namespace.reveal(totals_df)


def _create_literal_df(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    rows_array = literal_array(rows, StructType.fromDDL(schema).simpleString())
    return spark.range(0, 1, 1, 1).select(inline(rows_array))

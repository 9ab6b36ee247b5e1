"""The command line: the end-to-end jobs on CSV files, and any ready-made job on a data folder."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cohortsmith import defaults
from cohortsmith.catalog import read_catalog, synthesize_catalog
from cohortsmith.generators.store import MODELS
from cohortsmith.generators.training import TrainingSettings
from cohortsmith.operators.audit import PRIVACY_METHODS, QUALITY_METHODS, AuditMethods
from cohortsmith.plans import (
    exploration,
    fairness,
    files,
    generation,
    preparation,
    privacy,
    quality,
    reports,
    streams,
    utility,
)
from cohortsmith.session import build_session
from cohortsmith.sites import SiteSettings, synthesize_exports
from cohortsmith.sources.exports import Exports
from cohortsmith.storage import load_table, save_table
from cohortsmith.synthesis import Synthesis, SynthesisSettings

_JOB_MODULES = (
    reports,
    files,
    preparation,
    exploration,
    generation,
    privacy,
    quality,
    utility,
    fairness,
    streams,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in jobs, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in get_jobs().items():
            print(f"{name:27}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cohortsmith").setLevel(logging.INFO)
    spark = spark or build_session(args.master)
    if args.command == "run":
        result_df = get_jobs()[args.job](spark, args.data_dir, **dict(args.set))
    elif args.command == "sites":
        result_df = _synthesize_sites(spark, args)
    elif args.command == "catalog":
        result_df = _synthesize_catalog(spark, args)
    else:
        result_df = _synthesize(spark, args)
    if args.save:
        result_df = save_table(result_df, args.save)
    result_df.show(args.show, truncate=False)


def _synthesize(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    settings = replace(
        _build_synthesis_settings(args), rows=args.rows or None, columns=args.columns
    )
    synthesis = Synthesis(
        spark, args.input, settings, args.output, f"{args.output}/generators"
    )
    if args.command == "compare":
        return synthesis.compare(args.models)
    if args.command == "study":
        return synthesis.study(args.model)
    return synthesis.release(args.model)


def _synthesize_catalog(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    tables = read_catalog(spark, args.input)
    settings = _build_synthesis_settings(args)
    store_dir = f"{args.output}/generators"
    report = synthesize_catalog(
        spark, tables, settings, args.model, args.output, store_dir
    )
    return report.summary.unionByName(report.skipped, allowMissingColumns=True)


def _synthesize_sites(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    settings = SiteSettings(**_get_release_settings(args))
    synthesize_exports(Exports.from_path(spark, args.input), settings, args.output)
    return load_table(spark, f"{args.output}/reports/audits")


def _get_release_settings(args: argparse.Namespace) -> dict[str, object]:
    setting_names = (
        "epsilon",
        "train_fraction",
        "signed",
        "label",
        "sensitive",
        "force_retrain",
    )
    return {name: getattr(args, name) for name in setting_names}


def _build_synthesis_settings(args: argparse.Namespace) -> SynthesisSettings:
    return SynthesisSettings(
        rows=None,
        noised=args.noised,
        methods=AuditMethods(args.quality_method, args.privacy_method),
        unseen_holdout=args.unseen_holdout,
        training=TrainingSettings(args.epochs, args.batch_size),
        **_get_release_settings(args),
    )


def _setting(assignment: str) -> tuple[str, object]:
    name, value = assignment.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    common_options = argparse.ArgumentParser(add_help=False)
    common_options.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    common_options.add_argument(
        "--save", metavar="PATH", help="also store the result as a Parquet table"
    )
    common_options.add_argument(
        "--show", type=int, default=40, metavar="ROWS", help="rows to print"
    )

    release_options = argparse.ArgumentParser(add_help=False, parents=[common_options])
    add_option = release_options.add_argument
    add_option(
        "--output", required=True, help="folder for releases, reports and generators"
    )
    add_option(
        "--epsilon",
        type=float,
        default=defaults.EPSILON,
        help="smaller means more noise",
    )
    add_option("--train-fraction", type=float, default=defaults.TRAIN_FRACTION)
    add_option(
        "--signed",
        nargs="+",
        default=(),
        help="noised columns that may become negative",
    )
    add_option(
        "--label",
        default=defaults.LABEL_COLUMN,
        help="the column that the audits predict",
    )
    add_option(
        "--sensitive",
        nargs="+",
        default=defaults.SENSITIVE_COLUMNS,
        help="columns to audit for bias",
    )
    add_option("--force-retrain", action="store_true", help="ignore saved generators")

    table_options = argparse.ArgumentParser(add_help=False, parents=[release_options])
    add_option = table_options.add_argument
    add_option(
        "--noised", nargs="*", help="columns to add noise to; all numbers if left out"
    )
    add_option("--quality-method", choices=QUALITY_METHODS, default=QUALITY_METHODS[0])
    add_option("--privacy-method", choices=PRIVACY_METHODS, default=PRIVACY_METHODS[0])
    add_option("--epochs", type=int, default=defaults.EPOCHS)
    add_option("--batch-size", type=int, default=defaults.BATCH_SIZE)
    add_option(
        "--unseen-holdout",
        action="store_true",
        help="test on rows that no generator saw",
    )

    synthesis_options = argparse.ArgumentParser(add_help=False, parents=[table_options])
    add_option = synthesis_options.add_argument
    add_option(
        "--input", help="a CSV file or a folder of them; mock patients if left out"
    )
    add_option(
        "--rows",
        type=int,
        default=defaults.SAMPLE_ROWS,
        help="per model; 0 for cohort size",
    )
    add_option(
        "--columns",
        nargs="+",
        default=defaults.PATIENT_COLUMNS,
        help="patient columns to load",
    )

    parser = argparse.ArgumentParser(prog="cohortsmith", description=__doc__)
    add_command = parser.add_subparsers(dest="command", required=True).add_parser
    release_parser = add_command(
        "release",
        parents=[synthesis_options],
        help="write and audit one noised release",
    )
    study_parser = add_command(
        "study", parents=[synthesis_options], help="document one synthesis step by step"
    )
    for subparser in (release_parser, study_parser):
        subparser.add_argument("--model", choices=MODELS, default=MODELS[0])
    compare_parser = add_command(
        "compare",
        parents=[synthesis_options],
        help="release, audit and rank generators",
    )
    compare_parser.add_argument("--models", nargs="+", choices=MODELS, default=MODELS)
    catalog_parser = add_command(
        "catalog", parents=[table_options], help="release and audit unrelated tables"
    )
    catalog_parser.add_argument(
        "--input", required=True, help="a folder of Parquet and CSV tables"
    )
    catalog_parser.add_argument("--model", choices=MODELS, default="gaussian")
    sites_parser = add_command(
        "sites",
        parents=[release_options],
        help="release and audit each site on its own",
    )
    sites_parser.add_argument(
        "--input", required=True, help="a folder with one CSV export per site"
    )

    add_command("list", help="list the ready-made jobs")
    run_parser = add_command(
        "run", parents=[common_options], help="run a ready-made job"
    )
    run_parser.add_argument("job", choices=get_jobs(), metavar="JOB")
    run_parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="folder of the Parquet tables"
    )
    run_parser.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a keyword argument of the job, as JSON or plain text",
    )
    return parser

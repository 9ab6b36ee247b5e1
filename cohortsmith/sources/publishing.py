"""Publish one CSV dataset per model, containing the rows of its latest run."""

from __future__ import annotations

import urllib.parse
from dataclasses import dataclass
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from cohortsmith import defaults
from cohortsmith.functions.sql import aggregate
from cohortsmith.operators.grouping import checkpoint_and_measure
from cohortsmith.session import run_concurrently
from cohortsmith.sources.csv_files import read_release, release_writer
from cohortsmith.sources.tables import RELEASE_SCHEMA
from cohortsmith.storage import (
    list_names,
    materialize,
    read_json,
    recover_interrupted_swap,
    replacing,
    write_json,
)

MODELS_AT_ONCE = 256

_MODEL_DIR_PREFIX = "model-"
_MANIFEST_FILE = "_run.json"


@dataclass(frozen=True)
class DatasetPublisher:
    """Manages the published datasets under ``path``.

    Each dataset is swapped in together with its run manifest. Publishing is therefore idempotent:
    runs can arrive in any order or be replayed after a restart, with the same final state.
    """

    spark: SparkSession
    path: str

    def publish(self, runs: DataFrame, rows: DataFrame) -> list[str]:
        """Publish each model's latest run with rows, if newer, and return the updated models."""
        nonempty_runs_df = runs.join(
            rows.select("run_id").distinct(), "run_id", "left_semi"
        )
        latest_df = aggregate(
            nonempty_runs_df, ["model"], run="max(struct(started_at, run_id))"
        )
        latest_df = checkpoint_and_measure(latest_df.select("model", "run.*")).frame
        updated_models = []
        for run_batch in batched(
            filter(self._supersedes, latest_df.toLocalIterator()), MODELS_AT_ONCE
        ):
            batch_df = materialize(
                rows.filter(col("run_id").isin([run.run_id for run in run_batch]))
            )
            run_concurrently(
                self.spark,
                *(partial(self._replace, run, batch_df) for run in run_batch),
            )
            updated_models += [run.model for run in run_batch]
        return sorted(updated_models)

    def read(self) -> DataFrame:
        """Return all published rows with their ``model`` and ``run_id``."""
        published_df = self.spark.createDataFrame(
            [], f"model STRING, run_id BIGINT, {RELEASE_SCHEMA}"
        )
        published_df = published_df.filter("false")
        for name in list_names(self.spark, self.path, _MODEL_DIR_PREFIX):
            manifest = read_json(self.spark, f"{self.path}/{name}/{_MANIFEST_FILE}")
            model_df = read_release(self.spark, f"{self.path}/{name}", RELEASE_SCHEMA)
            published_df = published_df.union(
                model_df.select(lit(manifest["model"]), lit(manifest["run_id"]), "*")
            )
        return published_df

    def _folder(self, model: str) -> str:
        return f"{self.path}/{_MODEL_DIR_PREFIX}{urllib.parse.quote(model, safe='')}"

    def _supersedes(self, run: Row) -> bool:
        recover_interrupted_swap(self.spark, self._folder(run.model))
        current_manifest = read_json(
            self.spark, f"{self._folder(run.model)}/{_MANIFEST_FILE}"
        )
        return current_manifest is None or _recency_key(
            _build_manifest(run)
        ) > _recency_key(current_manifest)

    def _replace(self, run: Row, rows: DataFrame) -> None:
        run_df = rows.filter(col("run_id") == run.run_id).select(
            *defaults.PATIENT_COLUMNS
        )
        with replacing(self.spark, self._folder(run.model)) as staging_path:
            release_writer(run_df).save(staging_path)
            write_json(
                self.spark, f"{staging_path}/{_MANIFEST_FILE}", _build_manifest(run)
            )


def _build_manifest(run: Row) -> dict:
    started_at = run.started_at.isoformat(timespec="microseconds")
    return {"model": run.model, "run_id": run.run_id, "started_at": started_at}


def _recency_key(manifest: dict) -> tuple[str, int]:
    return manifest["started_at"], manifest["run_id"]

"""Streaming ingestion jobs: export upserts, noise injection and copy detection."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortsmith import defaults
from cohortsmith.functions.sql import with_expressions
from cohortsmith.operators.columns import infer_column_kinds
from cohortsmith.operators.copies import CopyIndex
from cohortsmith.operators.noise import add_bounded_noise, generate_secret
from cohortsmith.sources.exports import Exports, rejects
from cohortsmith.sources.tables import RELEASE_SCHEMA, SCHEMAS
from cohortsmith.storage import read_json, replacing, write_json
from cohortsmith.streaming.sinks import (
    UpsertTable,
    append_batch_idempotently,
    cached,
    read_appended_batches,
    start,
)

# Declared (min, max) bounds for each numeric column.
PATIENT_BOUNDS = {
    "age": (0, 110),
    "healthcare_expenses": (0, 150_000),
    "healthcare_coverage": (0, 120_000),
}


@dataclass(frozen=True)
class ExportUpsert:
    """Upserts each site's latest valid export into a patient table, replacing earlier exports."""

    folder: str

    def start(self, files_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on a stream of files. Rejected input goes to ``<folder>/quarantine``."""
        return start(files_df, self._handle, self.folder, interval)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the records of the current export for each file path."""
        records_df = self._table.read(spark).filter("NOT is_header")
        return records_df.select("file_path", "file_id", *defaults.PATIENT_COLUMNS)

    @property
    def _table(self) -> UpsertTable:
        metadata_ddl = "file_id BIGINT, file_path STRING, exported_at TIMESTAMP_NTZ, is_header BOOLEAN"
        return UpsertTable(
            f"{self.folder}/patients",
            f"{metadata_ddl}, {RELEASE_SCHEMA}",
            keys=["file_path"],
            version=["exported_at", "file_id"],
        )

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(Exports.from_texts(batch_df).parsed()) as parsed_df:
            append_batch_idempotently(
                rejects(parsed_df), f"{self.folder}/quarantine", batch_id
            )
            # Keep header rows so that an export with no records still replaces the previous one.
            valid_df = parsed_df.filter("reason IS NULL").drop(
                "record_no", "reason", "record"
            )
            self._table.upsert(valid_df, batch_id)


@dataclass(frozen=True)
class NoisedRelease:
    """Releases each incoming synthetic row exactly once, with noise scaled to declared bounds.

    The secret key that seeds the noise is stored in ``<folder>/secret``, so a replayed batch gets
    the same noise. Share only ``<folder>/release``.
    """

    folder: str
    epsilon: float = defaults.EPSILON
    bounds: Mapping[str, tuple[float, float]] = field(
        default_factory=PATIENT_BOUNDS.copy
    )

    def start(
        self, synthetic_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of synthetic rows."""
        projected_df = synthetic_df.select("row_id", "model", *defaults.PATIENT_COLUMNS)
        secret = self._secret(synthetic_df.sparkSession)
        noised_df = add_bounded_noise(
            projected_df, ["row_id"], self.bounds, self.epsilon, secret
        )
        return start(noised_df, self._handle, self.folder, interval)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all rows released so far."""
        schema = f"row_id BIGINT, model STRING, {RELEASE_SCHEMA}"
        released_df = read_appended_batches(spark, f"{self.folder}/release", schema)
        return with_expressions(released_df, model="coalesce(model, '')")

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        append_batch_idempotently(
            batch_df, f"{self.folder}/release", batch_id, by=["model"]
        )

    def _secret(self, spark: SparkSession) -> str:
        secret = read_json(spark, f"{self.folder}/secret/key.json")
        if secret is None:
            secret = generate_secret()
            with replacing(spark, f"{self.folder}/secret") as staging_path:
                write_json(spark, f"{staging_path}/key.json", secret)
        return secret


@dataclass(frozen=True)
class CopyQuarantine:
    """Routes copies of real rows to ``<folder>/quarantine`` and others to ``<folder>/release``."""

    folder: str

    def start(
        self, synthetic_df: DataFrame, real_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of synthetic rows, indexing real patients once at startup."""
        index = CopyIndex.build(
            real_df, infer_column_kinds(real_df.select(*defaults.PATIENT_COLUMNS))
        )
        get_batch_index = index.for_batches()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(
                get_batch_index(batch_df).flag(batch_df, ["row_id"])
            ) as flagged_df:
                append_batch_idempotently(
                    flagged_df.filter("is_copy"), f"{self.folder}/quarantine", batch_id
                )
                append_batch_idempotently(
                    flagged_df.filter("NOT is_copy"), f"{self.folder}/release", batch_id
                )

        return start(synthetic_df, process_batch, self.folder, interval)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all rows processed so far, with their ``is_copy`` flag."""
        schema = f"{SCHEMAS['synthetic_patients']}, is_copy BOOLEAN"
        released_df = read_appended_batches(spark, f"{self.folder}/release", schema)
        return released_df.union(
            read_appended_batches(spark, f"{self.folder}/quarantine", schema)
        )

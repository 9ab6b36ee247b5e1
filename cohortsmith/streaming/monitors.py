"""Streaming queries that incrementally update audit metrics as input arrives.

Late rows are always counted, so there is no watermark by default. State holds counts rather
than rows wherever possible; for large state, use Spark's RocksDB state store.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortsmith import defaults
from cohortsmith.functions.sql import aggregate, with_expressions
from cohortsmith.operators.columns import count_categories
from cohortsmith.operators.confusion import OUTCOME_EXPRS, RATE_EXPRS, binarize_scores
from cohortsmith.operators.fairness import compute_impact_ratios, count_labels
from cohortsmith.operators.frequencies import CategoryFrequencies
from cohortsmith.operators.grouping import (
    BucketedTable,
    SizedTable,
    checkpoint_and_measure,
)
from cohortsmith.operators.losses import latest_lines, run_progress
from cohortsmith.storage import checkpoint
from cohortsmith.streaming.sinks import UpsertTable, start


@dataclass(frozen=True)
class DailyFidelityMonitor:
    """Scores each model's category distributions against the real data, per sampling day."""

    folder: str

    def start(
        self, synthetic_df: DataFrame, real_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of synthetic rows. Each batch rescores only affected days."""
        group_keys = ["model", "sample_day"]
        real_counts = checkpoint_and_measure(
            count_categories(real_df, defaults.CATEGORICAL_COLUMNS)
        )
        counts_table = UpsertTable(
            f"{self.folder}/counts",
            "model STRING, sample_day DATE, column_name STRING, category STRING, n BIGINT",
            keys=[*group_keys, "column_name", "category"],
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            counts = _upsert_and_reload(
                counts_table, checkpoint_and_measure(batch_df), group_keys, batch_id
            )
            synthetic_counts = checkpoint_and_measure(
                with_expressions(counts, day="struct(model, sample_day)")
            )
            scores = CategoryFrequencies(
                real_counts, synthetic_counts, "day"
            ).tv_complement()
            self._scores.upsert(
                scores.select("day.*", "column_name", "n_values", "score"), batch_id
            )

        dated_df = with_expressions(synthetic_df, sample_day="date(sampled_at)")
        category_counts = count_categories(
            dated_df, defaults.CATEGORICAL_COLUMNS, group_keys
        )
        return start(category_counts, process_batch, self.folder, interval, "update")

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current score for each model, day and column."""
        return self._scores.read(spark)

    @property
    def _scores(self) -> UpsertTable:
        schema = "model STRING, sample_day DATE, column_name STRING, n_values BIGINT, score DOUBLE"
        return UpsertTable(
            f"{self.folder}/scores", schema, keys=["model", "sample_day"]
        )


@dataclass(frozen=True)
class DisparateImpactMonitor:
    """Maintains each model's disparate impact ratios."""

    folder: str

    def start(
        self, synthetic_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of synthetic rows.

        The state holds counts for every label, so the positive class can change without
        reprocessing any rows.
        """
        label_counts = count_labels(
            synthetic_df, defaults.LABEL_COLUMN, defaults.SENSITIVE_COLUMNS, ["model"]
        )
        return start(label_counts, self._handle, self.folder, interval, "complete")

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current ratio for each model and group."""
        return self._ratios.read(spark).filter("ratio IS NOT NULL")

    @property
    def _ratios(self) -> UpsertTable:
        schema = (
            "model STRING, attribute STRING, group_value STRING, positive_class STRING, "
            "n_rows BIGINT, ratio DOUBLE, below_line BOOLEAN"
        )
        return UpsertTable(f"{self.folder}/ratios", schema, keys=["model"])

    def _handle(self, counts: DataFrame, batch_id: int) -> None:
        counts = checkpoint(counts)
        ratios = compute_impact_ratios(
            counts, defaults.SENSITIVE_COLUMNS, ["model"]
        ).drop("positive_rows")
        # One tombstone row per model clears its stale ratios even if it has no new ones.
        tombstones = counts.select("model").distinct()
        self._ratios.upsert(
            ratios.unionByName(tombstones, allowMissingColumns=True), batch_id
        )


@dataclass(frozen=True)
class DailyConfusionMonitor:
    """Maintains each classifier's daily confusion matrix and error rates by race.

    The state retains every id so that duplicates are detected however late they arrive. A
    ``horizon`` such as ``"7 days"`` bounds the state with a watermark, but later scores are dropped.
    """

    folder: str
    horizon: str | None = None

    def start(
        self, scores: DataFrame, patients: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of scores for ``patients``.

        Each batch is pre-aggregated per patient so that frequently scored patients do not skew the
        join, and it reads only the relevant buckets of a large patient table. Its counts are then
        added to the stored counts for the same days.
        """
        table = self._table
        sum_exprs = {outcome: f"sum({outcome})" for outcome in OUTCOME_EXPRS}
        races = checkpoint_and_measure(
            patients.select("patient_id", "race").filter("race IS NOT NULL")
        )
        bucketed_races = (
            None if races.is_small else BucketedTable.store(races.frame, ["patient_id"])
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            patient_counts = aggregate(
                batch_df, ["patient_id", "score_day", "trained_on"], **OUTCOME_EXPRS
            )
            # Checkpointing evaluates the whole batch, so the state advances even if no patient matches.
            patient_counts = checkpoint(patient_counts)
            race_lookup = (
                bucketed_races.rows_for(patient_counts) if bucketed_races else races
            )
            matched_df = patient_counts.join(race_lookup.as_lookup(), "patient_id")
            batch_counts = checkpoint_and_measure(
                aggregate(matched_df, table.keys, **sum_exprs)
            )
            stored_counts = table.read(
                batch_df.sparkSession, only=batch_counts.as_lookup().select(*table.keys)
            )
            combined_counts = stored_counts.unionByName(
                batch_counts.frame, allowMissingColumns=True
            )
            totals = aggregate(combined_counts, table.keys, **sum_exprs)
            table.upsert(
                with_expressions(totals, fpr=RATE_EXPRS["fpr"], fnr=RATE_EXPRS["fnr"]),
                batch_id,
            )

        scores = with_expressions(
            scores, score_day="date(scored_at)", scored_at="timestamp(scored_at)"
        )
        if self.horizon:
            scores = scores.withWatermark("scored_at", self.horizon)
        id_columns = ["score_id", "scored_at", "score_day", "patient_id", "trained_on"]
        predictions = binarize_scores(scores, id_columns, forget=bool(self.horizon))
        return start(predictions, process_batch, self.folder, interval)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current counts and rates for each day, classifier and race."""
        return self._table.read(spark)

    @property
    def _table(self) -> UpsertTable:
        schema = (
            "score_day DATE, trained_on STRING, race STRING, "
            "tp BIGINT, fp BIGINT, tn BIGINT, fn BIGINT, fpr DOUBLE, fnr DOUBLE"
        )
        return UpsertTable(
            f"{self.folder}/rates", schema, keys=["score_day", "trained_on", "race"]
        )


@dataclass(frozen=True)
class LossMonitor:
    """Maintains one row of progress and smoothed loss per training run.

    The latest log line for each epoch is stored in a table rather than in per-run state, so a run
    of any length can be distributed across many tasks.
    """

    folder: str

    def start(self, log_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on a stream of log lines. Each batch updates only affected runs."""
        return start(log_df, self._handle, self.folder, interval)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current progress of each run."""
        return self._runs.read(spark)

    @property
    def _runs(self) -> UpsertTable:
        schema = (
            "run_id BIGINT, good_epochs BIGINT, bad_epochs BIGINT, last_epoch INT, "
            "last_loss DOUBLE, smoothed_loss DOUBLE"
        )
        return UpsertTable(f"{self.folder}/runs", schema, keys=["run_id"])

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        epochs_table = UpsertTable(
            f"{self.folder}/epochs",
            "run_id BIGINT, epoch INT, logged_at TIMESTAMP_NTZ, loss DOUBLE",
            keys=["run_id", "epoch"],
            version=["logged_at"],
        )
        run_epochs = _upsert_and_reload(
            epochs_table,
            checkpoint_and_measure(latest_lines(batch_df)),
            ["run_id"],
            batch_id,
        )
        self._runs.upsert(run_progress(run_epochs), batch_id)


def _upsert_and_reload(
    table: UpsertTable, updates: SizedTable, group_keys: list[str], batch_id: int
) -> DataFrame:
    """Upsert ``updates`` and return all current rows of the affected groups."""
    table.upsert(updates.frame, batch_id)
    affected_groups = updates.derived_lookup(
        updates.frame.select(*group_keys).distinct()
    )
    return table.read(updates.frame.sparkSession, only=affected_groups)

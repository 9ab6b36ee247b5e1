"""Tests that streaming results are independent of micro-batch boundaries and crash recovery."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cohortsmith.defaults import CATEGORICAL_COLUMNS
from cohortsmith.operators.grouping import BucketedTable
from cohortsmith.plans import streams, streams_sql
from cohortsmith.sources.tables import SCHEMAS, read_stream, read_table
from cohortsmith.streaming.intake import PATIENT_BOUNDS
from cohortsmith.streaming.monitors import DailyConfusionMonitor
from cohortsmith.streaming.sinks import UpsertTable
from tests import odd_tables
from tests.support import (
    make_arrow_table,
    assert_laplace_noise,
    assert_same_rows,
    frame,
    connect_duckdb,
    read_pandas,
    to_pandas,
)

TABLES = odd_tables.build()


class StreamHarness:
    """Append Parquet files to a source table and run a streaming job over it."""

    def __init__(self, spark, folder, job, table):
        self.spark = spark
        self.folder = folder
        self.job = job
        self.table = table
        self.files = folder / f"{table}.parquet"
        self.files.mkdir()
        patients = make_arrow_table(SCHEMAS["patients"], TABLES["patients"])
        pq.write_table(patients, folder / "patients.parquet")

    def add(self, rows):
        file_name = f"part-{len(list(self.files.iterdir()))}.parquet"
        pq.write_table(
            make_arrow_table(SCHEMAS[self.table], rows), self.files / file_name
        )

    def catch_up(self):
        return self.job(self.spark, str(self.folder), output_dir=f"{self.folder}/out")

    def crash(self):
        """Delete the latest checkpoint commit to simulate a crash just after the sink write."""
        commits_dir = self.folder / "out" / "checkpoint" / "commits"
        latest_commit = max(commits_dir.glob("[0-9]*"))
        for path in commits_dir.glob(f"*{latest_commit.name}*"):
            path.unlink()

    def in_two_batches_with_a_crash(self):
        rows = TABLES[self.table]
        self.add(rows[1::2])
        first_result = self.catch_up().toArrow()
        self.crash()
        self.add(rows[::2])
        return first_result, self.catch_up()


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (streams.stream_copy_screen, "synthetic_patients", streams_sql.SCREENED_ROWS),
        (
            streams.stream_daily_fidelity,
            "synthetic_patients",
            streams_sql.DAILY_FIDELITY,
        ),
        (
            streams.stream_disparate_impact,
            "synthetic_patients",
            streams_sql.CURRENT_IMPACT_RATIOS,
        ),
        (
            streams.stream_daily_confusion,
            "patient_scores",
            streams_sql.DAILY_ERROR_RATES,
        ),
        (streams.stream_loss_monitor, "training_losses", streams_sql.RUN_PROGRESS),
    ],
    ids=["copies", "fidelity", "impact", "confusion", "losses"],
)
def test_final_state_matches_batch_result(spark, tmp_path, job, table, statement):
    _, final_df = StreamHarness(
        spark, tmp_path, job, table
    ).in_two_batches_with_a_crash()
    assert_same_rows(
        final_df.toArrow(), connect_duckdb(tmp_path).sql(statement).to_arrow_table()
    )


def test_rows_are_released_exactly_once_with_same_noise_on_replay(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, streams.stream_noised_release, "synthetic_patients"
    )
    assert harness.catch_up().isEmpty()
    first_result, final_df = harness.in_two_batches_with_a_crash()
    source = (
        read_pandas(tmp_path, "synthetic_patients").set_index("row_id").sort_index()
    )
    first_batch = first_result.to_pandas().set_index("row_id")
    noised = to_pandas(final_df).set_index("row_id").sort_index()
    assert noised[["model", *CATEGORICAL_COLUMNS]].equals(
        source[["model", *CATEGORICAL_COLUMNS]]
    )
    assert noised.loc[first_batch.index].equals(first_batch)
    for column, (lower, upper) in PATIENT_BOUNDS.items():
        assert_laplace_noise(
            source[column].clip(lower, upper), noised[column], 3 * (upper - lower)
        )


def test_watermark_bounds_score_state_size(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, None, "patient_scores")
    monitor = DailyConfusionMonitor(f"{tmp_path}/out", horizon="2 days")
    patient_id = next(row["patient_id"] for row in TABLES["patients"] if row["race"])
    for days in ([1, 20], [20, 19]):
        harness.add(
            [
                (d, patient_id, "real", odd_tables.START_TIME.replace(day=d), 0.9, 1)
                for d in days
            ]
        )
        scores_df = read_stream(spark, str(tmp_path), "patient_scores")
        query = monitor.start(scores_df, read_table(spark, str(tmp_path), "patients"))
        query.awaitTermination()
    assert [row.tp for row in monitor.read(spark).collect()] == [1, 1, 1]
    assert min(state.numRowsTotal for state in query.lastProgress.stateOperators) == 2


def test_upserts_are_idempotent_and_survive_compaction(spark, tmp_path):
    schema = "key STRING, version INT, value INT"
    table = UpsertTable(str(tmp_path), schema, ["key"], ["version"], live_folders=2)
    assert table.read(spark).isEmpty()
    batches = [
        [("a", 5, 1), ("a", 5, 2), ("a", 4, 0), (None, 1, 1)],
        [("a", 3, 0), (None, 2, 7)],
        [("b", 1, 1), (None, 2, 7)],
        [("b", 2, 9)],
    ]
    for batch_id, rows in enumerate(batches):
        for _ in range(2):
            table.upsert(frame(spark, schema, rows), batch_id)
    row_counts = Counter(map(tuple, table.read(spark).collect()))
    assert row_counts == Counter([("a", 5, 1), ("a", 5, 2), (None, 2, 7), ("b", 2, 9)])
    assert len(list(tmp_path.glob("*-snapshot"))) == 1


def test_small_upserts_are_merged_without_rewriting_large_table(spark, tmp_path):
    table = UpsertTable(
        str(tmp_path), "key BIGINT, value BIGINT", ["key"], live_folders=3
    )
    table.upsert(
        spark.range(100_000).selectExpr("id AS key", "abs(xxhash64(id)) AS value"), 0
    )
    for batch_id in range(1, 7):
        table.upsert(frame(spark, table.schema, [(batch_id % 4, -batch_id)]), batch_id)
        assert (
            len({path.rpartition("/")[0] for path in table.read(spark).inputFiles()})
            <= 3
        )
    updated = dict(table.read(spark).where("value < 0").collect())
    assert (
        updated == {0: -4, 1: -5, 2: -6, 3: -3} and table.read(spark).count() == 100_000
    )
    assert not list(tmp_path.glob("*-snapshot"))


@pytest.mark.usefixtures("as_if_large")
def test_key_lookup_prunes_unrelated_buckets(spark):
    table = BucketedTable.store(spark.range(70).selectExpr("id", "-id AS fact"), ["id"])
    [(bucket,)] = spark.range(5, 6).selectExpr(table.bucket).collect()
    other_files = [
        path for path in table.frame.inputFiles() if f"_bucket={bucket}/" not in path
    ]
    for path in other_files:
        Path(path.removeprefix("file://")).write_text("unreadable")
    assert len(other_files) > 5 and table.rows_for(
        spark.range(5, 6)
    ).frame.collect() == [(5, -5)]

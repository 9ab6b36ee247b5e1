"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from cohortsmith.session import (
    MAX_INLINE_CATEGORIES_CONF,
    SMALL_TABLE_BYTES_CONF,
    MAX_ROWS_PER_TASK_CONF,
    build_session,
)
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.buffer.pageSize": "1m",
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Lower the size thresholds so that small test tables use the large-table query plans."""
    thresholds = {
        SMALL_TABLE_BYTES_CONF: "0",
        MAX_ROWS_PER_TASK_CONF: "7",
        MAX_INLINE_CATEGORIES_CONF: "4",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in thresholds.items():
        spark.conf.set(name, value)
    yield
    for name in thresholds:
        spark.conf.unset(name)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test with both the small-table and the large-table query plans."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def no_real_dir(spark, tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("no-real"), patients=[], synthesis_runs=[]
    )


@pytest.fixture(scope="session")
def no_synthetic_dir(spark, tmp_path_factory):
    empty_tables = dict.fromkeys(
        ["synthetic_patients", "training_losses", "patient_scores"], []
    )
    return odd_tables.write(tmp_path_factory.mktemp("no-synthetic"), **empty_tables)


@pytest.fixture(scope="session")
def constant_dir(spark, tmp_path_factory):
    constant_patients = [
        {"patient_id": i, "age": 40, "gender": "F", "race": "a"} for i in range(9)
    ]
    return odd_tables.write(
        tmp_path_factory.mktemp("constant"), patients=constant_patients
    )

"""Tests for aliasing arbitrary column names and restoring them in results."""

from dataclasses import replace

import pandas as pd
import pytest

from cohortsmith import Namespace
from tests.support import frame, to_pandas

EDGE_CASE_COLUMN_NAMES = [
    "a",
    "A",
    "",
    "x.y",
    "`",
    'say "x, y"',
    "two\nlines",
    "${env:HOME}",
    "é=1",
    "c0000_",
]
INTERNAL_NAME_COLUMNS = {
    "model": "hex(id % 3 + 10)",
    "split": "IF(id % 5 = 0, 'left', 'right')",
    "side": "IF(id % 4 = 0, 'north', 'south')",
    "epsilon": "id / 8",
    "dataset": "id % 7 = 0",
    "label": "IF(id % 4 = 0 OR id % 10 = 1, 'yes', 'no')",
    "sample_id": "int(id % 50)",
}


def test_edge_case_names_round_trip_as_columns_and_values(spark):
    namespace = Namespace.of(EDGE_CASE_COLUMN_NAMES)
    df = (
        spark.range(1)
        .selectExpr(*map(str, range(len(EDGE_CASE_COLUMN_NAMES))))
        .toDF(*EDGE_CASE_COLUMN_NAMES)
    )
    aliased_df = namespace.hide(df)
    assert all(name.isidentifier() for name in aliased_df.columns)
    assert namespace.names(sorted(aliased_df.columns)) == sorted(EDGE_CASE_COLUMN_NAMES)
    assert namespace.reveal(aliased_df).columns == EDGE_CASE_COLUMN_NAMES

    rows = [(alias, f"{alias}=x=y") for alias in aliased_df.columns]
    report_df = namespace.reveal(
        frame(spark, "column_name STRING, group_key STRING", rows)
    )
    assert report_df.collect() == [
        (name, f"{name}=x=y") for name in EDGE_CASE_COLUMN_NAMES
    ]


def test_internal_column_is_renamed_on_name_collision(spark):
    namespace = Namespace.of(["ID", "id_"])
    result_df = spark.range(1).selectExpr(
        "id", *(f"1 AS {x}" for x in namespace.aliases.values())
    )
    assert namespace.reveal(result_df).columns == ["id__", "ID", "id_"]


def test_rejects_duplicate_or_missing_column_names():
    with pytest.raises(ValueError, match="Several columns"):
        Namespace.of(["x", "y", "x"])
    with pytest.raises(ValueError, match="lacks"):
        Namespace.of(["x"]).required(["y"])

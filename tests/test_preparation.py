"""Tests for column selection, cleaning and imputation."""

import math

import pytest

from cohortsmith.defaults import NUMERIC_COLUMNS
from cohortsmith.operators import cleaning, columns
from cohortsmith.plans import preparation
from tests.support import frame, read_pandas, to_pandas


@pytest.mark.parametrize(
    ("header", "expected"),
    [
        ("Id, gender ,age", {"AGE": "age", "GENDER": " gender "}),
        (
            "CONDITION_2,CONDITION_1",
            {"CONDITION_1": "CONDITION_2", "CONDITION_2": "CONDITION_1"},
        ),
        (
            "REASONCODE,ZIPCODE,DESCRIPTION",
            {"CONDITION_1": "REASONCODE", "CONDITION_2": "ZIPCODE"},
        ),
        ("CONDITION_9_TXT,REASONCODE", {"CONDITION_1": "CONDITION_9_TXT"}),
        ("BIRTHDATE,GENDER", {"GENDER": "GENDER"}),
    ],
)
def test_normalizes_and_selects_columns(spark, header, expected):
    names = header.split(",")
    raw_df = spark.range(1).selectExpr(*(f"'{name}' AS `{name}`" for name in names))
    targets = ["CONDITION_1", "CONDITION_2"]
    selected_df = columns.select_by_pattern(
        columns.normalize_names(raw_df), ["AGE", "GENDER"], targets
    )
    assert list(selected_df.first().asDict().items()) == list(expected.items())


def test_selects_columns_by_name_and_kind(spark):
    df = frame(spark, "a INT, b STRING, c DECIMAL(4, 1), d BOOLEAN", [])
    assert columns.select_existing_columns(df, ["c", "absent", "a"]).columns == [
        "c",
        "a",
    ]
    assert columns.select_by_kind(df, "numerical").columns == ["a", "c"]
    assert columns.select_by_kind(df, "categorical", keep=["a"]).columns == [
        "a",
        "b",
        "d",
    ]


def test_clean_imputes_then_drops_nulls_and_is_idempotent(spark):
    rows = [
        (1, 1, "a", True),
        (2, 2, None, True),
        (3, 3, "", False),
        (4, 10, "b", None),
    ]
    df = frame(
        spark,
        "id INT, age LONG, city STRING, flag BOOLEAN",
        [*rows, (5, None, "a", True)],
    )
    expected = [
        (1, 1, "a", True),
        (2, 2, "Unknown", True),
        (3, 3, "", False),
        (5, 2.5, "a", True),
    ]
    cleaned_df = cleaning.clean(df, ignore=["id"])
    assert sorted(cleaned_df.collect()) == expected
    assert sorted(cleaning.clean(cleaned_df, ignore=["id"]).collect()) == expected
    assert cleaning.clean(df.selectExpr("*", "double(NULL) AS nothing")).isEmpty()


def test_imputes_one_approximate_median_per_model_and_column(spark, odd_dir):
    before = read_pandas(odd_dir, "synthetic_patients").set_index("row_id")
    after = to_pandas(preparation.impute_median_approx(spark, odd_dir)).set_index(
        "row_id"
    )
    after = after.loc[before.index]
    numeric_columns = list(NUMERIC_COLUMNS)
    is_imputed = before[numeric_columns].isna() & after[numeric_columns].notna()
    assert (after.filled_cells == is_imputed.sum(axis=1)).all()
    for _, model_rows in before.groupby("model"):
        for name in NUMERIC_COLUMNS:
            values = model_rows[name].dropna()
            assert after.loc[values.index, name].equals(values)
            fill_values = after.loc[
                model_rows.index[model_rows[name].isna()], name
            ].unique()
            assert len(fill_values) <= 1
            for median in fill_values if len(values) else []:
                tolerance = 0.001 + 1 / len(values)
                assert (
                    (values < median).mean() - tolerance
                    <= 0.5
                    <= (values <= median).mean() + tolerance
                )

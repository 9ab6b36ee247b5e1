"""Helpers for building small tables and comparing results."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def make_arrow_table(schema, rows):
    """Build an Arrow table from a DDL schema and rows given as tuples or dicts."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark, schema, rows):
    """Build a DataFrame from a DDL schema and rows given as tuples or dicts."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def read_pandas(data_dir, name):
    """Read a Parquet table into pandas, replacing infinite values with NaN."""
    return pd.read_parquet(f"{data_dir}/{name}.parquet").replace(
        [np.inf, -np.inf], np.nan
    )


def to_pandas(df):
    return df.toArrow().to_pandas()


def collect_as_dict(df, key_column, value_column):
    """Collect a DataFrame into a dict that maps one column to another."""
    return {row[key_column]: row[value_column] for row in df.collect()}


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def ks_gap(a, b):
    """Compute the two-sample Kolmogorov-Smirnov statistic by brute force."""
    a, b = np.sort(a.dropna().to_numpy(float)), np.sort(b.dropna().to_numpy(float))
    points = np.concatenate([a, b])
    cdfs = [np.searchsorted(sample, points, "right") / len(sample) for sample in (a, b)]
    return np.abs(cdfs[0] - cdfs[1]).max()


def tv_gap(a, b):
    """Compute the total variation distance between two categorical samples."""
    diffs = a.value_counts(normalize=True).sub(
        b.value_counts(normalize=True), fill_value=0
    )
    return diffs.abs().sum() / 2


def assert_laplace_noise(before, after, scale):
    """Assert that ``after`` follows ``max(0, before + Laplace(scale))``, within five sigma."""
    assert after.isna().equals(before.isna()) and not (after < 0).any()
    is_nonnegative = before >= 0
    scaled_noise = ((after - before) / scale)[is_nonnegative]
    tolerance = 2.5 / math.sqrt(is_nonnegative.sum())
    for threshold in (0, 1, 2):
        assert (
            abs((scaled_noise > threshold).mean() - math.exp(-threshold) / 2)
            < tolerance
        )
    expected_clip_rate = np.exp(-before / scale)[is_nonnegative].mean() / 2
    assert abs((after[is_nonnegative] == 0).mean() - expected_clip_rate) < tolerance


def _sorted_rows(table):
    def sort_key(row):
        exact_key = [
            repr(cell) for cell, is_float in zip(row, float_mask) if not is_float
        ]
        float_key = [
            (cell is None, cell or 0)
            for cell, is_float in zip(row, float_mask)
            if is_float
        ]
        return exact_key, float_key

    float_mask = [pa.types.is_floating(dtype) for dtype in table.schema.types]
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _is_close(a, b):
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(a)
            and math.isnan(b)
        )
    return a == b

"""Tests for reading raw CSV exports."""

import csv
import gzip
import io
import random
import statistics
from collections import Counter

import pyarrow.parquet as pq
import pytest

from cohortsmith.defaults import CATEGORICAL_COLUMNS, PATIENT_COLUMNS
from cohortsmith.plans import files
from tests.odd_tables import START_TIME
from tests.support import frame, to_pandas


def collect_row_counts(df):
    return Counter(tuple(row) for row in df.collect())


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_malformed_quoting_does_not_affect_other_files(spark, tmp_path):
    # Deliberately malformed CSV, made up for this test.
    (tmp_path / "broken.csv").write_text('AGE,RACE\n1,"never closed\n2,b\n3,a"b"c"\n')
    (tmp_path / "sound.csv").write_text("AGE,RACE\n77,sound\n")
    df = files.csv_scan(spark, "unused", csv_path=str(tmp_path))
    assert df.where("age = 77 AND race = 'sound'").count() == 1

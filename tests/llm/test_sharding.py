"""Test the Feistel permutation and the shard assignment built on it."""

import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from cohortsmith.llm import Feistel, assign_shards, jobs, write_shards
from tests.llm import plain_models
from tests.llm.corpora import read_texts_by_id
from tests.support import to_pandas


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_invertible(size):
    permutation = Feistel(size, seed=1)
    positions = permutation.forward(range(size))
    assert (
        sorted(positions) == list(permutation.backward(positions)) == list(range(size))
    )
    with pytest.raises(ValueError):
        permutation.forward([size])


def test_permutation_is_pseudorandom_and_depends_on_seed():
    indices = np.arange(20_000)
    first, second = (Feistel(len(indices), seed).forward(indices) for seed in (1, 2))
    correlations = np.corrcoef([indices, first, second, np.roll(first, 1)]) - np.eye(4)
    assert np.abs(correlations).max() < 0.03
    large_permutation = Feistel(10**15, 3)
    assert list(
        large_permutation.backward(large_permutation.forward([0, 10**15 - 1]))
    ) == [0, 10**15 - 1]


def test_shard_assignment_job_matches_reference(spark, medium_dir):
    texts = read_texts_by_id(medium_dir)
    shards_pdf = to_pandas(jobs.shard_assignment(spark, medium_dir)).sort_values(
        "doc_id"
    )
    encoded = [texts[doc_id].encode() for doc_id in sorted(texts)]
    assert list(zip(shards_pdf["size"], shards_pdf.text_crc32)) == [
        (len(b) + 1, zlib.crc32(b)) for b in encoded
    ]
    expected = [
        divmod(plain_models.feistel_permute(index, len(encoded), 0), 8)
        for index in range(len(encoded))
    ]
    assert list(zip(shards_pdf.slot, shards_pdf.shard)) == expected
    assert set(shards_pdf.law) == {"rows"} and shards_pdf.grown_shard.isna().all()


def test_edge_case_row_assignment_is_independent_of_partitioning(odd_docs, no_docs):
    assigned_df = assign_shards(odd_docs, 3)
    rows = assigned_df.collect()
    passthrough_df = odd_docs.drop("shard")
    assert sorted(row.slot * 3 + row.shard for row in rows) == list(range(len(rows)))
    assert Counter(assigned_df.select(passthrough_df.columns).collect()) == Counter(
        passthrough_df.collect()
    )
    assert Counter(assign_shards(odd_docs.repartition(5), 3).collect()) == Counter(rows)
    assert assign_shards(no_docs, 3).collect() == []


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    assigned_df = assign_shards(spark.range(500).selectExpr("id % 2 AS doc_id"), 3)
    write_shards(assigned_df, f"{tmp_path}/shards")
    for shard, size in enumerate((167, 167, 166)):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        assert list(pd.concat(map(pd.read_parquet, files)).slot) == list(range(size))

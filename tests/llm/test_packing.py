"""Test document chunking and sequence packing with round trips and brute-force references."""

import json
import random
import zlib
from collections import Counter
from itertools import batched, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortsmith.llm import assemble, jobs, pack, token_pieces
from cohortsmith.llm.packing import solve_subset_sum, plan_bins
from cohortsmith.llm.tokenizing import _Encoder, supports_per_word_encoding
from tests.llm import plain
from tests.llm.corpora import make_edge_case_rows, read_texts_by_id, table
from tests.support import to_pandas

histograms = st.dictionaries(st.integers(1, 40), st.integers(1, 4), max_size=5)


def expected_pieces(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encoded = (
        (i, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for i, text in rows
    )
    return [
        (
            doc_id,
            piece,
            piece * capacity,
            len(piece_ids),
            np.array(piece_ids, "<u4").tobytes(),
        )
        for doc_id, ids in encoded
        for piece, piece_ids in enumerate(batched([*ids, 0], capacity))
    ]


def assert_contiguous_packing(packed_pdf, capacity):
    sorted_pdf = packed_pdf.sort_values("offset")
    ends = sorted_pdf.groupby("sequence_id").length.cumsum()
    assert (
        ends - sorted_pdf.length == sorted_pdf.offset
    ).all() and ends.max() <= capacity
    assert set(packed_pdf.sequence_id) == set(range(packed_pdf.sequence_id.nunique()))


def test_packing_job_matches_reference(spark, small_dir, tokenizer_dir):
    packed_pdf = to_pandas(jobs.packed_pieces(spark, small_dir))
    path = f"{tokenizer_dir}/{jobs.PACKING_TOKENIZER}"
    pieces = expected_pieces(read_texts_by_id(small_dir).items(), path, 2048)
    actual = sorted(packed_pdf.iloc[:, :5].itertuples(index=False, name=None))
    assert actual == sorted((*piece[:4], zlib.crc32(piece[4])) for piece in pieces)
    assert_contiguous_packing(packed_pdf, 2048)
    assert packed_pdf.sequence_id.nunique() <= plain.best_fit_decreasing(
        packed_pdf.length, 2048
    )


@pytest.mark.parametrize("tokenizer", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_through_packed_sequences(
    spark, tokenizer_dir, tokenizer
):
    rows = make_edge_case_rows() + [
        (20, "a ` b`` <|endoftext|> it's ΟΔΟΣ e\N{COMBINING ACUTE ACCENT}\x1c!")
    ]
    path = f"{tokenizer_dir}/{tokenizer}"
    packed_df = pack(token_pieces(table(spark, rows), path, 100), 100)
    sequences = {
        row.sequence_id: bytes(row.ids) for row in assemble(packed_df).collect()
    }
    assert Counter(expected_pieces(rows, path, 100)) == Counter(
        (
            *piece[:4],
            sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length],
        )
        for piece in packed_df.collect()
    )


def test_encoder_respects_memory_limit_without_changing_ids(tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    texts = [text or "" for _, text in make_edge_case_rows()]
    encoder = _Encoder(
        Path(path).read_text("utf-8"), by_word=True, worker_bytes=200_000
    )
    ids, bounds = encoder.encode(pa.array(["skipped", *texts])[1:])
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [list(token_ids) for token_ids in np.split(ids, bounds[1:-1])] == [
        encoding.ids for encoding in expected
    ]
    assert 0 < encoder.words.nbytes + encoder.word_ids.nbytes <= 50_000


def test_encoder_matches_tokenizer_on_edge_case_words(tokenizer_dir):
    rng = random.Random(0)
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    fragments = [
        *map(chr, range(0x180)),
        *"the and ion 's Σ ς \u0301 <|endoftext|> </w>".split(),
    ]
    fragments += " .," * 40
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5000)]
    ids, bounds = _Encoder(Path(path).read_text("utf-8"), True, 10**6).encode(
        pa.array(texts)
    )
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [list(token_ids) for token_ids in np.split(ids, bounds[1:-1])] == [
        encoding.ids for encoding in expected
    ]


def test_per_word_encoding_requires_compatible_tokenizer_config(tokenizer_dir):
    word_config, byte_config = (
        json.loads(Path(tokenizer_dir, name).read_text("utf-8"))
        for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
    )
    assert supports_per_word_encoding(word_config) and not supports_per_word_encoding(
        byte_config
    )
    assert not supports_per_word_encoding(word_config | {"normalizer": {"type": "NFC"}})
    assert not supports_per_word_encoding(
        word_config | {"added_tokens": [{"content": "New York"}]}
    )


@pytest.mark.usefixtures("as_if_large")
def test_token_ids_are_never_shuffled(spark, capsys):
    pieces_df = spark.range(40_000, numPartitions=2).selectExpr(
        "id AS doc_id",
        "0 AS piece",
        "1 + id % 9 AS length",
        "binary(string(id)) AS ids",
    )
    packed_df = pack(pieces_df, 10)
    assert_contiguous_packing(to_pandas(packed_df), 10)
    packed_df.explain("formatted")
    exchanges = [
        node for node in capsys.readouterr().out.split("\n\n") if ") Exchange\n" in node
    ]
    assert exchanges and not any("row#" in node for node in exchanges)
    assert spark.catalog.listTables(pattern="cohortsmith*") == []


def test_packing_skewed_lengths_is_independent_of_partitioning(spark, request):
    length_expr = "IF(id % 3 = 0, 7, 1 + id * id % 30) AS length"
    pieces_df = spark.range(900).selectExpr(
        "id AS doc_id", "0 AS piece", length_expr, "'x' AS offset"
    )
    single_task_pdf = to_pandas(pack(pieces_df, 30).orderBy("doc_id"))
    request.getfixturevalue("as_if_large")
    assert to_pandas(pack(pieces_df.repartition(5), 30).orderBy("doc_id")).equals(
        single_task_pdf
    )
    assert_contiguous_packing(single_task_pdf, 30)


def test_empty_input_returns_no_rows(no_docs, tokenizer_dir):
    assert (
        pack(token_pieces(no_docs, f"{tokenizer_dir}/word_bpe_49k.json")).collect()
        == []
    )


def test_rejects_pieces_with_out_of_range_length(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack(spark.range(7).selectExpr("id AS doc_id", "0 AS piece", "id AS length"), 5)


@settings(deadline=None, database=None)
@given(histograms, st.integers(0, 90))
def test_subset_sum_is_optimal(histogram, capacity):
    combinations = product(
        *(range(0, length * n + 1, length) for length, n in histogram.items())
    )
    subset = solve_subset_sum(histogram, capacity)
    assert sum(subset.elements()) == max(
        total for total in map(sum, combinations) if total <= capacity
    )
    assert subset <= Counter(histogram)


def test_minimum_slack_can_use_fewer_bins_than_best_fit():
    lengths = [5, 4, 4, 3, 2, 2]
    assert plain.best_fit_decreasing(lengths, 10) == 3
    assert sum(n_bins for _, n_bins in plan_bins(Counter(lengths), 10)) == 2


def test_plan_size_does_not_grow_with_piece_count():
    histogram = {length: 10**12 // (length + 20) for length in range(1, 257)}
    plan = list(plan_bins(histogram, 256))
    packed_counts = Counter()
    for pattern, n_bins in plan:
        packed_counts.update(
            {length: count * n_bins for length, count in pattern.items()}
        )
    assert packed_counts == histogram and len(plan) < 2 * 256

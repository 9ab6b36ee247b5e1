"""Test token counts against the Hugging Face unigram tokenizer and hand-computed values."""

import pytest
from tokenizers import Tokenizer, models

from cohortsmith.llm import (
    count_tokens,
    jobs,
    pre_token_table,
    read_vocabulary,
    token_counts,
)
from cohortsmith.llm.token_counts import SPACE_MARKER, Trie
from tests.llm.corpora import make_edge_case_rows, read_texts_by_id, table
from tests.support import collect_as_dict


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return read_vocabulary(f"{tokenizer_dir}/{jobs.COUNTING_TOKENIZER}")


@pytest.fixture(scope="module")
def count(vocabulary):
    byte_fallback = [
        (f"<0x{byte:02X}>", min(vocabulary.values())) for byte in range(256)
    ]
    tokenizer = Tokenizer(
        models.Unigram([("<unk>", 0), *byte_fallback, *vocabulary.items()], 0, True)
    )
    return lambda text: text and sum(
        len(tokenizer.encode(SPACE_MARKER + w)) for w in text.split(" ")
    )


@pytest.mark.parametrize("bytes_per_trie", [2**24, 5000])
def test_token_counts_job_matches_reference(
    spark, small_dir, count, monkeypatch, bytes_per_trie
):
    monkeypatch.setattr(token_counts, "_BYTES_PER_TRIE", bytes_per_trie)
    expected = {
        doc_id: count(text) for doc_id, text in read_texts_by_id(small_dir).items()
    }
    assert (
        collect_as_dict(jobs.token_counts(spark, small_dir), "doc_id", "n_tokens")
        == expected
    )


def test_edge_case_rows_match_reference(odd_docs, no_docs, vocabulary, count):
    rows = count_tokens(odd_docs, vocabulary).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all(row.n_tokens == (count(row.text) or 0) for row in rows)
    assert count_tokens(no_docs, vocabulary).collect() == []


def test_pre_token_counts_sum_to_corpus_token_count(odd_docs, vocabulary, count):
    pre_tokens = pre_token_table(odd_docs, vocabulary).collect()
    expected_total = sum(count(text) or 0 for _, text in make_edge_case_rows())
    assert sum(row.occurrences * row.n_tokens for row in pre_tokens) == expected_total
    assert [row[1:3] for row in pre_tokens if row.pre_token == "again"] == [(500, 1)]


def test_selects_most_likely_segmentation_and_breaks_ties_by_longer_piece(spark):
    vocabulary = {SPACE_MARKER: -1.0, "a": -1.0, "b": -1.0, "ab": -5.0, "bb": -2.0}
    counts_df = count_tokens(
        table(spark, enumerate(["ab", "bb", "é", "a  b"])), vocabulary
    )
    actual = {row.text: row[-3:] for row in counts_df.collect()}
    assert actual == {
        "ab": (1, 3, -3),
        "bb": (1, 2, -3),
        "é": (1, 3, -16),
        "a  b": (3, 5, -5),
    }


def test_trie_stores_shared_prefix_once():
    trie = Trie.of(["car", "cart", "cat", "do"])
    assert (trie.letters, list(trie.depths)) == ("carttdo", [1, 2, 3, 4, 3, 1, 2])
    assert list(trie.is_terminal) == [0, 0, 1, 1, 1, 0, 1]

"""Test Lyndon arrays and periodic run detection against brute-force references."""

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortsmith.llm import jobs, longest_run, periodic_runs
from cohortsmith.llm.lyndon import find_runs, compute_lyndon_groups
from cohortsmith.llm.words import split_words
from tests.llm import plain
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    read_texts_by_id,
    table,
)

# Repeat substrings recursively to produce many overlapping and nested runs.
periodic_texts = st.recursive(
    st.text("abc", max_size=4),
    lambda children: st.lists(
        st.builds(str.__mul__, children, st.integers(1, 5)), max_size=4
    ).map("".join),
    max_leaves=8,
).filter(lambda text: len(text) < 400)


def expected_report_row(words):
    """Return the expected report row for a document with the given words."""
    runs = plain.find_periodic_runs(words)
    longest = max(runs, key=lambda run: run[1], default=None)
    summary = (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
    texts = "".join("%d,%d,%d\n" % run for run in runs), plain.collapse_runs(
        words, runs
    )
    return (
        len(runs),
        *summary,
        *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
    )


@settings(deadline=None, database=None, max_examples=300)
@given(periodic_texts | st.text("ab", max_size=40))
def test_grouping_finds_longest_lyndon_word_at_each_position(text):
    lengths, groups = compute_lyndon_groups(np.frombuffer(text.encode(), np.uint8))
    expected = [
        next(text[i:j] for j in range(i, len(text) + 1) if text[j:] < text[i:])
        for i in range(len(text))
    ]
    assert list(lengths) == list(map(len, expected))
    assert [word for _, word in sorted(set(zip(groups, expected)))] == sorted(
        set(expected)
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(periodic_texts, min_size=1, max_size=3),
    st.integers(3, 5),
    st.integers(1, 7),
)
def test_finds_all_runs_without_crossing_document_boundaries(
    texts, min_exponent, min_length
):
    words = split_words(pa.array([" ".join(text) for text in texts * 2]))
    assert list(zip(*find_runs(words, min_exponent, min_length))) == [
        (offset + start, length, period)
        for offset, text in zip(words.bounds, texts * 2)
        for start, length, period in plain.find_periodic_runs(
            list(text), min_exponent, min_length
        )
    ]


def test_periodic_runs_job_matches_reference(spark, small_dir):
    actual = {
        row[0]: row[1:] for row in jobs.repeating_stretches(spark, small_dir).collect()
    }
    assert actual == {
        i: expected_report_row(plain.words(text))
        for i, text in read_texts_by_id(small_dir).items()
    }
    assert any(row[0] for row in actual.values())


def test_edge_case_rows_preserve_columns_and_match_reference(spark, no_docs):
    rows = make_edge_case_rows() + [
        (20, f"Then {(generate_text('loop', 700) + ' no' * 7 + ' ') * 4}it ends")
    ]
    runs_df = periodic_runs(table(spark, rows))
    assert runs_df.columns == [*no_docs.drop("runs").columns, "runs", "collapsed_text"]
    assert Counter(row[:2] for row in runs_df.collect()) == Counter(rows)
    for row in runs_df.collect():
        expected = plain.find_periodic_runs(plain.words(row.text))
        assert row[-2:] == (
            expected,
            plain.collapse_runs(plain.words(row.text), expected),
        )
    assert periodic_runs(no_docs).collect() == []


def test_longest_run_breaks_ties_by_earliest_start(spark):
    docs = table(spark, [(1, "x " * 6 + "a b " * 4 + "y " * 8), (2, "a b " * 3 + "a")])
    result_df = longest_run(periodic_runs(docs)).select(
        "doc_id", "longest", "collapsed_text"
    )
    assert sorted(result_df.collect()) == [
        (1, (6, 8, 2), "x a b y"),
        (2, None, "a b a b a b a"),
    ]


def test_long_single_word_runs_avoid_quadratic_time():
    words = split_words(pa.array(["a " * 100_000 + "b " + "a " * 100_000]))
    assert list(zip(*find_runs(words, 4, 6))) == [
        (0, 100_000, 1),
        (100_001, 100_000, 1),
    ]


def test_rejects_min_exponent_below_three(no_docs):
    with pytest.raises(ValueError, match="three periods"):
        periodic_runs(no_docs, min_exponent=2)

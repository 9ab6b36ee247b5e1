"""Test winnowing fingerprints against a reference implementation and the detection guarantee."""

import pytest
from pyspark.sql.functions import lit

from cohortsmith.llm import fingerprint_text, likeness, shared_positions, winnow
from tests.llm import plain
from tests.llm.corpora import make_edge_case_rows, generate_text
from tests.support import frame


@pytest.mark.parametrize(("k", "window"), [(4, 8), (1, 1), (7, 3)])
def test_rolling_hash_fingerprints_match_reference(odd_docs, k, window):
    rows = odd_docs.select("text", winnow("text", k, window)).collect()
    assert len(rows) == len(make_edge_case_rows())
    for text, fingerprint in rows:
        assert list(map(tuple, fingerprint)) == plain.winnow(text, k, window)


def test_ties_select_rightmost_kgram(spark):
    [(positions,)] = (
        spark.range(1).select(winnow(lit("a " * 9), 2, 5)["position"]).collect()
    )
    assert positions == [4, 5, 6, 7]


def test_always_detects_shared_passage_at_guarantee_threshold(spark):
    rows = [
        (
            f"{generate_text(f'a{n}', n)} {generate_text(n, 11)} end",
            f"{generate_text(f'b{n}', 40)}, {generate_text(n, 11).upper()}",
        )
        for n in range(100)
    ]
    pairs_df = frame(spark, "a STRING, b STRING", rows)
    matches = pairs_df.select(shared_positions(winnow("a"), winnow("b"))).collect()
    for n, (positions,) in enumerate(matches):
        assert positions and all(left - n == right - 40 for left, right in positions)


def test_fingerprint_similarity_and_serialization(spark, no_docs):
    text = generate_text(0, 300)
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E64)))
    rows = [(text, text), (None, "?!"), (text, ""), (text, generate_text(1, 300))]
    rows.append((cjk_text, cjk_text[:50]))
    a, b = winnow("a"), winnow("b")
    pairs_df = frame(spark, "a STRING, b STRING", rows)
    similarities, serialized = zip(
        *pairs_df.select(likeness(a, b), fingerprint_text(a)).collect()
    )
    assert similarities[:4] == (1, 1, 0, 0) and 0.25 < similarities[4] < 0.7
    expected = ",".join(
        f"{position}:{hash_value % 2**64:X}"
        for position, hash_value in plain.winnow(text, 4, 8)
    )
    assert (
        serialized[:2] == (expected, "")
        and no_docs.select(winnow("text")).collect() == []
    )

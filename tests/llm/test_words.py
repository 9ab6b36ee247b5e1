"""Test that a slice of an Arrow batch gives the same results as a new array of the same texts."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortsmith.llm import convolution, minhash, quality
from cohortsmith.llm.words import split_words, batch_slices_by_bytes
from tests.llm import plain
from tests.llm.corpora import generate_text


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab é\t\n\x0b\x0c\r\x1c\xa0\0", max_size=12)), st.integers(1, 30)
)
def test_slices_cover_batch_and_preserve_words(texts, slice_bytes):
    batch, actual = pa.array(texts, pa.string()), []
    for row_slice in batch_slices_by_bytes(batch, slice_bytes):
        words = split_words(batch[row_slice])
        for codes in np.split(words.codes, words.bounds[1:-1]):
            actual.append(words.vocabulary.take(codes).to_pylist())
    assert actual == list(map(plain.words, texts))


@pytest.mark.parametrize(
    "compute",
    [
        lambda texts: minhash.compute_signatures(texts, minhash.JoinSettings()),
        lambda texts: convolution.encode_texts(texts, 64),
        lambda texts: quality.featurize(texts, pa.array([[1.0]] * len(texts)), 64),
    ],
    ids=["signatures", "layout", "features"],
)
def test_slice_with_nonzero_offset_matches_standalone_array(compute):
    texts = [generate_text(n, n % 9) for n in range(40)]
    sliced = pa.array(texts)[13:31]
    standalone = pa.array(texts[13:31])
    assert all(map(np.array_equal, compute(sliced), compute(standalone)))

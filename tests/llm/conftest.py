"""Small corpus fixtures shared by the corpus operator tests."""

import os
import zlib

import pandas as pd
import pytest

from tests.llm.corpora import make_edge_case_rows, generate_text, table


@pytest.fixture(scope="session")
def odd_docs(spark):
    return table(spark, make_edge_case_rows())


@pytest.fixture(scope="session")
def no_docs(spark):
    return table(spark, [])


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def labelled_dir(tmp_path_factory):
    """Write a corpus where even ids have a marker word and label 1, with held-out labels inverted."""
    data_dir = tmp_path_factory.mktemp("labelled")
    ids = range(240)
    texts = [f"{generate_text(i, 20)}{' blorg' * 10 * (i % 2 == 0)}" for i in ids]
    docs = pd.DataFrame(
        {"doc_id": ids, "text": texts, "lang": "en", "n_chars": map(len, texts)}
    )
    labels = [int((i % 2 == 0) != (zlib.crc32(b"%d" % i) % 3 == 1)) for i in ids]
    docs.to_parquet(data_dir / "documents.parquet")
    docs[["doc_id"]].assign(quality=labels, toxic=labels).to_parquet(
        data_dir / "labels.parquet"
    )
    return str(data_dir)

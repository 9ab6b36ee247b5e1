"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last preserve their input columns, whatever their names, and every stage accepts an empty
table. Null text is treated as empty. Every stage reads very long texts in full, so executors
need memory of about twenty times the longest text per core.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortsmith.llm import (
    PiiDetector,
    drop_leaks,
    drop_near_duplicates,
    pack,
    token_pieces,
)
from cohortsmith.llm.documents import settle
from cohortsmith.llm.jobs import (
    PACKING_TOKENIZER,
    train_quality_classifier,
    resolve_tokenizer_path,
)
from cohortsmith.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents in ``sf_dir`` and drop rows scoring below 0.5."""
    return train_quality_classifier(spark, sf_dir).keep_good(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster.

    Rows with a null id are dropped. Among rows that share an id, only the one with the
    lexicographically greatest text is considered.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item from the benchmark table in ``sf_dir``."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and update ``n_chars``. No rows are dropped."""
    return PiiDetector.fit(docs).redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 2,048-token sequence."""
    return pack(token_pieces(docs, resolve_tokenizer_path(PACKING_TOKENIZER)))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs

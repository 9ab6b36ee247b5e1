"""Document schema conventions and materialization helpers shared by the corpus operators.

A documents table has an integer ``doc_id`` and a string ``text``. Null text is always treated as
empty. Other columns are passed through or ignored, and an input column with the same name as an
output column is overwritten.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
    xxhash64,
)

from cohortsmith.functions.sql import quote_identifier
from cohortsmith.session import repartition_small_input
from cohortsmith.storage import materialize

BATCH_BYTES = 3 * 2**20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SHUFFLE_CLEANUP_LOCK = threading.Lock()
# Per session: the number of materializations in progress and the config value to restore.
_shuffle_cleanup_state: dict[SparkSession, tuple[int, str]] = {}


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with the replacement character."""
    return coalesce(make_valid_utf8(text), lit(""))


def pack_row_struct(df: DataFrame, *excluded: str) -> Column:
    """Pack all but the ``excluded`` columns into a struct to avoid collisions with temporary columns."""
    return struct(
        *(quote_identifier(name) for name in df.columns if name.lower() not in excluded)
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that compare documents with each other.

    Rows with a null id are dropped. Among rows that share an id, the one whose text sorts last is
    kept. Texts are shuffled only if there are duplicate ids.
    """
    docs_with_id = docs.filter("doc_id IS NOT NULL")
    if docs_with_id.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs_with_id
    row_struct = pack_row_struct(docs_with_id)
    selected_row = max_by(row_struct, struct("text", xxhash64(to_json(row_struct))))
    return docs_with_id.groupBy("doc_id").agg(selected_row.alias("row")).select("row.*")


def get_deduplicated_texts(docs: DataFrame) -> DataFrame:
    """Return the non-null ``doc_id`` and ``text`` columns after :func:`deduplicate_by_id`."""
    unique_docs = deduplicate_by_id(docs)
    return prepare_for_python_workers(
        unique_docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    )


def prepare_for_python_workers(docs: DataFrame) -> DataFrame:
    """Repartition small inputs across all cores and limit the Arrow batch size for Python workers.

    Each batch is held off-heap twice, in the executor and in the worker, and Spark's default limit
    of 64 MiB is meant for narrow rows. ``BATCH_BYTES`` is used unless the session sets a limit.
    """
    conf = docs.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
    return repartition_small_input(docs)


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and let Spark clean up its upstream shuffle files.

    Downstream steps then recover from the stored table if an executor is lost, and a job only
    needs enough disk for its largest step rather than for all of them.
    """
    with _enable_shuffle_cleanup(df.sparkSession):
        return materialize(df)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup. The last concurrent caller to exit restores the config."""
    with _SHUFFLE_CLEANUP_LOCK:
        ref_count, original_value = _shuffle_cleanup_state.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_CONF),
        )
        _shuffle_cleanup_state[spark] = ref_count + 1, original_value
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _SHUFFLE_CLEANUP_LOCK:
            ref_count, original_value = _shuffle_cleanup_state.pop(spark)
            if ref_count > 1:
                _shuffle_cleanup_state[spark] = ref_count - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)

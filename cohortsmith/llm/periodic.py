"""Detect and collapse periodic runs, in which a text repeats the same sequence of words.

These repetitions come from broken templates and generated text. A run is a maximal periodic span:
its smallest period does not extend to the word on either side. Rows are processed independently,
without a shuffle, in near-linear time in the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from cohortsmith.llm.documents import (
    prepare_for_python_workers,
    sanitize_text,
    pack_row_struct,
)
from cohortsmith.llm.lyndon import find_runs
from cohortsmith.llm.words import split_words, lengths_to_offsets, batch_slices_by_bytes

MIN_EXPONENT = 4
MIN_LENGTH = 6

_SLICE_BYTES = 2**18
_RESULT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed_text string"
)


def periodic_runs(
    docs: DataFrame, min_exponent: int = MIN_EXPONENT, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Add ``runs`` and ``collapsed_text`` columns.

    A run must span at least ``min_exponent`` periods and ``min_length`` words. Each has a
    ``start``, ``length`` and ``period`` measured in words. Runs are sorted by start and then period
    and may overlap or be nested. The collapsed text drops every word that falls after the first
    period of any run and joins the rest with single spaces. Words are split on whitespace and
    compared exactly.

    Rows are processed independently, including duplicates and rows with a null id. Input columns
    are preserved unless they share a name with an output column. Null or empty text has no runs and
    collapses to the empty string. Very long texts are searched in full, using about 300 bytes of
    memory per word. Empty input produces empty output.
    """
    if min_exponent < 3:
        raise ValueError(f"A run has at least three periods, not {min_exponent}")

    @arrow_udf(_RESULT_SCHEMA)
    def find_runs_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in batch_slices_by_bytes(texts, _SLICE_BYTES):
                yield _find_and_collapse_runs(
                    texts[row_slice], min_exponent, min_length
                )

    row_struct = pack_row_struct(docs, "runs", "collapsed_text").alias("row")
    return (
        prepare_for_python_workers(docs)
        .select(row_struct, find_runs_udf(sanitize_text()).alias("found"))
        .select("row.*", "found.*")
    )


def longest_run(runs_df: DataFrame) -> DataFrame:
    """Add ``longest``, the longest entry in ``runs`` or null if none. Ties go to the first entry."""
    index_expr = "int(array_position(runs.length, array_max(runs.length))) - 1"
    return runs_df.withColumn("longest", expr(f"get(runs, {index_expr})"))


def _find_and_collapse_runs(
    texts: pa.Array, min_exponent: int, min_length: int
) -> pa.Array:
    words = split_words(texts)
    start, length, period = find_runs(words, min_exponent, min_length)
    run_offsets = np.searchsorted(start, words.bounds)
    relative_start = start - np.repeat(words.bounds[:-1], np.diff(run_offsets))
    runs = pa.StructArray.from_arrays(
        [relative_start, length, period], ["start", "length", "period"]
    )

    drop_bounds = (start + period, start + length)
    start_counts, end_counts = (
        np.bincount(positions, minlength=len(words.codes) + 1)
        for positions in drop_bounds
    )
    keep_mask = (start_counts - end_counts).cumsum()[:-1] == 0
    kept_words = words.vocabulary.take(words.codes[keep_mask])
    words_per_text = pa.LargeListArray.from_arrays(
        lengths_to_offsets(keep_mask)[words.bounds], kept_words
    )
    collapsed_texts = pc.binary_join(words_per_text, pa.scalar(" ", kept_words.type))
    columns = [pa.ListArray.from_arrays(run_offsets, runs), collapsed_texts]
    return pa.StructArray.from_arrays(columns, ["runs", "collapsed_text"])

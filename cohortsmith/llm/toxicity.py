"""Score documents for toxicity with a convolutional network, and calibrate per-language thresholds."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from cohortsmith.functions.sql import (
    ROWS_THROUGH_CURRENT,
    aggregate,
    with_expressions,
    double_literal,
    over,
)
from cohortsmith.llm.convolution import predict, train
from cohortsmith.llm.documents import (
    prepare_for_python_workers,
    sanitize_text,
    pack_row_struct,
)
from cohortsmith.llm.learning import (
    SampleLimits,
    Weights,
    filter_valid_labels,
    labelled_sample,
)
from cohortsmith.llm.words import frugal, releasing_memory, batch_slices_by_bytes
from cohortsmith.operators.grouping import join_lookup

DEFAULT_THRESHOLD = 0.7

_SCORE_BINS = 100
_SLICE_BYTES = 2**20


@dataclass(frozen=True)
class ToxicityClassifier:
    """A trained convolutional network whose only input is the document text."""

    weights: Weights

    @classmethod
    @releasing_memory()
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SampleLimits(),
        num_buckets: int = 2**17,
        seed: int = 0,
    ) -> ToxicityClassifier:
        """Train on ``labels`` (``doc_id``, ``label``; 1 is toxic), sampled within ``limits``.

        With no labelled documents, every score is 0.5, which is below the default threshold.
        """
        sample = labelled_sample(docs, labels, limits)
        return cls(train(sample["text"], sample["label"].to_numpy(), num_buckets, seed))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability from 0 to 1 that any part of the text is toxic.

        Rows are scored independently, regardless of id, and keep their columns. A null text is
        scored as an empty string. A very long text is convolved in chunks, without truncation.
        Empty input returns no rows.
        """
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        @arrow_udf("double")
        @frugal
        def toxicity_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for row_slice in batch_slices_by_bytes(texts, _SLICE_BYTES):
                    yield pa.array(predict(broadcast_weights.value, texts[row_slice]))

        return prepare_for_python_workers(docs).withColumn(
            "score", toxicity_udf(sanitize_text())
        )


def calibrate(scored: DataFrame, labels: DataFrame, min_examples: int = 5) -> DataFrame:
    """Return the ``threshold`` for each ``lang`` that maximizes F1 over all its labelled rows.

    Scores are grouped into bins of width 0.01. The threshold lies midway between the lowest flagged
    bin and the next non-empty bin below it; ties go to the highest threshold. Languages with fewer
    than ``min_examples`` of either label are omitted. A null language forms its own group.
    """
    bin_expr = f"least(floor(score * {_SCORE_BINS}), {_SCORE_BINS - 1}) AS step"
    # Force a sort-merge join: both sides have a row per document, but compress so well that Spark
    # would broadcast one.
    valid_labels = filter_valid_labels(labels).hint("merge")
    labelled = scored.selectExpr("doc_id", "lang", bin_expr).join(
        valid_labels, "doc_id"
    )
    counts = aggregate(labelled, ["lang", "step"], toxic="sum(label)", rows="count(*)")
    lang_window = over(["lang"])
    running_window = over(["lang"], "step DESC", ROWS_THROUGH_CURRENT)
    lower_bin_expr = f"lead(step, 1, -1) {over(['lang'], 'step DESC')}"
    candidates = with_expressions(
        counts,
        f1=f"2 * sum(toxic) {running_window} / (sum(rows) {running_window} + sum(toxic) {lang_window})",
        threshold=f"(step + {lower_bin_expr} + 1) / {2 * _SCORE_BINS}",
        rarer=f"least(sum(toxic) {lang_window}, sum(rows - toxic) {lang_window})",
    )
    best_threshold_expr = "max_by(threshold, struct(f1, threshold))"
    return aggregate(
        candidates.filter(col("rarer") >= min_examples),
        ["lang"],
        threshold=best_threshold_expr,
    )


def flag_toxic(
    scored: DataFrame,
    thresholds: DataFrame,
    default_threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Add the ``threshold`` for each row's language, or the default, and a ``flagged`` column.

    A row is flagged if its score is greater than or equal to the threshold.
    """
    packed = scored.select(
        pack_row_struct(scored, "threshold", "flagged").alias("row"), "lang"
    )
    joined = join_lookup(packed, thresholds.select("lang", "threshold"), ["lang"])
    with_defaults = with_expressions(
        joined, threshold=f"coalesce(threshold, {double_literal(default_threshold)})"
    )
    return with_defaults.selectExpr(
        "row.*", "threshold", "row.score >= threshold AS flagged"
    )

"""Shared classifier training utilities: bounded sampling of labelled documents, and an optimiser."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, xxhash64

from cohortsmith.functions.sql import aggregate, quote_identifier
from cohortsmith.llm.documents import sanitize_text
from cohortsmith.llm.words import releasing_memory

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class SampleLimits:
    """Training sample limits: at most ``rows`` labelled texts and ``text_bytes`` of text in total."""

    rows: int = 10_000
    text_bytes: int = 48 * 2**20


@releasing_memory()
def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits,
    numbers: Sequence[str] = (),
) -> pa.RecordBatch:
    """Sample whole texts in a deterministic random order, with their ``label`` and ``numbers`` array.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1; other labels and null ids are ignored.
    Duplicate texts become one example with their mean label, so they cannot dominate the sample.
    """
    docs_df = docs.select(
        "doc_id",
        sanitize_text().alias("text"),
        to_double_array(numbers).alias("numbers"),
    )
    docs_df = docs_df.withColumn("draw", xxhash64("text"))
    sizes_df = docs_df.selectExpr("doc_id", "draw", "octet_length(text) AS size")
    aggregations = {"doc_id": "min(doc_id)", "size": "max(size)", "label": "avg(label)"}
    examples_df = aggregate(
        sizes_df.join(filter_valid_labels(labels), "doc_id"), ["draw"], **aggregations
    )
    candidates = examples_df.orderBy("draw").limit(limits.rows).toArrow()
    fits_budget = []
    remaining_bytes = limits.text_bytes
    for size in candidates["size"].to_pylist():
        fits_budget.append(size <= remaining_bytes)
        remaining_bytes -= size * fits_budget[-1]
    selected_df = docs.sparkSession.createDataFrame(
        candidates.filter(pa.array(fits_budget, pa.bool_()))
    )
    joined_df = docs_df.join(broadcast(selected_df), ["doc_id", "draw"])
    sample = aggregate(
        joined_df, ["draw", "label", "text"], numbers="min(numbers)"
    ).toArrow()
    sample = pa.record_batch(
        [column.combine_chunks() for column in sample], sample.column_names
    )
    return sample.sort_by("draw")


def filter_valid_labels(labels: DataFrame) -> DataFrame:
    """Return the rows of ``labels`` whose label, cast to an integer, is 0 or 1."""
    return labels.selectExpr("doc_id", "int(label) AS label").filter("label IN (0, 1)")


def to_double_array(columns: Sequence[str]) -> Column:
    """Combine numeric columns into one array of doubles."""
    return array(
        *(col(quote_identifier(name)).cast("double") for name in columns)
    ).cast("array<double>")


def get_minibatch_slices(n_rows: int, batch_size: int) -> list[slice]:
    """Split a sample into slices of nearly equal length, each with at most ``batch_size`` rows."""
    n_batches = -(-n_rows // batch_size)
    return [
        slice(i * n_rows // n_batches, (i + 1) * n_rows // n_batches)
        for i in range(n_batches)
    ]


def iter_shuffled_batch_indices(
    n_batches: int, min_steps: int, rng: np.random.Generator
) -> Iterator[int]:
    """Yield batch indices, reshuffled each epoch, for at least two epochs and ``min_steps`` steps."""
    for _ in range(max(2, -(-min_steps // max(n_batches, 1)))):
        yield from rng.permutation(n_batches)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(np.asarray(log_odds, float) / 2)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015) with decoupled weight decay per named parameter."""

    def __init__(
        self, weights: Weights, rate: float, decay: dict[str, float | np.ndarray]
    ) -> None:
        self.weights = weights
        self.rate = rate
        self.decay = decay
        self.moments: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        self.steps = 0

    def step(self, gradients: Weights) -> None:
        """Apply one in-place update to the weights named in ``gradients``."""
        self.steps += 1
        step_size = self.rate * (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            mean, mean_square = self.moments.get(name, (0.0, 0.0))
            mean = 0.9 * mean + 0.1 * gradient
            mean_square = 0.999 * mean_square + 0.001 * gradient**2
            self.moments[name] = mean, mean_square
            self.weights[name] *= 1 - self.rate * self.decay.get(name, 0.0)
            self.weights[name] -= step_size * mean / (np.sqrt(mean_square) + 1e-4)

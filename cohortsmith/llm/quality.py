"""Score document quality with a factorisation machine (Rendle, 2010).

Each feature (hashed words, structural text statistics and numeric metadata) has a linear weight and
a latent vector, and pairwise interactions are dot products of those vectors. The identity
``sum(a * b over pairs) = (sum(a)**2 - sum(a**2)) / 2`` gives all interactions in a single pass.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from cohortsmith.llm.documents import prepare_for_python_workers, sanitize_text
from cohortsmith.llm.learning import (
    Adam,
    SampleLimits,
    Weights,
    to_double_array,
    labelled_sample,
    get_minibatch_slices,
    sigmoid,
    iter_shuffled_batch_indices,
)
from cohortsmith.llm.words import (
    TokenizedTexts,
    frugal,
    releasing_memory,
    find_run_starts,
    split_words,
    batch_slices_by_bytes,
    rolling_hashes,
)

KEEP_THRESHOLD = 0.5

_BATCH_ROWS = 64
_TRAIN_STEPS = 200
_MAX_Z_SCORE = 6.0
# Character classes whose relative frequencies in a text are used as structural features.
_CHARACTER_CLASSES = (string.ascii_uppercase, string.digits, ".", ",", "!?", "\n", " ")


class Features(NamedTuple):
    """Sparse hashed-word features in COO format and a dense matrix of statistics and metadata."""

    row: np.ndarray
    bucket: np.ndarray
    value: np.ndarray
    dense: np.ndarray

    def narrowed(self) -> Features:
        """Downcast the index arrays to the smallest dtypes that fit, to save memory."""
        row, bucket = (x.astype(np.min_scalar_type(x.max(initial=0))) for x in self[:2])
        return self._replace(row=row, bucket=bucket)


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted factorisation machine and the names of its numeric ``metadata`` input columns."""

    weights: Weights
    metadata: tuple[str, ...] = ()

    @classmethod
    @releasing_memory()
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = (),
        limits: SampleLimits = SampleLimits(),
        num_buckets: int = 2**16,
        rank: int = 4,
        seed: int = 0,
    ) -> QualityClassifier:
        """Fit to ``labels`` (``doc_id``, ``label``; 1 is good) on a sample bounded by ``limits``.

        With no labelled documents, every score is 0.5, so no document is rejected.
        """
        sample = labelled_sample(docs, labels, limits, metadata)
        return cls(
            train(sample, len(metadata), num_buckets, rank, seed), tuple(metadata)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability from 0 to 1 that the document is high quality.

        Rows are scored independently, regardless of id, and input columns are preserved. Null text
        is treated as empty, and null or non-finite metadata is imputed with the training sample
        mean. Very long texts are scored in full, using about twenty times their size in memory.
        Empty input produces empty output.
        """
        return prepare_for_python_workers(docs).withColumn("score", self._score(docs))

    def keep_good(
        self, docs: DataFrame, threshold: float = KEEP_THRESHOLD
    ) -> DataFrame:
        """Filter to rows scoring at least ``threshold``, without adding any columns."""
        return prepare_for_python_workers(docs).filter(self._score(docs) >= threshold)

    def _score(self, docs: DataFrame) -> Column:
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        @arrow_udf("double")
        @frugal
        def score_udf(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            weights = broadcast_weights.value
            for texts, metadata_values in batches:
                for row_slice in batch_slices_by_bytes(texts):
                    features = featurize(
                        texts[row_slice],
                        metadata_values[row_slice],
                        weights["words"].shape[1],
                    )
                    yield pa.array(sigmoid(forward(weights, features)[0]))

        return score_udf(sanitize_text(), to_double_array(self.metadata))


def featurize(texts: pa.Array, metadata_values: pa.Array, num_buckets: int) -> Features:
    """Extract features, weighting each word by the square root of its relative term frequency."""
    words = split_words(texts).bare()
    hashes = words.hashes()
    num_words = np.maximum(words.counts, 1)
    row, word_hash, count = _count_distinct_hashes(words, hashes)
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, row, count - 1)
    bigram_hashes = rolling_hashes(hashes, 2)
    bigram_hashes[words.bounds[1:][words.counts > 0] - 1] = 0
    class_counts = _count_character_classes(texts)
    num_bytes = np.maximum(class_counts.sum(axis=1), 1)
    metadata = (
        metadata_values.flatten().to_numpy(zero_copy_only=False).reshape(len(texts), -1)
    )
    dense = [
        np.log(num_words),
        np.log(num_bytes / num_words),
        np.bincount(row, minlength=len(texts)) / num_words,
        np.bincount(
            _count_distinct_hashes(words, bigram_hashes)[0], minlength=len(texts)
        )
        / num_words,
        max_repeats / num_words,
        np.sqrt(class_counts / num_bytes[:, None]),
        np.arcsinh(metadata),
    ]
    return Features(
        row,
        word_hash % num_buckets,
        np.sqrt(count / num_words[row]),
        np.column_stack(dense),
    )


def forward(weights: Weights, features: Features) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's log odds and the weighted feature sums used to compute them.

    In the ``words`` and ``dense`` matrices, row 0 holds linear weights and the rest latent factors.
    """
    row, bucket, value, _ = features
    dense = standardize(weights, features.dense)
    terms = weights["words"][:, bucket] * value
    sums = weights["dense"] @ dense.T + [
        np.bincount(row, term, len(dense)) for term in terms
    ]
    sum_of_squares = dense**2 @ (weights["dense"][1:] ** 2).sum(axis=0)
    sum_of_squares += np.bincount(row, (terms[1:] ** 2).sum(axis=0), len(dense))
    return (
        weights["bias"] + sums[0] + ((sums[1:] ** 2).sum(axis=0) - sum_of_squares) / 2,
        sums,
    )


def compute_gradients(
    weights: Weights, features: Features, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean logistic loss."""
    row, bucket, value, _ = features
    dense = standardize(weights, features.dense)
    num_buckets = weights["words"].shape[1]
    log_odds, sums = forward(weights, features)
    error = (sigmoid(log_odds) - labels) / len(labels)
    grad_sums = np.vstack([error, error * sums[1:]])
    grad_dense = grad_sums @ dense
    grad_dense[1:] -= weights["dense"][1:] * (error @ dense**2)
    grad_words = np.array(
        [np.bincount(bucket, grad[row] * value, num_buckets) for grad in grad_sums],
        np.float32,
    )
    grad_words[1:] -= weights["words"][1:] * np.bincount(
        bucket, error[row] * value**2, num_buckets
    )
    return {"bias": error.sum(keepdims=True), "dense": grad_dense, "words": grad_words}


def standardize(weights: Weights, dense: np.ndarray) -> np.ndarray:
    """Convert dense features to clipped z-scores, imputing missing values with the sample mean."""
    z_scores = (dense - weights["mean"]) / weights["spread"]
    return np.where(
        np.isfinite(z_scores), np.clip(z_scores, -_MAX_Z_SCORE, _MAX_Z_SCORE), 0.0
    )


def train(
    sample: pa.RecordBatch, num_metadata: int, num_buckets: int, rank: int, seed: int
) -> Weights:
    """Train a factorisation machine on a sample from :func:`labelled_sample`."""
    rng = np.random.default_rng(seed)
    labels = sample["label"].to_numpy()
    batch_slices = get_minibatch_slices(len(sample), _BATCH_ROWS)
    texts = sample["text"]
    metadata_values = sample["numbers"]
    batches = [
        featurize(texts[row_slice], metadata_values[row_slice], num_buckets).narrowed()
        for row_slice in batch_slices
    ]
    fallback_batch = featurize(
        pa.array([""]), pa.array([[0.0] * num_metadata], pa.list_(pa.float64())), 1
    )
    masked_dense = np.ma.masked_invalid(
        np.vstack([batch.dense for batch in batches or [fallback_batch]])
    )
    weights = {
        "mean": masked_dense.mean(axis=0).filled(0.0),
        "spread": np.maximum(masked_dense.std(axis=0).filled(1.0), 0.05),
        "bias": np.zeros(1),
        "dense": rng.normal(
            0, 0.03 if batches else 0, (rank + 1, masked_dense.shape[1])
        ),
        "words": np.zeros((rank + 1, num_buckets), np.float32),
    }
    # Interaction terms grow quadratically with outlier features, so they get the most weight decay.
    decay = np.array([[0.02], *[[3.0]] * rank])
    optimiser = Adam(weights, rate=0.03, decay={"dense": decay, "words": decay + 1})
    for index in iter_shuffled_batch_indices(len(batches), _TRAIN_STEPS, rng):
        optimiser.step(
            compute_gradients(weights, batches[index], labels[batch_slices[index]])
        )
    return weights


def _count_distinct_hashes(
    words: TokenizedTexts, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, high 32 bits and count of each distinct hash in each text."""
    keys = np.sort(words.owners << 32 | (hashes >> 32).view(np.int64))
    starts = find_run_starts(keys)
    return (
        keys[starts] >> 32,
        keys[starts] & (2**32 - 1),
        np.diff(starts, append=len(keys)),
    )


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    """Count each text's bytes by character class, plus other punctuation and everything else."""
    byte_to_class = np.full(256, len(_CHARACTER_CLASSES) + 1)
    byte_to_class[list(string.punctuation.encode())] = len(_CHARACTER_CLASSES)
    for index, chars in enumerate(_CHARACTER_CLASSES):
        byte_to_class[list(chars.encode())] = index
    encoded_texts = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    byte_counts = np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in encoded_texts
        ]
    )
    return byte_counts @ np.eye(byte_to_class.max() + 1, dtype=np.int64)[byte_to_class]

"""A convolutional network over hashed word embeddings (Kim, 2014), in NumPy.

Each word is looked up in two hashed embedding tables, so that a collision in one does not make two
words identical. Its prefixes are looked up in two more, so that inflected forms share parameters.
The word's embedding is the sum of these rows. Filters of several widths are convolved over the
whole text, followed by global max pooling.

Embeddings are initialised to zero and trained with sparse updates to the rows that a batch uses.
Hard max pooling propagates gradients only to the few words at the maxima, and would rarely reach an
informative one. Training therefore starts with log-mean-exp pooling, which gives every word a
gradient, and anneals it to the hard maximum.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortsmith.llm.learning import (
    Adam,
    Weights,
    get_minibatch_slices,
    sigmoid,
    iter_shuffled_batch_indices,
)
from cohortsmith.llm.words import ranges, split_words, lengths_to_offsets

KERNEL_WIDTHS = (1, 2, 3)
EMBEDDING_DIM = 8

_STEM_LENGTHS = (5, 7)
_NUM_EMBEDDING_TABLES = 2 + len(_STEM_LENGTHS)
_FILTERS_PER_WIDTH = 4
_INFERENCE_CHUNK_SIZE = 2**14

_BATCH_ROWS = 48
_TRAIN_STEPS = 300
_SOFT_POOLING_FRACTION = 0.8
_FINAL_SHARPNESS = 8.0
_LAYER_LEARNING_RATE = 0.01
_EMBEDDING_LEARNING_RATE = 0.1
_EMBEDDING_EPSILON = 1e-3


class EncodedTexts(NamedTuple):
    """Texts concatenated into one token sequence, padded so that no filter spans two texts.

    ``rows`` holds each distinct word's row index in every embedding table. ``line`` holds the token
    ID at each position, or -1 for padding. The windows of text ``i`` start at offset ``starts[i]``.
    """

    rows: np.ndarray
    line: np.ndarray
    starts: np.ndarray


def encode_texts(texts: pa.Array, num_buckets: int) -> EncodedTexts:
    """Hash the words of ``texts`` into ``num_buckets`` per table, ignoring case and punctuation."""
    words = split_words(texts).bare()
    padding = max(KERNEL_WIDTHS) - 1
    distinct_words = words._replace(codes=np.arange(len(words.vocabulary)))
    stems = (
        pc.utf8_slice_codeunits(words.vocabulary, 0, length) for length in _STEM_LENGTHS
    )
    stem_hashes = (
        distinct_words._replace(vocabulary=stem).hashes().astype(np.uint32)
        for stem in stems
    )
    hashes = np.column_stack(
        [distinct_words.hashes().view(np.uint32).reshape(-1, 2), *stem_hashes]
    )
    embedding_rows = (hashes % num_buckets).view(np.int32) + np.arange(
        _NUM_EMBEDDING_TABLES, dtype=np.int32
    ) * num_buckets
    starts = lengths_to_offsets(words.counts + padding)
    token_ids = np.full(starts[-1] + padding, -1, np.int32)
    token_ids[ranges(starts[:-1] + padding, words.counts)] = words.codes
    return EncodedTexts(embedding_rows, token_ids, starts)


def predict(weights: Weights, texts: pa.Array) -> np.ndarray:
    """Return the probability of label 1 for each text, convolving in chunks to bound memory use."""
    embedding_rows, token_ids, starts = encode_texts(
        texts, len(weights["embeddings"]) // _NUM_EMBEDDING_TABLES
    )
    vectors = _lookup_embeddings(weights, embedding_rows)
    pooled = np.full((len(weights["filters"]), len(texts)), -np.inf, vectors.dtype)
    for chunk_start in range(0, starts[-1], _INFERENCE_CHUNK_SIZE):
        windows = _build_sliding_windows(
            vectors,
            token_ids[
                chunk_start : chunk_start
                + _INFERENCE_CHUNK_SIZE
                + max(KERNEL_WIDTHS)
                - 1
            ],
        )
        text_slice = slice(
            starts.searchsorted(chunk_start + 1) - 1,
            starts.searchsorted(chunk_start + len(windows)),
        )
        local_starts = np.maximum(starts[text_slice] - chunk_start, 0)
        chunk_maxima = np.maximum.reduceat(
            weights["filters"] @ windows.T, local_starts, axis=1
        )
        pooled[:, text_slice] = np.maximum(pooled[:, text_slice], chunk_maxima)
    return sigmoid(_compute_logits(weights, _apply_relu(weights, pooled)))


def compute_gradients(
    weights: Weights,
    encoded: EncodedTexts,
    labels: np.ndarray,
    sharpness: float = np.inf,
) -> tuple[Weights, np.ndarray, np.ndarray]:
    """Compute the gradients of the mean logistic loss.

    Return the layer gradients, the indices of the embedding rows used, and those rows' gradients.
    A finite ``sharpness`` uses log-mean-exp pooling instead of the hard maximum.
    """
    embedding_rows, token_ids, starts = encoded
    windows = _build_sliding_windows(
        _lookup_embeddings(weights, embedding_rows), token_ids
    )
    pooled, pool_weights = _max_pool(weights["filters"] @ windows.T, starts, sharpness)
    hidden = _apply_relu(weights, pooled)
    logit_grads = (
        (sigmoid(_compute_logits(weights, hidden)) - labels) / len(labels)
    ).astype(hidden.dtype)
    pooled_grads = logit_grads * weights["output"][:, None] * (hidden > 0)
    feature_map_grads = pool_weights * np.repeat(pooled_grads, np.diff(starts), axis=1)
    layer_grads = {
        "filters": feature_map_grads @ windows * _build_filter_masks(),
        "offsets": pooled_grads.sum(axis=1),
        "output": hidden @ logit_grads,
        "bias": logit_grads.sum(keepdims=True),
    }
    token_grads = np.zeros((EMBEDDING_DIM, len(token_ids)), hidden.dtype)
    for shift, grad in enumerate(
        np.split(weights["filters"].T @ feature_map_grads, max(KERNEL_WIDTHS))
    ):
        token_grads[:, shift : shift + len(windows)] += grad
    used_rows, inverse_indices = np.unique(embedding_rows.ravel(), return_inverse=True)
    word_grads = (
        np.bincount(token_ids + 1, grad, len(embedding_rows) + 1)[1:]
        for grad in token_grads
    )
    row_grads = [
        np.bincount(inverse_indices, grad.repeat(_NUM_EMBEDDING_TABLES), len(used_rows))
        for grad in word_grads
    ]
    return layer_grads, used_rows, np.transpose(row_grads)


def train(texts: pa.Array, labels: np.ndarray, num_buckets: int, seed: int) -> Weights:
    """Train the network. With no training examples, it predicts 0.5 for every text."""
    rng = np.random.default_rng(seed)
    batch_slices = get_minibatch_slices(len(labels), _BATCH_ROWS)
    batches = [
        (encode_texts(texts[batch_slice], num_buckets), labels[batch_slice])
        for batch_slice in batch_slices
    ]
    weights = _init_weights(num_buckets, (labels.sum() + 1) / (len(labels) + 2), rng)
    optimiser = Adam(weights, _LAYER_LEARNING_RATE, {"filters": 0.1})
    embeddings = weights["embeddings"]
    batch_order = list(iter_shuffled_batch_indices(len(batches), _TRAIN_STEPS, rng))
    squared_grad_sums = np.zeros(len(embeddings))
    for step, batch_index in enumerate(batch_order):
        progress = step / (_SOFT_POOLING_FRACTION * len(batch_order))
        sharpness = _FINAL_SHARPNESS**progress if progress < 1 else np.inf
        layer_grads, used_rows, row_grads = compute_gradients(
            weights, *batches[batch_index], sharpness
        )
        optimiser.step(layer_grads)
        # Use row-wise Adagrad so that frequent words do not dominate rare ones.
        squared_grad_sums[used_rows] += np.square(row_grads).sum(axis=1)
        learning_rates = _EMBEDDING_LEARNING_RATE / (
            np.sqrt(squared_grad_sums[used_rows]) + _EMBEDDING_EPSILON
        )
        embeddings[used_rows] -= learning_rates[:, None] * row_grads
    return weights


def _init_weights(
    num_buckets: int, base_rate: float, rng: np.random.Generator
) -> Weights:
    """Create zero embeddings and random filters that predict ``base_rate`` for every text."""
    masks = _build_filter_masks()
    filters = rng.normal(1, 1, masks.shape) * masks
    output_weights = np.full(len(masks), 0.25)
    weights = {
        "embeddings": np.zeros(
            (_NUM_EMBEDDING_TABLES * num_buckets, EMBEDDING_DIM), np.float32
        ),
        "filters": filters / np.linalg.norm(filters, axis=1, keepdims=True),
        "offsets": np.ones(len(masks)),
        "output": output_weights,
        "bias": np.log([base_rate / (1 - base_rate)]) - output_weights.sum(),
    }
    return {name: np.asarray(values, np.float32) for name, values in weights.items()}


def _build_filter_masks() -> np.ndarray:
    """Return a boolean mask per filter, marking the inputs of the widest window that it reads."""
    widths = np.repeat(KERNEL_WIDTHS, _FILTERS_PER_WIDTH)
    return np.repeat(
        np.arange(max(KERNEL_WIDTHS)) < widths[:, None], EMBEDDING_DIM, axis=1
    )


def _lookup_embeddings(weights: Weights, embedding_rows: np.ndarray) -> np.ndarray:
    """Return the embedding of each distinct word, followed by a zero vector for padding."""
    vectors = np.zeros(
        (len(embedding_rows) + 1, EMBEDDING_DIM), weights["embeddings"].dtype
    )
    for table_rows in embedding_rows.T:
        vectors[:-1] += weights["embeddings"].take(table_rows, axis=0)
    return vectors


def _build_sliding_windows(vectors: np.ndarray, token_ids: np.ndarray) -> np.ndarray:
    flattened = vectors.take(token_ids, axis=0).ravel()
    window_size = max(KERNEL_WIDTHS) * EMBEDDING_DIM
    return np.lib.stride_tricks.sliding_window_view(flattened, window_size)[
        ::EMBEDDING_DIM
    ].copy()


def _max_pool(
    feature_maps: np.ndarray, starts: np.ndarray, sharpness: float
) -> tuple[np.ndarray, ...]:
    """Return each filter's hard or smooth maximum per text, and each window's pooling weight."""
    window_counts = np.diff(starts)
    maxima = np.maximum.reduceat(feature_maps, starts[:-1], axis=1)
    shifted = feature_maps - np.repeat(maxima, window_counts, axis=1)
    if np.isinf(sharpness):
        pool_weights = (shifted == 0).astype(shifted.dtype)
    else:
        pool_weights = np.exp(np.maximum(sharpness * shifted, -30))
    weight_sums = np.add.reduceat(pool_weights, starts[:-1], axis=1)
    pooled = maxima + (np.log(weight_sums / window_counts) / sharpness).astype(
        maxima.dtype
    )
    return pooled, pool_weights / np.repeat(weight_sums, window_counts, axis=1)


def _apply_relu(weights: Weights, pooled: np.ndarray) -> np.ndarray:
    return np.maximum(pooled + weights["offsets"][:, None], 0)


def _compute_logits(weights: Weights, hidden: np.ndarray) -> np.ndarray:
    return weights["output"].astype(float) @ hidden + weights["bias"]

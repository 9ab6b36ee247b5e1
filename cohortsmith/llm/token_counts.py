"""Count tokens under a unigram model (Kudo, 2018), using a trie to share work between words.

The best segmentation of a prefix does not depend on what follows it. Each task therefore inserts
its distinct pre-tokens into a trie and computes the forward score once per node, and each terminal
node stores the token count of its pre-token. A document's count is a sum of lookups, so no text
is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, count, explode, split
from sentencepiece import SentencePieceProcessor

from cohortsmith.llm.documents import sanitize_text, pack_row_struct
from cohortsmith.llm.words import ranges, batch_slices_by_bytes
from cohortsmith.session import repartition_small_input

# The character that represents a space in a SentencePiece vocabulary.
SPACE_MARKER = "▁"

_RESULT_FIELDS = ("n_pre_tokens", "n_tokens", "log_probability")
_UNKNOWN_PENALTY = 10.0
_BYTES_PER_TRIE = 16 * 2**20


class Trie(NamedTuple):
    """Trie nodes in depth-first order; a node's parent is the closest preceding shallower node."""

    letters: str
    depths: np.ndarray
    is_terminal: np.ndarray

    @classmethod
    def of(cls, words: Iterable[str]) -> Trie:
        """Build a trie from sorted, distinct, non-empty words, adding one branch per word."""
        prefix_lengths = []
        suffixes = []
        previous_word = ""
        for word in words:
            prefix_length = 0
            for previous_char, char in zip(previous_word, word):
                if previous_char != char:
                    break
                prefix_length += 1
            prefix_lengths.append(prefix_length)
            suffixes.append(word[prefix_length:])
            previous_word = word
        suffix_lengths = np.fromiter(map(len, suffixes), np.int64, len(suffixes))
        is_terminal = np.zeros(suffix_lengths.sum(), bool)
        is_terminal[np.cumsum(suffix_lengths) - 1] = True
        return cls(
            "".join(suffixes),
            ranges(np.array(prefix_lengths, np.int64) + 1, suffix_lengths),
            is_terminal,
        )


def read_vocabulary(path: str) -> dict[str, float]:
    """Read the log probability of each non-special piece from a SentencePiece model file.

    A unigram model stores log probabilities directly. A BPE model only ranks its pieces by
    frequency, so its probabilities are estimated from the ranks using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        i
        for i in range(model.vocab_size())
        if not any(check(i) for check in special_checks)
    ]
    scores = np.array([model.get_score(i) for i in ids])
    if (scores == np.round(scores)).all():
        weights = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(weights / weights.sum())
    return dict(zip(model.id_to_piece(ids), scores.tolist()))


def count_tokens(docs: DataFrame, vocabulary: Mapping[str, float]) -> DataFrame:
    """Add ``n_pre_tokens``, plus ``n_tokens`` and ``log_probability`` of the best segmentation.

    ``vocabulary`` maps pieces to log probabilities. A pre-token starts at the beginning of the
    text and at every space. An out-of-vocabulary character counts as one token per UTF-8 byte, and
    ties between segmentations are broken in favor of the longer last piece. A null or empty text
    has no tokens. Rows are counted independently, regardless of id, and keep their columns. A very
    long text is processed whole, in a single trie. Empty input returns no rows.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(dict(vocabulary))

    @arrow_udf("n_pre_tokens long, n_tokens long, log_probability double")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        match_pieces = _build_piece_matcher(broadcast_vocabulary.value)
        for texts in batches:
            for row_slice in batch_slices_by_bytes(texts, _BYTES_PER_TRIE):
                yield _count_tokens(texts[row_slice], match_pieces)

    columns = pack_row_struct(docs, *_RESULT_FIELDS).alias("row"), count_tokens_udf(
        sanitize_text()
    ).alias("counts")
    return repartition_small_input(docs).select(*columns).select("row.*", "counts.*")


def pre_token_table(docs: DataFrame, vocabulary: Mapping[str, float]) -> DataFrame:
    """Return each distinct ``pre_token`` in the corpus with its number of ``occurrences``.

    Pre-tokens omit the leading space, and have ``n_tokens`` and ``log_probability`` as in
    :func:`count_tokens`. They are range-partitioned, so each task scores a subtree of the trie.
    """
    non_empty_docs = docs.filter(sanitize_text() != "")
    pre_tokens = non_empty_docs.select(
        explode(split(sanitize_text(), " ")).alias("pre_token")
    )
    counts = pre_tokens.groupBy("pre_token").agg(count("*").alias("occurrences"))
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(dict(vocabulary))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match_pieces = _build_piece_matcher(broadcast_vocabulary.value)
        for batch in batches:
            trie = Trie.of(
                SPACE_MARKER + word for word in batch["pre_token"].to_pylist()
            )
            columns = [*batch.columns, *_run_forward_pass(trie, match_pieces)]
            yield pa.record_batch(columns, [*batch.column_names, *_RESULT_FIELDS[1:]])

    sorted_counts = counts.repartitionByRange("pre_token").sortWithinPartitions(
        "pre_token"
    )
    schema = "pre_token string, occurrences long, n_tokens long, log_probability double"
    return sorted_counts.mapInArrow(score_batches, schema)


def _count_tokens(texts: pa.Array, match_pieces: Callable) -> pa.StructArray:
    non_empty_rows = np.flatnonzero(pc.binary_length(texts).to_numpy())
    pre_tokens = pc.split_pattern(texts.take(non_empty_rows), " ")
    encoded = pre_tokens.flatten().dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    distinct_words = encoded.dictionary.take(order).to_numpy(zero_copy_only=False)
    word_stats = np.empty((2, len(order)))
    word_stats[:, order] = _run_forward_pass(
        Trie.of(SPACE_MARKER + word for word in distinct_words), match_pieces
    )
    row_indices = non_empty_rows[pc.list_parent_indices(pre_tokens).to_numpy()]
    codes = encoded.indices.to_numpy()
    token_counts, scores = (
        np.bincount(row_indices, values[codes], len(texts)) for values in word_stats
    )
    totals = [
        np.bincount(row_indices, minlength=len(texts)),
        token_counts.astype(int),
        scores.astype(float),
    ]
    return pa.StructArray.from_arrays(totals, _RESULT_FIELDS)


def _run_forward_pass(
    trie: Trie, match_pieces: Callable
) -> tuple[list[int], list[float]]:
    """Return the token count and the Viterbi forward score at each terminal node.

    ``states``, ``scores`` and ``counts`` are indexed by depth, from the root to the current node.
    """
    height = int(trie.depths.max(initial=0)) + 1
    states = [""] * height
    scores = [0.0] * height
    counts = [0] * height
    terminal_counts, terminal_scores = [], []
    for char, depth, is_terminal in zip(
        trie.letters, trie.depths.data, trie.is_terminal.data
    ):
        states[depth], matches = match_pieces(states[depth - 1], char)
        best_score = -math.inf
        for length, score, n_tokens in matches:
            score += scores[depth - length]
            if score > best_score:
                best_score, counts[depth] = score, counts[depth - length] + n_tokens
        scores[depth] = best_score
        if is_terminal:
            terminal_counts.append(counts[depth])
            terminal_scores.append(best_score)
    return terminal_counts, terminal_scores


def _build_piece_matcher(vocabulary: Mapping[str, float]) -> Callable:
    """Build a function mapping a state and character to the next state and the pieces ending there.

    The state is the longest suffix of the input that is a prefix of some piece. Each matched piece
    is returned as a tuple of its length, score and token count.
    """
    prefixes = {piece[:end] for piece in vocabulary for end in range(1, len(piece) + 1)}
    unknown_score = min(vocabulary.values(), default=0.0) - _UNKNOWN_PENALTY

    @lru_cache(maxsize=2**17)
    def match_pieces(state: str, char: str) -> tuple[str, list[tuple[int, float, int]]]:
        suffixes = [state[start:] + char for start in range(len(state) + 1)]
        matches = [
            (len(piece), vocabulary[piece], 1)
            for piece in suffixes
            if piece in vocabulary
        ]
        if char not in vocabulary:
            matches.append((1, unknown_score, len(char.encode())))
        return next((suffix for suffix in suffixes if suffix in prefixes), ""), matches

    return match_pieces

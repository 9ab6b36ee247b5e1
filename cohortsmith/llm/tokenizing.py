"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer, pre_tokenizers

from cohortsmith.llm.documents import prepare_for_python_workers, sanitize_text
from cohortsmith.llm.words import (
    TokenizedTexts,
    to_binary_array,
    frugal,
    get_list_offsets,
    ranges,
    split_words,
    lengths_to_offsets,
    split_into_chunks,
    batch_slices_by_bytes,
)

SEQUENCE_LENGTH = 2048
ID_TYPE = np.dtype("<u4")
WORKER_BYTES = 72 * 2**20

# Two thirds of a worker's memory go to encoding, which needs this many bytes per byte of text.
# The rest goes to the word cache, which is temporarily duplicated while entries are added.
_BYTES_PER_TEXT_BYTE = 16
_WORDS_PER_CALL = 256
# A rare token inserted between words, to locate word boundaries in the ids of a batched call.
_SEPARATOR = "`"
_END_OF_WORD_SUFFIX = "</w>"

# Tokenizer pipeline steps under which it is safe to encode the words of :func:`_normalize_words`.
_LOWERCASE_NORMALIZER = {"type": "Lowercase"}
_WORD_SAFE_NORMALIZERS = (
    _LOWERCASE_NORMALIZER,
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL_OPTIONS = {
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": False,
}
# Words of lowercase Latin letters, which the steps above neither change nor split.
_SIMPLE_WORD_PATTERN = "^[a-zß-öø-ÿ]+$"
_SAFE_SPECIAL_TOKEN_PATTERN = re.compile(r"<\|[a-z]+\|>")


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_token_id: int = 0,
    worker_bytes: int = WORKER_BYTES,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id`` and split after every ``sequence_length`` ids.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file, which is only read on the driver. The
    result has ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids``, which holds
    little-endian unsigned 32-bit integers. Rows are processed independently, including duplicates
    and rows with a null id, and a null or empty text yields just ``eos_token_id``. Other columns
    are ignored, and empty input returns no rows.

    In addition to the tokenizer and the input batch, a Python worker uses about ``worker_bytes``
    of memory; a lower budget only means fewer cached words. A very long text is encoded in chunks
    if the tokenizer passes :func:`supports_per_word_encoding`, and whole otherwise.
    """
    if sequence_length < 1:
        raise ValueError(f"A sequence cannot hold {sequence_length} tokens")
    definition = Path(tokenizer_path).read_text("utf-8")
    by_word = supports_per_word_encoding(json.loads(definition))
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    @frugal
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker keeps its copy of a broadcast for as long as its tasks use it, so storing the
        # encoder there preserves the word cache across tasks.
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = _Encoder(
                worker_state["definition"], by_word, worker_bytes
            )
        encoder = worker_state["encoder"]
        for batch in batches:
            for row_slice in batch_slices_by_bytes(batch["text"], encoder.slice_bytes):
                ids, offsets = encoder.encode(batch["text"][row_slice])
                ids_with_eos = np.insert(ids, offsets[1:], eos_token_id)
                yield _split_into_pieces(
                    batch["doc_id"][row_slice],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    sequence_length,
                )

    texts = prepare_for_python_workers(
        docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    )
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def supports_per_word_encoding(definition: dict) -> bool:
    """Return whether a tokenizer definition guarantees case-insensitive, per-word encoding."""

    def get_steps(component: dict | None, steps_key: str) -> list[dict]:
        return component.get(steps_key, [component]) if component else []

    normalizer_steps = get_steps(definition["normalizer"], "normalizers")
    pre_tokenizer_steps = get_steps(definition["pre_tokenizer"], "pretokenizers")
    return (
        _LOWERCASE_NORMALIZER in normalizer_steps
        and all(step in _WORD_SAFE_NORMALIZERS for step in normalizer_steps)
        and pre_tokenizer_steps
        == [_WORD_PRE_TOKENIZER, {"type": "ByteLevel"} | _BYTE_LEVEL_OPTIONS]
        and all(
            _SAFE_SPECIAL_TOKEN_PATTERN.fullmatch(token["content"])
            for token in definition["added_tokens"]
        )
        and definition["model"].get("end_of_word_suffix") == _END_OF_WORD_SUFFIX
        and not definition["model"].get("dropout")
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, sequence_length: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // sequence_length)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = ranges(np.zeros_like(piece_counts), piece_counts)
    piece_lengths = np.minimum(
        sequence_length, doc_lengths[doc_indices] - piece_indices * sequence_length
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * sequence_length,
            "length": piece_lengths,
            "ids": to_binary_array(ids, lengths_to_offsets(piece_lengths)),
        }
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase capitalized words and insert a space before a trailing period or comma."""
    is_capitalized = pc.match_substring_regex(words, "^[A-Z][a-z][^A-Z]*$")
    lowercased = pc.if_else(is_capitalized, pc.ascii_lower(words), words)
    has_trailing_punct = pc.match_substring_regex(words, "[a-z][.,]$")
    word_bytes = lowercased.cast(pa.large_binary())
    return pc.if_else(
        has_trailing_punct, pc.binary_replace_slice(word_bytes, -1, -1, " "), word_bytes
    ).cast(words.type)


def _concat_list_ranges(lists: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the lists between each pair of consecutive offsets into one list."""
    return pa.LargeListArray.from_arrays(
        get_list_offsets(lists)[offsets], lists.flatten()
    )


def _expand_token_ids(words: TokenizedTexts, vocabulary_ids: pa.Array) -> pa.Array:
    """Return the token ids of each text, given the token ids of each vocabulary entry."""
    return _concat_list_ranges(vocabulary_ids.take(words.codes), words.bounds)


class _Encoder:
    """A tokenizer wrapper that caches the ids of distinct words if per-word encoding is safe."""

    def __init__(self, definition: str, by_word: bool, worker_bytes: int) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.separator = self._ids(_SEPARATOR)
        self.by_word = by_word and len(self.separator) == 1
        self.slice_bytes = 2 * worker_bytes // 3 // _BYTES_PER_TEXT_BYTE + 1
        self.known_bytes = worker_bytes // 6
        self.words, self.word_ids = pa.array([], pa.large_string()), self._each([])
        self.bare = Tokenizer(self.tokenizer.model)
        steps = [
            pre_tokenizers.CharDelimiterSplit(" "),
            pre_tokenizers.ByteLevel(**_BYTE_LEVEL_OPTIONS),
        ]
        self.bare.pre_tokenizer = pre_tokenizers.Sequence(steps)
        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.ends_word = np.array(
            [(token or "").endswith(_END_OF_WORD_SUFFIX) for token in tokens]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets that delimit each text."""
        if self.by_word:
            chunks, offsets = split_into_chunks(texts, self.slice_bytes)
            id_batches = [
                self._by_word(chunks[row_slice])
                for row_slice in batch_slices_by_bytes(chunks, self.slice_bytes)
            ]
            ids = _concat_list_ranges(pa.concat_arrays(id_batches), offsets)
        else:
            ids = self._each(texts.to_pylist())
        return ids.flatten().to_numpy().astype(ID_TYPE, copy=False), get_list_offsets(
            ids
        )

    def _by_word(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        normalized = split_words(_normalize_words(words.vocabulary))
        return _expand_token_ids(
            words, _expand_token_ids(normalized, self._looked_up(normalized.vocabulary))
        )

    def _looked_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, encoding only the cache misses.

        A full cache never evicts entries, since the words seen first are mostly the common ones.
        """
        match_indices = pc.index_in(self.words, words)
        hit_indices = match_indices.drop_null().to_numpy()
        is_miss = np.ones(len(words), bool)
        is_miss[hit_indices] = False
        miss_indices = np.flatnonzero(is_miss)
        is_simple = np.asarray(
            pc.match_substring_regex(words.take(miss_indices), _SIMPLE_WORD_PATTERN)
        )
        miss_indices = np.concatenate(
            [miss_indices[is_simple], miss_indices[~is_simple]]
        )
        new_words = words.take(miss_indices)
        word_groups = np.split(
            new_words.to_numpy(zero_copy_only=False), [is_simple.sum()]
        )
        simple_batches, other_batches = (
            batched(group, _WORDS_PER_CALL) for group in word_groups
        )
        new_ids = [
            *map(self._simple, simple_batches),
            *map(self._together, other_batches),
        ]
        ids = pa.concat_arrays(
            [self.word_ids.filter(match_indices.is_valid()), *new_ids]
        )
        if (
            sum(x.nbytes for x in (self.words, new_words, self.word_ids, *new_ids))
            <= self.known_bytes
        ):
            self.words = pa.concat_arrays([self.words, new_words])
            self.word_ids = pa.concat_arrays([self.word_ids, *new_ids])
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _simple(self, words: Sequence[str]) -> pa.Array:
        """Encode words that need no normalization in a single call that skips the normalizer."""
        ids = self._ids(" ".join(words), self.bare)
        end_offsets = np.flatnonzero(self.ends_word[ids]) + 1
        if len(end_offsets) != len(words):
            return self._each(words)
        return pa.LargeListArray.from_arrays(np.append(0, end_offsets), ids)

    def _together(self, words: Sequence[str]) -> pa.Array:
        """Encode words in a single call, or one at a time if any contains the separator."""
        ids = self._ids(f" {_SEPARATOR} ".join(words))
        separator_indices = np.flatnonzero(ids == self.separator)
        if len(separator_indices) != len(words) - 1:
            return self._each(words)
        end_offsets = np.append(separator_indices, len(ids)) - np.arange(len(words))
        return pa.LargeListArray.from_arrays(
            np.append(0, end_offsets), np.delete(ids, separator_indices)
        )

    def _each(self, texts: Sequence[str]) -> pa.Array:
        return pa.array(list(map(self._ids, texts)), pa.large_list(pa.uint32()))

    def _ids(self, text: str, tokenizer: Tokenizer | None = None) -> np.ndarray:
        encode = (tokenizer or self.tokenizer).encode_batch_fast
        (encoding,) = encode([text], add_special_tokens=False)
        return np.array(encoding.ids, np.uint32)

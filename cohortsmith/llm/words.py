"""Words and their hashes for a batch of texts at a time, as used inside tasks."""

from __future__ import annotations

import ctypes
import re
import string
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 * 2**20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WHITESPACE_PATTERN = re.compile(rb"[\x20\x09-\x0D]")


class TokenizedTexts(NamedTuple):
    """Text ``i`` consists of the words ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def lowered(self) -> TokenizedTexts:
        """The same words in lower case."""
        return self._replace(vocabulary=pc.utf8_lower(self.vocabulary))

    def bare(self) -> TokenizedTexts:
        """The same words without regard to case or to the punctuation around them."""
        folded = pc.replace_substring(pc.utf8_lower(self.vocabulary), "ß", "ss")
        return self._replace(vocabulary=pc.ascii_trim(folded, string.punctuation))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word. Each distinct word is hashed once."""
        spellings = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        distinct = np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )
        return distinct[self.codes]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts, none of them null, at spaces and the control characters 9 to 13."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    filled = pc.binary_length(words).to_numpy() > 0
    coded = words.filter(filled).dictionary_encode()
    return TokenizedTexts(
        coded.dictionary,
        coded.indices.to_numpy(),
        lengths_to_offsets(filled)[get_list_offsets(parts)],
    )


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """At each place, one hash of the ``width`` hashes from there on; zeros follow the last."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    combined = np.zeros(len(hashes), np.uint64)
    for offset in range(width):
        combined *= _HASH_MULTIPLIER
        combined += padded[offset : offset + len(hashes)]
    return combined


def hash_integers(numbers: np.ndarray) -> np.ndarray:
    """A 32-bit hash of each integer, which spreads even regular ones."""
    return (numbers.astype(np.uint64) * _HASH_MULTIPLIER >> 32).astype(np.int64)


def batch_slices_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of whole texts of about ``size`` bytes, which bound a task's working memory."""
    return batch_slices_by_weight(pc.binary_length(texts).to_numpy(), size)


def split_into_chunks(texts: pa.Array, size: int) -> tuple[pa.Array, np.ndarray]:
    """Texts cut at white space into stretches of about ``size`` bytes, without copying them.

    Also returns the number of each text's first stretch, and that of all stretches.
    """
    wide = texts.cast(pa.large_string())
    _, borders, data = wide.buffers()
    offsets = np.frombuffer(borders, np.int64, len(wide) + 1, 8 * wide.offset)
    cuts = []
    for text in np.flatnonzero(np.diff(offsets) > size):
        at, end = offsets[text : text + 2]
        while space := _WHITESPACE_PATTERN.search(data, at + size, end):
            cuts.append(at := space.start())
    merged = np.sort(np.concatenate([offsets, np.array(cuts, np.int64)]))
    parts = pa.Array.from_buffers(
        wide.type, len(merged) - 1, [None, pa.py_buffer(merged), data]
    )
    return parts, np.arange(len(offsets)) + np.searchsorted(cuts, offsets)


@contextmanager
def releasing_memory() -> Iterator[None]:
    """Hand freed memory back to the system once a block or a decorated function is done."""
    yield
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def frugal(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Make a function over a task's batches hand its freed memory back to the system at the end.

    Python workers outlive their tasks, and would otherwise idle at the size of their busiest one.
    """

    @wraps(task)
    def run(*arguments: object) -> Iterator:
        with releasing_memory():
            yield from task(*arguments)

    return run


def batch_slices_by_weight(weights: np.ndarray, size: int) -> Iterator[slice]:
    """Consecutive non-empty slices that weigh under ``size`` without their last element."""
    cuts = find_run_starts(lengths_to_offsets(weights)[:-1] // size).tolist()
    return (slice(start, end) for start, end in pairwise([*cuts, len(weights)]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of these runs starts when they are laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The places at which any column differs from the row before, the first place included."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges with these starts and lengths, one after the other."""
    placed = lengths_to_offsets(lengths)
    return np.repeat(starts - placed[:-1], lengths) + np.arange(placed[-1])


def get_list_offsets(lists: pa.Array) -> np.ndarray:
    """Where each list starts in ``lists.flatten()``, and where the last ends."""
    return lengths_to_offsets(pc.list_value_length(lists).to_numpy())


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of ``values[bounds[i]:bounds[i + 1]]`` for each ``i``."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )

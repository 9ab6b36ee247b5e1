"""Executor-side steps of the Jaccard join: MinHash signatures, candidate pruning and verification."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from cohortsmith.llm.words import (
    to_binary_array,
    get_list_offsets,
    ranges,
    find_run_starts,
    split_words,
    lengths_to_offsets,
    batch_slices_by_weight,
    rolling_hashes,
)

# MinHash values are truncated to 16 bits, so the four values of an LSH band form one 64-bit key.
BAND_VALUES = 4
BAND_BYTES = 8
VALUES_PER_STEP = 16

_PAIR_CHUNK_SIZE = 2**20
_SHINGLE_CHUNK_SIZE = 2**13


@dataclass(frozen=True)
class JoinSettings:
    """Settings for matching texts whose ``width``-word shingle sets reach Jaccard ``threshold``.

    ``tolerance`` bounds both the probability that a pair at the threshold shares no band, and the
    posterior probability at which a candidate is pruned. Block sizes only affect how work is split.
    """

    width: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-9
    block_rows: int = 1024
    block_bytes: int = 4 * 2**20

    def __post_init__(self) -> None:
        if not (self.width > 0 and 0 < self.threshold < 1 and 0 < self.tolerance < 1):
            raise ValueError(
                "Need a positive width, and a threshold and tolerance inside (0, 1)"
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands needed to meet the tolerance, rounded up to whole pruning steps."""
        min_bands = math.log(self.tolerance) / math.log1p(
            -(self.threshold**BAND_VALUES)
        )
        bands_per_step = VALUES_PER_STEP // BAND_VALUES
        return bands_per_step * math.ceil(min_bands / bands_per_step)

    def load(self, size_expr: str) -> str:
        """Return a SQL expression for the load that a member of ``size_expr`` bytes adds to a block."""
        return f"greatest({size_expr}, {-(-self.block_bytes // self.block_rows)})"

    def blocks(self, load_expr: str) -> str:
        """Return a SQL expression for the number of blocks needed to hold ``load_expr``."""
        return f"ceil(({load_expr}) / {self.block_bytes})"

    def matches_needed(self) -> list[int]:
        """Return the minimum number of matching values a pair needs to pass each pruning step."""
        steps = range(VALUES_PER_STEP, self.bands * BAND_VALUES + 1, VALUES_PER_STEP)
        return [
            int(np.searchsorted(compute_posteriors(n, self.threshold), self.tolerance))
            for n in steps
        ]


def compute_posteriors(n_compared: int, threshold: float) -> np.ndarray:
    """Return P(similarity >= threshold) given 0, 1, ... matches among ``n_compared`` values.

    Under a uniform prior the posterior is a beta distribution, whose tail is a binomial sum.
    """
    trials = n_compared + 1
    matches = np.arange(n_compared + 1)
    log_binomials = np.concatenate(
        [[0], np.cumsum(np.log((trials - matches[:-1]) / matches[1:]))]
    )
    log_probs = matches * math.log(threshold) + (trials - matches) * math.log1p(
        -threshold
    )
    return np.cumsum(np.exp(log_binomials + log_probs))


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A text under ``width`` words is one shingle."""
    words = split_words(texts).lowered()
    offsets = lengths_to_offsets(np.maximum(words.counts, width))
    padded_hashes = np.zeros(offsets[-1], np.uint64)
    padded_hashes[ranges(offsets[:-1], words.counts)] = words.hashes()
    window_hashes = rolling_hashes(padded_hashes, width)
    sorted_shingles = (
        np.sort(window_hashes[start : end - width + 1])
        for start, end in pairwise(offsets)
    )
    return [shingles[find_run_starts(shingles)] for shingles in sorted_shingles]


def compute_signatures(
    texts: pa.Array, settings: JoinSettings
) -> tuple[pa.Array, pa.Array]:
    """Return a 128-bit digest and a MinHash signature of each text's shingle set."""
    shingle_sets = compute_shingle_sets(texts, settings.width)
    starts = lengths_to_offsets([len(shingles) for shingles in shingle_sets])[:-1]
    shingles = (np.concatenate(shingle_sets) >> np.uint64(32)).astype(np.uint32)
    n_hashes = settings.bands * BAND_VALUES
    signatures = np.empty((len(shingle_sets), n_hashes), np.uint16)
    permuted = np.empty_like(shingles)
    for index in range(n_hashes):
        multiplier, increment = divmod(xxhash.xxh3_64_intdigest(b"", index), 2**32)
        np.multiply(shingles, np.uint32(multiplier | 1), out=permuted)
        permuted += np.uint32(increment)
        signatures[:, index] = np.minimum.reduceat(permuted, starts)
    digests = pa.array(
        [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets], pa.binary()
    )
    return digests, to_binary_array(
        signatures.ravel(), np.arange(len(shingle_sets) + 1) * n_hashes
    )


def generate_candidate_pairs(
    tiles: pa.RecordBatch, settings: JoinSettings
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the tile index and both member indices of each pair that passes pruning, in bounded batches.

    A tile cross-joins its left and right blocks, or self-joins a single block. A pair that shares
    several bands is emitted only for the first, which avoids duplicates. Members with the same
    ``centre`` are already known to be in the same cluster, and are not paired.
    """
    members = tiles["members"].flatten()
    offsets = get_list_offsets(tiles["members"])
    tile = np.repeat(np.arange(len(tiles)), np.diff(offsets))
    band = tiles["band"].to_numpy()[tile]
    tile_end = offsets[1:][tile]
    on_right = members.field("on_right").to_numpy(zero_copy_only=False)
    n_right = np.bincount(tile[on_right], minlength=len(tiles))[tile]
    is_self_join = (tiles["low"].to_numpy() == tiles["high"].to_numpy())[tile]
    member_indices = np.arange(len(members))
    pair_counts = np.where(
        is_self_join, tile_end - member_indices - 1, np.where(on_right, 0, n_right)
    )

    signatures = b"".join(members.field("signature").to_numpy(zero_copy_only=False))
    minhashes = np.frombuffer(signatures, np.uint16).reshape(
        -1, settings.bands * BAND_VALUES
    )
    band_keys = minhashes.view(np.uint64).T.copy()
    match_thresholds = settings.matches_needed()
    centre = members.field("centre").to_numpy()
    for rows in batch_slices_by_weight(pair_counts, _PAIR_CHUNK_SIZE):
        a = np.repeat(member_indices[rows], pair_counts[rows])
        b = ranges(tile_end[rows] - pair_counts[rows], pair_counts[rows])
        centres_differ = centre[a] != centre[b]
        a, b = a[centres_differ], b[centres_differ]
        for earlier_band in range(band[rows].max()):
            keep_mask = (band[a] <= earlier_band) | (
                band_keys[earlier_band][a] != band_keys[earlier_band][b]
            )
            a, b = a[keep_mask], b[keep_mask]
        matches = np.zeros(len(a), np.int64)
        for step, min_matches in enumerate(match_thresholds):
            step_hashes = minhashes[
                :, step * VALUES_PER_STEP : (step + 1) * VALUES_PER_STEP
            ]
            matches += (step_hashes[a] == step_hashes[b]).sum(axis=1)
            keep_mask = matches >= min_matches
            a = a[keep_mask]
            b = b[keep_mask]
            matches = matches[keep_mask]
        yield tile[a], a, b


def generate_verified_pairs(
    tiles: pa.RecordBatch, settings: JoinSettings
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield both member indices and the exact similarity of each candidate that meets the threshold."""
    texts = tiles["members"].flatten().field("text")
    for tile, a, b in generate_candidate_pairs(tiles, settings):
        for start, end in pairwise([*find_run_starts(tile), len(tile)]):
            pairs = np.stack([a[start:end], b[start:end]])
            member_indices, (left, right) = np.unique(pairs, return_inverse=True)
            similarity = _compute_jaccard(
                compute_shingle_sets(texts.take(member_indices), settings.width),
                left,
                right,
            )
            is_match = similarity >= settings.threshold
            yield *pairs[:, is_match], similarity[is_match]


def _compute_jaccard(
    shingle_sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact Jaccard similarities, using bitsets over the shingles shared by two or more texts."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, shingle_ids, doc_frequency = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_frequency > 1
    row = np.repeat(np.arange(len(shingle_sets)), sizes)[is_shared[shingle_ids]]
    column = lengths_to_offsets(is_shared)[shingle_ids[is_shared[shingle_ids]]]
    intersection = np.zeros(len(left), np.int64)
    n_shared = int(is_shared.sum())
    for chunk_start in range(0, n_shared, _SHINGLE_CHUNK_SIZE):
        width = min(_SHINGLE_CHUNK_SIZE, 64 * math.ceil((n_shared - chunk_start) / 64))
        in_chunk = (column >= chunk_start) & (column < chunk_start + width)
        membership = np.zeros((len(shingle_sets), width), bool)
        membership[row[in_chunk], column[in_chunk] - chunk_start] = True
        for bits in np.packbits(membership, axis=1).view(np.uint64).T:
            intersection += np.bitwise_count(bits[left] & bits[right])
    return intersection / (sizes[left] + sizes[right] - intersection)

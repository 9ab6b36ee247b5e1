"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Everything here is a row-level expression of built-in functions, so fingerprinting needs no
shuffle and no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_position,
    array_union,
    coalesce,
    concat,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    reverse,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from cohortsmith.llm.arrays import indices, let, hash_words

GRAM_WORDS = 4
WINDOW_GRAMS = 8

_GRAMS_PER_LANE = 16


def winnow(
    text: Column | str, k: int = GRAM_WORDS, window: int = WINDOW_GRAMS
) -> Column:
    """Return the fingerprint of a text as an array of ``(position, hash)``, ordered by position.

    The minimum of every ``window`` consecutive ``k``-gram hashes is selected, taking the rightmost
    on a tie. Two texts that share ``window + k - 1`` consecutive words therefore share a hash, and
    its zero-based word positions locate the match. Case and punctuation are ignored.

    A text with fewer than ``k`` words is one gram, and one with fewer than ``window`` grams is one
    window. A text that is null or has no words has an empty fingerprint, and a very long text is
    fingerprinted whole. The result depends on no other column or row, so empty input stays empty.
    """
    if not 0 < k < 64 or window < 1:
        raise ValueError("k must be between 1 and 63, and the window at least 1")

    def select_minima(gram_hashes: Column, minima: Column) -> Column:
        def has_new_minimum(start: Column) -> Column:
            is_unchanged = minima[start].eqNullSafe(get(minima, start - 1))
            return ~is_unchanged | (
                get(gram_hashes, start + (window - 1)) == minima[start]
            )

        def build_entry(start: Column) -> Column:
            reversed_window = reverse(F.slice(gram_hashes, start + 1, window))
            end = least(start + window, F.size(gram_hashes))
            position = end - array_position(reversed_window, minima[start]).cast("int")
            return struct(position.alias("position"), minima[start].alias("hash"))

        window_starts = indices(_count_windows(F.size(gram_hashes), window))
        return transform(F.filter(window_starts, has_new_minimum), build_entry)

    return let(
        let(hash_words(text), lambda word_hashes: _rolling_hashes(word_hashes, k)),
        lambda gram_hashes: let(
            _sliding_window_min(gram_hashes, window),
            lambda minima: select_minima(gram_hashes, minima),
        ),
    )


def likeness(a: Column, b: Column) -> Column:
    """Return the Jaccard similarity of the hashes of two fingerprints, or 1 if both are empty."""
    intersection_size = F.size(array_intersect(a["hash"], b["hash"]))
    return coalesce(
        try_divide(intersection_size, F.size(array_union(a["hash"], b["hash"]))),
        lit(1.0),
    )


def shared_positions(a: Column, b: Column) -> Column:
    """Return ``(left, right)``, the first position in each fingerprint, for every shared hash."""

    def tag_with_side(fingerprint: Column, sign: int) -> Column:
        def tag_entry(entry: Column) -> Column:
            return struct(
                entry["hash"].alias("hash"), (sign * (entry.position + 1)).alias("at")
            )

        return transform(fingerprint, tag_entry)

    # Positions in ``a`` are negated, so a hash's first one sorts right before its first in ``b``.
    def find_matches(entries: Column) -> Column:
        def is_match(i: Column) -> Column:
            changes_side = (entries[i]["at"] < 0) & (entries[i + 1]["at"] > 0)
            return changes_side & (entries[i]["hash"] == entries[i + 1]["hash"])

        def decode_positions(i: Column) -> Column:
            left = -entries[i]["at"] - 1
            right = entries[i + 1]["at"] - 1
            return struct(left.alias("left"), right.alias("right"))

        return transform(
            F.filter(indices(F.size(entries) - 1), is_match), decode_positions
        )

    return sort_array(
        let(sort_array(concat(tag_with_side(a, -1), tag_with_side(b, 1))), find_matches)
    )


def fingerprint_text(fingerprint: Column) -> Column:
    """Format a fingerprint as comma-separated ``position:hash`` entries, in decimal and hex."""

    def format_entry(entry: Column) -> Column:
        return concat_ws(":", entry["position"].cast("string"), F.hex(entry["hash"]))

    return array_join(transform(fingerprint, format_entry), ",")


def _rolling_hashes(word_hashes: Column, k: int) -> Column:
    """Compute the cyclic-polynomial rolling hash (Buzhash) of each ``k``-gram.

    The text is split into short lanes that advance in lockstep, to avoid an array per gram.
    """

    def update_hash(state: Column, word_hash: Column) -> Column:
        return _rotate_left(state, 1).bitwiseXOR(word_hash)

    def hash_first_gram(start: Column) -> Column:
        return aggregate(
            F.slice(word_hashes, start + 1, k), lit(0).cast("long"), update_hash
        )

    def advance_lanes(acc: Column, step: Column) -> Column:
        def advance_lane(state: Column, lane: Column) -> Column:
            position = lane * _GRAMS_PER_LANE + step
            return update_hash(state, get(word_hashes, position + k)).bitwiseXOR(
                _rotate_left(get(word_hashes, position), k)
            )

        return concat(acc, array(transform(acc[step], advance_lane)))

    def flatten_lanes(hashes_by_step: Column) -> Column:
        def get_gram_hash(position: Column) -> Column:
            return hashes_by_step[position % _GRAMS_PER_LANE][
                (position / _GRAMS_PER_LANE).cast("int")
            ]

        return transform(indices(_count_windows(F.size(word_hashes), k)), get_gram_hash)

    initial_hashes = transform(
        sequence(lit(0), F.size(word_hashes), lit(_GRAMS_PER_LANE)), hash_first_gram
    )
    hashes_by_step = aggregate(
        indices(lit(_GRAMS_PER_LANE - 1)), array(initial_hashes), advance_lanes
    )
    return let(hashes_by_step, flatten_lanes)


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))


def _sliding_window_min(values: Column, width: int) -> Column:
    """Return the minimum of up to ``width`` values from each index, by merging two half windows."""
    if width == 1:
        return values

    def merge_halves(half_minima: Column) -> Column:
        shifted = F.slice(half_minima, width // 2 + 1, F.size(half_minima))
        return zip_with(half_minima, shifted, lambda a, b: when(b < a, b).otherwise(a))

    return let(_sliding_window_min(values, width - width // 2), merge_halves)


def _count_windows(size: Column, width: int) -> Column:
    """Count the sliding windows over ``size`` items; any non-empty input has at least one."""
    return greatest(size - (width - 1), least(size, lit(1)))

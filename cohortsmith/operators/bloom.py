"""Bloom filters stored as bounded-size tables, used to prune non-matching rows before a join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from cohortsmith.functions.sql import aggregate, array, with_expressions
from cohortsmith.operators.grouping import null_safe_join
from cohortsmith.storage import checkpoint

# The filter has at most 2**20 rows of 64 bits for any input, so it is always safe to broadcast.
_SLOT_BITS = 20
_BITS_PER_KEY = 3

# The dynamically sized filter uses wide rows and is capped at 64 MiB.
_WIDE_SLOT_WORDS = 32
_MAX_WIDE_SLOTS = 2**18
_KEYS_PER_WORD = 4


def flag_possible_matches(
    probe_df: DataFrame, build_df: DataFrame, hash_expr: str
) -> DataFrame:
    """Add ``might_match``, which is always true for rows whose hash appears in ``build_df``.

    ``hash_expr`` is a 64-bit hash expression evaluated on both sides. The false positive rate is
    below 1% for fewer than four million distinct build-side hashes and increases beyond that.
    """
    mask_expr = _key_bitmask_expr(hash_expr)
    slot_expr = f"shiftrightunsigned({hash_expr}, {64 - _SLOT_BITS})"
    filter_df = aggregate(
        with_expressions(build_df, _slot=slot_expr),
        ["_slot"],
        _bits=f"bit_or({mask_expr})",
    )
    joined_df = with_expressions(probe_df, _slot=slot_expr).join(
        broadcast(filter_df), "_slot", "left"
    )
    return with_expressions(
        joined_df, might_match=f"(({mask_expr}) & ~nvl(_bits, 0)) = 0"
    ).drop("_slot", "_bits")


def filter_possible_matches(
    probe_df: DataFrame, build_df: DataFrame, hash_expr: str
) -> DataFrame:
    """Keep rows whose hash is in the materialized ``build_df``, with about 1% false positives.

    Unlike the fixed-size filter in :func:`flag_possible_matches`, this one uses two bytes per
    build-side row, so the false positive rate is constant up to about forty million rows.
    """
    num_slots = min(
        build_df.count() // (_KEYS_PER_WORD * _WIDE_SLOT_WORDS) + 1, _MAX_WIDE_SLOTS
    )
    position_exprs = {
        "_slot": f"shiftrightunsigned({hash_expr}, 32) % {num_slots}",
        "_word": f"int(shiftrightunsigned({hash_expr}, {6 * _BITS_PER_KEY}) % {_WIDE_SLOT_WORDS})",
        "_bits": _key_bitmask_expr(hash_expr),
    }
    words_expr = array(
        f"bit_or(IF(_word = {word}, _bits, 0))" for word in range(_WIDE_SLOT_WORDS)
    )
    filter_df = checkpoint(
        aggregate(
            with_expressions(build_df, **position_exprs), ["_slot"], _words=words_expr
        )
    )
    joined_df = with_expressions(probe_df, **position_exprs).join(
        broadcast(filter_df), "_slot"
    )
    return joined_df.filter("(_bits & ~_words[_word]) = 0").drop(
        *position_exprs, "_words"
    )


def bloom_join(
    probe_df: DataFrame,
    build_df: DataFrame,
    keys: Sequence[str],
    hash_expr: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join wide rows to a materialized table that matches only a few of them.

    Only rows flagged by :func:`flag_possible_matches` are shuffled; the rest skip the join.
    """
    flagged_df = flag_possible_matches(probe_df, build_df, hash_expr)
    joined_df = null_safe_join(
        flagged_df.filter("might_match"), build_df.hint("shuffle_hash"), keys, how
    )
    if how == "left":
        joined_df = joined_df.unionByName(
            flagged_df.filter("NOT might_match"), allowMissingColumns=True
        )
    return joined_df.drop("might_match")


def _key_bitmask_expr(hash_expr: str) -> str:
    shifts = range(0, 6 * _BITS_PER_KEY, 6)
    return " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))" for shift in shifts
    )

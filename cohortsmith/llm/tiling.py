"""Distribute the pairwise comparisons within a large group across tasks.

The group is partitioned into blocks, and each pair of blocks is a tile that can be processed
independently. *Inside* members do not need to be compared with each other, so they are assigned to
blocks that are never paired together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortsmith.functions.sql import aggregate, with_expressions


def assign_tiles(members: DataFrame, id_col: str, is_inside_expr: str) -> DataFrame:
    """Return one row per member and tile ``(low, high)``, with ``on_right`` marking its side.

    Each member needs a unique ``id_col`` and its group's ``inside`` and ``outside`` block counts.
    """
    block_expr = f"pmod(xxhash64({id_col}), IF({is_inside_expr}, inside, outside))"
    block_pairs = members.selectExpr(
        "*",
        f"IF({is_inside_expr}, outside, 0) + {block_expr} AS own",
        f"explode(sequence(0, outside + IF({is_inside_expr}, 0, inside) - 1)) AS other",
    )
    tile_exprs = {"low": "least(own, other)", "high": "greatest(own, other)"}
    return with_expressions(block_pairs, **tile_exprs, on_right="own > other")


def collect_members(
    assignments: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Group by ``keys`` and collect ``fields`` into a sorted ``members`` array."""
    members_expr = f"sort_array(collect_list(struct({', '.join(fields)})))"
    return aggregate(assignments.repartition(*keys), keys, members=members_expr)

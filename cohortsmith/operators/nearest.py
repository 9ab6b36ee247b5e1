"""Nearest-neighbor search from synthetic rows to real rows in scaled numeric space.

Missing numeric values are treated as 0, and both tables are min-max scaled using the real ranges.

If the real table is measured to be small, it is broadcast and the synthetic rows are not shuffled.
Otherwise it is partitioned into spatial regions of roughly equal size. Each query searches its own
region first, then only the regions whose bounding box is closer than its best match so far. Regions
that receive too many queries are salted across several tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortsmith import defaults
from cohortsmith.functions.sql import (
    aggregate,
    all_of,
    with_expressions,
    double_literal,
    quote_identifier,
    quote_identifiers,
)
from cohortsmith.operators.copies import RISK_THRESHOLD, add_risk_scores
from cohortsmith.operators.grouping import (
    join_skewed,
    broadcast_if_small,
    checkpoint_and_measure,
    with_range_partitioned_totals,
)
from cohortsmith.operators.kdtree import (
    EXACT_SEARCH,
    BoundingBoxes,
    KdTree,
    SearchTolerance,
    Splits,
    partition_points,
)
from cohortsmith.operators.pair import TablePair
from cohortsmith.session import repartition_small_input, get_max_rows_per_task
from cohortsmith.storage import checkpoint

NOVELTY_RADIUS = 0.1

_MAX_REGION_DEPTH = 18
_SAMPLE_PER_REGION = 32
_GROUP_SPACING = 1000.0


def find_nearest_records(
    pair: TablePair,
    real_key: str,
    synthetic_key: str,
    slack: SearchTolerance = EXACT_SEARCH,
) -> DataFrame:
    """Find the nearest real row for each synthetic row.

    Returns ``(synthetic_key, pair.by, distance, nearest_id)``. The last two columns are null if the
    real table is empty.

    ``slack`` makes the search approximate by pruning leaves and regions that cannot improve a match
    by more than that tolerance. ``distance`` is still the exact distance to the returned row.
    """
    real, synthetic, axes = _scale_features(pair, real_key, synthetic_key)
    points = aggregate(real, axes, nearest_id="min(nearest_id)")
    return _search(points, repartition_small_input(synthetic), axes, slack)


def find_nearest_within_group(
    pair: TablePair, synthetic_key: str, group: str
) -> DataFrame:
    """Compute each synthetic row's distance to the nearest real row in the same ``group``.

    Returns ``(synthetic_key, pair.by, group, distance)``. Each group is scaled by its own real rows,
    and groups with no real rows are dropped. Groups are spaced far apart along an extra axis so that
    a single search covers all of them.
    """
    values = [
        f"coalesce({quote_identifier(name)}, 0D)"
        for name in pair.kinds.numbers
        if name != group
    ]
    bound_exprs = {
        f"_{agg}{i}": f"{agg}({x})"
        for i, x in enumerate(values)
        for agg in ("min", "max")
    }
    bounds = aggregate(pair.real, [group], _all="true", **bound_exprs)
    ranked = checkpoint_and_measure(
        with_range_partitioned_totals(bounds, ["_all"], [group], _rank="1")
    )
    scale_template = "({x} - _min{i}) / nvl(nullif(_max{i} - _min{i}, 0), 1)"
    scaled = (scale_template.format(x=x, i=i) for i, x in enumerate(values))
    axes = {
        f"_x{i}": x
        for i, x in enumerate([*scaled, f"_rank * {double_literal(_GROUP_SPACING)}"])
    }
    real, synthetic = (
        with_expressions(join_skewed(df, ranked, [group]), **axes)
        for df in (pair.real, pair.synthetic)
    )
    points = aggregate(real, list(axes), nearest_id="count(*)")
    queries = repartition_small_input(
        synthetic.select(*quote_identifiers([synthetic_key, pair.by, group]), *axes)
    )
    return _search(points, queries, list(axes), EXACT_SEARCH).drop("nearest_id")


def nearest_record_novelty(
    pair: TablePair,
    real_key: str,
    synthetic_key: str,
    radius: float = NOVELTY_RADIUS,
    threshold: float = RISK_THRESHOLD,
) -> DataFrame:
    """Score each synthetic dataset by the fraction of its rows within ``radius`` of a real row.

    Two kinds of rows are classified without computing distances: those that share a grid cell of
    diameter ``radius`` with a real row, and those more than ``radius`` outside the real ranges, as
    most noised rows are. The rest use a radius-bounded search over the real rows near any of them.

    Without numeric columns, distances are undefined and all metrics but ``synthetic_rows`` are null.
    """
    if not pair.kinds.numbers:
        fallback_aggs = {"synthetic_rows": "count(*)", "novel_rows": "bigint(NULL)"}
        return add_risk_scores(
            aggregate(pair.synthetic, [pair.by], **fallback_aggs),
            "novel_rows",
            threshold,
        )
    real, synthetic, axes = _scale_features(pair, real_key, synthetic_key)
    cells = _grid_cell_exprs(axes, radius)
    real_cells = broadcast_if_small(
        with_expressions(real, **cells).select(*cells).distinct()
    )
    unmatched = (
        with_expressions(synthetic, **cells)
        .join(real_cells, list(cells), "left_anti")
        .drop(*cells)
    )
    unmatched = checkpoint(unmatched)
    search_radius = radius * (1 + 1e-9)
    in_range = all_of(
        f"{x} BETWEEN {double_literal(-search_radius)} AND {double_literal(1 + search_radius)}"
        for x in axes
    )
    unmatched, outliers = unmatched.filter(in_range), unmatched.filter(
        f"NOT ({in_range})"
    )

    blocks = {f"_block{x}": _cell_index_expr(x, search_radius) for x in axes[:3]}
    neighbor_blocks = with_expressions(unmatched, **blocks).select(*blocks)
    for block in blocks:
        neighbor_blocks = with_expressions(
            neighbor_blocks, **{block: f"explode(sequence({block} - 1, {block} + 1))"}
        )
    candidates = with_expressions(real, **blocks).join(
        broadcast_if_small(neighbor_blocks.distinct()), list(blocks), "left_semi"
    )
    points = aggregate(candidates, axes, nearest_id="min(nearest_id)")
    matches = _search(points, unmatched, axes, SearchTolerance(horizon=search_radius))
    novel = matches.filter(is_novel(radius)).unionByName(
        outliers, allowMissingColumns=True
    )

    tagged = synthetic.selectExpr(quote_identifier(pair.by), "false AS novel").union(
        novel.selectExpr(quote_identifier(pair.by), "true")
    )
    counts = aggregate(
        tagged,
        [pair.by],
        synthetic_rows="count_if(NOT novel)",
        novel_rows="count_if(novel)",
    )
    return add_risk_scores(counts, "synthetic_rows - novel_rows", threshold)


def is_novel(radius: float = NOVELTY_RADIUS) -> str:
    """Return a SQL predicate that is true when ``distance`` exceeds ``radius`` or is null."""
    return f"coalesce(distance > {double_literal(radius)}, true)"


def _scale_features(
    pair: TablePair, real_key: str, synthetic_key: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return the min-max scaled real and synthetic tables and their coordinate column names."""
    if not pair.kinds.numbers:
        raise ValueError("Distances need at least one common number column")
    values = [f"coalesce({name}, 0D)" for name in quote_identifiers(pair.kinds.numbers)]
    bounds = pair.real.selectExpr(
        *(f"array(min({x}), max({x}))" for x in values)
    ).collect()[0]
    axes = [f"_x{axis}" for axis in range(len(values))]
    scaled_exprs = []
    for x, (lo, hi), axis in zip(values, bounds, axes):
        span = 1 if lo == hi else hi - lo
        scaled_exprs.append(
            f"({x} - {double_literal(lo or 0)}) / {double_literal(span)} AS {axis}"
        )
    real = pair.real.selectExpr(
        f"{quote_identifier(real_key)} AS nearest_id", *scaled_exprs
    )
    return (
        real,
        pair.synthetic.selectExpr(
            *quote_identifiers([synthetic_key, pair.by]), *scaled_exprs
        ),
        axes,
    )


def _grid_cell_exprs(axes: Sequence[str], diameter: float) -> dict[str, str]:
    side = diameter / math.sqrt(len(axes)) * (1 - 1e-9)
    return {f"_cell{x}": _cell_index_expr(x, side) for x in axes}


def _cell_index_expr(x: str, side: float) -> str:
    return f"floor(least(greatest({x} / {double_literal(side)}, -1e15), 1e15))"


def _search(
    points: DataFrame, queries: DataFrame, axes: list[str], slack: SearchTolerance
) -> DataFrame:
    """Replace each query's coordinates with the ``distance`` and ID of its nearest point."""
    points, is_small = checkpoint_and_measure(points)
    id_type = points.schema["nearest_id"].dataType.simpleString()
    pending_queries = with_expressions(
        queries, distance="double(NULL)", nearest_id=f"CAST(NULL AS {id_type})"
    )
    if points.isEmpty():
        return pending_queries.drop(*axes)
    search_fn = _search_broadcast if is_small else _search_regions
    return search_fn(points, pending_queries, axes, slack).drop(*axes)


def _search_broadcast(
    points: DataFrame, queries: DataFrame, axes: list[str], slack: SearchTolerance
) -> DataFrame:
    broadcast_points = points.sparkSession.sparkContext.broadcast(points.toArrow())

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search_fn = _make_search_fn(broadcast_points.value, axes, slack)
        for batch in batches:
            yield from search_fn(pa.table(batch)).to_batches()

    return queries.mapInArrow(search_partition, queries.schema)


def _search_regions(
    points: DataFrame, queries: DataFrame, axes: list[str], slack: SearchTolerance
) -> DataFrame:
    splits = _compute_region_splits(points, axes)
    region_points = checkpoint(_with_region(points, splits, axes))
    local_matches = _search_by_region(
        region_points, _with_region(queries, splits, axes), axes, slack
    )
    boxes = _compute_region_boxes(region_points, len(splits.axes), axes)
    local_matches = checkpoint(
        _with_candidate_regions(local_matches, boxes, axes, slack)
    )

    boundary_matches = local_matches.filter("size(_rivals) > 0")
    cross_region_queries = with_expressions(
        boundary_matches, _region="explode(_rivals)"
    ).drop("_rivals")
    candidates = _search_by_region(
        region_points, cross_region_queries, axes, slack
    ).unionByName(boundary_matches.drop("_rivals"))
    key_columns = [
        name for name in queries.columns if name not in ("distance", "nearest_id")
    ]
    best_matches = aggregate(
        candidates, key_columns, best="min(struct(distance, nearest_id))"
    )
    interior_matches = local_matches.filter("size(_rivals) = 0").drop(
        "_region", "_rivals"
    )
    return interior_matches.unionByName(
        best_matches.select(*quote_identifiers(key_columns), "best.*")
    )


def _compute_region_splits(points: DataFrame, axes: list[str]) -> Splits:
    """Compute region boundaries from a bounded sample. They affect load balance, not the result."""
    count = points.count()
    depth = min(
        (count // get_max_rows_per_task(points.sparkSession)).bit_length(),
        _MAX_REGION_DEPTH,
    )
    fraction = min(1.0, _SAMPLE_PER_REGION * 2**depth / count)
    sample = points.select(*axes).sample(fraction, defaults.SEED).toArrow()
    return partition_points(_extract_coordinates(sample, axes), depth)[0]


def _compute_region_boxes(
    region_points: DataFrame, num_regions: int, axes: list[str]
) -> BoundingBoxes:
    bound_exprs = {f"{agg}{x}": f"{agg}({x})" for agg in ("min", "max") for x in axes}
    bounds = aggregate(region_points, ["_region"], **bound_exprs).toArrow()
    lows = np.full((len(axes), num_regions), np.inf)
    highs = np.full((len(axes), num_regions), -np.inf)
    region_ids = bounds["_region"].to_numpy()
    lows[:, region_ids], highs[:, region_ids] = np.split(
        _extract_coordinates(bounds, list(bound_exprs)), 2
    )
    return BoundingBoxes.above(lows, highs)


def _with_region(df: DataFrame, splits: Splits, axes: list[str]) -> DataFrame:
    broadcast_splits = df.sparkSession.sparkContext.broadcast(tuple(splits))

    def assign_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            region_ids = Splits(*broadcast_splits.value).leaf_of(
                _extract_coordinates(batch, axes)
            )
            yield batch.append_column("_region", pa.array(region_ids))

    return df.mapInArrow(
        assign_regions, with_expressions(df, _region="bigint(NULL)").schema
    )


def _with_candidate_regions(
    matches: DataFrame, boxes: BoundingBoxes, axes: list[str], slack: SearchTolerance
) -> DataFrame:
    """Add ``_rivals``, the other regions that could contain a point closer than the current match."""
    broadcast_boxes = matches.sparkSession.sparkContext.broadcast(tuple(boxes))

    def add_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            search_bounds = slack.reach(np.square(batch["distance"].to_numpy())) * (
                1 + 1e-12
            )
            query_idx, region_ids = BoundingBoxes(*broadcast_boxes.value).within_reach(
                _extract_coordinates(batch, axes), search_bounds
            )
            is_candidate = (region_ids != batch["_region"].to_numpy()[query_idx]) & (
                search_bounds[query_idx] > 0
            )
            offsets = np.searchsorted(
                query_idx[is_candidate], np.arange(len(batch) + 1)
            )
            yield batch.append_column(
                "_rivals", pa.ListArray.from_arrays(offsets, region_ids[is_candidate])
            )

    return matches.mapInArrow(
        add_candidates, with_expressions(matches, _rivals="array(bigint(NULL))").schema
    )


def _search_by_region(
    points: DataFrame, queries: DataFrame, axes: list[str], slack: SearchTolerance
) -> DataFrame:
    """Find each query's nearest point within its ``_region``, salting skewed regions."""
    max_rows = get_max_rows_per_task(points.sparkSession)
    task_counts = broadcast_if_small(
        aggregate(queries, ["_region"], _tasks=f"ceil(count(*) / {max_rows})")
    )
    salt = f"pmod(xxhash64({', '.join(quote_identifiers(queries.columns))}), _tasks)"
    salted_queries = with_expressions(
        queries.join(task_counts, "_region"), _salt=salt
    ).drop("_tasks")
    replicated_points = with_expressions(
        points.join(task_counts, "_region"), _salt="explode(sequence(0L, _tasks - 1))"
    )

    def search_group(group_queries: pa.Table, group_points: pa.Table) -> pa.Table:
        return _make_search_fn(group_points, axes, slack)(group_queries)

    replicated_points = replicated_points.selectExpr(
        "_region AS _place", "_salt AS _copy", "nearest_id", *axes
    )
    cogrouped = salted_queries.groupBy("_region", "_salt").cogroup(
        replicated_points.groupBy("_place", "_copy")
    )
    return cogrouped.applyInArrow(search_group, salted_queries.schema).drop("_salt")


def _make_search_fn(
    points: pa.Table, axes: list[str], slack: SearchTolerance
) -> Callable[[pa.Table], pa.Table]:
    """Return a function that fills in ``distance`` and ``nearest_id`` by searching ``points``."""
    tree = KdTree(_extract_coordinates(points, axes)) if len(points) else None

    def find_nearest(queries: pa.Table) -> pa.Table:
        columns = dict(zip(queries.column_names, queries.columns))
        if tree is None:
            return pa.table(columns | {"distance": np.full(len(queries), np.inf)})
        current_distance = queries["distance"].to_numpy()
        distance, index = tree.nearest(
            _extract_coordinates(queries, axes), slack, current_distance
        )
        result_columns = {
            "distance": distance,
            "nearest_id": points["nearest_id"].take(index),
        }
        return pa.table(columns | result_columns)

    return find_nearest


def _extract_coordinates(
    table: pa.Table | pa.RecordBatch, axes: Sequence[str]
) -> np.ndarray:
    return np.stack([table[axis].to_numpy() for axis in axes])

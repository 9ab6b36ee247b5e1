"""Detection of synthetic rows that copy a real row.

A synthetic row is a copy if all its categorical values equal those of a real row and each of that
row's numeric values is within a relative tolerance of the synthetic one. Null matches only null.

Real rows are bucketed into grid cells by their categorical values and the logarithms of their
numeric values, and each cell is summarized by its bounding box. A synthetic row probes the few
cells that its tolerance window overlaps and joins to one box per cell, regardless of how many rows
the cell holds. A box fully inside the window confirms a copy, and a disjoint box prunes the cell.
Dense cells are split recursively into smaller boxes, so row-by-row comparison is only needed in
the bounded-size leaf boxes that partially overlap the window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame

from cohortsmith.functions.numeric import (
    bin_index,
    finite_or_null,
    log_bin_index,
    rounded_ratio,
)
from cohortsmith.functions.sql import (
    aggregate,
    all_of,
    with_expressions,
    double_literal,
    quote_identifier,
    quote_identifiers,
)
from cohortsmith.operators.bloom import filter_possible_matches
from cohortsmith.operators.columns import ColumnKinds
from cohortsmith.operators.grouping import (
    BucketedTable,
    SizedTable,
    join_lookup,
    join_skewed,
    broadcast_if_small,
    checkpoint_and_measure,
)
from cohortsmith.operators.pair import TablePair
from cohortsmith.operators.splitting import sample_per_group
from cohortsmith.operators.window_counts import count_windows
from cohortsmith.session import get_max_rows_per_task
from cohortsmith.storage import checkpoint

TOLERANCE = 0.01
RISK_THRESHOLD = 70.0

_GRID_DIMENSIONS = 3
_WINDOWS_PER_CELL = 2
_LEAVES_PER_TASK = 100
_MIN_LEAF_ROWS = 16
_PARTS_PER_BOX = 64
_CELL_KEYS = ["_cell", "_check"]
_BOX_KEYS = [*_CELL_KEYS, "_box"]


@dataclass(frozen=True)
class _Grid:
    """The grid layout and the match predicates between synthetic (``_s<i>``) and real values."""

    kinds: ColumnKinds
    tolerance: float

    @property
    def axes(self) -> range:
        return range(len(self.kinds.numbers))

    def names(self, prefix: str) -> list[str]:
        return [f"{prefix}{axis}" for axis in self.axes]

    def homes(self, df: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
        """Assign each row to the cell that contains it, with its numeric values as ``_r<i>``."""
        bin_exprs = [self._step(name) for name in self.names("_r")[:_GRID_DIMENSIONS]]
        assigned_df = self._locate(
            self._profiles(df, passthrough_cols, "_r"), bin_exprs
        )
        return with_expressions(assigned_df, _parent="0L", _box="1L")

    def visits(self, df: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
        """Explode each row to every cell its window overlaps, with numeric values as ``_s<i>``."""
        probes_df = self._profiles(df, passthrough_cols, "_s")
        bin_cols = self.names("_step")[:_GRID_DIMENSIONS]
        for value_col, bin_col in zip(self.names("_s"), bin_cols):
            radius = f"{double_literal(self.tolerance * (1 + 1e-9))} * abs({value_col})"
            first_bin = self._step(f"({value_col} - {radius})")
            last_bin = self._step(f"({value_col} + {radius})")
            probes_df = probes_df.selectExpr(
                "*", f"explode(sequence({first_bin}, {last_bin})) AS {bin_col}"
            )
        return self._locate(probes_df, bin_cols).drop(*bin_cols)

    def matches(self, real: str) -> str:
        """Return a SQL predicate for whether the point ``real.format(axis)`` is in the window."""
        return all_of(
            f"abs({real.format(axis)} - _s{axis}) <= {double_literal(self.tolerance)} * abs(_s{axis})"
            for axis in self.axes
        )

    def boxes(self, points: DataFrame, max_leaf_rows: int) -> DataFrame:
        """Compute each box's bounds and ``_rows``, and flag boxes that are large enough to split."""
        is_point = all_of(f"min({name}) = max({name})" for name in self.names("_r"))
        boxes_df = aggregate(
            points,
            [*_BOX_KEYS, "_parent"],
            _rows=f"IF({is_point}, 1, count(*))",
            **{f"_lo{axis}": f"min(_r{axis})" for axis in self.axes},
            **{f"_hi{axis}": f"max(_r{axis})" for axis in self.axes},
        )
        return with_expressions(boxes_df, _divided=f"_rows > {max_leaf_rows}")

    def descend(self, points: DataFrame, boxes_df: DataFrame) -> DataFrame:
        """Split the given boxes on a uniform grid and assign their points to the child boxes."""
        bins_per_axis = max(2, round(_PARTS_PER_BOX ** (1 / len(self.axes))))
        bins_sql = ", ".join(
            bin_index(f"_r{axis}", f"_lo{axis}", f"_hi{axis}", bins_per_axis)
            for axis in self.axes
        )
        joined_df = join_skewed(
            points, checkpoint_and_measure(boxes_df.drop("_parent")), _BOX_KEYS
        )
        reassigned_df = with_expressions(
            joined_df, _parent="_box", _box=f"xxhash64(_box, {bins_sql})"
        )
        return reassigned_df.select(*quote_identifiers(points.columns))

    def _profiles(
        self, df: DataFrame, passthrough_cols: Sequence[str], prefix: str
    ) -> DataFrame:
        """Hash the categorical values and null mask to 128 bits, and fill missing numbers with 0."""
        numeric_exprs = [
            finite_or_null(name) for name in quote_identifiers(self.kinds.numbers)
        ]
        categorical_exprs = [
            f"string({name})" for name in quote_identifiers(self.kinds.categories)
        ]
        hash_inputs = ", ".join(
            [
                *(f"{expr} IS NULL" for expr in numeric_exprs + categorical_exprs),
                *categorical_exprs,
            ]
        )
        return df.selectExpr(
            *quote_identifiers(passthrough_cols),
            f"xxhash64(0, {hash_inputs}) AS _cell",
            f"xxhash64(1, {hash_inputs}) AS _check",
            *(
                f"coalesce({expr}, 0D) + 0D AS {name}"
                for expr, name in zip(numeric_exprs, self.names(prefix))
            ),
        )

    def _step(self, x: str) -> str:
        log_window_width = math.log2((1 + self.tolerance) / (1 - self.tolerance))
        return log_bin_index(x, 1 / max(_WINDOWS_PER_CELL * log_window_width, 1e-9))

    @staticmethod
    def _locate(hashed_df: DataFrame, steps: Sequence[str]) -> DataFrame:
        return with_expressions(
            hashed_df, _cell=f"xxhash64({', '.join(['_cell', *steps])})"
        )


@dataclass(frozen=True)
class CopyIndex:
    """A bounding-box index over a real table, reusable across any number of tables or batches.

    ``levels`` holds the boxes at each depth, starting with one box per cell. ``points`` holds the
    real rows present at each level, with the box they are assigned to there.
    """

    real: DataFrame
    grid: _Grid
    levels: tuple[SizedTable, ...]
    points: tuple[DataFrame, ...]

    @classmethod
    def build(
        cls,
        real: DataFrame,
        kinds: ColumnKinds,
        tolerance: float = TOLERANCE,
        only_for: DataFrame | None = None,
    ) -> CopyIndex:
        """Index ``real``. If ``only_for`` is given, index only the cells that its rows probe."""
        if not 0 <= tolerance < 1:
            raise ValueError(
                f"The tolerance must be at least 0 and below 1, not {tolerance}"
            )
        grid = _Grid(kinds, tolerance)
        root_points = grid.homes(real)
        if only_for is not None:
            root_points = root_points.join(
                broadcast_if_small(grid.visits(only_for).select(*_CELL_KEYS)),
                _CELL_KEYS,
                "left_semi",
            )
        points, levels = [root_points], []
        while True:
            levels.append(
                checkpoint_and_measure(grid.boxes(points[-1], _get_rows_per_leaf(real)))
            )
            boxes_to_split = levels[-1].frame.filter("_divided")
            if boxes_to_split.isEmpty():
                return cls(real, grid, tuple(levels), tuple(points))
            points.append(checkpoint(grid.descend(points[-1], boxes_to_split)))

    def for_batches(self) -> Callable[[DataFrame], CopyIndex]:
        """Store the index bucketed by cell and return a function that loads what a batch probes."""
        if all(level.is_small for level in self.levels):
            points = [checkpoint_and_measure(df.distinct()) for df in self.points]
            if all(table.is_small for table in points):
                return lambda _: replace(
                    self, points=tuple(table.frame for table in points)
                )
        bucketed_levels = [
            BucketedTable.store(level.frame, _CELL_KEYS) for level in self.levels
        ]
        bucketed_points = [
            BucketedTable.store(df.distinct(), _BOX_KEYS) for df in self.points
        ]

        def load_index_for_batch(batch_df: DataFrame) -> CopyIndex:
            visits = self.grid.visits(batch_df)
            index = replace(
                self, levels=tuple(level.rows_for(visits) for level in bucketed_levels)
            )
            boundary_hits_by_level = (
                _filter_boundary_hits(hits) for hits in index._hits(visits, [])
            )
            points = (
                table.rows_for(boundary_hits).frame
                for table, boundary_hits in zip(bucketed_points, boundary_hits_by_level)
            )
            return replace(index, points=tuple(points))

        return load_index_for_batch

    def copies(self, synthetic: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the ``key`` columns of the rows that are copies. ``key`` must be unique per row."""
        match_dfs, match_condition = [], self.grid.matches("_r{0}")
        for hits, points in zip(
            self._hits(self.grid.visits(synthetic, key), key), self.points
        ):
            boundary_hits = _filter_boundary_hits(hits)
            boundary_matches = join_skewed(
                boundary_hits,
                self._members(points, boundary_hits),
                _BOX_KEYS,
                "semi",
                match_condition,
            )
            match_dfs += [hits.filter("_covered"), boundary_matches]
        return reduce(
            DataFrame.union, (df.select(*quote_identifiers(key)) for df in match_dfs)
        ).distinct()

    def flag(self, synthetic: DataFrame, key: Sequence[str]) -> DataFrame:
        """Add a boolean ``is_copy`` column."""
        copies_df = with_expressions(self.copies(synthetic, key), is_copy="true")
        return with_expressions(
            join_lookup(synthetic, copies_df, key), is_copy="is_copy IS NOT NULL"
        )

    def count(
        self, synthetic: DataFrame, key: Sequence[str], by: Sequence[str]
    ) -> DataFrame:
        """Count ``synthetic_rows`` and ``matched_rows`` per group."""
        copies_df = self.copies(synthetic, list(dict.fromkeys([*by, *key])))
        tagged_df = synthetic.selectExpr(
            *quote_identifiers(by), "false AS _copy"
        ).union(copies_df.selectExpr(*quote_identifiers(by), "true"))
        return aggregate(
            tagged_df,
            by,
            synthetic_rows="count_if(NOT _copy)",
            matched_rows="count_if(_copy)",
        )

    def exposures(
        self, real_key: str, synthetic: DataFrame, by: str, run: str
    ) -> DataFrame:
        """Count matching rows, exact matches and distinct runs per real row and synthetic part.

        Rows whose window covers a whole box are counted once per box rather than per point, and
        duplicate rows are collapsed on both sides. A run is counted at the first box that one of
        its rows covers, and is marked ``_counted`` in the child boxes to avoid double counting.
        """
        real_value_cols = self.grid.names("_r")
        passthrough_cols = ["_part", "_run", "_n", "_counted"]
        aliased_df = with_expressions(
            synthetic, _part=quote_identifier(by), _run=quote_identifier(run)
        )
        visits = self.grid.visits(aliased_df, passthrough_cols[:2])
        visits = with_expressions(visits, _n="1L", _counted="false", _parent="0L")
        keyed_points = self.grid.homes(self.real, [real_key])
        partial_counts = []
        for level, points in zip(self.levels, self.points):
            overlaps_df = self._meeting(visits, level, passthrough_cols)
            hits = checkpoint(
                aggregate(overlaps_df, overlaps_df.drop("_n").columns, _n="sum(_n)")
            )
            box_counts, partial_hits = _count_covering_runs(hits)
            point_counts = self._border_counts(
                _filter_boundary_hits(partial_hits), points
            )
            if level is self.levels[0]:
                renamed_hits = hits.withColumnsRenamed(
                    dict(zip(self.grid.names("_s"), real_value_cols))
                )
                exact_counts = aggregate(
                    renamed_hits,
                    [*_BOX_KEYS, *real_value_cols, "_part"],
                    exact="sum(_n)",
                )
                point_counts = point_counts.unionByName(
                    exact_counts, allowMissingColumns=True
                )
            partial_counts.append(
                join_skewed(
                    keyed_points,
                    checkpoint_and_measure(point_counts),
                    [*_BOX_KEYS, *real_value_cols],
                )
            )
            partial_counts.append(
                join_skewed(keyed_points, checkpoint_and_measure(box_counts), _BOX_KEYS)
            )
            if level is not self.levels[-1]:
                visits = _expand_to_child_boxes(partial_hits)
                keyed_points = checkpoint(
                    self.grid.descend(keyed_points, level.frame.filter("_divided"))
                )
        combined_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), partial_counts
        )
        return aggregate(
            combined_df.withColumnRenamed("_part", by),
            [real_key, by],
            matching_rows="sum(rows)",
            exact_rows="coalesce(sum(exact), 0)",
            n_runs="sum(runs)",
        ).filter("matching_rows > 0")

    def _hits(
        self, visits: DataFrame, passthrough_cols: Sequence[str]
    ) -> Iterator[DataFrame]:
        """Yield the boxes each window overlaps per level, skipping children of covered boxes."""
        visits = with_expressions(visits, _parent="0L")
        for level in self.levels:
            hits = checkpoint(self._meeting(visits, level, passthrough_cols))
            yield hits
            visits = _expand_to_child_boxes(hits)

    def _meeting(
        self, visits: DataFrame, level: SizedTable, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        """Join probe rows to the boxes their window overlaps; ``_covered`` marks full containment.

        Most probes target empty cells, so a Bloom filter drops those before the shuffle.
        """
        if level is self.levels[0] and not level.is_small:
            visits = filter_possible_matches(visits, level.frame, "_cell")
        overlap_condition = self.grid.matches("least(greatest(_s{0}, _lo{0}), _hi{0})")
        covered_expr = f"{self.grid.matches('_lo{0}')} AND {self.grid.matches('_hi{0}')} AS _covered"
        select_exprs = [
            *quote_identifiers(passthrough_cols),
            *_BOX_KEYS,
            *self.grid.names("_s"),
            "_rows",
            "_divided",
            covered_expr,
        ]
        return join_skewed(
            visits, level, [*_CELL_KEYS, "_parent"], also=overlap_condition
        ).selectExpr(*select_exprs)

    def _members(self, points: DataFrame, hits: DataFrame) -> SizedTable:
        """Return the distinct real points in the boxes referenced by ``hits``."""
        candidate_points = join_skewed(
            points,
            checkpoint_and_measure(hits.select(*_BOX_KEYS).distinct()),
            _BOX_KEYS,
            "semi",
        )
        return checkpoint_and_measure(
            candidate_points.select(*_BOX_KEYS, *self.grid.names("_r")).distinct()
        )

    def _border_counts(self, boundary_hits: DataFrame, points: DataFrame) -> DataFrame:
        """Count matching ``rows`` and new ``runs`` per part for each point in the boundary boxes.

        Small boxes use a join. For larger ones, tasks count matches without materializing the pairs.
        """
        candidate_points = self._members(points, boundary_hits)
        keys = [*_BOX_KEYS, *self.grid.names("_r"), "_part"]
        is_small_box = f"_rows <= {math.isqrt(_get_rows_per_leaf(points))}"
        matched_pairs = join_skewed(
            boundary_hits.filter(is_small_box),
            candidate_points,
            _BOX_KEYS,
            also=self.grid.matches("_r{0}"),
        )
        new_runs_expr = "count(DISTINCT IF(_counted, NULL, _run))"
        small_box_counts = aggregate(
            matched_pairs, keys, rows="sum(_n)", runs=new_runs_expr
        )
        large_box_hits = boundary_hits.filter(f"NOT ({is_small_box})")
        if large_box_hits.isEmpty():
            return small_box_counts
        axis_cols = dict(zip(self.grid.names("_r"), self.grid.names("_s")))
        large_box_counts = count_windows(
            candidate_points,
            checkpoint(large_box_hits),
            _BOX_KEYS,
            axis_cols,
            self.grid.tolerance,
        )
        return small_box_counts.unionByName(large_box_counts)


def privacy_risk(
    pair: TablePair,
    key: Sequence[str],
    tolerance: float = TOLERANCE,
    threshold: float = RISK_THRESHOLD,
) -> DataFrame:
    """Score each synthetic part by the percentage of its rows that copy a real row."""
    index = CopyIndex.build(pair.real, pair.kinds, tolerance)
    return add_risk_scores(
        index.count(pair.synthetic, key, [pair.by]), "matched_rows", threshold
    )


def estimate_privacy_risk(
    pair: TablePair,
    key: Sequence[str],
    sample_rows: int = 20_000,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Estimate each part's risk by checking a random sample of its rows against all real rows.

    Both tables are only scanned: real rows outside the cells the sample probes are never shuffled.
    """
    sample_df = checkpoint(
        sample_per_group(pair.synthetic, key, [pair.by], sample_rows)
    )
    index = CopyIndex.build(pair.real, pair.kinds, tolerance, only_for=sample_df)
    return index.count(sample_df, key, [pair.by, "class_rows"]).selectExpr(
        quote_identifier(pair.by),
        "class_rows AS synthetic_rows",
        "synthetic_rows AS checked_rows",
        "matched_rows",
        f"{rounded_ratio('100 * matched_rows', 'synthetic_rows', 2)} AS privacy_risk",
    )


def add_risk_scores(
    counts: DataFrame, risky_rows_expr: str, threshold: float = RISK_THRESHOLD
) -> DataFrame:
    """Add ``novelty``, ``privacy_risk`` (0 to 100) and ``status`` from the count of risky rows."""
    scored_df = with_expressions(
        counts,
        novelty=f"(synthetic_rows - ({risky_rows_expr})) / synthetic_rows",
        privacy_risk=rounded_ratio(f"100 * ({risky_rows_expr})", "synthetic_rows", 2),
    )
    status_expr = f"IF(privacy_risk < {double_literal(threshold)}, 'safe', 'at risk')"
    return with_expressions(
        scored_df, status=f"nvl2(privacy_risk, {status_expr}, NULL)"
    )


def _get_rows_per_leaf(df: DataFrame) -> int:
    return max(
        get_max_rows_per_task(df.sparkSession) // _LEAVES_PER_TASK, _MIN_LEAF_ROWS
    )


def _filter_boundary_hits(hits: DataFrame) -> DataFrame:
    return hits.filter("NOT _covered AND NOT _divided")


def _expand_to_child_boxes(hits: DataFrame) -> DataFrame:
    """Convert hits that partially overlap a split box into probes of its child boxes."""
    partial_hits = hits.filter("NOT _covered AND _divided").drop(
        "_rows", "_divided", "_covered"
    )
    return partial_hits.withColumnRenamed("_box", "_parent")


def _count_covering_runs(hits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Count the ``rows`` and new ``runs`` that fully cover each box.

    Also returns the remaining hits, with ``_counted`` set for runs that have now been counted.
    """
    keys = [*_BOX_KEYS, "_part", "_run"]
    covering_runs = checkpoint_and_measure(
        aggregate(
            hits.filter("_covered"), keys, rows="sum(_n)", old="bool_or(_counted)"
        )
    )
    box_counts = aggregate(
        covering_runs.frame, keys[:-1], rows="sum(rows)", runs="count_if(NOT old)"
    )
    partial_hits = join_skewed(hits.filter("NOT _covered"), covering_runs, keys, "left")
    return box_counts, with_expressions(
        partial_hits, _counted="_counted OR rows IS NOT NULL"
    ).drop("rows", "old")

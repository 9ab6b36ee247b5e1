"""Real and synthetic category frequencies, and the metrics derived from them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortsmith.functions.sql import aggregate, with_expressions, quote_identifiers
from cohortsmith.operators.columns import count_categories
from cohortsmith.operators.grouping import (
    SizedTable,
    top_n_per_group,
    null_safe_join,
    checkpoint_and_measure,
    with_group_totals,
)
from cohortsmith.operators.pair import TablePair
from cohortsmith.session import run_concurrently

_NON_NULL_TOTAL_EXPR = "sum(IF(category IS NULL, 0, n))"


@dataclass(frozen=True)
class CategoryFrequencies:
    """Real and synthetic category counts, computed once and reused across metrics.

    ``scope`` lists the key columns that identify one real distribution, ending in ``column_name``.
    Metrics sum over the categories present in a synthetic part and derive the contribution of
    missing categories from the real totals. The real counts are therefore never replicated per
    part, and cost scales with the synthetic row count even with thousands of parts.
    """

    real: SizedTable
    synthetic: SizedTable
    by: str
    scope: tuple[str, ...] = ("column_name",)

    @classmethod
    def of(
        cls, pair: TablePair, group_columns: Sequence[str] = ()
    ) -> CategoryFrequencies:
        """Count a pair's categories, grouped by ``group_columns``."""
        categorical_columns = [
            name for name in pair.kinds.categories if name not in group_columns
        ]
        real = count_categories(pair.real, categorical_columns, group_columns)
        synthetic = count_categories(
            pair.synthetic, categorical_columns, [pair.by, *group_columns]
        )
        return cls.from_counts(real, synthetic, pair.by, group_columns)

    @classmethod
    def from_counts(
        cls,
        real: DataFrame,
        synthetic: DataFrame,
        by: str,
        group_columns: Sequence[str] = (),
    ) -> CategoryFrequencies:
        """Build an instance from pre-aggregated ``(column_name, category, n)`` tables."""
        sized_counts = run_concurrently(
            real.sparkSession,
            lambda: checkpoint_and_measure(real),
            lambda: checkpoint_and_measure(synthetic),
        )
        return cls(*sized_counts, by, (*group_columns, "column_name"))

    def shares(self) -> DataFrame:
        """Return ``real_share`` and ``synthetic_share`` for every category on either side."""
        return self._shares_beside(self._real_shares())

    def commonest(self, count: int = 15) -> DataFrame:
        """Return the shares and ``position`` of each column's most frequent real categories."""
        order_by = "real_share DESC, category"
        top_real_shares = top_n_per_group(
            self._real_shares(), self.scope, order_by, count
        ).drop("position")
        ranked_df = top_n_per_group(
            self._shares_beside(top_real_shares), self._keys, order_by, count
        )
        return ranked_df.select(
            *quote_identifiers(self._keys),
            "position",
            "category",
            "real_share",
            "synthetic_share",
        )

    def tv_complement(self) -> DataFrame:
        """Compute one minus the total variation distance, i.e. the overlap of the distributions.

        Also counts the synthetic values and the categories present on only one side. The score is
        null if either side has no values.
        """
        overlap_expr = "least(sum(least(coalesce(p, 0), q)), 1D)"
        return aggregate(
            self._matched(),
            self._keys,
            n_values="max(total)",
            score=f"IF(max(total) > 0 AND max(real_total) > 0, {overlap_expr}, NULL)",
            lost_categories="coalesce(max(real_categories), 0) - count(real_n)",
            invented_categories="count(category) - count(real_n)",
        )

    def js_distance(self) -> DataFrame:
        """Compute the base-2 Jensen-Shannon distance, rounded to 4 decimal places.

        The result is null if either side has no values. A category missing from one side
        contributes exactly its share on the other side, so no smoothing is needed.
        """
        shared_term = (
            "coalesce(sum(p * log2(2 * p / (p + q)) + q * log2(2 * q / (p + q))), 0)"
        )
        real_only_term = "1 - try_divide(coalesce(sum(real_n), 0), max(real_total))"
        synthetic_only_term = (
            "1 - try_divide(sum(IF(real_n IS NULL, 0, n)), max(total))"
        )
        return aggregate(
            self._matched(),
            self._keys,
            n_categories="coalesce(max(real_categories), 0) + count(category) - count(real_n)",
            js_distance=f"round(sqrt(abs({shared_term} + ({real_only_term}) + ({synthetic_only_term})) / 2), 4)",
        )

    @property
    def _keys(self) -> list[str]:
        return [self.by, *self.scope]

    def _synthetic_shares(self) -> DataFrame:
        """Return the synthetic counts with ``total`` and share ``q`` (0 for the null category)."""
        counts_with_totals = with_group_totals(
            self.synthetic, self._keys, total=_NON_NULL_TOTAL_EXPR
        )
        return with_expressions(
            counts_with_totals, q="IF(category IS NULL, 0, n / total)"
        )

    def _real_shares(self) -> DataFrame:
        counts_with_totals = with_group_totals(
            self.real, self.scope, total=_NON_NULL_TOTAL_EXPR
        )
        non_null_counts = counts_with_totals.filter("category IS NOT NULL")
        return non_null_counts.selectExpr(
            *quote_identifiers(self.scope), "category", "n / total AS real_share"
        )

    def _shares_beside(self, real_shares: DataFrame) -> DataFrame:
        """Replicate the given real shares per part and merge them with its synthetic shares."""
        parts = self.synthetic.summary(self._keys, _rows="count(*)")
        replicated_shares = null_safe_join(real_shares, parts, self.scope)
        synthetic_shares = self._synthetic_shares().filter("category IS NOT NULL")
        return aggregate(
            replicated_shares.unionByName(synthetic_shares, allowMissingColumns=True),
            [*self._keys, "category"],
            real_share="coalesce(max(real_share), 0)",
            synthetic_share="coalesce(max(q), 0)",
        )

    def _matched(self) -> DataFrame:
        """Left-join each synthetic count to its real count ``real_n`` and real share ``p``."""
        real_counts = self.real.as_lookup(self.synthetic).withColumnRenamed(
            "n", "real_n"
        )
        total_exprs = {
            "real_total": _NON_NULL_TOTAL_EXPR,
            "real_categories": "count(category)",
        }
        real_totals = self.real.reduced(self.scope, **total_exprs).as_lookup(
            self.synthetic
        )
        non_null_counts = real_counts.filter("category IS NOT NULL")
        joined_df = null_safe_join(
            self._synthetic_shares(), non_null_counts, [*self.scope, "category"], "left"
        )
        return with_expressions(
            null_safe_join(joined_df, real_totals, self.scope, "left"),
            p="try_divide(real_n, real_total)",
        )

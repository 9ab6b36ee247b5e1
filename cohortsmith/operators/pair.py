"""Schema-aligned pairs of real and synthetic tables, used as the input to every audit."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortsmith.functions.numeric import finite_or_null
from cohortsmith.functions.sql import (
    with_expressions,
    quote_identifier,
    quote_identifiers,
)
from cohortsmith.operators.columns import (
    ColumnKinds,
    infer_column_kinds,
    require_columns,
)

IS_REAL = "side = 'real'"
IS_SYNTHETIC = "side = 'synthetic'"
_RESERVED_COLUMNS = ("side", "dataset", "source_id")


@dataclass(frozen=True)
class TablePair:
    """A real and a synthetic table whose common columns, listed in ``kinds``, have the same types.

    The ``by`` column, such as a model or run ID, splits the synthetic rows into datasets. Audits
    score every synthetic dataset against the full real table in the same pass.
    """

    real: DataFrame
    synthetic: DataFrame
    kinds: ColumnKinds
    by: str

    @classmethod
    def align(
        cls,
        real: DataFrame,
        synthetic: DataFrame,
        by: str | None = None,
        ignore: Sequence[str] = (),
    ) -> TablePair:
        """Align two tables on their common columns, excluding those in ``ignore``.

        Numeric columns are cast to finite doubles and categorical columns to strings. Other columns,
        such as IDs, stay in their own table and are never scored. If ``by`` is omitted, the synthetic
        rows form a single dataset with ``model`` set to ``"synthetic"``.
        """
        if by is not None:
            require_columns(synthetic, [by], "synthetic table")
        common_columns = set(real.columns) & set(synthetic.columns) - {by, *ignore}
        if not common_columns:
            raise ValueError("The real and synthetic tables have no column in common")
        reserved = common_columns & {*_RESERVED_COLUMNS, by or "model"}
        if reserved:
            raise ValueError(
                f"Audits add {sorted(reserved)}; hide such columns in a Namespace"
            )
        kinds = infer_column_kinds(real, ignore=set(real.columns) - common_columns)
        if by is None:
            by = "model"
            synthetic = with_expressions(synthetic, model="'synthetic'")
        return cls(cast_by_kind(real, kinds), cast_by_kind(synthetic, kinds), kinds, by)

    def cut_to(self, columns: Sequence[str]) -> TablePair:
        """Return a new pair that drops the common columns not listed in ``columns``."""
        require_columns(
            self.real.select(*quote_identifiers(self.kinds.names)), columns, "pair"
        )
        excluded = [name for name in self.kinds.names if name not in columns]
        real = self.real.drop(*excluded)
        synthetic = self.synthetic.drop(*excluded)
        kinds = infer_column_kinds(real, ignore=set(real.columns) - set(columns))
        return TablePair(real, synthetic, kinds, self.by)

    def stacked(self, ids: tuple[str, str] | None = None) -> DataFrame:
        """Union both tables into ``side``, the ``by`` column (null for real rows) and common columns.

        ``ids`` names the real and synthetic ID columns to include as ``source_id``.
        """
        side_dfs = []
        for index, (side, df) in enumerate(
            (("real", self.real), ("synthetic", self.synthetic))
        ):
            source_id = [f"{quote_identifier(ids[index])} AS source_id"] if ids else []
            by_expr = f"{'NULL' if side == 'real' else quote_identifier(self.by)} AS {quote_identifier(self.by)}"
            columns = quote_identifiers(self.kinds.names)
            side_dfs.append(
                df.selectExpr(f"'{side}' AS side", *source_id, by_expr, *columns)
            )
        return side_dfs[0].unionByName(side_dfs[1])

    def datasets(self, ids: tuple[str, str] | None = None) -> DataFrame:
        """Like :meth:`stacked`, but with a single ``dataset`` label: ``real`` or ``synthetic:<by>``."""
        return self.label_datasets(self.stacked(ids))

    def label_datasets(self, stacked: DataFrame) -> DataFrame:
        """Replace the ``side`` and ``by`` columns of stacked rows with a leading ``dataset`` label."""
        other_columns = quote_identifiers(
            name for name in stacked.columns if name not in ("side", self.by)
        )
        return stacked.selectExpr(
            f"concat_ws(':', side, {quote_identifier(self.by)}) AS dataset",
            *other_columns,
        )


def cast_by_kind(df: DataFrame, kinds: ColumnKinds) -> DataFrame:
    """Cast numeric columns to doubles (null if non-finite) and categorical columns to strings."""
    dtypes = dict(df.dtypes)
    numeric_casts = {
        name: finite_or_null(quote_identifier(name)) for name in kinds.numbers
    }
    string_casts = {
        name: f"string({quote_identifier(name)})"
        for name in kinds.categories
        if dtypes[name] != "string"
    }
    return with_expressions(df, **numeric_casts, **string_casts)

"""Column metadata that every generator stores so that its samples match the training table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortsmith.functions.sql import double_literal, quote_identifier
from cohortsmith.operators.columns import NUMERICAL
from cohortsmith.operators.profiling import MAX_DECIMAL_PLACES, detect_metadata


@dataclass(frozen=True)
class ColumnSpec:
    """The kind, type, null rate, bounds and precision of one column."""

    name: str
    data_type: str
    is_number: bool
    null_rate: float
    minimum: float | None
    maximum: float | None
    decimal_places: int | None

    def restore(self, column: str) -> str:
        """Return SQL that rounds, clamps, casts and renames a sampled column to match this spec."""
        expr, scale = column, self.decimal_places
        if scale is not None:
            fast_round = f"rint({expr} * 1e{scale}) / 1e{scale} + 0D"
            expr = (
                fast_round if scale <= MAX_DECIMAL_PLACES else f"round({expr}, {scale})"
            )
        if self.minimum is not None:
            clamped = f"least(greatest({expr}, {double_literal(self.minimum)}), {double_literal(self.maximum)})"
            expr = f"nvl2({column}, {clamped}, NULL)"
        return f"CAST({expr} AS {self.data_type}) AS {quote_identifier(self.name)}"


def infer_column_specs(df: DataFrame) -> tuple[ColumnSpec, ...]:
    """Infer the specs of all columns in one pass."""
    metadata = {
        row.column_name: row
        for row in detect_metadata(df, any_precision=True).collect()
    }
    return tuple(
        ColumnSpec(
            name,
            data_type,
            metadata[name].kind == NUMERICAL,
            1.0 if metadata[name].null_rate is None else metadata[name].null_rate,
            metadata[name].minimum,
            metadata[name].maximum,
            metadata[name].decimal_places,
        )
        for name, data_type in df.dtypes
    )

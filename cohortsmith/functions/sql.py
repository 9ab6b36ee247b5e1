"""Helpers for using SQL expression strings with the DataFrame API.

Only column names and library constants are interpolated into SQL. Values from the data or from
user input are passed as literals or through joins.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json, lit

ROWS_THROUGH_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
ROWS_BEFORE_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote each column name as a SQL identifier."""
    return [quote_identifier(name) for name in names]


def text(value: str) -> str:
    """Build an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_literal(value: float) -> str:
    """Build a double literal that round-trips without loss of precision."""
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def array(items: Iterable[str]) -> str:
    """Build an array from SQL expressions."""
    return f"array({', '.join(items)})"


def double_array(values: Iterable[float]) -> str:
    """Build a non-empty constant array of doubles.

    The values are encoded as one string literal, so long arrays are cheap for Spark to analyze.
    """
    return f"CAST(split('{','.join(repr(float(x)) for x in values)}', ',') AS ARRAY<DOUBLE>)"


def inline(rows: Iterable[Sequence[str]], schema: str) -> str:
    """Build an ``inline`` generator with one row of ``schema`` per expression sequence, if any."""
    structs = array(
        f"CAST(struct({', '.join(row)}) AS STRUCT<{schema}>)" for row in rows
    )
    return f"inline(CAST({structs} AS ARRAY<STRUCT<{schema}>>))"


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with ``AND``, returning ``true`` if there are none."""
    return " AND ".join(f"({condition})" for condition in conditions) or "true"


def over(keys: Sequence[str], order: str | None = None, frame: str = "") -> str:
    """Build a window clause partitioned by the key columns."""
    order_clause = f" ORDER BY {order} {frame}" if order else ""
    return f"OVER (PARTITION BY {', '.join(quote_identifiers(keys))}{order_clause})"


def literal_array(values: Iterable[object], element_type: str = "string") -> Column:
    """Build a constant array column from arbitrary values, sent to Spark as one JSON literal."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def with_expressions(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns in a single projection."""
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def aggregate(df: DataFrame, keys: Sequence[str], /, **expressions: str) -> DataFrame:
    """Group by the key columns and compute the named aggregates."""
    agg_columns = [
        expr(f"{sql} AS {quote_identifier(name)}") for name, sql in expressions.items()
    ]
    return df.groupBy(*quote_identifiers(keys)).agg(*agg_columns)

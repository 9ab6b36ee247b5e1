"""Column statistics for a whole table or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortsmith.functions.numeric import finite_or_null
from cohortsmith.functions.sql import (
    aggregate,
    array,
    with_expressions,
    inline,
    quote_identifier,
    quote_identifiers,
    text,
)
from cohortsmith.operators.columns import (
    CATEGORICAL,
    NUMERICAL,
    count_categories,
    unpivot_categorical,
    infer_column_kinds,
    compute_column_statistics,
    nullify_non_finite,
)
from cohortsmith.operators.grouping import null_safe_join, with_range_partitioned_totals
from cohortsmith.operators.pair import TablePair
from cohortsmith.operators.quantiles import exact_quantiles, approx_quantiles_expr

MAX_DECIMAL_PLACES = 6
_QUARTILES = (25, 50, 75)
_DISTINCT_SKETCH_BITS = 14


def summarize_table(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows, columns, missing cells and incomplete rows in one pass, and list columns by kind."""
    kinds = infer_column_kinds(df, ignore=by)
    value_exprs = [
        (
            finite_or_null(quote_identifier(name))
            if name in kinds.numbers
            else quote_identifier(name)
        )
        for name in kinds.names
    ]
    null_count = " + ".join(f"int({expr} IS NULL)" for expr in value_exprs)
    return aggregate(
        df.selectExpr(*quote_identifiers(by), f"{null_count} AS _missing"),
        by,
        n_rows="count(*)",
        n_columns=str(len(kinds.names)),
        numeric_columns=text(",".join(kinds.numbers)),
        category_columns=text(",".join(kinds.categories)),
        missing_cells="coalesce(sum(_missing), 0)",
        incomplete_rows="count_if(_missing > 0)",
    )


def describe(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact summary statistics, with one row per group and column.

    Numeric columns get the mean, sample standard deviation, minimum, maximum and quartiles.
    Categorical columns get the distinct count and the mode, with ties broken by the smallest value.
    """
    kinds = infer_column_kinds(df, ignore=by)
    keys = [*by, "column_name"]
    moments = compute_column_statistics(
        nullify_non_finite(df, kinds.numbers),
        kinds.numbers,
        by,
        n_values="count({x})",
        mean="avg({x})",
        std="stddev_samp({x}) * int(min({x}) < max({x}))",
        minimum="min({x})",
        maximum="max({x})",
    )
    quartile_exprs = {
        f"q{p}": f"max(quantile) FILTER (WHERE percent = {p})" for p in _QUARTILES
    }
    quartiles = aggregate(
        exact_quantiles(df, kinds.numbers, _QUARTILES, by), keys, **quartile_exprs
    )
    numeric_stats = null_safe_join(moments, quartiles, keys, "left").select(
        *quote_identifiers(keys),
        "n_values",
        "mean",
        "std",
        "minimum",
        *quartile_exprs,
        "maximum",
    )
    counts = count_categories(df, kinds.categories, by)
    if not by:
        # Add zero counts so that the columns of an empty table still appear in the result.
        entries = ((text(name), "0") for name in kinds.categories)
        zero_counts = df.sparkSession.sql(
            f"SELECT {inline(entries, 'column_name STRING, n BIGINT')}"
        )
        counts = counts.unionByName(zero_counts, allowMissingColumns=True)
    non_null_filter = "FILTER (WHERE category IS NOT NULL)"
    categorical_stats = aggregate(
        counts,
        keys,
        n_values=f"coalesce(sum(n) {non_null_filter}, 0)",
        n_unique="count(category)",
        top_value=f"(min(struct(-n, category)) {non_null_filter}).category",
        top_count=f"max(n) {non_null_filter}",
    )
    return numeric_stats.unionByName(categorical_stats, allowMissingColumns=True)


def compare_describe(
    real: DataFrame, synthetic: DataFrame, by: str | None = None
) -> DataFrame:
    """Run :func:`describe` on the real table and each synthetic dataset, adding original data types."""
    pair = TablePair.align(real, synthetic, by)

    def data_type_expr(df: DataFrame) -> str:
        entries = (f"{text(name)}, {text(data_type)}" for name, data_type in df.dtypes)
        return f"map({', '.join(entries)})[column_name]"

    stats = pair.label_datasets(describe(pair.stacked(), ["side", pair.by]))
    return stats.selectExpr(
        "dataset",
        "column_name",
        f"IF(dataset = 'real', {data_type_expr(real)}, {data_type_expr(synthetic)}) AS data_type",
        "* EXCEPT (dataset, column_name)",
    )


def describe_subset(
    df: DataFrame, filtered_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Describe ``filtered_df``, a subset of ``df``, with row counts before and after filtering.

    Groups that were filtered out entirely still appear in the result.
    """
    kinds = infer_column_kinds(df, ignore=by)
    tagged = df.selectExpr(*quote_identifiers(by), "false AS _kept").unionByName(
        filtered_df.selectExpr(*quote_identifiers(by), "true AS _kept")
    )
    row_counts = aggregate(
        tagged, by, total_rows="count_if(NOT _kept)", kept_rows="count_if(_kept)"
    )
    column_name_expr = f"explode({array(map(text, kinds.names))}) AS column_name"
    counts_by_column = row_counts.selectExpr(
        *quote_identifiers(by), column_name_expr, "total_rows", "kept_rows"
    )
    is_categorical = (
        f"column_name IN ({', '.join(map(text, kinds.categories)) or 'NULL'})"
    )
    return with_expressions(
        null_safe_join(
            counts_by_column, describe(filtered_df, by), [*by, "column_name"], "left"
        ),
        n_values="coalesce(n_values, 0)",
        n_unique=f"IF({is_categorical}, coalesce(n_unique, 0), NULL)",
    )


def describe_approx(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact counts, minimums and maximums, with approximate quartiles and distinct counts.

    Each column is scanned once, and only fixed-size sketches are shuffled.
    """
    kinds = infer_column_kinds(df, ignore=by)
    approx_stats = compute_column_statistics(
        nullify_non_finite(df, kinds.numbers),
        kinds.numbers,
        by,
        n_values="count({x})",
        minimum="min({x})",
        maximum="max({x})",
        n_unique=_approx_distinct_expr("nvl2({x}, xxhash64({x}), NULL)"),
        _quartiles=approx_quantiles_expr(
            "{x}", array(f"{p / 100}D" for p in _QUARTILES)
        ),
    )
    numeric_stats = with_expressions(
        approx_stats, **{f"q{p}": f"_quartiles[{i}]" for i, p in enumerate(_QUARTILES)}
    )
    # The HLL sketch ignores the empty string, which counts as a distinct value here.
    distinct_count = (
        _approx_distinct_expr("string({x})") + " + int(count_if(string({x}) = '') > 0)"
    )
    categorical_stats = compute_column_statistics(
        df, kinds.categories, by, n_values="count({x})", n_unique=distinct_count
    )
    return numeric_stats.drop("_quartiles").unionByName(
        categorical_stats, allowMissingColumns=True
    )


def list_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, category, position)``, ranking distinct values in code point order."""
    values = unpivot_categorical(df, columns).filter("category IS NOT NULL").distinct()
    return with_range_partitioned_totals(
        values, ["column_name"], ["category"], position="1"
    )


def detect_metadata(df: DataFrame, any_precision: bool = False) -> DataFrame:
    """Infer the column metadata a generator needs: kind, null rate, bounds and decimal places.

    More than six decimal places are reported as null unless ``any_precision`` is set.
    """
    kinds = infer_column_kinds(df)
    overflow_sentinel = "NULL" if any_precision else MAX_DECIMAL_PLACES + 1
    entries = []
    for position, name in enumerate(kinds.names, start=1):
        is_numeric = name in kinds.numbers
        x = quote_identifier(name) if is_numeric else "double(NULL)"
        decimal_places = (
            _decimal_places_expr(x, any_precision) if is_numeric else "int(NULL)"
        )
        entries.append(
            f"struct({text(name)} AS column_name, {position} AS position, "
            f"{text(NUMERICAL if is_numeric else CATEGORICAL)} AS kind, "
            f"try_divide(count(*) - count({quote_identifier(name)}), count(*)) AS null_rate, "
            f"min({x}) AS minimum, max({x}) AS maximum, "
            f"nullif(max({decimal_places}), {overflow_sentinel}) AS decimal_places)"
        )
    metadata = nullify_non_finite(df, kinds.numbers).selectExpr(
        f"{array(entries)} AS entries"
    )
    return metadata.selectExpr("inline(entries)")


def _decimal_places_expr(x: str, any_precision: bool) -> str:
    """Build a SQL expression for the decimal places in the shortest representation of ``x``.

    Without ``any_precision``, 7 is a sentinel for more than six. Below 1e9, scaling by a power of
    ten is precise enough. Larger values use Spark's decimal rounding, which, like parsing the
    string representation, is exact but much slower.
    """
    when_clauses = (
        f"WHEN IF(abs({x}) < 1e9, rint({x} * 1e{k}) / 1e{k}, round({x}, {k})) = {x} THEN {k}"
        for k in range(MAX_DECIMAL_PLACES + 1)
    )
    fraction = f"regexp_extract(string({x}), '[.]([0-9]*[1-9])', 1)"
    exponent = f"nvl(try_cast(regexp_extract(string({x}), 'E(.+)', 1) AS INT), 0)"
    fallback = (
        f"length({fraction}) - {exponent}" if any_precision else MAX_DECIMAL_PLACES + 1
    )
    return (
        f"CASE WHEN {x} IS NULL THEN NULL {' '.join(when_clauses)} ELSE {fallback} END"
    )


def _approx_distinct_expr(value: str) -> str:
    return f"hll_sketch_estimate(hll_sketch_agg({value}, {_DISTINCT_SKETCH_BITS}))"

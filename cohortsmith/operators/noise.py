"""Laplace noise on number columns.

The budget ``epsilon`` is split equally over the noised columns, and a column's noise scale is its
range over its share. This perturbs a release but is no formal privacy guarantee for the real
records: categories pass through unchanged, measured ranges depend on the data, and the generators
are trained without privacy.
"""

from __future__ import annotations

import hashlib
import math
import secrets
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr, lit, sha2

from cohortsmith import defaults
from cohortsmith.functions.draws import laplace, uniform
from cohortsmith.functions.sql import (
    aggregate,
    all_of,
    array,
    with_expressions,
    double_literal,
    quote_identifier,
    quote_identifiers,
    text,
)
from cohortsmith.operators.columns import (
    nullify_non_finite,
    unpivot_numeric,
    require_columns,
)
from cohortsmith.operators.grouping import (
    join_lookup,
    null_safe_join,
    checkpoint_and_measure,
)

MIN_SENSITIVITY = 1.0
VALID_EPSILON_CONDITION = "epsilon > 0 AND epsilon < double('inf')"

_KEY_PREFIX = "noise-key-"
_REDACTION_REGEX_CONF = "spark.sql.redaction.string.regex"


def generate_secret() -> str:
    """Generate a random secret to seed the noise. Anyone who knows it can subtract the noise."""
    return secrets.token_hex(16)


def validate_epsilon(epsilon: float) -> None:
    """Raise ``ValueError`` unless ``epsilon`` is positive and finite."""
    if not 0 < epsilon < math.inf:
        raise ValueError(f"epsilon must be positive and finite, not {epsilon}")


@dataclass(frozen=True)
class LaplaceNoise:
    """Laplace noise calibrated to the per-group column ranges of a table.

    ``groups`` has one row ``(*by, epsilon, sensitivities)`` per group.
    """

    columns: tuple[str, ...]
    by: tuple[str, ...]
    groups: DataFrame

    @classmethod
    def calibrate(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        epsilon: float = defaults.EPSILON,
        by: Sequence[str] = (),
        budgets: DataFrame | None = None,
        skip_empty: bool = False,
    ) -> LaplaceNoise:
        """Compute the sensitivity of every group and column from its range, in a single pass.

        ``budgets`` has one row ``(*by, epsilon)`` per group and overrides ``epsilon`` where it is
        non-null. Groups whose budget is not positive and finite are rejected. With ``skip_empty``,
        a group allocates no budget to columns in which it has no values.
        """
        validate_epsilon(epsilon)
        require_columns(df, [*by, *columns])
        if budgets is not None and not by:
            raise ValueError("Separate budgets need the columns that identify a group")
        min_sensitivity = double_literal(MIN_SENSITIVITY)
        range_template = f"greatest(max({{x}}) - min({{x}}), {min_sensitivity})"
        range_template = (
            f"IF(count({{x}}) > 0, {range_template}, NULL)"
            if skip_empty
            else range_template
        )
        sensitivities = array(
            range_template.format(x=x) for x in quote_identifiers(columns)
        )
        groups = aggregate(
            nullify_non_finite(df, columns),
            by,
            _rows="count(*)",
            sensitivities=sensitivities,
        )
        epsilon_expr = double_literal(epsilon)
        if budgets is not None:
            groups = null_safe_join(
                groups, budgets.select(*quote_identifiers(by), "epsilon"), by, "left"
            )
            epsilon_expr = f"coalesce(epsilon, {epsilon_expr})"
        groups = groups.selectExpr(
            *quote_identifiers(by), f"{epsilon_expr} AS epsilon", "sensitivities"
        )
        return cls(tuple(columns), tuple(by), checkpoint_and_measure(groups).frame)

    def refused(self) -> DataFrame:
        """Return the groups rejected for an invalid budget. Their rows are never released."""
        return self.groups.filter(f"NOT ({VALID_EPSILON_CONDITION})").drop(
            "sensitivities"
        )

    def budget(self) -> DataFrame:
        """Return the sensitivity, budget share and noise scale for each group and column."""
        column_epsilon = f"(epsilon / ({self._n_noised}))"
        explode_expr = (
            "posexplode(CAST(sensitivities AS ARRAY<DOUBLE>)) AS (slot, sensitivity)"
        )
        exploded = self.groups.filter(VALID_EPSILON_CONDITION).selectExpr(
            "*", explode_expr
        )
        return exploded.filter("sensitivity IS NOT NULL").selectExpr(
            *quote_identifiers(self.by),
            f"string({array(map(text, self.columns))}[slot]) AS column_name",
            "sensitivity",
            f"{column_epsilon} AS column_epsilon",
            "epsilon AS total_epsilon",
            f"sensitivity / {column_epsilon} AS noise_scale",
        )

    def apply(
        self,
        df: DataFrame,
        key: Sequence[str],
        secret: str | None = None,
        signed: Collection[str] = (),
    ) -> DataFrame:
        """Add noise to the rows of groups with a valid budget, and append the ``epsilon`` spent.

        ``key`` uniquely identifies a row. Negative results are clamped to 0, except in the
        ``signed`` columns. If ``secret`` is omitted, a random one is generated and not retained.
        """
        budgeted_df = self._with_budgets(nullify_non_finite(df, self.columns))
        scales = {
            name: f"sensitivities[{i}] * ({self._n_noised}) / epsilon"
            for i, name in enumerate(self.columns)
        }
        return _add_keyed_noise(
            budgeted_df, key, scales, secret or generate_secret(), signed
        ).drop("sensitivities")

    def _with_budgets(self, df: DataFrame) -> DataFrame:
        """Attach each group's epsilon and sensitivities to its rows, dropping rejected groups.

        With a single valid group, a filter replaces the join on the group keys.
        """
        valid_groups = self.groups.filter(VALID_EPSILON_CONDITION)
        keys = quote_identifiers(self.by)
        if not keys or len(valid_groups.take(2)) != 1:
            return join_lookup(df, valid_groups, self.by, "inner")
        single_group = with_expressions(
            valid_groups, _group=f"struct({', '.join(keys)})"
        ).drop(*self.by)
        in_group = all_of(f"{key} <=> _group.{key}" for key in keys)
        return join_lookup(df, single_group, ()).filter(in_group).drop("_group")

    @property
    def _n_noised(self) -> str:
        """SQL expression for the number of columns that share a group's budget."""
        indices = range(len(self.columns))
        return " + ".join(
            ["0", *(f"int(sensitivities[{i}] IS NOT NULL)" for i in indices)]
        )


def add_bounded_noise(
    df: DataFrame,
    key: Sequence[str],
    bounds: Mapping[str, tuple[float, float]],
    epsilon: float = defaults.EPSILON,
    secret: str | None = None,
    signed: Collection[str] = (),
) -> DataFrame:
    """Clamp each column to predefined bounds and add noise scaled to those bounds.

    No statistics are computed, so the scale leaks nothing about the data and streaming DataFrames
    are supported.
    """
    validate_epsilon(epsilon)
    clamp_exprs, scales = {}, {}
    for name, (lower, upper) in bounds.items():
        if not -math.inf < lower < upper < math.inf:
            raise ValueError(f"The bounds of {name!r} must be finite and ascending")
        x = quote_identifier(name)
        clamp_exprs[name] = (
            f"nvl2({x}, least(greatest({x}, {double_literal(lower)}), {double_literal(upper)}), NULL)"
        )
        scales[name] = double_literal((upper - lower) * len(bounds) / epsilon)
    clamped_df = with_expressions(nullify_non_finite(df, bounds), **clamp_exprs)
    return _add_keyed_noise(
        clamped_df, key, scales, secret or generate_secret(), signed
    )


def measure_noise_impact(
    before: DataFrame, after: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each column's mean and sample standard deviation before and after adding noise.

    Columns with fewer than two values are omitted.
    """
    raw = unpivot_numeric(before, columns, by).withColumnRenamed("value", "before")
    noised = unpivot_numeric(after, columns, by).withColumnRenamed("value", "after")
    return aggregate(
        raw.unionByName(noised, allowMissingColumns=True),
        [*by, "column_name"],
        n_values="count(before)",
        mean_before="avg(before)",
        std_before="stddev_samp(before)",
        mean_after="avg(after)",
        std_after="stddev_samp(after)",
    ).filter("n_values >= 2")


def _add_keyed_noise(
    df: DataFrame,
    key: Sequence[str],
    scales: Mapping[str, str],
    secret: str,
    signed: Collection[str],
) -> DataFrame:
    """Add deterministic Laplace noise derived from a keyed SHA-256 hash of the row key.

    A retried task therefore reproduces the same noise instead of releasing a second version of a
    row, and knowing some true values does not reveal the noise on the others.
    """
    require_columns(df, key)
    redacted_key = _make_redacted_key(df.sparkSession, secret)
    hash_input = concat_ws(
        "\x1f", redacted_key, *(expr(f"string({k})") for k in quote_identifiers(key))
    )
    draw_columns = {name: f"_draw_{i}" for i, name in enumerate(scales)}
    seeded_df = df.withColumn("_digest", sha2(hash_input, 256))
    seeded_df = with_expressions(
        seeded_df,
        **{draw: uniform(0, name, "_digest") for name, draw in draw_columns.items()},
    )
    noised_exprs = {}
    for name, scale in scales.items():
        noised_expr = (
            f"{quote_identifier(name)} + {scale} * {laplace(draw_columns[name])}"
        )
        if name not in signed:
            noised_expr = (
                f"nvl2({quote_identifier(name)}, greatest({noised_expr}, 0D), NULL)"
            )
        noised_exprs[name] = noised_expr
    return with_expressions(seeded_df, **noised_exprs).drop(
        "_digest", *draw_columns.values()
    )


def _make_redacted_key(spark: SparkSession, secret: str) -> Column:
    """Derive a key from the secret and have the session redact it from displayed and logged plans."""
    pattern = f"{_KEY_PREFIX}[0-9a-f]+"
    existing_regex = spark.conf.get(_REDACTION_REGEX_CONF, None) or spark.conf.get(
        "spark.redaction.string.regex", None
    )
    if pattern not in (existing_regex or ""):
        spark.conf.set(
            _REDACTION_REGEX_CONF,
            f"{pattern}|{existing_regex}" if existing_regex else pattern,
        )
    return lit(_KEY_PREFIX + hashlib.sha256(secret.encode()).hexdigest()[:32])

"""Numeric expressions shared by the operators: non-finite values, binning and exact rounding."""

from __future__ import annotations

from cohortsmith.functions.sql import double_literal

BUCKETS_PER_DOUBLING = 2**7
SLICES_PER_DOUBLING = 2**30

# Numerator and denominator coefficients from Abramowitz and Stegun, formula 26.2.23.
_QUANTILE_NUMERATOR = (2.515517, 0.802853, 0.010328)
_QUANTILE_DENOMINATOR = (1.0, 1.432788, 0.189269, 0.001308)


def finite_or_null(x: str) -> str:
    """Cast ``x`` to double, replacing NaN and infinite values with null."""
    return f"IF(abs(double({x})) < double('inf'), double({x}), NULL)"


def bin_index(x: str, lo: str, hi: str, bins: int) -> str:
    """Return the index of ``x`` among ``bins`` equal-width bins from ``lo`` to ``hi``.

    Out-of-range values are clamped to the first or last bin. All values map to bin 0 when the range
    has zero width or a null bound. Null input returns null.
    """
    position = f"try_divide(({x} - {lo}) * {bins}, {hi} - {lo})"
    return f"IF({x} IS NULL, NULL, int(least(greatest({position}, 0D), {bins - 1}D)))"


def log_bin_index(x: str, bins_per_doubling: float) -> str:
    """Return a log-scale bin index that is monotonically non-decreasing in ``x``.

    No column statistics are needed. Bin 0 is reserved for zero. The offset of 1100 exceeds the
    magnitude of a double's smallest binary exponent, so positive and negative bins never overlap.
    """
    magnitude = f"floor((log2(abs({x})) + 1100) * {double_literal(bins_per_doubling)})"
    return f"IF({x} = 0, 0, bigint(signum({x})) * {magnitude})"


def value_bucket(x: str) -> str:
    """Return a coarse log-scale bin, about 0.5% wide. All doubles fit in under a million bins."""
    return log_bin_index(x, BUCKETS_PER_DOUBLING)


def value_slice(x: str) -> str:
    """Return a fine-grained log-scale bin.

    A bucket contains at most 2**23 slices, and a slice at most 2**23 distinct doubles. This bounds
    the size of any sort over distinct values, however densely they are clustered.
    """
    return log_bin_index(x, SLICES_PER_DOUBLING)


def to_wide_decimal(count: str) -> str:
    """Cast a count to ``DECIMAL(38, 0)`` so that products of counts cannot overflow."""
    return f"CAST({count} AS DECIMAL(38, 0))"


def rounded_ratio(numerator: str, denominator: str, places: int) -> str:
    """Divide two integers, rounding half away from zero. Division by zero returns null.

    Integer division with one extra digit resolves ties exactly, where floating-point division
    could round them the wrong way.
    """
    scale = 10 ** (places + 1)
    scaled_ratio = f"({to_wide_decimal(numerator)} * {scale}) DIV nullif({to_wide_decimal(denominator)}, 0)"
    return f"(round({scaled_ratio}, -1) / {scale}D)"


def normal_quantile(p: str) -> str:
    """Approximate the inverse CDF of the standard normal distribution to within 5e-4."""
    t = f"sqrt(-2 * ln(least({p}, 1 - {p})))"
    correction = f"{_polynomial(t, _QUANTILE_NUMERATOR)} / {_polynomial(t, _QUANTILE_DENOMINATOR)}"
    return f"(signum({p} - 0.5D) * ({t} - {correction}))"


def _polynomial(x: str, coefficients: tuple[float, ...]) -> str:
    first, *rest = coefficients
    return (
        f"({double_literal(first)} + {x} * {_polynomial(x, tuple(rest))})"
        if rest
        else double_literal(first)
    )

"""Deterministic random draws computed by hashing a row's key.

Unlike ``rand()``, these do not depend on partitioning or row order, so values are reproducible
across task retries, reruns and cluster sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from cohortsmith.functions.sql import array, text


def random_int64(seed: int, stream: str, *key: str) -> str:
    """Draw a random 64-bit integer. Different ``stream`` names give independent draws."""
    return f"xxhash64({int(seed)}L, {text(stream)}, {', '.join(key)}, {text(stream)})"


def uniform(seed: int, stream: str, *key: str) -> str:
    """Draw a uniform value from the open interval (0, 1)."""
    return f"((shiftrightunsigned({random_int64(seed, stream, *key)}, 12) + 0.5D) / {2**52}D)"


def laplace(u: str) -> str:
    """Transform a uniform draw into a Laplace draw with scale 1."""
    return f"(-signum({u} - 0.5D) * ln(1 - 2 * abs({u} - 0.5D)))"


def choice(u: str, values: Sequence[str]) -> str:
    """Map a uniform draw to one of the given strings with equal probability."""
    return f"{array(map(text, values))}[int({u} * {len(values)})]"

"""Column expression helpers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

Operand = Column | str | int | float


def as_column(value: Operand) -> Column:
    """Coerce a column, column name or numeric literal to a Column."""
    return F.col(value) if isinstance(value, str) else F.lit(value)


def map_values(key: Column | str, mapping: Mapping[Any, Any]) -> Column:
    """Look up each row's key in ``mapping``, returning null for null or missing keys."""
    entries = [F.lit(item) for entry in mapping.items() for item in entry]
    return F.try_element_at(F.create_map(*entries), as_column(key))


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. Preserves nulls, unlike ``least`` and ``greatest``."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def is_true(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def fingerprint(columns: Sequence[str]) -> Column:
    """Compute a 64-bit hash of the columns, adding null flags because Spark's hash skips nulls."""
    return F.xxhash64(*columns, *[F.col(name).isNull() for name in columns])


def seeded_hash(seed: int, *keys: Column | str) -> Column:
    """Return a pseudo-random 64-bit integer determined only by the seed and keys.

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    return F.xxhash64(F.lit(seed), *keys)


def weighted_choice(
    weights: Mapping[str, float], seed: int, *keys: Column | str
) -> Column:
    """Deterministically sample one label per row, with probability proportional to its weight."""
    draw = (
        F.shiftrightunsigned(seeded_hash(seed, *keys), 11)
        / 2**53
        * sum(weights.values())
    )
    *labels, last_label = weights
    candidates, cumulative_weight = [], 0.0
    for label in labels:
        cumulative_weight += weights[label]
        candidates.append(F.when(draw < cumulative_weight, label))
    return F.coalesce(*candidates, F.lit(last_label))

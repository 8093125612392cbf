"""Sine and cosine of whole steps around a cycle (seconds of a day, days of a week).

The angle is 2 pi k / period. Before calling sin or cos, k is folded into
the first quarter of the cycle using the symmetries of both functions, so
that steps with mathematically equal values (06:00 + x and 18:00 - x, Monday
and Saturday) give bit-identical results. Rank statistics then see them as
the ties they are instead of as values one rounding error apart.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _step(period: float) -> float:
    return 2.0 * math.pi / period


def cyclic_sin(k: Column, period: int) -> Column:
    m = F.pmod(k, F.lit(period)).cast("double")
    sign = F.when(m > period / 2.0, -1.0).otherwise(1.0)
    m1 = F.when(m > period / 2.0, period - m).otherwise(m)
    m2 = F.when(m1 > period / 4.0, period / 2.0 - m1).otherwise(m1)
    return sign * F.sin(m2 * F.lit(_step(period)))


def cyclic_cos(k: Column, period: int) -> Column:
    m = F.pmod(k, F.lit(period)).cast("double")
    m1 = F.least(m, period - m)
    return F.when(
        m1 > period / 4.0, -F.cos((period / 2.0 - m1) * F.lit(_step(period)))
    ).otherwise(F.cos(m1 * F.lit(_step(period))))


def cyclic_sin_sql(k: str, period: int) -> str:
    """The same folding as :func:`cyclic_sin`, as SQL."""
    m = f"((({k}) % {period} + {period}) % {period})::DOUBLE"
    m1 = f"(CASE WHEN {m} > {period / 2.0} THEN {period} - {m} ELSE {m} END)"
    m2 = f"(CASE WHEN {m1} > {period / 4.0} THEN {period / 2.0} - {m1} ELSE {m1} END)"
    sign = f"(CASE WHEN {m} > {period / 2.0} THEN -1.0 ELSE 1.0 END)"
    return f"({sign} * sin({m2} * {_step(period)!r}))"


def cyclic_cos_sql(k: str, period: int) -> str:
    m = f"((({k}) % {period} + {period}) % {period})::DOUBLE"
    m1 = f"least({m}, {period} - {m})"
    return (
        f"(CASE WHEN {m1} > {period / 4.0} THEN -cos(({period / 2.0} - {m1}) * {_step(period)!r}) "
        f"ELSE cos({m1} * {_step(period)!r}) END)"
    )

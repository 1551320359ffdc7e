"""Repeatable row sampling from a seeded hash of a row key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BITS = 53


def unit_hash(key: Column, seed: int) -> Column:
    """A value in [0, 1) from a seeded 64-bit hash of ``key``; uniform over distinct keys."""
    mask = (1 << _BITS) - 1
    return (F.xxhash64(key, F.lit(seed)).bitwiseAND(F.lit(mask))) / F.lit(float(1 << _BITS))


def keep_with_probability(key: Column, fraction: float, seed: int) -> Column:
    """True for about ``fraction`` of distinct keys, the same ones for the same seed."""
    return unit_hash(key, seed) < F.lit(fraction)

"""Seeded random draws that depend only on (seed, stream, row key), never on partitioning.

``rand(seed)`` changes with the partition layout, so draws are hashed from the row key instead:
``xxhash64`` gives 64 well-mixed bits, of which the top 53 make a uniform double.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def uniform(seed: int, stream: str, key: Column) -> Column:
    """Uniform on (0, 1), open at both ends, from (seed, stream name, key)."""
    h = F.xxhash64(F.lit(seed), F.lit(stream), key)
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(_TWO_POW_53)


def standard_normal(seed: int, stream: str, key: Column) -> Column:
    """Standard normal by Box-Muller over two independent uniforms."""
    u1 = uniform(seed, stream + ":u1", key)
    u2 = uniform(seed, stream + ":u2", key)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def weighted_choice(u: Column, weights: list[tuple[str, float]]) -> Column:
    """Pick a label by cumulative weight; ``u`` is uniform on (0, 1). Weights are normalised."""
    total = sum(w for _, w in weights)
    acc = 0.0
    expr = None
    for label, w in weights[:-1]:
        acc += w / total
        expr = F.when(u < F.lit(acc), F.lit(label)) if expr is None else expr.when(u < F.lit(acc), F.lit(label))
    last = F.lit(weights[-1][0])
    return last if expr is None else expr.otherwise(last)

"""Exact and approximate percentiles that never pass all values through one task.

Spark's exact ``percentile`` aggregate keeps every distinct value in one buffer and merges them in
a single final task. ``exact_percentile`` instead narrows a value bracket around the wanted ranks:

1. one pass computes the count and an approximate bracket with ``percentile_approx``;
2. each further pass groups the values inside the bracket either by value (when at most
   ``max_distinct`` distinct values remain, giving the exact answer) or into ``buckets`` equal-width
   buckets whose counts locate the ranks and shrink the bracket.

Every pass is a distributed aggregate whose result has a proven size bound (``max_distinct + 1``
or ``buckets + 1`` rows), so only bounded summaries reach the driver. A bracket that fails its
exact rank check falls back to the full value range, so the answer is always exact.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _values(df: DataFrame, column: str) -> DataFrame:
    """The column as nullable doubles (NaN as NULL). No filter: a filter on a derived column would be
    pushed below its projection and re-evaluate the derivation; aggregates skip NULLs anyway."""
    v = F.col(column).cast("double")
    return df.select(F.nanvl(v, F.lit(None).cast("double")).alias("v"))


def _rank_value(sorted_counts: list[tuple[float, int]], rank: int) -> float:
    seen = 0
    for value, count in sorted_counts:
        seen += count
        if rank < seen:
            return value
    raise ValueError("rank outside the collected values")


def exact_percentile(df: DataFrame, column: str, p: float, accuracy: int = 10000,
                     max_distinct: int = 100_000, buckets: int = 4096) -> float | None:
    """Exact linearly interpolated ``p``-quantile of the non-NULL values of ``column``.

    With ``m`` sorted values ``x`` and ``p*(m-1) = i + f``: ``x[i] + f*(x[i+1] - x[i])``.
    Returns None when there are no values.
    """
    v = _values(df, column)
    margin = 4.0 / accuracy
    bracket_q = [max(0.0, p - margin), min(1.0, p + margin)]
    first = v.agg(
        F.count("v").alias("m"),
        F.min("v").alias("lo"),
        F.max("v").alias("hi"),
        F.percentile_approx("v", bracket_q, accuracy).alias("b"),
    ).first()
    m = int(first["m"])
    if m == 0:
        return None
    pos = p * (m - 1)
    i = int(math.floor(pos))
    f = pos - i
    j = min(i + 1, m - 1)
    full = (float(first["lo"]), float(first["hi"]))
    lo, hi = float(first["b"][0]), float(first["b"][1])

    v_col = F.col("v")
    for _ in range(128):
        # -1: below the bracket, 0: inside, NULL: above the bracket or no value
        code = F.when(v_col < F.lit(lo), F.lit(-1)).when(v_col <= F.lit(hi), F.lit(0))
        keyed = v.select(code.alias("code"), F.when(code == 0, v_col).alias("k"))
        grouped = keyed.groupBy("code", "k").agg(F.count(F.lit(1)).alias("c"))
        rows = [r for r in grouped.limit(max_distinct + 3).collect() if r["code"] is not None]
        if len(rows) <= max_distinct + 1:
            below = sum(int(r["c"]) for r in rows if r["code"] == -1)
            values = sorted((float(r["k"]), int(r["c"])) for r in rows if r["code"] == 0)
            total = below + sum(c for _, c in values)
            if below <= i and total >= j + 1:
                xi = _rank_value(values, i - below)
                xj = _rank_value(values, j - below)
                return xi if xi == xj else xi + f * (xj - xi)
            lo, hi = full
            continue
        width = hi - lo
        bucket = F.least(F.floor((v_col - F.lit(lo)) / F.lit(width) * F.lit(buckets)), F.lit(buckets - 1))
        hist = (v.select(F.when(code == -1, F.lit(-1)).when(code == 0, bucket).alias("b"), "v")
                .groupBy("b").agg(F.count(F.lit(1)).alias("c"), F.min("v").alias("mn"), F.max("v").alias("mx"))
                .collect())
        hist = sorted((r for r in hist if r["b"] is not None), key=lambda r: r["b"])
        below = sum(int(r["c"]) for r in hist if r["b"] == -1)
        inner = [r for r in hist if r["b"] != -1]
        total = below + sum(int(r["c"]) for r in inner)
        if not (below <= i and total >= j + 1):
            lo, hi = full
            continue
        seen = below
        new_lo = new_hi = None
        for r in inner:
            start, seen = seen, seen + int(r["c"])
            if new_lo is None and i < seen:
                new_lo = float(r["mn"])
            if new_hi is None and j < seen:
                new_hi = float(r["mx"])
            if start > j:
                break
        lo, hi = new_lo, new_hi
    raise RuntimeError("exact_percentile did not converge")


def approx_percentile(df: DataFrame, column: str, p: float, accuracy: int = 10000) -> DataFrame:
    """One-row estimate of the ``p``-quantile (rank error at most m/accuracy) with the exact count.

    Columns: ``p_approx DOUBLE`` (NULL without values), ``value_count BIGINT``. One pass, partial
    aggregation of mergeable quantile summaries; for monitoring, not for exact thresholds.
    """
    v = _values(df, column)
    return v.agg(
        F.percentile_approx("v", p, accuracy).cast("double").alias("p_approx"),
        F.count("v").cast("bigint").alias("value_count"),
    )

"""Positions and samples over a whole table without passing it through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope.sources.sinks import materialise

_PARTITION_BITS = 33
_DIGITS, _DIGIT_BITS = 1 << 12, 12


def with_rank(df: DataFrame, key: str, rank: str = "rank") -> DataFrame:
    """``df``, written and sorted by the distinct whole numbers ``key``, with each row's place from 0.

    Rows are sorted by range. Each range is counted, and a row's place is its place in its range after the
    rows of all ranges before it.
    """
    place = F.monotonically_increasing_id()  # the range's number in the upper bits
    ranged = materialise(df.repartitionByRange(key).sortWithinPartitions(key).withColumn("_place", place), "ranked")
    part = F.shiftright("_place", _PARTITION_BITS)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy(part.alias("_part")).agg(F.count("*").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = F.col("_place").bitwiseAND(F.lit((1 << _PARTITION_BITS) - 1))
    return ranged.withColumn("_part", part).join(counts, "_part").withColumn(rank, F.col("_before") + inside).drop("_part", "_place", "_before")


def smallest(df: DataFrame, draw: Column, count: int, enough: int = 10_000) -> Column:
    """A condition that holds for exactly ``count`` rows: those with the smallest ``draw``, a whole number that is unique.

    The bound is found digit by digit. Each pass counts the rows by the next 12 bits of their draw, among
    those that share all bits so far, until few enough are left to be listed.
    """
    draws = df.select(F.shiftrightunsigned(draw, 1).alias("draw"), draw.bitwiseAND(F.lit(1)).alias("last"))
    if count <= 0:
        return F.lit(False)
    prefix, shift, left = 0, 63, count
    while shift > 0:
        held = draws.where(F.shiftright("draw", shift) == prefix) if shift < 63 else draws
        step = min(_DIGIT_BITS, shift)
        digits = held.groupBy(F.shiftright("draw", shift - step).alias("digit")).agg(F.count("*").alias("n")).orderBy("digit").collect()
        for row in digits:
            if left <= row.n:
                break
            left -= row.n
        prefix, shift = row.digit, shift - step
        if row.n <= enough:
            break
    rest = sorted((r.draw, r.last) for r in draws.where(F.shiftright("draw", shift) == prefix).collect())
    bound, last = rest[left - 1]
    upper = F.shiftrightunsigned(draw, 1)
    return (upper < bound) | (upper == bound) & (draw.bitwiseAND(F.lit(1)) <= last)

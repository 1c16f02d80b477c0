"""Exact quantiles of many groups at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.sources.sinks import materialise


def group_quantiles(df: DataFrame, keys: tuple[str, ...], value: str, per_cents: tuple[int, ...]) -> DataFrame:
    """One row per group: ``keys``, the number of its values, and p<per cent> for each of ``per_cents``.

    With the m values sorted as x[0] to x[m - 1] and s * (m - 1) = i + f, the quantile for share s is
    x[i] + f * (x[i + 1] - x[i]), as a double. NULL values don't count; NULL keys are equal.

    Equal values are counted first and then sorted by range, so a large group spreads over many ranges.
    Each range is counted by group, and the ranks of its values follow from the counts of the ranges before.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_value")).agg(F.count("*").alias("_n"))
    ranges = materialise(counted.repartitionByRange(*keys, "_value").withColumn("_range", F.spark_partition_id()), "value-ranges")
    group = [F.col(k) for k in keys]
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy(*keys, "_range").agg(F.sum("_n").alias("_held")).select(
        F.struct(*group).alias("_group"), "_range", F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_held").over(Window.partitionBy(*keys)).alias("_m"))
    inside = Window.partitionBy("_range", *keys).orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)
    upto = ranges.withColumn("_upto", F.sum("_n").over(inside)).alias("r")
    same = F.struct(*[F.col(f"r.{k}") for k in keys]).eqNullSafe(F.col("_group")) & (F.col("r._range") == F.col("t._range"))
    ranked = upto.join(totals.alias("t"), same).select(*[f"r.{k}" for k in keys], "_value", "_m", (F.col("_before") + F.col("_upto") - F.col("_n")).alias("_first"),
                                                       (F.col("_before") + F.col("_upto")).alias("_next"))
    picked, quantiles = [], []
    for p in per_cents:
        low = F.expr(f"{p} * (_m - 1) div 100")
        high = F.least(low + 1, F.col("_m") - 1)
        for name, rank in (("low", low), ("high", high)):
            picked.append(F.max(F.when((F.col("_first") <= rank) & (rank < F.col("_next")), F.col("_value"))).cast("double").alias(f"_{name}{p}"))
        part = F.expr(f"{p} * (_m - 1) % 100") / 100
        quantiles.append((F.col(f"_low{p}") + part * (F.col(f"_high{p}") - F.col(f"_low{p}"))).alias(f"p{p}"))
    return ranked.groupBy(*keys, "_m").agg(*picked).select(*keys, F.col("_m").alias("value_count"), *quantiles)

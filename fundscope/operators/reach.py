"""How many different issuers filed in any span of months, from one small summary per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.operators.enrich import pad_cik

# Sketches of 2^14 registers miss the number of distinct issuers by about 0.7% (one standard deviation).
SKETCH_BITS = 14


def monthly_issuers(form_d: DataFrame) -> DataFrame:
    """(filing_month, issuers): a sketch of each month's distinct padded ciks. Sketches of any months can be merged."""
    return form_d.where(F.col("cik").isNotNull()).groupBy("filing_month").agg(F.hll_sketch_agg(pad_cik(F.col("cik")), SKETCH_BITS).alias("issuers"))


def issuers_reached_by_period(months: DataFrame) -> DataFrame:
    """(from_month, to_month, issuer_count) for each pair of months in order, from the sketches of ``monthly_issuers``."""
    known = [row.filing_month for row in months.select("filing_month").distinct().collect()]  # one row per calendar month
    starts = F.filter(F.array(*[F.lit(m) for m in known]).cast("array<string>"), lambda m: m <= F.col("filing_month"))
    spans = months.select(F.explode(starts).alias("from_month"), F.col("filing_month").alias("to_month"), "issuers")
    upto = Window.partitionBy("from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, 0)
    return spans.select("from_month", "to_month", F.hll_sketch_estimate(F.hll_union_agg("issuers").over(upto)).alias("issuer_count"))

"""A quick distribution profile of a raw filings table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_distribution(raw: DataFrame) -> DataFrame:
    """Row counts by fund type (largest first) then by producer filing year (ascending); NULLs skipped."""
    by_type = (raw.where(F.col("fund_type").isNotNull()).groupBy(F.col("fund_type").alias("value"))
               .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
               .select(F.lit("fund_type").alias("dimension"), "value", "row_count", F.lit(0).alias("_o")))
    by_year = (raw.where(F.col("filing_year").isNotNull()).groupBy(F.col("filing_year").alias("value"))
               .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
               .select(F.lit("filing_year").alias("dimension"), "value", "row_count", F.lit(1).alias("_o")))
    order_count = F.when(F.col("_o") == 0, -F.col("row_count")).otherwise(F.lit(0))
    return (by_type.unionByName(by_year).orderBy("_o", order_count, "value").drop("_o"))

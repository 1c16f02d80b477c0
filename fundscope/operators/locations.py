"""Business locations of filings as known on their filing date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.functions import text
from fundscope.operators.enrich import pad_cik
from fundscope.sources.sinks import materialise


def filing_locations(filings: DataFrame) -> DataFrame:
    """(row_id, biz_location, source_row_id, age_days): each filing's location, or the last one its issuer had stated.

    An issuer is a padded cik; its filings go by filing date, then row id. Rows that share a row_id are
    copies and count once. A filing without a cik has only its own location. No window spans an issuer's
    filings: only the last location of each of its days is ordered across days, so an issuer with a large
    share of all filings doesn't gather in one task.
    """
    stated = F.when(~text.is_blank("biz_location"), F.struct("row_id", "filing_date", "biz_location"))
    own = materialise(filings.select("row_id", pad_cik(F.col("cik")).alias("cik"), "filing_date", stated.alias("stated")).dropDuplicates(["row_id"]), "stated-locations")
    issuers = own.where(F.col("cik").isNotNull())
    earlier = Window.partitionBy("cik").orderBy("filing_date").rowsBetween(Window.unboundedPreceding, -1)
    days = issuers.groupBy("cik", "filing_date").agg(F.max("stated").alias("last")).select(
        "cik", "filing_date", F.last("last", ignorenulls=True).over(earlier).alias("before"))
    same_day = Window.partitionBy("cik", "filing_date").orderBy("row_id").rowsBetween(Window.unboundedPreceding, 0)
    known = issuers.join(days, ["cik", "filing_date"]).select(
        "row_id", "filing_date", F.coalesce(F.last("stated", ignorenulls=True).over(same_day), "before").alias("source"))
    alone = own.where(F.col("cik").isNull()).select("row_id", "filing_date", F.col("stated").alias("source"))
    return known.unionByName(alone).select(
        "row_id", F.col("source.biz_location").alias("biz_location"), F.col("source.row_id").alias("source_row_id"),
        F.datediff("filing_date", "source.filing_date").alias("age_days"))

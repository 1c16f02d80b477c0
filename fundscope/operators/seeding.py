"""Known defects for a raw filings table, in exact numbers, so that an audit can be tried against them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.functions import draws
from fundscope.functions.positions import ROW_POSITION, flag_first, with_row_position
from fundscope.operators.ranks import smallest, with_rank
from fundscope.sources.sinks import materialise

# Per cent of all rows that each defect hits.
OFFERING_REMOVED, INVESTORS_ZEROED, EXEMPTION_REMOVED, RENAMED = 5, 2, 2, 3
DEFAULT_SEED = 2024


def _draw(seed: int, defect: str) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(defect), F.col("row_id"))


def inject_quality_issues(raw: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """``raw`` (each row_id once) with four kinds of defects and the marks that tell where.

    Each defect hits a random sample of exactly its share of the rows, rounded down; samples are
    independent. offering_removed, investors_zeroed and exemption_removed mark theirs. A renamed row takes
    the issuer name of any row, drawn uniformly, whose id is its donor_row_id (NULL elsewhere). Draws depend
    only on the seed and the row ids, so the same table gives the same rows however it is partitioned.

    Only ids and names are sorted and joined; of the whole rows, just the renamed ones are shuffled.
    """
    landed = materialise(with_row_position(raw), "landed-filings")
    rows = flag_first(landed, ("row_id",), (), "_first").where("_first").drop("_first", ROW_POSITION)
    ids = materialise(with_rank(rows.select("row_id", "issuer_name"), "row_id", "_rank"), "seeded-ids")
    total = ids.count()

    def sample(defect: str, per_cent: int) -> Column:
        return smallest(ids, _draw(seed, defect), total * per_cent // 100)

    donated = F.floor(draws.uniform(seed, "donor", F.col("row_id")) * total).cast("bigint")
    is_renamed = sample("renamed", RENAMED)
    renamed = ids.where(is_renamed).select("row_id", F.least(donated, F.lit(total - 1)).alias("_rank"))
    donors = renamed.join(ids.select("_rank", F.col("row_id").alias("donor_row_id"), F.col("issuer_name").alias("_name")), "_rank").drop("_rank")
    named = rows.where(is_renamed).join(donors, "row_id").unionByName(rows.where(~is_renamed), allowMissingColumns=True)
    marked = named.withColumns({
        "offering_removed": sample("offering", OFFERING_REMOVED), "investors_zeroed": sample("investors", INVESTORS_ZEROED),
        "exemption_removed": sample("exemption", EXEMPTION_REMOVED)})
    nothing = F.lit(None).cast("string")
    return marked.withColumns({
        "issuer_name": F.when(F.col("donor_row_id").isNotNull(), F.col("_name")).otherwise(F.col("issuer_name")),
        "total_offering_amount": F.when(F.col("offering_removed"), nothing).otherwise(F.col("total_offering_amount")),
        "num_investors": F.when(F.col("investors_zeroed"), F.lit("0")).otherwise(F.col("num_investors")),
        "federal_exemption": F.when(F.col("exemption_removed"), nothing).otherwise(F.col("federal_exemption")),
    }).drop("_name")

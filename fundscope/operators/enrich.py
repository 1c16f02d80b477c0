"""Issuer enrichment: attach state, industry code and industry group from landed issuer documents.

Documents are reduced to one row per padded CIK (latest fetch wins) before the join, so the join
key is unique on the document side. The filing side may be heavily skewed (one platform issuer
can file a large share of all rows); adaptive execution either broadcasts the reduced documents
when their measured size allows, or splits the skewed partitions of the sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope.functions import lookups
from fundscope.functions.numeric import half_up, safe_ratio

CIK_WIDTH = 10


def pad_cik(cik: Column, width: int = CIK_WIDTH) -> Column:
    """Left-pad a CIK with zeros to ``width``; longer values are kept whole (never truncated)."""
    return F.when(F.length(cik) < width, F.lpad(cik, width, "0")).otherwise(cik)


def map_industry(docs: DataFrame, keywords=lookups.INDUSTRY_KEYWORDS) -> DataFrame:
    """Issuer documents (copies once) with the industry group of their description."""
    return (docs.dropDuplicates()
            .select("cik", "sicDescription",
                    lookups.industry_group("sicDescription", keywords).alias("industry_group")))


def latest_issuer_documents(docs: DataFrame) -> DataFrame:
    """One document per padded CIK: the latest fetch (ties broken by the document's own fields)."""
    latest = F.max(F.struct("fetched_at", "stateOfIncorporation", "sic", "sicDescription"))
    return (docs.where(F.col("cik").isNotNull())
            .groupBy(pad_cik(F.col("cik")).alias("cik_padded"))
            .agg(latest.alias("doc"))
            .select("cik_padded", F.col("doc.stateOfIncorporation").alias("doc_state"),
                    F.col("doc.sic").alias("sic"), F.col("doc.sicDescription").alias("sic_description"),
                    F.lit(True).alias("_matched")))


def enrich_issuer_details(filings: DataFrame, docs: DataFrame, keywords=lookups.INDUSTRY_KEYWORDS) -> DataFrame:
    """Filings with cik_padded, state (document's unless empty), sic, sic_description, industry_group.

    A filing with a NULL cik or accession number matches nothing and keeps its own state.
    """
    matchable = F.col("cik").isNotNull() & F.col("accession_number").isNotNull()
    own_key = F.col("row_id").cast("string") if "row_id" in filings.columns else F.lit(None).cast("string")
    keyed = filings.withColumns({
        "cik_padded": pad_cik(F.col("cik")),
        # A filing that cannot match gets a key of its own, so that such filings do not meet in one task.
        "_join_key": F.when(matchable, F.concat(F.lit("cik:"), pad_cik(F.col("cik")))).otherwise(F.concat(F.lit("row:"), own_key)),
    })
    documents = latest_issuer_documents(docs).withColumn("_join_key", F.concat(F.lit("cik:"), "cik_padded")).drop("cik_padded")
    joined = keyed.join(documents, on="_join_key", how="left")
    doc_state = F.col("doc_state")
    state = F.when(doc_state.isNotNull() & (doc_state != F.lit("")), doc_state).otherwise(F.col("state_of_incorporation"))
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    return joined.withColumns({
        "state_of_incorporation": state,
        "industry_group": F.when(matched, lookups.industry_group("sic_description", keywords)),
    }).drop("_join_key", "doc_state", "_matched")


def filings_by_industry(enriched: DataFrame) -> DataFrame:
    """Filings and distinct issuers per industry group (NULL for unmatched filings), with share."""
    g = enriched.groupBy("industry_group").agg(
        F.count(F.lit(1)).cast("bigint").alias("filing_count"),
        F.countDistinct("cik_padded").cast("bigint").alias("issuer_count"))
    total = F.sum("filing_count").over(Window.partitionBy())
    return (g.select("industry_group", "filing_count", "issuer_count",
                     half_up(safe_ratio(F.col("filing_count") * 100, total), 2).alias("pct_of_filings"))
            .orderBy(F.desc("filing_count"), F.asc_nulls_first("industry_group")))

"""Issuers that file together, and groups of all issuers that such filings link."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.operators.enrich import pad_cik
from fundscope.sources.sinks import materialise


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root) for each node of ``links`` (a, b): the smallest node that links lead to, however many.

    Every round moves all links of a node to its smallest neighbour, first those to larger nodes, then those
    to smaller ones. The number of rounds grows with the logarithm of the longest chain, and a node with very
    many links costs one row for each. Each round's links are written, so a lost executor repeats one round.
    """
    ordered = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high <> low")
    current, seen = materialise(ordered.distinct(), "links"), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        both = current.unionByName(current.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least(F.min("low"), F.first("high")).alias("least"))
        moved = both.where("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low")).where("high <> low").distinct()
        least = moved.groupBy("high").agg(F.min("low").alias("least"))
        chained = moved.join(least, "high")
        current = materialise(chained.select(F.col("low").alias("high"), F.col("least").alias("low")).where("high <> low")
                              .unionByName(least.select("high", F.col("least").alias("low"))).distinct(), "links")
    return current.select(F.col("high").alias("node"), F.col("low").alias("root"))


def co_issuer_groups(hits: DataFrame) -> DataFrame:
    """(cik, group_id, group_size): each issuer named in a hit and the group that joint filings link it to.

    Issuers are padded ciks; null and empty ones are ignored. A group is named by its smallest cik.
    """
    named = F.array_distinct(F.transform(F.filter("ciks", lambda cik: cik != ""), lambda cik: pad_cik(cik)))
    together = materialise(hits.select(named.alias("ciks")).where(F.size("ciks") > 0).distinct(), "co-issuers")
    # One link from the first issuer to each other joins them all.
    links = together.where(F.size("ciks") > 1).select(F.col("ciks")[0].alias("a"), F.explode(F.slice("ciks", 2, F.size("ciks"))).alias("b"))
    roots = smallest_reachable(links)
    issuers = together.select(F.explode("ciks").alias("cik")).distinct()
    grouped = materialise(issuers.join(roots, issuers.cik == roots.node, "left").select("cik", F.coalesce("root", "cik").alias("group_id")), "groups")
    return grouped.join(grouped.groupBy("group_id").agg(F.count("*").alias("group_size")), "group_id").select("cik", "group_id", "group_size")

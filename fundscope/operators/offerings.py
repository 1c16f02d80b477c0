"""Offerings and issuers over the serving table: amendments folded in, one profile per issuer, concentration.

An issuer may own a large share of all filings, so no window spans an issuer's filings: they are ordered
within each filing date, and only one row per date is ordered across dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope.functions import lookups
from fundscope.functions.numeric import half_up, safe_ratio
from fundscope.operators.enrich import pad_cik
from fundscope.sources.sinks import materialise

AMENDMENT = "D/A"
OFFERING_COLUMNS = ("offering_id", "cik", "issuer_name_clean", "first_filing_date", "last_filing_date", "amendment_count",
                    "initial_offering_amount", "current_offering_amount", "current_amount_sold")


def _with_offering_id(filings: DataFrame) -> DataFrame:
    """``filings`` of known issuers with ``offering_id``, the id of the filing that began their offering."""
    issuer = ["cik", "issuer_name_clean"]
    original = F.when(~F.col("form_type").eqNullSafe(AMENDMENT), F.col("id"))
    days = filings.groupBy(*issuer, "filing_date").agg(F.min("id").alias("first_id"), F.max(original).alias("last_original"))
    earlier = Window.partitionBy(*issuer).orderBy("filing_date").rowsBetween(Window.unboundedPreceding, -1)
    # An issuer's first filing begins an offering even if it calls itself an amendment.
    open_before = F.coalesce(F.last("last_original", ignorenulls=True).over(earlier), F.first("first_id").over(earlier), "first_id")
    days = days.select(*issuer, "filing_date", open_before.alias("open_before"))
    same_day = Window.partitionBy(*issuer, "filing_date").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    return (filings.join(days, [*issuer, "filing_date"])
            .withColumn("offering_id", F.coalesce(F.last(original, ignorenulls=True).over(same_day), "open_before")).drop("open_before"))


def _latest(value: str, known: Column | None = None) -> Column:
    """The last value, by filing date and id, that is known (default: not NULL)."""
    known = F.col(value).isNotNull() if known is None else known
    return F.max_by(value, F.when(known, F.struct("filing_date", "id")))


def offering_history(form_d: DataFrame) -> DataFrame:
    """One row per offering: the columns of ``current_offerings`` and its latest issuer name with its place.

    Rows that share an id are copies and count once. A filing without a cik is an offering of its own.
    """
    filings = form_d.select("id", pad_cik(F.col("cik")).alias("cik"), F.coalesce("issuer_name_clean", F.lit("")).alias("issuer_name_clean"),
                            "issuer_name", "filing_date", "form_type", "total_offering_amount", "amount_sold").dropDuplicates(["id"])
    filings = materialise(filings, "filings-once")
    owned = _with_offering_id(filings.where(F.col("cik").isNotNull()))
    alone = filings.where(F.col("cik").isNull()).withColumn("offering_id", F.col("id"))
    named = F.when(F.col("issuer_name") != "", F.struct("filing_date", "id", "issuer_name"))
    return owned.unionByName(alone).groupBy("offering_id", "cik", "issuer_name_clean").agg(
        F.min("filing_date").alias("first_filing_date"), F.max("filing_date").alias("last_filing_date"),
        (F.count("*") - 1).alias("amendment_count"),
        F.min_by("total_offering_amount", F.struct("filing_date", "id")).alias("initial_offering_amount"),
        _latest("total_offering_amount").alias("current_offering_amount"), _latest("amount_sold").alias("current_amount_sold"),
        F.max(named).alias("latest_name"))


def current_offerings(form_d: DataFrame) -> DataFrame:
    """One row per offering at its latest stated amounts, its amendments folded in."""
    return offering_history(form_d).select(*OFFERING_COLUMNS)


def issuer_profiles(form_d: DataFrame, docs: DataFrame, keywords=lookups.INDUSTRY_KEYWORDS) -> DataFrame:
    """One row per issuer (padded cik): latest name, filings, offerings, current capital and industry group."""
    # Summed by name first, so that an issuer's names are counted without gathering its filings.
    names = offering_history(form_d).where(F.col("cik").isNotNull()).groupBy("cik", "issuer_name_clean").agg(
        F.max("latest_name").alias("latest_name"), F.sum(F.col("amendment_count") + 1).alias("filings"), F.count("*").alias("offerings"),
        F.min("first_filing_date").alias("first"), F.max("last_filing_date").alias("last"),
        F.sum("current_offering_amount").alias("capital"))
    issuers = names.groupBy("cik").agg(
        F.max("latest_name")["issuer_name"].alias("issuer_name"), F.count("*").alias("name_count"), F.sum("filings").alias("filing_count"),
        F.min("first").alias("first_filing_date"), F.max("last").alias("last_filing_date"), F.sum("offerings").alias("offering_count"),
        F.sum("capital").cast("decimal(30,2)").alias("current_capital"))
    industries = latest_issuer_descriptions(docs).select(
        "cik", lookups.industry_group("sicDescription", keywords).alias("industry_group"))
    return issuers.join(industries, "cik", "left")


def latest_issuer_descriptions(docs: DataFrame) -> DataFrame:
    """(cik, sicDescription) of each padded cik's latest document; of several, the greatest description."""
    latest = F.max(F.struct("fetched_at", "sicDescription"))
    return (docs.where(F.col("cik").isNotNull()).groupBy(pad_cik(F.col("cik")).alias("cik"))
            .agg(latest["sicDescription"].alias("sicDescription")))


def capital_concentration_curve(profiles: DataFrame) -> DataFrame:
    """Share of all current capital that the largest 1%, 2%, ... 100% of issuers hold.

    Issuers are counted by amount, and the amounts sorted into blocks. Blocks are totalled, so each amount's
    rank and running sum follow from its own block and the totals of those before it.
    """
    amounts = profiles.where(F.col("current_capital") > 0).groupBy(F.col("current_capital").alias("capital")).agg(F.count("*").alias("n"))
    blocks = materialise(amounts.repartitionByRange(F.desc("capital")).withColumn("block", F.spark_partition_id()), "capital-blocks")
    held = F.col("capital") * F.col("n")
    totals = blocks.groupBy("block").agg(F.sum("n").alias("n"), F.sum(held).alias("held"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    totals = totals.select("block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"), F.sum("n").over(everything).alias("m"),
                           F.coalesce(F.sum("held").over(before), F.lit(0)).alias("held_before"), F.sum("held").over(everything).alias("all_held"))
    inside = Window.partitionBy("block").orderBy(F.desc("capital")).rowsBetween(Window.unboundedPreceding, 0)
    ranked = blocks.withColumns({"upto": F.sum("n").over(inside), "held_upto": F.sum(held).over(inside)}).join(totals, "block").select(
        "capital", "m", "all_held", (F.col("n_before") + F.col("upto")).alias("last"),
        (F.col("n_before") + F.col("upto") - F.col("n")).alias("skipped"), (F.col("held_before") + F.col("held_upto")).alias("held_upto"))
    # The shares whose last issuer has this amount.
    reached = ranked.withColumns({"low": F.expr("100 * skipped div m + 1"), "high": F.expr("100 * last div m")}).where("low <= high")
    points = reached.withColumn("top_pct", F.explode(F.sequence("low", "high"))).withColumn("issuer_count", F.expr("(m * top_pct + 99) div 100"))
    sums = points.withColumn("sum", F.col("held_upto") - F.col("capital") * (F.col("last") - F.col("issuer_count")))
    return sums.select(
        F.col("top_pct").cast("int"), "issuer_count", half_up(F.col("sum").cast("double") / F.lit(1e9), 2).alias("capital_bn"),
        half_up(safe_ratio(F.col("sum") * 100, F.col("all_held")), 2).alias("pct_of_capital")).orderBy("top_pct")

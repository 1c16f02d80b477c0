"""Jobs over a folder of landed tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds ``raw_filings.parquet``, ``search_pages.parquet`` and ``issuer_docs.parquet``.
Row-level jobs show one rule on every distinct raw row, lazily, so Catalyst prunes each scan to the
columns a job needs. Audit and analytics jobs clean the raw table in their own call, so their answer
always follows the landed files; ``run_full_flow`` cleans once and writes every report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.functions import lookups, parsing, text
from fundscope.functions.positions import drop_row_position
from fundscope.operators import (changes, cleaning, enrich, group_quantiles, ingest, issuer_groups, locations, name_variants, offerings,
                                 profile, quality, reach, seeding, serving, successors)
from fundscope.operators.percentile import approx_percentile
from fundscope.plans import reports, stages
from fundscope.session import output_root
from fundscope.sources import search_pages, sinks
from fundscope.sources.filings import read_filings_csv as read_csv_filings
from fundscope.sources.filings import read_raw_filings, write_csv
from fundscope.sources.issuer_docs import read_issuer_docs

# Reporting cut-off of the jobs: filings dated after it are dropped by cleaning.
AS_OF = "2026-12-31"
AS_OF_CONF = "fundscope.as_of"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def as_of(spark: SparkSession) -> str:
    return spark.conf.get(AS_OF_CONF, AS_OF)


def raw_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw_filings(spark, table_path(tables_dir, "raw_filings"))


def distinct_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per row_id: rows sharing a row_id are landed copies of each other."""
    return raw_filings(spark, tables_dir).dropDuplicates(["row_id"])


def kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.kept_filings(raw_filings(spark, tables_dir), as_of(spark))


def clean(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The clean filings of this call: row id, duplicate keys, offering, both flags and ``columns``."""
    return cleaning.clean_filings(raw_filings(spark, tables_dir), as_of(spark), columns)


def flagged(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The clean filings with quality flags and tier, and the clean ``columns``."""
    return quality.add_quality_flags(clean(spark, tables_dir, *quality.FLAG_INPUTS, *columns))


def form_d(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The serving table; columns that are neither named nor needed for the quality tier are NULL."""
    return serving.conform_to_schema(flagged(spark, tables_dir, *columns))


def kept_form_d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving columns that follow from each filing itself, without the flags that compare filings."""
    return serving.conform_to_schema(kept(spark, tables_dir))


# ---- row-level rules over every distinct raw row ------------------------------------------------

def trim_issuer_name(spark, tables_dir):
    """Issuer names stripped of surrounding white space of any kind."""
    return distinct_raw(spark, tables_dir).select("row_id", text.strip_ws("issuer_name").alias("issuer_name"))


def normalise_name(spark, tables_dir):
    """Duplicate-matching key of each issuer name."""
    name = text.strip_ws("issuer_name")
    return distinct_raw(spark, tables_dir).select("row_id", text.normalise_name(name).alias("issuer_name_clean"))


def standardise_amounts(spark, tables_dir):
    """Offering and sold amounts parsed from text; bad, negative or non-finite values are NULL."""
    return cleaning.standardise_amounts(distinct_raw(spark, tables_dir)).select(
        "row_id", F.col("total_offering_amount").cast("double"), F.col("amount_sold").cast("double"))


def cap_amount_sold(spark, tables_dir):
    """Amount sold lowered to the offering where it is larger."""
    df = distinct_raw(spark, tables_dir).transform(cleaning.standardise_amounts).transform(cleaning.cap_amount_sold)
    return df.select("row_id", "total_offering_amount", "amount_sold")


def pct_capital_raised(spark, tables_dir):
    """Share of the offering sold, clipped to [0, 1], 4 decimals."""
    df = (distinct_raw(spark, tables_dir).transform(cleaning.standardise_amounts)
          .transform(cleaning.cap_amount_sold).transform(cleaning.add_pct_capital_raised))
    return df.select("row_id", "pct_capital_raised")


def parse_filing_date(spark, tables_dir):
    """Rows whose filing date is a real year-month-day date, with that DATE."""
    return cleaning.parse_filing_date(distinct_raw(spark, tables_dir)).select("row_id", "filing_date")


def derive_periods(spark, tables_dir):
    """Year, quarter label and month label of each parsed filing date."""
    df = cleaning.parse_filing_date(distinct_raw(spark, tables_dir)).transform(cleaning.derive_periods)
    return df.select("row_id", "filing_year", "filing_quarter", "filing_month")


def drop_future_filings(spark, tables_dir):
    """Parsed filings dated on or before the cut-off."""
    df = cleaning.parse_filing_date(distinct_raw(spark, tables_dir))
    return cleaning.drop_future_filings(df, as_of(spark)).select("row_id", "filing_date")


def coerce_investor_count(spark, tables_dir):
    """Investor counts as INT: bad or missing 0, fractions truncated, negatives kept."""
    return distinct_raw(spark, tables_dir).select(
        "row_id", parsing.parse_investor_count("num_investors").alias("num_investors"))


def investor_bucket(spark, tables_dir):
    """Investor-count bin of each filing."""
    counts = distinct_raw(spark, tables_dir).select(
        "row_id", parsing.parse_investor_count("num_investors").alias("num_investors"))
    return counts.select("row_id", "num_investors", lookups.investor_bucket("num_investors").alias("investor_bucket"))


def asset_class_group(spark, tables_dir):
    """Asset-class group of each fund type (the producer's own group is ignored)."""
    return distinct_raw(spark, tables_dir).select(
        "row_id", "fund_type", lookups.asset_class_group("fund_type").alias("asset_class_group"))


def fund_size_bucket(spark, tables_dir):
    """Offering-size bin of each filing."""
    amounts = distinct_raw(spark, tables_dir).select(
        "row_id", parsing.parse_amount("total_offering_amount").alias("total_offering_amount"))
    return amounts.select("row_id", "total_offering_amount",
                          lookups.fund_size_bucket("total_offering_amount").alias("fund_size_bucket"))


# ---- cleaning stage ------------------------------------------------------------------------------

def flag_duplicates(spark, tables_dir):
    """Kept filings with the duplicate key and flag (every row after the first per key)."""
    return clean(spark, tables_dir).select("row_id", "issuer_name_clean", "filing_quarter", "federal_exemption", "is_duplicate")


def flag_outliers(spark, tables_dir):
    """Kept filings flagged when their offering is above the exact 99th percentile."""
    amounts = sinks.materialise(kept(spark, tables_dir).select("row_id", "total_offering_amount"), "offering-amounts")
    return cleaning.flag_outliers(amounts)


def offering_p99_approx(spark, tables_dir):
    """Cheap one-pass estimate of the 99th percentile of kept offerings, with the exact count."""
    est = approx_percentile(kept(spark, tables_dir), "total_offering_amount", 0.99)
    return est.select(F.col("p_approx").alias("p99_approx"), "value_count")


def cleaning_summary(spark, tables_dir):
    """Rows in, rows out, duplicates and outliers of the cleaning stage."""
    return cleaning.cleaning_summary(raw_filings(spark, tables_dir), clean(spark, tables_dir))


# ---- audit -----------------------------------------------------------------------------------------

# Flags that compare rows with each other; all others follow from the row itself.
CROSS_ROW_FLAGS = {"duplicate_filing": "is_duplicate", "outlier_offering_amount": "is_outlier_offering"}


def _flag_job(name: str):
    def job(spark, tables_dir):
        if name in CROSS_ROW_FLAGS:
            return flagged(spark, tables_dir).select("row_id", name)
        rows = kept(spark, tables_dir).withColumns({c: F.lit(False) for c in CROSS_ROW_FLAGS.values()})
        return quality.add_quality_flags(rows).select("row_id", name)
    job.__name__ = f"flag_{name}"
    job.__doc__ = f"Clean filings with the '{name}' quality flag."
    return job


flag_missing_issuer_name = _flag_job("missing_issuer_name")
flag_missing_offering_amount = _flag_job("missing_offering_amount")
flag_zero_offering_amount = _flag_job("zero_offering_amount")
flag_amount_exceeds_offering = _flag_job("amount_exceeds_offering")
flag_zero_investors = _flag_job("zero_investors")
flag_duplicate_filing = _flag_job("duplicate_filing")
flag_outlier_offering_amount = _flag_job("outlier_offering_amount")
flag_missing_exemption_type = _flag_job("missing_exemption_type")
flag_unclassified_fund_type = _flag_job("unclassified_fund_type")


def quality_tier(spark, tables_dir):
    """Issue count, any-issue flag and quality tier of each clean filing."""
    df = quality.add_quality_flags(clean(spark, tables_dir, *quality.FLAG_INPUTS), keep_count=True)
    return df.select("row_id", "issue_count", "has_any_issue", "quality_tier")


def completeness_report(spark, tables_dir):
    """Per-field completeness of the clean filings, with required-field status."""
    return quality.completeness_report(kept(spark, tables_dir))


def issue_summary(spark, tables_dir):
    """Rows hit by each quality rule, with rate and severity."""
    return quality.issue_summary(flagged(spark, tables_dir))


def tier_distribution(spark, tables_dir):
    """Flagged rows per quality tier with their share."""
    return quality.tier_distribution(flagged(spark, tables_dir))


def quality_scorecard(spark, tables_dir):
    """One-row weighted data-quality score and grade."""
    return quality.quality_scorecard(flagged(spark, tables_dir), completeness_report(spark, tables_dir))


# ---- serving table and reports -----------------------------------------------------------------

def conform_to_schema(spark, tables_dir):
    """Flagged filings projected onto the typed serving columns."""
    return form_d(spark, tables_dir, *cleaning.CLEAN_COLUMNS)


def verify_load(spark, tables_dir):
    """Row count, date range and tier counts of the serving table."""
    return serving.verify_load(form_d(spark, tables_dir, "filing_date"))


def _report_job(fn, *columns: str):
    """A job for the report ``fn``, which reads ``columns`` besides those that the quality tier needs."""
    def job(spark, tables_dir):
        return fn(form_d(spark, tables_dir, *columns))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


fundraising_by_quarter = _report_job(reports.fundraising_by_quarter, "filing_quarter")
capital_by_asset_class = _report_job(reports.capital_by_asset_class, "asset_class_group")
exemption_breakdown = _report_job(reports.exemption_breakdown)
fund_size_distribution = _report_job(reports.fund_size_distribution, "fund_size_bucket")
investor_concentration = _report_job(reports.investor_concentration, "investor_bucket")
yoy_by_asset_class = _report_job(reports.yoy_by_asset_class, "filing_year", "asset_class_group")
close_rate_by_asset_class = _report_job(reports.close_rate_by_asset_class, "asset_class_group", "pct_capital_raised")
quality_tier_shares = _report_job(reports.quality_tier_shares)
top_fundraises = _report_job(reports.top_fundraises, "asset_class_group", "filing_date", "pct_capital_raised")
vintage_cohorts = _report_job(reports.vintage_cohorts, "filing_year")
master_extract = _report_job(reports.master_extract, *cleaning.CLEAN_COLUMNS)
breakdown_cube = _report_job(reports.breakdown_cube, "asset_class_group", "fund_size_bucket", "investor_bucket", "filing_year")
trailing_capital = _report_job(reports.trailing_capital, "filing_date")
key_findings = _report_job(reports.key_findings, "filing_quarter", "asset_class_group", "fund_size_bucket")


def duplicate_filings(spark, tables_dir):
    """The most repeated (stored issuer name, quarter, exemption) groups over all stored filings."""
    return reports.duplicate_filings(kept_form_d(spark, tables_dir))


def field_completeness(spark, tables_dir):
    """Missing counts and completeness of four key fields over all stored filings."""
    return reports.field_completeness(kept_form_d(spark, tables_dir))


# ---- stages that write -------------------------------------------------------------------------

def run_root(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Output folder of one job over one input folder, under the session's output root."""
    import hashlib

    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:10]
    leaf = tables_dir.rstrip("/").rsplit("/", 1)[-1]
    return f"{output_root(spark)}/{leaf}-{tag}/{job}"


def clean_filings(spark, tables_dir):
    """The cleaning stage, written as the clean filings table."""
    written, _ = stages.clean_stage(raw_filings(spark, tables_dir), run_root(spark, tables_dir, "clean_filings"),
                                    as_of(spark))
    return written.select(*cleaning.CLEAN_COLUMNS)


def audit_filings(spark, tables_dir):
    """The audit stage: flagged filings written with the four audit reports."""
    root = run_root(spark, tables_dir, "audit_filings")
    clean_t, _ = stages.clean_stage(raw_filings(spark, tables_dir), root, as_of(spark))
    flagged_t, _ = stages.audit_stage(clean_t, root)
    return flagged_t.select(*cleaning.CLEAN_COLUMNS, *stages.FLAGGED_EXTRA)


def publish_form_d(spark, tables_dir):
    """The serving table form_d, replaced and read back."""
    root = run_root(spark, tables_dir, "publish_form_d")
    clean_t, _ = stages.clean_stage(raw_filings(spark, tables_dir), root, as_of(spark))
    flagged_t, _ = stages.audit_stage(clean_t, root)
    published, _ = stages.publish_form_d(flagged_t, root)
    return published


def export_reports(spark, tables_dir):
    """The report stage over a freshly published form_d; returns the key findings."""
    root = run_root(spark, tables_dir, "export_reports")
    clean_t, _ = stages.clean_stage(raw_filings(spark, tables_dir), root, as_of(spark))
    flagged_t, _ = stages.audit_stage(clean_t, root)
    published, _ = stages.publish_form_d(flagged_t, root)
    return stages.export_reports(published, root)


def run_full_flow(spark, tables_dir):
    """Raw filings to every output in one run; returns the manifest (output_name, row_count)."""
    return stages.run_full_flow(raw_filings(spark, tables_dir), run_root(spark, tables_dir, "run_full_flow"),
                                as_of(spark))


def search_pages_table(spark, tables_dir):
    return spark.read.parquet(table_path(tables_dir, "search_pages"))


def acquire_full_flow(spark, tables_dir):
    """Landed search pages through ingest and the full flow; returns the manifest."""
    return stages.acquire_full_flow(search_pages_table(spark, tables_dir),
                                    run_root(spark, tables_dir, "acquire_full_flow"), as_of(spark))


def ingest_search_pages(spark, tables_dir):
    """Landed search pages turned into raw filing rows, written and read back."""
    return stages.ingest_search_pages(search_pages_table(spark, tables_dir),
                                      run_root(spark, tables_dir, "ingest_search_pages"))


# ---- search pages --------------------------------------------------------------------------------

def read_search_hits(spark, tables_dir):
    """Hits of each search run in page order, up to the cap; unusable page copies go to a side table."""
    pages = search_pages_table(spark, tables_dir)
    sinks.write_table(search_pages.quarantine_pages(pages), f"{run_root(spark, tables_dir, 'read_search_hits')}/quarantined_pages")
    return search_pages.read_search_hits(pages)


def quarantine_search_pages(spark, tables_dir):
    """Page copies that cannot be used, with the reason, written to a side table."""
    root = run_root(spark, tables_dir, "quarantine_search_pages")
    sinks.write_table(search_pages.quarantine_pages(search_pages_table(spark, tables_dir)), f"{root}/quarantined_pages")
    return sinks.read_table(spark, f"{root}/quarantined_pages")


def search_run_coverage(spark, tables_dir):
    """How complete each search run landed, and which page offsets to fetch again."""
    return search_pages.search_run_coverage(search_pages_table(spark, tables_dir))


def flatten_hits(spark, tables_dir):
    """Flat filing fields of each hit."""
    return ingest.flatten_hits(search_pages.read_search_hits(search_pages_table(spark, tables_dir)))


def extract_issuer_name(spark, tables_dir):
    """Issuer name of each hit from its first display name."""
    return search_pages.read_search_hits(search_pages_table(spark, tables_dir)).select(
        "search_id", "hit_index", ingest.extract_issuer_name_col(F.col("display_names")).alias("issuer_name"))


def resolve_exemption(spark, tables_dir):
    """Exemption label of each hit from its item codes."""
    return search_pages.read_search_hits(search_pages_table(spark, tables_dir)).select(
        "search_id", "hit_index", lookups.resolve_exemption("items").alias("federal_exemption"))


def attach_fund_fields(spark, tables_dir):
    """Seeded fund fields of each hit, keyed by its row_id."""
    hits = search_pages.read_search_hits(search_pages_table(spark, tables_dir))
    keyed = hits.select((F.col("search_id") * F.lit(ingest.ROW_ID_STRIDE) + F.col("hit_index")).alias("row_id"))
    return ingest.attach_fund_fields(keyed).select(
        "row_id", "fund_type", "total_offering_amount", "amount_sold", "num_investors", "is_pooled_investment_fund")


# ---- issuer documents ----------------------------------------------------------------------------

def issuer_docs_table(spark, tables_dir):
    return read_issuer_docs(spark, table_path(tables_dir, "issuer_docs"))


def map_industry(spark, tables_dir):
    """Industry group of each issuer document."""
    return enrich.map_industry(issuer_docs_table(spark, tables_dir))


def enrich_issuer_details(spark, tables_dir):
    """Each distinct filing with its issuer's state, industry code, description and group."""
    out = enrich.enrich_issuer_details(distinct_raw(spark, tables_dir), issuer_docs_table(spark, tables_dir))
    return out.select("row_id", "cik_padded", "state_of_incorporation", "sic", "sic_description", "industry_group")


def filings_by_industry(spark, tables_dir):
    """Filings and issuers per industry group."""
    return enrich.filings_by_industry(enrich_issuer_details(spark, tables_dir))


# ---- offerings and issuers -----------------------------------------------------------------------

def current_offerings(spark, tables_dir):
    """Each offering once, at its latest stated amounts, with its amendments folded in."""
    return offerings.current_offerings(kept_form_d(spark, tables_dir))


def issuer_profiles(spark, tables_dir):
    """Each issuer's latest name, filing history, offerings, current capital and industry group."""
    return offerings.issuer_profiles(kept_form_d(spark, tables_dir), issuer_docs_table(spark, tables_dir))


def capital_concentration_curve(spark, tables_dir):
    """Share of capital that the largest 1% to 100% of issuers hold."""
    return offerings.capital_concentration_curve(issuer_profiles(spark, tables_dir))


def offering_quantiles_by_group(spark, tables_dir):
    """Deciles and quartiles of current offerings per vintage year and fund type."""
    filings = sinks.materialise(kept_form_d(spark, tables_dir), "form-d-filings")
    first = filings.select(F.col("id").alias("offering_id"), F.col("filing_year").alias("vintage_year"), "fund_type").dropDuplicates(["offering_id"])
    sized = offerings.current_offerings(filings).where(F.col("current_offering_amount") > 0).join(first, "offering_id")
    return (group_quantiles.group_quantiles(sized, ("vintage_year", "fund_type"), "current_offering_amount", (10, 25, 50, 75, 90))
            .withColumnRenamed("value_count", "offering_count"))


def successor_funds(spark, tables_dir):
    """Each sponsor's successive funds, with their growth and the time between them."""
    return successors.successor_funds(current_offerings(spark, tables_dir))


def co_issuer_groups(spark, tables_dir):
    """Issuers with the group that joint filings link them to."""
    return issuer_groups.co_issuer_groups(search_pages.read_search_hits(search_pages_table(spark, tables_dir)))


def issuer_name_variants(spark, tables_dir):
    """Pairs of issuer names that differ by one or two characters."""
    return name_variants.name_variants(kept_form_d(spark, tables_dir))


def filing_locations(spark, tables_dir):
    """Each clean filing's business location, or the last one that its issuer had stated."""
    return locations.filing_locations(kept(spark, tables_dir))


def issuers_reached_by_period(spark, tables_dir):
    """Different issuers in every span of months, from one written summary per month."""
    path = f"{run_root(spark, tables_dir, 'issuers_reached_by_period')}/monthly_issuers"
    sinks.write_table(reach.monthly_issuers(kept_form_d(spark, tables_dir)), path)
    return reach.issuers_reached_by_period(sinks.read_table(spark, path))


def form_d_changes(spark, tables_dir):
    """What changed in form_d since the end of the month before; written, and applied to the copy of that time."""
    root = run_root(spark, tables_dir, "form_d_changes")
    now = dt.date.fromisoformat(as_of(spark))
    versions = []
    for day in (now.replace(day=1) - dt.timedelta(days=1), now):
        cleaned = cleaning.clean_filings(raw_filings(spark, tables_dir), day, tuple(stages.FORM_D_ORDER))
        rows = serving.conform_to_schema(quality.add_quality_flags(cleaned))
        versions.append(changes.one_row_per_id(sinks.materialise(rows, "form-d-version")))
    sinks.write_table(changes.table_changes(*versions), f"{root}/changes")
    written = sinks.read_table(spark, f"{root}/changes")
    sinks.write_table(changes.apply_changes(versions[0], written), f"{root}/form_d")
    return written


# ---- files in and out ----------------------------------------------------------------------------

READ_CSV_COLUMNS = ("row_id", "producer", "accession_number", "cik", "issuer_name", "filing_date", "fund_type",
                    "federal_exemption", "total_offering_amount", "amount_sold", "num_investors")
WRITE_CSV_COLUMNS = ("row_id", "issuer_name", "filing_date", "total_offering_amount", "biz_location")


def read_filings_csv(spark, tables_dir):
    """Raw filings as landed, written as headed CSV and read back as text with missing tokens NULL."""
    path = f"{run_root(spark, tables_dir, 'read_filings_csv')}/raw_filings_csv"
    write_csv(spark.read.parquet(table_path(tables_dir, "raw_filings")), path)
    return read_csv_filings(spark, path).select(*READ_CSV_COLUMNS)


def write_csv_job(spark, tables_dir):
    """Raw filings (missing tokens NULL) written as headed CSV, replacing the folder, and read back."""
    path = f"{run_root(spark, tables_dir, 'write_csv')}/raw_filings_csv"
    write_csv(drop_row_position(raw_filings(spark, tables_dir)), path)
    return read_csv_filings(spark, path).select(*WRITE_CSV_COLUMNS)


def write_scorecard_json(spark, tables_dir):
    """The quality scorecard written as one JSON object and read back."""
    path = f"{run_root(spark, tables_dir, 'write_scorecard_json')}/quality_scorecard_json"
    sinks.write_scorecard_json(quality_scorecard(spark, tables_dir), path)
    return sinks.read_scorecard_json(spark, path)


def inject_quality_issues(spark, tables_dir):
    """Raw filings as landed with exact numbers of known defects, marked."""
    seeded = seeding.inject_quality_issues(spark.read.parquet(table_path(tables_dir, "raw_filings")))
    return seeded.select("row_id", "issuer_name", "total_offering_amount", "num_investors", "federal_exemption", "donor_row_id",
                         "offering_removed", "investors_zeroed", "exemption_removed")


def profile_distribution(spark, tables_dir):
    """Raw row counts by fund type (largest first) and by producer filing year (ascending)."""
    return profile.profile_distribution(raw_filings(spark, tables_dir))

"""From search hits to raw filing rows: flatten, name, exemption, seeded fund fields, periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.functions import draws, lookups, periods
from fundscope.functions.parsing import ISO_DATE_PATTERN, parse_ymd_date

ROW_ID_STRIDE = 10000  # row_id = search_id * ROW_ID_STRIDE + hit_index

# Seeded fund fields of an ingested hit: fund-type weights and the laws of the amounts.
FUND_TYPE_WEIGHTS = [
    ("Venture Capital", 0.28), ("Private Equity", 0.25), ("Real Estate Fund", 0.18), ("Hedge Fund", 0.12),
    ("Private Debt", 0.08), ("Infrastructure", 0.05), ("Fund of Funds", 0.04),
]
OFFERING_LOG_MEAN, OFFERING_LOG_SD = 15.5, 2.2
OFFERING_MIN, OFFERING_MAX = 1e5, 5e9
SOLD_SHARE_MIN, SOLD_SHARE_MAX = 0.05, 1.0
INVESTORS_LOG_MEAN, INVESTORS_LOG_SD = 2.8, 1.2
POOLED_PROBABILITY = 0.72
DEFAULT_SEED = 2024


def extract_issuer_name_col(display_names: Column) -> Column:
    """Text of the first display name before '(CIK', trimmed of spaces and hyphens; '' when absent."""
    first = F.get(display_names, 0)
    return F.coalesce(F.btrim(F.substring_index(first, "(CIK", 1), F.lit(" -")), F.lit(""))


def form_type_col(form: Column, file_type: Column, default: str = "D") -> Column:
    return F.coalesce(form, file_type, F.lit(default))


def flatten_hits(hits: DataFrame) -> DataFrame:
    """Flat filing fields of each hit: first element of list fields, renamed scalars, form type."""
    return hits.select(
        "search_id", "hit_index",
        F.col("adsh").alias("accession_number"),
        F.get("ciks", 0).alias("cik"),
        F.get("inc_states", 0).alias("state_of_incorporation"),
        F.get("biz_locations", 0).alias("biz_location"),
        F.col("file_date").alias("filing_date_text"),
        F.col("period_ending").alias("period_of_report"),
        form_type_col(F.col("form"), F.col("file_type")).alias("form_type"),
    )


def fund_fields(row_id: Column, seed: int = DEFAULT_SEED) -> dict[str, Column]:
    """Seeded fund fields; every draw depends only on (seed, row_id)."""
    fund_type = draws.weighted_choice(draws.uniform(seed, "fund_type", row_id), FUND_TYPE_WEIGHTS)
    z = draws.standard_normal(seed, "offering", row_id)
    raw_offering = F.exp(F.lit(OFFERING_LOG_MEAN) + F.lit(OFFERING_LOG_SD) * z)
    offering = F.round(F.least(F.greatest(raw_offering, F.lit(OFFERING_MIN)), F.lit(OFFERING_MAX)), 2)
    share = F.lit(SOLD_SHARE_MIN) + F.lit(SOLD_SHARE_MAX - SOLD_SHARE_MIN) * draws.uniform(seed, "sold", row_id)
    z2 = draws.standard_normal(seed, "investors", row_id)
    investors = F.greatest(F.lit(1), F.floor(F.exp(F.lit(INVESTORS_LOG_MEAN) + F.lit(INVESTORS_LOG_SD) * z2)).cast("int"))
    pooled = draws.uniform(seed, "pooled", row_id) < F.lit(POOLED_PROBABILITY)
    return {
        "fund_type": fund_type,
        "total_offering_amount": offering,
        "amount_sold": F.round(offering * share, 2),
        "num_investors": investors,
        "is_pooled_investment_fund": pooled,
    }


def attach_fund_fields(df: DataFrame, seed: int = DEFAULT_SEED, row_id: str = "row_id") -> DataFrame:
    """Add seeded fund type, offering, amount sold, investor count and pooled flag."""
    return df.withColumns(fund_fields(F.col(row_id), seed))


INGESTED_COLUMNS = (
    "row_id", "accession_number", "cik", "issuer_name", "filing_date", "filing_year", "filing_quarter",
    "filing_month", "form_type", "state_of_incorporation", "biz_location", "period_of_report",
    "federal_exemption", "fund_type", "total_offering_amount", "amount_sold", "num_investors",
    "is_pooled_investment_fund",
)


def ingest_hits(hits: DataFrame, seed: int = DEFAULT_SEED,
                exemption_labels: dict[str, str] = lookups.EXEMPTION_LABELS) -> DataFrame:
    """Raw filing rows from search hits: drop hits without an issuer name, attach seeded fund
    fields, parse the filing date (NULL when absent or bad, row kept) and derive periods."""
    row_id = (F.col("search_id") * F.lit(ROW_ID_STRIDE) + F.col("hit_index")).cast("bigint")
    named = hits.select(
        row_id.alias("row_id"),
        F.col("adsh").alias("accession_number"),
        F.get("ciks", 0).alias("cik"),
        extract_issuer_name_col(F.col("display_names")).alias("issuer_name"),
        parse_ymd_date("file_date", ISO_DATE_PATTERN).alias("filing_date"),
        form_type_col(F.col("form"), F.col("file_type")).alias("form_type"),
        F.get("inc_states", 0).alias("state_of_incorporation"),
        F.get("biz_locations", 0).alias("biz_location"),
        F.col("period_ending").alias("period_of_report"),
        lookups.resolve_exemption("items", exemption_labels).alias("federal_exemption"),
    ).where(F.col("issuer_name") != F.lit(""))
    d = F.col("filing_date")
    dated = named.withColumns({
        "filing_year": periods.filing_year(d),
        "filing_quarter": periods.filing_quarter(d),
        "filing_month": periods.filing_month(d),
    })
    return attach_fund_fields(dated, seed).select(*INGESTED_COLUMNS)


def as_raw_text(ingested: DataFrame, producer: str = "search") -> DataFrame:
    """The ingested rows in the landed raw-filings layout: every column but row_id as text."""
    cols = [F.col("row_id")] + [F.lit(producer).alias("producer")]
    for c in ingested.columns:
        if c == "row_id":
            continue
        src = F.col(c)
        if c == "is_pooled_investment_fund":
            src = F.when(src, F.lit("True")).when(~src, F.lit("False"))
        elif c == "filing_date":
            src = F.date_format(src, "yyyy-MM-dd")
        elif c in ("total_offering_amount", "amount_sold"):
            src = F.format_string("%.2f", src)
        cols.append(src.cast("string").alias(c))
    return ingested.select(*cols)

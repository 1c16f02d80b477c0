"""The cleaning stage: standardise names, amounts, dates and counts, add buckets, flag duplicates
and outliers. Each step is a ``DataFrame -> DataFrame`` function; ``clean_filings`` chains them.

Only two steps look across rows. ``flag_duplicates`` pre-aggregates the first row of each key
(map-side combine, so a hot key costs one row per task) and marks it by the row's scan position,
which is unique, so neither a hot key nor a row landed many times gathers in one task.
``flag_outliers`` compares each offering with one exact threshold computed by ``exact_percentile``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.functions import lookups, parsing, periods, text
from fundscope.functions.positions import ROW_POSITION, flag_first, with_row_position
from fundscope.operators.percentile import exact_percentile
from fundscope.sources.sinks import materialise

DUPLICATE_KEYS = ("issuer_name_clean", "filing_quarter", "federal_exemption")
OUTLIER_QUANTILE = 0.99

# Column order of a cleaned filings table.
CLEAN_COLUMNS = (
    "row_id", "producer", "accession_number", "cik", "issuer_name", "issuer_name_clean",
    "filing_date", "filing_year", "filing_quarter", "filing_month", "form_type", "fund_type",
    "asset_class_group", "federal_exemption", "state_of_incorporation", "total_offering_amount",
    "amount_sold", "pct_capital_raised", "num_investors", "investor_bucket", "fund_size_bucket",
    "is_duplicate", "is_outlier_offering", "period_of_report", "biz_location",
    "is_pooled_investment_fund",
)


def _ensure(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add each absent column as a typed NULL, so later steps tolerate partial inputs."""
    missing = {c: F.lit(None).cast(t) for c, t in columns.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def trim_issuer_name(df: DataFrame, column: str = "issuer_name") -> DataFrame:
    """Strip surrounding white space of any kind from the issuer name."""
    return df.withColumn(column, text.strip_ws(column))


def add_name_key(df: DataFrame, source: str = "issuer_name", target: str = "issuer_name_clean") -> DataFrame:
    """Add the duplicate-matching key of the issuer name."""
    return df.withColumn(target, text.normalise_name(source))


def standardise_amounts(df: DataFrame, columns=("total_offering_amount", "amount_sold")) -> DataFrame:
    """Parse money amounts; unparseable, negative or non-finite values become NULL."""
    return df.withColumns({c: parsing.parse_amount(c) for c in columns})


def cap_amount_sold(df: DataFrame, sold: str = "amount_sold", offering: str = "total_offering_amount") -> DataFrame:
    """Lower the amount sold to the offering where it is larger; a NULL on either side changes nothing."""
    s, o = F.col(sold), F.col(offering)
    return df.withColumn(sold, F.when(s > o, o).otherwise(s))


def pct_capital_raised_sql(sold: str, offering: str) -> str:
    """SQL text: sold / offering clipped to [0, 1], 4 decimals ties to even; NULL for a NULL side or
    a zero offering."""
    r = f"try_divide(CAST({sold} AS DOUBLE), CAST({offering} AS DOUBLE))"
    clipped = f"(CASE WHEN {r} < 0 THEN 0.0D WHEN {r} > 1 THEN 1.0D ELSE {r} END)"
    return f"(rint({clipped} * 10000.0D) / 10000.0D)"


def add_pct_capital_raised(df: DataFrame) -> DataFrame:
    return df.withColumn("pct_capital_raised", F.expr(pct_capital_raised_sql("amount_sold", "total_offering_amount")))


def parse_filing_date(df: DataFrame, column: str = "filing_date") -> DataFrame:
    """Parse year-month-day dates and keep only the rows whose date parses."""
    return df.withColumn(column, parsing.parse_ymd_date(column)).where(F.col(column).isNotNull())


def derive_periods(df: DataFrame, column: str = "filing_date") -> DataFrame:
    """Add (or replace) filing_year, filing_quarter and filing_month from the filing date."""
    d = F.col(column)
    return df.withColumns({
        "filing_year": periods.filing_year(d),
        "filing_quarter": periods.filing_quarter(d),
        "filing_month": periods.filing_month(d),
    })


def as_of_column(as_of: str | dt.date | None) -> Column:
    return F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")


def drop_future_filings(df: DataFrame, as_of: str | dt.date | None = None, column: str = "filing_date") -> DataFrame:
    """Keep filings dated on or before ``as_of`` (default: today)."""
    return df.where(F.col(column) <= as_of_column(as_of))


def coerce_investor_count(df: DataFrame, column: str = "num_investors") -> DataFrame:
    """Investor counts as INT: bad or missing become 0, fractions truncate, negatives stay."""
    return df.withColumn(column, parsing.parse_investor_count(column))


def add_buckets(df: DataFrame) -> DataFrame:
    """Add investor_bucket, asset_class_group (replacing any producer value) and fund_size_bucket."""
    return df.withColumns({
        "investor_bucket": lookups.investor_bucket("num_investors"),
        "asset_class_group": lookups.asset_class_group("fund_type"),
        "fund_size_bucket": lookups.fund_size_bucket("total_offering_amount"),
    })


def flag_duplicates(df: DataFrame, keys=DUPLICATE_KEYS, order_col: str = "row_id",
                    flag: str = "is_duplicate") -> DataFrame:
    """Flag every row after the first (smallest ``order_col``) with the same keys; remove nothing.

    NULL keys are equal to each other. Rows sharing ``order_col`` are copies of one another: exactly
    one of the copies of a group's first row stays unflagged, the one read first (``_row_position``,
    see ``fundscope.functions.positions``; added here when the input has none, which needs an input
    read in a fixed order, such as a scan).

    One aggregate over the keys finds each group's first row as ``min((order_col, position))``, and one
    bit per row brings the answer back, so the rows themselves are not shuffled.
    """
    had_position = ROW_POSITION in df.columns
    out = (flag_first(with_row_position(df), tuple(keys), (order_col,), "_group_first")
           .withColumn(flag, ~F.col("_group_first")).drop("_group_first"))
    return out if had_position else out.drop(ROW_POSITION)


def flag_outliers(df: DataFrame, column: str = "total_offering_amount", p: float = OUTLIER_QUANTILE,
                  flag: str = "is_outlier_offering") -> DataFrame:
    """Flag values strictly above the exact interpolated ``p``-quantile; NULL gives false.

    The threshold is computed eagerly (a few bounded aggregate passes over one column) and enters
    the plan as a literal.
    """
    threshold = exact_percentile(df, column, p)
    if threshold is None:
        return df.withColumn(flag, F.lit(False))
    return df.withColumn(flag, F.coalesce(F.col(column) > F.lit(threshold), F.lit(False)))


RAW_TEXT_COLUMNS = (
    "producer", "accession_number", "cik", "issuer_name", "filing_date", "filing_year",
    "filing_quarter", "filing_month", "form_type", "fund_type", "federal_exemption",
    "state_of_incorporation", "total_offering_amount", "amount_sold", "num_investors",
    "period_of_report", "biz_location", "is_pooled_investment_fund", "asset_class_group",
    "pct_capital_raised",
)


def kept_filings(raw: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Row-wise part of cleaning: every raw row whose date parses and is not after ``as_of``,
    standardised, with periods and buckets, before the two cross-row flags."""
    df = _ensure(raw, {c: "string" for c in RAW_TEXT_COLUMNS})
    return (df.transform(parse_filing_date)
            .transform(drop_future_filings, as_of)
            .transform(derive_periods)
            .transform(trim_issuer_name)
            .transform(add_name_key)
            .transform(standardise_amounts)
            .transform(cap_amount_sold)
            .transform(add_pct_capital_raised)
            .transform(coerce_investor_count)
            .transform(add_buckets))


def clean_filings(raw: DataFrame, as_of: str | dt.date | None = None, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The whole cleaning stage over raw filings whose missing-value tokens are already NULL.

    ``columns`` names the clean columns that the caller reads (default: all). Only these are written,
    with the row id, the duplicate keys and the offering that the two flags need.
    """
    # Landed text is parsed once, into a written table that also fixes each row's position. The
    # threshold and the duplicate join then read a few typed columns of it.
    kept = with_row_position(kept_filings(raw, as_of))
    if columns is not None:
        wanted = {"row_id", ROW_POSITION, "total_offering_amount", *DUPLICATE_KEYS, *columns}
        kept = kept.select(*[c for c in kept.columns if c in wanted])
    flagged = materialise(kept, "kept-filings").transform(flag_outliers).transform(flag_duplicates)
    extra = [c for c in flagged.columns if c not in CLEAN_COLUMNS and c not in RAW_TEXT_COLUMNS and c != ROW_POSITION]
    return flagged.select(*[c for c in CLEAN_COLUMNS if c in flagged.columns], *extra)


def cleaning_summary(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """One row: rows_in, rows_out, duplicates and outliers of a cleaning run (one pass over each input)."""
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    ins = raw.select(one.alias("i"), zero.alias("o"), zero.alias("d"), zero.alias("x"))
    outs = clean.select(zero.alias("i"), one.alias("o"),
                        F.col("is_duplicate").cast("bigint").alias("d"),
                        F.col("is_outlier_offering").cast("bigint").alias("x"))
    return ins.unionByName(outs).agg(
        F.coalesce(F.sum("i"), zero).alias("rows_in"),
        F.coalesce(F.sum("o"), zero).alias("rows_out"),
        F.coalesce(F.sum("d"), zero).alias("duplicates"),
        F.coalesce(F.sum("x"), zero).alias("outliers"),
    )

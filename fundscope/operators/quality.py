"""The data-quality audit: nine row-level rules, a tier per row and four audit reports.

A rule is a name and a boolean ``Column``; callers may pass their own rule list. Reports are single
aggregates over the flagged rows followed by an unpivot, so each costs one scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope.functions import numeric, text
from fundscope.functions.lookups import PLACEHOLDER_FUND_TYPES
from fundscope.functions.text import quote_name, sql_string

Rule = tuple[str, Callable[[DataFrame], str]]  # (flag name, SQL boolean expression over the input)


def _col_or_false(df: DataFrame, name: str) -> str:
    return f"coalesce({quote_name(name)}, false)" if name in df.columns else "false"


def _zero_or_null(name: str) -> str:
    return f"coalesce({quote_name(name)}, 0) = 0"


_PLACEHOLDERS = ", ".join(sql_string(v) for v in PLACEHOLDER_FUND_TYPES)

# The nine quality rules in report order. Overlaps are intended: a NULL offering with a positive
# amount sold fires three rules.
QUALITY_RULES: list[Rule] = [
    ("missing_issuer_name", lambda df: text.is_blank_sql("issuer_name")),
    ("missing_offering_amount", lambda df: "total_offering_amount IS NULL"),
    ("zero_offering_amount", lambda df: _zero_or_null("total_offering_amount")),
    ("amount_exceeds_offering", lambda df: "coalesce(amount_sold, 0D) > coalesce(total_offering_amount, 0D)"),
    ("zero_investors", lambda df: _zero_or_null("num_investors")),
    ("duplicate_filing", lambda df: _col_or_false(df, "is_duplicate")),
    ("outlier_offering_amount", lambda df: _col_or_false(df, "is_outlier_offering")),
    ("missing_exemption_type", lambda df: text.is_blank_sql("federal_exemption")),
    ("unclassified_fund_type", lambda df: f"fund_type IS NULL OR fund_type IN ({_PLACEHOLDERS})"),
]
# What the rules read, besides the two flags that compare filings.
FLAG_INPUTS = ("issuer_name", "total_offering_amount", "amount_sold", "num_investors", "federal_exemption", "fund_type")
FLAG_NAMES = [name for name, _ in QUALITY_RULES]

TIERS = ((0, "Clean"), (1, "Minor Issues"), (2, "Multiple Issues"))
TOP_TIER = "Critical Issues"
CLEAN_TIER = "Clean"

REQUIRED_FIELDS = ("issuer_name", "filing_date", "federal_exemption", "fund_type",
                   "total_offering_amount", "amount_sold", "num_investors", "asset_class_group")
OPTIONAL_FIELDS = ("period_of_report", "cik", "form_type", "filing_year", "filing_quarter",
                   "pct_capital_raised", "fund_size_bucket", "investor_bucket")

# Completeness status thresholds (on the rounded percentage) and issue severity thresholds.
CRITICAL_BELOW, WARNING_BELOW = 80.0, 95.0
HIGH_ABOVE, MEDIUM_ABOVE = 10.0, 3.0

# Scorecard weights and grade floors.
SCORE_WEIGHTS = (0.5, 0.35, 0.15)
GRADES = ((90.0, "A"), (75.0, "B"), (60.0, "C"))
LOWEST_GRADE = "D"


def tier_sql(issue_count: str) -> str:
    cases = " ".join(f"WHEN {n} THEN {sql_string(label)}" for n, label in TIERS)
    return f"CASE {issue_count} {cases} ELSE {sql_string(TOP_TIER)} END"


def add_quality_flags(df: DataFrame, rules: list[Rule] = QUALITY_RULES, keep_count: bool = False) -> DataFrame:
    """Add one never-NULL boolean per rule, then has_any_issue and quality_tier."""
    flagged = df.withColumns({name: F.expr(f"coalesce({rule(df)}, false)") for name, rule in rules})
    count = "CAST(" + " + ".join(f"CAST({quote_name(name)} AS INT)" for name, _ in rules) + " AS INT)"
    out = flagged.withColumn("issue_count", F.expr(count)).withColumns({
        "has_any_issue": F.expr("issue_count > 0"),
        "quality_tier": F.expr(tier_sql("issue_count")),
    })
    return out if keep_count else out.drop("issue_count")


def _populated_sql(name: str) -> str:
    c = quote_name(name)
    t = text.strip_ws_sql(f"CAST({c} AS STRING)")
    return f"{c} IS NOT NULL AND {t} <> '' AND {t} <> 'nan'"


def completeness_report(df: DataFrame, required=REQUIRED_FIELDS, optional=OPTIONAL_FIELDS) -> DataFrame:
    """One row per configured field: total, populated, missing, completeness_pct, field_type, status.

    All fields are counted in one aggregate. A field absent from the input is 'FIELD MISSING'.
    """
    fields = [(f, "required") for f in required] + [(f, "optional") for f in optional]
    present = [f for f, _ in fields if f in df.columns]
    aggs = [F.count(F.lit(1)).cast("bigint").alias("__total")]
    aggs += [F.expr(f"CAST(count_if({_populated_sql(f)}) AS BIGINT)").alias(f"__p{k}") for k, f in enumerate(present)]
    counts = df.agg(*aggs)
    structs = []
    for f, kind in fields:
        populated = F.col(f"__p{present.index(f)}") if f in present else F.lit(0).cast("bigint")
        structs.append(F.struct(F.lit(f).alias("field"), populated.alias("populated"),
                                F.lit(kind).alias("field_type"), F.lit(f in present).alias("present")))
    total = F.col("__total")
    rows = counts.select(total.alias("total"), F.inline(F.array(*structs)))
    pct = F.when(~F.col("present"), F.lit(0.0)).otherwise(
        numeric.half_even(numeric.safe_ratio(F.col("populated") * 100, F.col("total")), 2))
    status = (F.when(~F.col("present"), F.lit("FIELD MISSING"))
              .when(F.col("field_type") == "optional", F.lit("OK"))
              .when(pct < CRITICAL_BELOW, F.lit("CRITICAL"))
              .when(pct < WARNING_BELOW, F.lit("WARNING"))
              .otherwise(F.lit("OK")))
    return rows.select(
        "field", "total", "populated",
        (F.col("total") - F.col("populated")).alias("missing"),
        pct.alias("completeness_pct"), "field_type", status.alias("status"),
    )


def severity_of(rate: Column) -> Column:
    return (F.when(rate > HIGH_ABOVE, F.lit("HIGH")).when(rate > MEDIUM_ABOVE, F.lit("MEDIUM"))
            .otherwise(F.lit("LOW")))


def issue_summary(flagged: DataFrame, flags=tuple(FLAG_NAMES)) -> DataFrame:
    """One row per rule, zero counts included: issue_type, records_affected, rate_pct, severity."""
    counts = flagged.agg(F.count(F.lit(1)).cast("bigint").alias("__n"),
                         *[F.count_if(F.col(f)).cast("bigint").alias(f"__f{k}") for k, f in enumerate(flags)])
    structs = [F.struct(F.lit(f).alias("issue_type"), F.col(f"__f{k}").alias("records_affected"),
                        F.lit(k).alias("rule_order")) for k, f in enumerate(flags)]
    rows = counts.select("__n", F.inline(F.array(*structs)))
    rate = numeric.half_even(numeric.safe_ratio(F.col("records_affected") * 100, F.col("__n")), 2)
    return (rows.select("issue_type", "records_affected", rate.alias("rate_pct"),
                        severity_of(rate).alias("severity"), "rule_order")
            .orderBy(F.desc("records_affected"), "rule_order").drop("rule_order"))


def tier_distribution(flagged: DataFrame) -> DataFrame:
    """Rows per quality tier that occurs, with its share (2 decimals, ties to even)."""
    grouped = flagged.groupBy("quality_tier").agg(F.count(F.lit(1)).cast("bigint").alias("record_count"))
    total = F.sum("record_count").over(Window.partitionBy())
    return (grouped.select("quality_tier", "record_count",
                           numeric.half_even(numeric.safe_ratio(F.col("record_count") * 100, total), 2).alias("pct"))
            .orderBy(F.desc("record_count"), "quality_tier"))


def grade_of(score: Column) -> Column:
    expr = None
    for floor, grade in GRADES:
        expr = F.when(score >= floor, F.lit(grade)) if expr is None else expr.when(score >= floor, F.lit(grade))
    return expr.otherwise(F.lit(LOWEST_GRADE))


def quality_scorecard(flagged: DataFrame, completeness: DataFrame) -> DataFrame:
    """One row: total_records, required completeness, clean rate, duplicate-free rate, score and grade."""
    req_mean = completeness.where(F.col("field_type") == "required").agg(F.avg("completeness_pct")).scalar()
    rates = flagged.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_records"),
        F.count_if(F.col("quality_tier") == CLEAN_TIER).alias("clean"),
        F.count_if(F.col("duplicate_filing")).alias("dups"),
    )
    clean_rate = numeric.half_even(numeric.safe_ratio(F.col("clean") * 100, F.col("total_records")), 2)
    dup_free = numeric.half_even(
        (F.lit(1.0) - numeric.safe_ratio(F.col("dups"), F.col("total_records"))) * 100, 2)
    w_req, w_clean, w_dup = SCORE_WEIGHTS
    score = numeric.half_even(F.col("req_mean") * w_req + F.col("clean_record_rate_pct") * w_clean
                              + F.col("duplicate_free_rate_pct") * w_dup, 2)
    return (rates.select("total_records", req_mean.alias("req_mean"),
                          clean_rate.alias("clean_record_rate_pct"), dup_free.alias("duplicate_free_rate_pct"))
            .select("total_records",
                    numeric.half_even(F.col("req_mean"), 2).alias("required_field_completeness_pct"),
                    "clean_record_rate_pct", "duplicate_free_rate_pct",
                    score.alias("overall_quality_score"))
            .withColumn("quality_grade", grade_of(F.col("overall_quality_score"))))

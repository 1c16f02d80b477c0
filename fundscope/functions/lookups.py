"""Business lookups: asset-class groups, size and investor bins, exemption codes, industry keywords.

Each rule is a parameter with these values as its default, so callers can pass their own. The
column builders take a column name (or SQL expression) and return one SQL ``CASE`` expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundscope.functions.text import quote_name, sql_string

# Fund type -> asset-class group. Matching is exact; anything else (NULL included) is OTHER_GROUP.
ASSET_CLASS_GROUPS = {
    "Venture Capital": "Private Equity & VC",
    "Private Equity": "Private Equity & VC",
    "Private Equity Buyout": "Private Equity & VC",
    "Private Equity Growth": "Private Equity & VC",
    "Fund of Funds": "Private Equity & VC",
    "Hedge Fund": "Hedge Funds",
    "Real Estate Fund": "Real Assets",
    "Infrastructure": "Real Assets",
    "Natural Resources": "Real Assets",
    "Private Debt": "Private Debt",
}
OTHER_GROUP = "Other"

# Offering-size bins, closed on the left: (upper bound exclusive, label); the last label has no bound.
FUND_SIZE_BINS = (
    (1e6, "Micro (<$1M)"),
    (1e7, "Small ($1M-$10M)"),
    (5e7, "Lower Mid ($10M-$50M)"),
    (2.5e8, "Mid ($50M-$250M)"),
    (1e9, "Large ($250M-$1B)"),
)
FUND_SIZE_TOP = "Mega (>$1B)"
FUND_SIZE_UNKNOWN = "Unknown"

# Investor-count bins, closed on the right: (lower exclusive, upper inclusive, label).
INVESTOR_BINS = (
    (0, 10, "Small (1-10)"),
    (10, 50, "Mid (11-50)"),
    (50, 200, "Large (51-200)"),
    (200, 500, "Institutional (201-500)"),
    (500, 99999, "Mass (500+)"),
)

# Exemption item codes of a filing -> label. Matching is exact.
EXEMPTION_LABELS = {
    "06B": "506(b)",
    "06": "506(b)",
    "06C": "506(c)",
    "3C": "3C Fund",
    "3C.1": "3C(1)",
    "3C.7": "3C(7)",
    "04A5": "4(a)(5)",
    "04": "Reg A",
    "05": "Rule 504",
}

# Industry keywords in priority order -> industry group; the first keyword found (ignoring case) wins.
INDUSTRY_KEYWORDS = (
    ("Pooled Investment Fund", "Private Fund"),
    ("Other Investment Fund", "Private Fund"),
    ("Real Estate", "Real Estate"),
    ("Technology", "Technology"),
    ("Health Care", "Healthcare"),
    ("Finance", "Financial Services"),
    ("Energy", "Energy & Natural Resources"),
    ("Retail", "Consumer & Retail"),
    ("Manufacturing", "Industrials"),
    ("Construction", "Real Estate"),
    ("Agriculture", "Agriculture"),
    ("Media", "Media & Entertainment"),
    ("Transportation", "Infrastructure & Transport"),
    ("Insurance", "Financial Services"),
    ("Banking", "Financial Services"),
    ("Biotechnology", "Healthcare"),
    ("Computers", "Technology"),
    ("Commercial", "Financial Services"),
)
INDUSTRY_UNCLASSIFIED = "Unclassified"
INDUSTRY_OTHER = "Other"

# Fund-type values that count as "not classified" in the audit.
PLACEHOLDER_FUND_TYPES = ("Other", "Unclassified", "nan", "")


def _name_sql(c: str) -> str:
    return quote_name(c) if c.isidentifier() else c


def _map_sql(mapping: dict[str, str]) -> str:
    return "map(" + ", ".join(f"{sql_string(k)}, {sql_string(v)}" for k, v in mapping.items()) + ")"


def _num(x: float) -> str:
    return f"{float(x)!r}D"


def asset_class_group(fund_type: str, mapping: dict[str, str] = ASSET_CLASS_GROUPS,
                      other: str = OTHER_GROUP) -> Column:
    """Group of a fund type (column name) by exact text; anything unmapped, NULL included, is ``other``."""
    c = _name_sql(fund_type)
    cases = " ".join(f"WHEN {sql_string(k)} THEN {sql_string(v)}" for k, v in mapping.items())
    return F.expr(f"CASE {c} {cases} ELSE {sql_string(other)} END")


def fund_size_bucket(amount: str, bins=FUND_SIZE_BINS, top: str = FUND_SIZE_TOP,
                     unknown: str = FUND_SIZE_UNKNOWN) -> Column:
    """Left-closed offering-size bin of an amount column; NULL gives ``unknown``."""
    c = _name_sql(amount)
    cases = " ".join(f"WHEN {c} < {_num(bound)} THEN {sql_string(label)}" for bound, label in bins)
    return F.expr(f"CASE WHEN {c} IS NULL THEN {sql_string(unknown)} {cases} ELSE {sql_string(top)} END")


def investor_bucket(count: str, bins=INVESTOR_BINS) -> Column:
    """Right-closed investor-count bin of a count column; counts outside every bin give NULL."""
    c = _name_sql(count)
    cases = " ".join(f"WHEN {c} > {lo} AND {c} <= {hi} THEN {sql_string(label)}" for lo, hi, label in bins)
    return F.expr(f"CASE {cases} END")


def resolve_exemption(items: str, labels: dict[str, str] = EXEMPTION_LABELS) -> Column:
    """Label of the first item code with a mapping; else the first item verbatim; else NULL."""
    c = _name_sql(items)
    m = _map_sql(labels)
    return F.expr(f"coalesce(try_element_at({m}, get(filter({c}, x -> map_contains_key({m}, x)), 0)), get({c}, 0))")


def industry_group(description: str, keywords=INDUSTRY_KEYWORDS,
                   unclassified: str = INDUSTRY_UNCLASSIFIED, other: str = INDUSTRY_OTHER) -> Column:
    """Group of the first keyword found in an industry description column, ignoring case."""
    c = _name_sql(description)
    cases = " ".join(f"WHEN contains(lower({c}), {sql_string(k.lower())}) THEN {sql_string(g)}" for k, g in keywords)
    return F.expr(f"CASE WHEN {c} IS NULL OR {c} = '' THEN {sql_string(unclassified)} {cases} "
                  f"ELSE {sql_string(other)} END")

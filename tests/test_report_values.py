"""Every report over one small serving table, against results worked out by hand. All rows are made up."""

import datetime as dt
from decimal import Decimal

import pytest

from fundscope.operators import cleaning, enrich, profile, quality, serving
from fundscope.plans import reports

DAY = dt.date(2023, 2, 1)
FIELDS = ("id", "issuer_name", "filing_date", "filing_year", "filing_quarter", "fund_type", "asset_class_group", "federal_exemption", "total_offering_amount",
          "amount_sold", "pct_capital_raised", "num_investors", "investor_bucket", "fund_size_bucket", "quality_tier")
ROWS = [
    (1, "A", DAY, 2023, "2023Q1", "Hedge Fund", "Hedge Funds", "506(b)", 4_000_000_000, 1_000_000_000, "0.2500", 5, "Small (1-10)", "Mega (>$1B)", "Clean"),
    (2, "A", DAY, 2023, "2023Q1", "Hedge Fund", "Hedge Funds", "506(b)", 2_000_000_000, 2_000_000_000, "1.0000", 20, "Mid (11-50)", "Mega (>$1B)", "Clean"),
    (3, "B", dt.date(2024, 5, 1), 2024, "2024Q2", "Venture Capital", "Private Equity & VC", "506(c)", 500_000_000, 125_000_000, "0.2500", 5, "Small (1-10)", "Large ($100M-$1B)", "Clean"),
    (4, "B", dt.date(2024, 6, 1), 2024, "2024Q2", "Venture Capital", "Private Equity & VC", "506(b)", None, None, None, 5, "Small (1-10)", "Unknown", "Clean"),
    (5, "A", DAY, 2023, "2023Q1", "Hedge Fund", "Hedge Funds", "506(b)", 1_000_000, 1_000_000, "1.0000", 0, None, "Small ($1M-$10M)", "Minor Issues"),
    (6, "C", dt.date(2025, 1, 1), 2025, "2025Q1", None, "Other", None, 9_000_000_000, 0, "0.0000", None, None, "Mega (>$1B)", "Critical Issues"),
    (7, "C", dt.date(2021, 1, 1), 2021, "2021Q1", "Hedge Fund", "Hedge Funds", "506(c)", 1_500_000_000, 0, "0.0000", 5, "Small (1-10)", "Mega (>$1B)", "Clean"),
]


@pytest.fixture(scope="module")
def form_d(spark):
    money = lambda x: None if x is None else Decimal(x)
    rows = [(*r[:8], money(r[8]), money(r[9]), money(r[10]), *r[11:]) for r in ROWS]
    kinds = {f.name: f.dataType.simpleString() for f in serving.FORM_D_SCHEMA.fields}
    return serving.conform_to_schema(spark.createDataFrame(rows, ", ".join(f"{f} {kinds[f]}" for f in FIELDS)).withColumnRenamed("id", "row_id"))


EXPECTED = {
    "fundraising_by_quarter": [("2021Q1", 1, 1.5, 1500.0, 0.0, 0.0), ("2023Q1", 2, 6.0, 3000.0, 3.0, 50.0), ("2024Q2", 2, 0.5, 500.0, 0.13, 25.0)],
    "capital_by_asset_class": [("Hedge Funds", "Hedge Fund", 3, 7.5, 2500.0, 93.75), ("Private Equity & VC", "Venture Capital", 2, 0.5, 500.0, 6.25)],
    "exemption_breakdown": [("506(b)", 3, 6.0, 3000.0, 60.0), ("506(c)", 2, 2.0, 1000.0, 40.0)],
    "fund_size_distribution": [("Mega (>$1B)", 3, 7.5, 60.0, 93.75), ("Large ($100M-$1B)", 1, 0.5, 20.0, 6.25), ("Unknown", 1, None, 20.0, None)],
    "investor_concentration": [("Small (1-10)", 4, 6.0, 2000.0, 75.0), ("Mid (11-50)", 1, 2.0, 2000.0, 25.0)],
    "yoy_by_asset_class": [(2023, "Hedge Funds", 2, 6.0, 3000.0), (2024, "Private Equity & VC", 2, 0.5, 500.0)],
    "close_rate_by_asset_class": [("Hedge Funds", "Hedge Fund", 3, 41.67, 0.0, 100.0), ("Private Equity & VC", "Venture Capital", 1, 25.0, 25.0, 25.0)],
    "duplicate_filings": [("A", "2023Q1", "506(b)", 3, 6001.0)],
    "quality_tier_shares": [("Clean", 5, 71.43), ("Critical Issues", 1, 14.29), ("Minor Issues", 1, 14.29)],
    "vintage_cohorts": [(2021, "Hedge Fund", 1, 1.5, 0.0, 0.0), (2023, "Hedge Fund", 2, 6.0, 3.0, 50.0), (2024, "Venture Capital", 2, 0.5, 0.13, 25.0)],
    "field_completeness": [("num_investors", 7, 2, 71.43), ("total_offering_amount", 7, 1, 85.71), ("federal_exemption", 7, 1, 85.71), ("pct_capital_raised", 7, 1, 85.71)],
    "key_findings": [("peak_quarter", "2023Q1", 6.0, 2.0), ("largest_asset_class", "Hedge Funds / Hedge Fund", 7.5, 3.0), ("dominant_exemption", "506(b)", 60.0, 3.0),
                     ("capital_concentration", "Mega (>$1B)", 93.75, 60.0)],
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_report(form_d, name):
    assert [tuple(r) for r in getattr(reports, name)(form_d).collect()] == EXPECTED[name]


def test_top_fundraises_and_extract(form_d):
    top = [tuple(r) for r in reports.top_fundraises(form_d, 3).collect()]
    assert [r[0] for r in top] == [1, 2, 7]
    assert top[0] == (1, "A", "Hedge Fund", "Hedge Funds", "506(b)", DAY, 4000.0, 1000.0, 25.0, 5)
    extract = reports.master_extract(form_d).collect()
    assert [r.issuer_name for r in extract] == ["C", "B", "B", "A", "A", "A", "C"] and len(extract[0]) == 18


def test_verify_load(form_d):
    assert [tuple(r) for r in serving.verify_load(form_d).collect()] == [
        ("row_count", "7"), ("first_filing_date", "2021-01-01"), ("last_filing_date", "2025-01-01"), ("tier:Clean", "5"), ("tier:Critical Issues", "1"), ("tier:Minor Issues", "1")]


def test_cleaning_summary(spark):
    raw = spark.range(5)
    clean = spark.createDataFrame([(True, False), (True, True), (False, False)], "is_duplicate boolean, is_outlier_offering boolean")
    assert tuple(cleaning.cleaning_summary(raw, clean).first()) == (5, 3, 2, 1)


def test_each_quality_flag(spark):
    fine = ("Acme", 10.0, 5.0, 3, "506(b)", "Hedge Fund", False, False)
    cases = {"missing_issuer_name": (0, " \t"), "zero_offering_amount": (1, 0.0), "amount_exceeds_offering": (2, 11.0), "zero_investors": (3, None),
             "missing_exemption_type": (4, "  "), "unclassified_fund_type": (5, "Unclassified"), "duplicate_filing": (6, True), "outlier_offering_amount": (7, True)}
    schema = ("issuer_name string, total_offering_amount double, amount_sold double, num_investors int, federal_exemption string, fund_type string, "
              "is_duplicate boolean, is_outlier_offering boolean")
    for name, (place, value) in cases.items():
        row = list(fine)
        row[place] = value
        if name == "zero_offering_amount":
            row[2] = 0.0
        got = quality.add_quality_flags(spark.createDataFrame([tuple(row)], schema)).first()
        assert [f for f in quality.FLAG_NAMES if got[f]] == [name] and got.quality_tier == "Minor Issues"
    unknown = quality.add_quality_flags(spark.createDataFrame([("Acme", None, None, 3, "506(b)", "Other", False, False)], schema)).first()
    assert [f for f in quality.FLAG_NAMES if unknown[f]] == ["missing_offering_amount", "zero_offering_amount", "unclassified_fund_type"]


def test_profile_distribution(spark):
    rows = [("Hedge Fund", "2024"), ("Hedge Fund", "2023"), ("Other", "2024"), (None, None)]
    got = [tuple(r) for r in profile.profile_distribution(spark.createDataFrame(rows, "fund_type string, filing_year string")).collect()]
    assert sorted(map(str, got)) == sorted(map(str, [("fund_type", "Hedge Fund", 2), ("fund_type", "Other", 1), ("filing_year", "2023", 1), ("filing_year", "2024", 2)]))


def test_enriched_issuers_take_their_latest_document(spark):
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    docs = spark.createDataFrame([("5", "DE", "6221", "Mining", early), ("0000000005", "", "7372", "Technology services", late), ("6", "NY", "1", None, early)],
                                 "cik string, stateOfIncorporation string, sic string, sicDescription string, fetched_at timestamp")
    filings = spark.createDataFrame([(1, "0000000005", "a", "WA"), (2, "6", "b", "WA"), (3, "7", "c", "WA"), (4, None, "d", "WA")], "row_id long, cik string, accession_number string, state_of_incorporation string")
    got = enrich.enrich_issuer_details(filings, docs).orderBy("row_id").select("row_id", "cik_padded", "state_of_incorporation", "sic", "industry_group").collect()
    assert [tuple(r) for r in got[:2]] == [(1, "0000000005", "WA", "7372", "Technology"), (2, "0000000006", "NY", "1", "Unclassified")]
    assert [(r.row_id, r.state_of_incorporation, r.sic) for r in got[2:]] == [(3, "WA", None), (4, "WA", None)]


def test_breakdown_cube_equals_each_report(form_d):
    cube = reports.breakdown_cube(form_d).collect()
    part = lambda name, *columns: sorted((tuple(r[c] for c in columns) for r in cube if r.breakdown == name), key=str)
    assert part("asset_class", "asset_class_group", "fund_type", "fund_count", "capital_bn", "avg_fund_size_mn", "pct_of_capital") == sorted(EXPECTED["capital_by_asset_class"], key=str)
    assert part("exemption", "federal_exemption", "fund_count", "capital_bn", "avg_fund_size_mn", "pct_of_funds") == sorted(EXPECTED["exemption_breakdown"], key=str)
    assert part("fund_size", "fund_size_bucket", "fund_count", "capital_bn", "pct_of_funds", "pct_of_capital") == sorted(EXPECTED["fund_size_distribution"], key=str)
    assert part("investors", "investor_bucket", "fund_count", "capital_bn", "avg_fund_size_mn", "pct_of_capital") == sorted(EXPECTED["investor_concentration"], key=str)
    assert [(r[1], r[0], r[2], r[3]) for r in part("vintage", "fund_type", "filing_year", "capital_bn", "close_rate_pct")] == [
        (2021, "Hedge Fund", 1.5, 0.0), (2023, "Hedge Fund", 6.0, 50.0), (2024, "Venture Capital", 0.5, 25.0)]


def test_trailing_capital_equals_plain_loop(spark):
    import random

    rng = random.Random(9)
    rows = [(DAY + dt.timedelta(rng.randint(0, 400)), Decimal(rng.randint(1, 9) * 10**8) if rng.random() < 0.9 else None, rng.choice(["Clean", "Clean", "Minor Issues"])) for _ in range(150)]
    clean = [(d, a or 0) for d, a, tier in rows if tier == "Clean"]
    want = []
    for day in sorted({d for d, _ in clean}):
        near = [a for d, a in clean if 0 <= (day - d).days < 90]
        want.append((day, sum(d == day for d, _ in clean), len(near), float(sum(near)) / 1e9))
    got = reports.trailing_capital(spark.createDataFrame(rows, "filing_date date, total_offering_amount decimal(20,2), quality_tier string")).collect()
    assert [(r.filing_date, r.filings, r.trailing_filings, r.trailing_capital_bn) for r in got] == [(*w[:3], pytest.approx(w[3])) for w in want]


def test_seeded_fund_fields_follow_their_laws(spark):
    import math

    from pyspark.sql import functions as F

    from fundscope.operators import ingest

    n = 100_000
    rows = ingest.attach_fund_fields(spark.range(n).withColumnRenamed("id", "row_id"))
    count = {r.fund_type: r["count"] for r in rows.groupBy("fund_type").count().collect()}
    for kind, share in ingest.FUND_TYPE_WEIGHTS:
        assert abs(count[kind] - n * share) < 5 * math.sqrt(n * share * (1 - share))
    got = rows.agg(F.avg(F.when(F.col("is_pooled_investment_fund"), 1).otherwise(0)).alias("pooled"), F.median("total_offering_amount").alias("offering"),
                   F.avg(F.col("amount_sold") / F.col("total_offering_amount")).alias("sold"), F.median("num_investors").alias("investors")).first()
    assert abs(got.pooled - 0.72) < 0.01 and abs(got.sold - 0.525) < 0.01
    assert abs(math.log(got.offering) - 15.5) < 0.05 and 15 <= got.investors <= 17

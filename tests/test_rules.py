"""Edge cases of the row-level rules, on small rows built here (including odd ones)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fundscope.functions import lookups, parsing, text
from fundscope.functions.positions import with_row_position
from fundscope.operators import cleaning, quality, serving


def one_col(spark, values, name="x", kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {kind}")


def test_normalise_name_examples(spark):
    cases = {
        "Acme Fund LP": "ACME",
        "Acme Fund, L.P.": "ACME LP",
        "Acme Co-Invest II": "ACME INVEST II",
        "A&B Corp.": "AB",
        "Capital Group Inc": "",
        "Funding Company": "FUNDING COMPANY",
        "Société Fund": "SOCIT",
        "acme fund lp": "ACME",
        "  Acme\t Holdings  ": "ACME HOLDINGS",
        "FUND_X": "FUNDX",
        None: "",
    }
    rows = one_col(spark, list(cases)).select("x", text.normalise_name("x").alias("k")).collect()
    assert {r.x: r.k for r in rows} == cases


def test_strip_ws_keeps_inner_text(spark):
    rows = one_col(spark, ["\t Acme  Fund \n", "　 ", None, "é "]).select(
        "x", text.strip_ws("x").alias("t")).collect()
    assert {r.x: r.t for r in rows} == {"\t Acme  Fund \n": "Acme  Fund", "　 ": "", None: None, "é ": "é"}


def test_parse_amount(spark):
    cases = {" 12.5 ": 12.5, "1e3": 1000.0, "0": 0.0, "-5": None, "1,000": None, "12d": None, "nan": None,
             "inf": None, "1e999": None, ".5": 0.5, "1.708e+06": 1708000.0, "unknown": None, None: None}
    rows = one_col(spark, list(cases)).select("x", parsing.parse_amount("x").alias("v")).collect()
    assert {r.x: r.v for r in rows} == cases


def test_parse_investor_count(spark):
    cases = {"3.7": 3, "abc": 0, None: 0, "-2": -2, "150000": 150000, "-2.9": -2, "1e12": 0}
    rows = one_col(spark, list(cases)).select("x", parsing.parse_investor_count("x").alias("v")).collect()
    assert {r.x: r.v for r in rows} == cases


def test_parse_dates_and_periods(spark):
    cases = {"2024-1-5": dt.date(2024, 1, 5), "2024-02-30": None, "11/05/2024": None, "not-a-date": None,
             "2024-011-05": None, " 2024-01-05": None, "2024-11-05": dt.date(2024, 11, 5), None: None}
    df = one_col(spark, list(cases), "filing_date").withColumn("raw", F.col("filing_date"))
    rows = df.select("raw", parsing.parse_ymd_date("filing_date").alias("d")).collect()
    assert {r.raw: r.d for r in rows} == cases
    periods = cleaning.derive_periods(cleaning.parse_filing_date(one_col(spark, ["2024-11-05"], "filing_date"))).first()
    assert (periods.filing_year, periods.filing_quarter, periods.filing_month) == (2024, "2024Q4", "2024-11")


def test_drop_future_filings_keeps_cut_off(spark):
    df = spark.createDataFrame([(dt.date(2026, 12, 31),), (dt.date(2027, 1, 1),)], "filing_date date")
    assert [r.filing_date for r in cleaning.drop_future_filings(df, "2026-12-31").collect()] == [dt.date(2026, 12, 31)]


def test_cap_and_pct(spark):
    rows = [(150.0, 100.0, 100.0, 1.0), (50.0, None, 50.0, None), (None, 100.0, None, None),
            (5.0, 0.0, 0.0, None), (1.0, 3.0, 1.0, 0.3333), (0.0, 0.0, 0.0, None)]
    df = spark.createDataFrame([(s, o) for s, o, _, _ in rows], "amount_sold double, total_offering_amount double")
    out = df.transform(cleaning.cap_amount_sold).transform(cleaning.add_pct_capital_raised).collect()
    assert [(r.amount_sold, r.pct_capital_raised) for r in out] == [(s, p) for _, _, s, p in rows]


def test_buckets(spark):
    inv = {0: None, -2: None, 100000: None, 1: "Small (1-10)", 10: "Small (1-10)", 11: "Mid (11-50)",
           50: "Mid (11-50)", 500: "Institutional (201-500)", 501: "Mass (500+)", 99999: "Mass (500+)"}
    rows = one_col(spark, list(inv), "n", "int").select("n", lookups.investor_bucket("n").alias("b")).collect()
    assert {r.n: r.b for r in rows} == inv
    size = {0.0: "Micro (<$1M)", 999999.99: "Micro (<$1M)", 1e6: "Small ($1M-$10M)", 1e9: "Mega (>$1B)", None: "Unknown"}
    rows = one_col(spark, list(size), "a", "double").select("a", lookups.fund_size_bucket("a").alias("b")).collect()
    assert {r.a: r.b for r in rows} == size


def test_asset_class_and_unclassified_flag(spark):
    df = spark.createDataFrame([("Crypto Fund",), (None,), ("Hedge Fund",), ("hedge fund",), ("Other",)], "fund_type string")
    out = df.select("fund_type", lookups.asset_class_group("fund_type").alias("g"),
                    F.expr("fund_type IS NULL OR fund_type IN ('Other', 'Unclassified', 'nan', '')").alias("u")).collect()
    got = {r.fund_type: (r.g, bool(r.u)) for r in out}
    assert got == {"Crypto Fund": ("Other", False), None: ("Other", True), "Hedge Fund": ("Hedge Funds", False),
                   "hedge fund": ("Other", False), "Other": ("Other", True)}


def test_resolve_exemption_and_industry(spark):
    df = spark.createDataFrame([(["04.1", "3C", "06B"],), (["04.1", "04.2"],), ([],), (None,)], "items array<string>")
    assert [r.e for r in df.select(lookups.resolve_exemption("items").alias("e")).collect()] == ["3C Fund", "04.1", None, None]
    d = spark.createDataFrame([("BIOTECHNOLOGY",), ("Commercial Banking",), ("Mining",), ("",), (None,)], "s string")
    assert [r.g for r in d.select(lookups.industry_group("s").alias("g")).collect()] == [
        "Technology", "Financial Services", "Other", "Unclassified", "Unclassified"]


def test_flag_duplicates_null_keys_and_copies(spark):
    rows = [(1, "ACME", "2024Q1", None), (2, "ACME", "2024Q1", None), (3, "ACME", "2024Q2", None),
            (4, "", "2024Q1", "506(b)"), (4, "", "2024Q1", "506(b)"), (5, "", "2024Q1", "506(b)")]
    df = spark.createDataFrame(rows, "row_id bigint, issuer_name_clean string, filing_quarter string, federal_exemption string")
    out = sorted((r.row_id, r.is_duplicate) for r in cleaning.flag_duplicates(df).collect())
    assert out == [(1, False), (2, True), (3, False), (4, False), (4, True), (5, True)]


def test_flag_duplicates_hot_copies_across_files(spark, tmp_path):
    # A third of the rows are copies of one row, spread over several files and read back as a scan.
    hot = [(7, "ACME", "2024Q1", "506(b)")] * 300
    rest = [(i, "ACME" if i % 3 else None, "2024Q1", "506(b)" if i % 2 else None) for i in range(8, 608)]
    path = str(tmp_path / "hot")
    schema = "row_id bigint, issuer_name_clean string, filing_quarter string, federal_exemption string"
    spark.createDataFrame(hot + rest, schema).repartition(6).write.parquet(path)
    scanned = with_row_position(spark.read.parquet(path)).repartition(5)
    out = cleaning.flag_duplicates(scanned).collect()
    assert len(out) == 900
    keys = {(r.issuer_name_clean, r.filing_quarter, r.federal_exemption) for r in out}
    firsts = [r for r in out if not r.is_duplicate]
    assert len(firsts) == len(keys)
    assert sorted(r.row_id for r in firsts) == [7, 8, 9, 12]


def test_flag_outliers_interpolated(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (100.0,), (None,)], "total_offering_amount double")
    out = {r.total_offering_amount: r.is_outlier_offering for r in cleaning.flag_outliers(df).collect()}
    assert out == {1.0: False, 2.0: False, 3.0: False, 100.0: True, None: False}
    same = spark.createDataFrame([(7.0,)] * 5, "total_offering_amount double")
    assert not any(r.is_outlier_offering for r in cleaning.flag_outliers(same).collect())


def test_quality_tier_overlaps(spark):
    rows = [("A", None, 50.0), ("B", None, None), ("C", 0.0, 0.0)]
    df = spark.createDataFrame(
        [(n, a, s, 5, "506(b)", "Hedge Fund") for n, a, s in rows],
        "issuer_name string, total_offering_amount double, amount_sold double, num_investors int, "
        "federal_exemption string, fund_type string")
    tiers = {r.issuer_name: r.quality_tier for r in quality.add_quality_flags(df).collect()}
    assert tiers == {"A": "Critical Issues", "B": "Multiple Issues", "C": "Minor Issues"}


def test_completeness_status_thresholds(spark):
    rows = [("x" if i < 80 else None, "y" if i < 95 else "  ", None) for i in range(100)]
    df = spark.createDataFrame(rows, "issuer_name string, fund_type string, cik string")
    rep = {r.field: r for r in quality.completeness_report(df, ("issuer_name", "fund_type", "amount_sold"), ("cik",)).collect()}
    assert (rep["issuer_name"].completeness_pct, rep["issuer_name"].status) == (80.0, "WARNING")
    assert (rep["fund_type"].completeness_pct, rep["fund_type"].status) == (95.0, "OK")
    assert (rep["amount_sold"].completeness_pct, rep["amount_sold"].status) == (0.0, "FIELD MISSING")
    assert (rep["cik"].completeness_pct, rep["cik"].status) == (0.0, "OK")


def test_severity_thresholds(spark):
    df = spark.createDataFrame([(3.0,), (3.01,), (10.0,), (10.01,)], "r double")
    assert [r.s for r in df.select(quality.severity_of(F.col("r")).alias("s")).collect()] == ["LOW", "MEDIUM", "MEDIUM", "HIGH"]


def test_published_scorecard_arithmetic(spark):
    """5,000 complete rows, 308 duplicates and 50 outliers with 6 in both give the known scorecard."""
    rows = []
    for i in range(5000):
        dup, out = i < 308, 302 <= i < 352
        rows.append((i, "Fund", dt.date(2024, 1, 1), "506(b)", "Hedge Fund", 1e6, 5e5, 10, "Hedge Funds", dup, out))
    df = spark.createDataFrame(rows, "row_id bigint, issuer_name string, filing_date date, federal_exemption string, "
                                     "fund_type string, total_offering_amount double, amount_sold double, "
                                     "num_investors int, asset_class_group string, is_duplicate boolean, "
                                     "is_outlier_offering boolean")
    flagged = quality.add_quality_flags(df)
    tiers = {r.quality_tier: (r.record_count, r.pct) for r in quality.tier_distribution(flagged).collect()}
    assert tiers == {"Clean": (4648, 92.96), "Minor Issues": (346, 6.92), "Multiple Issues": (6, 0.12)}
    card = quality.quality_scorecard(flagged, quality.completeness_report(df)).first()
    assert tuple(card) == (5000, 100.0, 92.96, 93.84, 96.61, "A")
    issues = {r.issue_type: (r.records_affected, r.rate_pct, r.severity) for r in quality.issue_summary(flagged).collect()}
    assert issues["duplicate_filing"] == (308, 6.16, "MEDIUM") and issues["outlier_offering_amount"] == (50, 1.0, "LOW")
    assert sum(v[0] for v in issues.values()) == 358 and len(issues) == 9


def test_conform_truncates_and_defaults(spark):
    df = spark.createDataFrame([(1, "N" * 300, None)], "row_id bigint, issuer_name string, is_duplicate boolean")
    row = serving.conform_to_schema(df).first()
    assert len(row.issuer_name) == 255 and row.is_duplicate is False and row.is_outlier_offering is False
    assert row.total_offering_amount is None and row.id == 1


@pytest.mark.parametrize("values,expected", [([5, 0, None, -2], (2, 25.0))])
def test_field_completeness_investors(spark, values, expected):
    from fundscope.plans import reports
    df = spark.createDataFrame([(v,) for v in values], "num_investors int").selectExpr(
        "num_investors", "CAST(1 AS DECIMAL(20,2)) AS total_offering_amount", "'x' AS federal_exemption",
        "CAST(NULL AS DECIMAL(6,4)) AS pct_capital_raised")
    row = [r for r in reports.field_completeness(df).collect() if r.field_name == "num_investors"][0]
    assert (row.missing_count, row.completeness_pct) == expected

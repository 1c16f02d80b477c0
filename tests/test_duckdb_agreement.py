"""Every job with a DuckDB restatement returns the same rows as DuckDB on the landed tables."""

import pytest

from fundscope.plans import duckdb_sql, jobs
from tests.compare import duckdb_rows, same_rows

CASES = {
    "fundraising_by_quarter": duckdb_sql.FUNDRAISING_BY_QUARTER,
    "capital_by_asset_class": duckdb_sql.CAPITAL_BY_ASSET_CLASS,
    "exemption_breakdown": duckdb_sql.EXEMPTION_BREAKDOWN,
    "fund_size_distribution": duckdb_sql.FUND_SIZE_DISTRIBUTION,
    "investor_concentration": duckdb_sql.INVESTOR_CONCENTRATION,
    "yoy_by_asset_class": duckdb_sql.YOY_BY_ASSET_CLASS,
    "close_rate_by_asset_class": duckdb_sql.CLOSE_RATE_BY_ASSET_CLASS,
    "duplicate_filings": duckdb_sql.DUPLICATE_FILINGS,
    "quality_tier_shares": duckdb_sql.QUALITY_TIER_SHARES,
    "top_fundraises": duckdb_sql.TOP_FUNDRAISES,
    "vintage_cohorts": duckdb_sql.VINTAGE_COHORTS,
    "field_completeness": duckdb_sql.FIELD_COMPLETENESS,
    "master_extract": duckdb_sql.MASTER_EXTRACT,
    "cleaning_summary": duckdb_sql.CLEANING_SUMMARY,
    "issue_summary": duckdb_sql.ISSUE_SUMMARY,
    "tier_distribution": duckdb_sql.TIER_DISTRIBUTION,
    "quality_tier": duckdb_sql.QUALITY_TIER,
    "flag_duplicates": duckdb_sql.FLAG_DUPLICATES,
    "flag_outliers": duckdb_sql.FLAG_OUTLIERS,
    "normalise_name": duckdb_sql.NORMALISE_NAME,
    "standardise_amounts": duckdb_sql.STANDARDISE_AMOUNTS,
    "parse_filing_date": duckdb_sql.PARSE_FILING_DATE,
    "coerce_investor_count": duckdb_sql.COERCE_INVESTOR_COUNT,
    "trim_issuer_name": duckdb_sql.TRIM_ISSUER_NAME,
    "derive_periods": duckdb_sql.DERIVE_PERIODS,
    "drop_future_filings": duckdb_sql.DROP_FUTURE_FILINGS,
    "investor_bucket": duckdb_sql.INVESTOR_BUCKET,
    "asset_class_group": duckdb_sql.ASSET_CLASS_GROUP,
    "fund_size_bucket": duckdb_sql.FUND_SIZE_BUCKET,
    "cap_amount_sold": duckdb_sql.CAP_AMOUNT_SOLD,
    "pct_capital_raised": duckdb_sql.PCT_CAPITAL_RAISED,
    "clean_filings": duckdb_sql.CLEAN_FILINGS,
    "audit_filings": duckdb_sql.AUDIT_FILINGS,
    "conform_to_schema": duckdb_sql.CONFORM_TO_SCHEMA,
    "publish_form_d": duckdb_sql.PUBLISH_FORM_D,
    "verify_load": duckdb_sql.VERIFY_LOAD,
    "completeness_report": duckdb_sql.COMPLETENESS_REPORT,
    "quality_scorecard": duckdb_sql.QUALITY_SCORECARD,
    "key_findings": duckdb_sql.KEY_FINDINGS,
    "export_reports": duckdb_sql.KEY_FINDINGS,
    "profile_distribution": duckdb_sql.PROFILE_DISTRIBUTION,
    "map_industry": duckdb_sql.MAP_INDUSTRY,
    "enrich_issuer_details": duckdb_sql.ENRICH_ISSUER_DETAILS,
    "filings_by_industry": duckdb_sql.FILINGS_BY_INDUSTRY,
    "current_offerings": duckdb_sql.CURRENT_OFFERINGS,
    "issuer_profiles": duckdb_sql.ISSUER_PROFILES,
    "capital_concentration_curve": duckdb_sql.CAPITAL_CONCENTRATION_CURVE,
    **duckdb_sql.FLAG_QUERIES,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_duckdb(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    got = df.collect()
    cols, expected = duckdb_rows(sf001, CASES[name])
    assert df.columns == cols
    ok, why = same_rows(got, expected)
    assert ok, why


ODD_CASES = ("fundraising_by_quarter", "duplicate_filings", "top_fundraises", "clean_filings", "audit_filings",
             "quality_scorecard", "completeness_report", "issue_summary", "flag_duplicates", "flag_outliers",
             "enrich_issuer_details", "profile_distribution", "normalise_name", "standardise_amounts",
             "coerce_investor_count", "parse_filing_date", "verify_load", "key_findings", "current_offerings",
             "issuer_profiles", "capital_concentration_curve")


@pytest.mark.parametrize("name", ODD_CASES)
def test_job_matches_duckdb_on_odd_rows(spark, name):
    import os

    from tests.conftest import data_root

    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    df = getattr(jobs, name)(spark, odd)
    cols, expected = duckdb_rows(odd, CASES[name])
    ok, why = same_rows(df.collect(), expected)
    assert ok, why

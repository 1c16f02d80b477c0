"""The jobs restated as DuckDB SQL over the landed tables, for cross-engine result checks.

Each constant is one self-contained query over the views ``raw_filings``, ``search_pages`` and
``issuer_docs``. The cleaning chain is spelled out once as common table expressions and shared by
every report. Arithmetic follows the same order as the Spark jobs so doubles agree bit for bit.
"""

from __future__ import annotations

from fundscope.functions.text import LEGAL_WORDS, MISSING_TOKENS

AS_OF = "2026-12-31"

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_WS = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
_WORD = r"[\p{L}\p{N}_]"
_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_RAW_TEXT = (
    "producer", "accession_number", "cik", "issuer_name", "filing_date", "filing_year",
    "filing_quarter", "filing_month", "form_type", "fund_type", "federal_exemption",
    "state_of_incorporation", "total_offering_amount", "amount_sold", "num_investors",
    "period_of_report", "biz_location", "is_pooled_investment_fund", "asset_class_group",
    "pct_capital_raised",
)


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _number(x: str) -> str:
    t = _strip(x)
    v = f"TRY_CAST({t} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({t}, '{_NUMBER}') AND isfinite({v}) THEN {v} END)"


def _amount(x: str) -> str:
    v = _number(x)
    return f"(CASE WHEN {v} >= 0 THEN {v} END)"


def _legal_pass(x: str) -> str:
    words = "|".join(LEGAL_WORDS)
    return f"regexp_replace({x}, '(^|[^\\p{{L}}\\p{{N}}_])(?:{words})(?:\\.)?([^\\p{{L}}\\p{{N}}_]|$)', '\\1\\2', 'g')"


def _name_key(x: str) -> str:
    step1 = _strip(f"upper({x})")
    step2 = _legal_pass(_legal_pass(step1))
    step3 = f"regexp_replace({step2}, '[^A-Z0-9\\t-\\r\\x1c-\\x1f\\x85\\p{{Z}}]', '', 'g')"
    step4 = _strip(f"regexp_replace({step3}, '{_WS}+', ' ', 'g')")
    return f"coalesce({step4}, '')"


def _half_up(x: str, d: int = 2) -> str:
    return f"CAST(round(CAST({x} AS DECIMAL(38,12)), {d}) AS DOUBLE)"


def _half_even(x: str, d: int = 2) -> str:
    s = 10 ** d
    return f"(round_even(({x}) * {s}.0, 0) / {s}.0)"


def _blank(x: str) -> str:
    return f"coalesce({_strip(f'CAST({x} AS VARCHAR)')} = '', true)"


_RAW_SELECT = ", ".join(f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in _RAW_TEXT)

# Raw rows with missing tokens as NULL, then the cleaning chain up to the serving table.
CHAIN = f"""
raw AS (SELECT row_id, {_RAW_SELECT} FROM raw_filings),
dated AS (
  SELECT *, CASE WHEN regexp_full_match(filing_date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                 THEN CAST(try_strptime(filing_date, '%Y-%m-%d') AS DATE) END AS fdate
  FROM raw),
parsed AS (
  SELECT row_id, producer, accession_number, cik, fdate,
         {_strip('issuer_name')} AS issuer_name,
         form_type, fund_type, federal_exemption, state_of_incorporation,
         {_amount('total_offering_amount')} AS a0,
         {_amount('amount_sold')} AS s0,
         coalesce(TRY_CAST(trunc({_number('num_investors')}) AS INTEGER), 0) AS num_investors,
         period_of_report, biz_location, is_pooled_investment_fund
  FROM dated),
std AS (SELECT * FROM parsed WHERE fdate IS NOT NULL AND fdate <= DATE '{AS_OF}'),
kept AS (
  SELECT row_id, producer, accession_number, cik, issuer_name,
         {_name_key('issuer_name')} AS issuer_name_clean,
         fdate AS filing_date, CAST(year(fdate) AS INTEGER) AS filing_year,
         CAST(year(fdate) AS VARCHAR) || 'Q' || CAST(quarter(fdate) AS VARCHAR) AS filing_quarter,
         strftime(fdate, '%Y-%m') AS filing_month,
         form_type, fund_type,
         CASE fund_type
           WHEN 'Venture Capital' THEN 'Private Equity & VC' WHEN 'Private Equity' THEN 'Private Equity & VC'
           WHEN 'Private Equity Buyout' THEN 'Private Equity & VC' WHEN 'Private Equity Growth' THEN 'Private Equity & VC'
           WHEN 'Fund of Funds' THEN 'Private Equity & VC' WHEN 'Hedge Fund' THEN 'Hedge Funds'
           WHEN 'Real Estate Fund' THEN 'Real Assets' WHEN 'Infrastructure' THEN 'Real Assets'
           WHEN 'Natural Resources' THEN 'Real Assets' WHEN 'Private Debt' THEN 'Private Debt'
           ELSE 'Other' END AS asset_class_group,
         federal_exemption, state_of_incorporation,
         a0 AS total_offering_amount,
         CASE WHEN s0 > a0 THEN a0 ELSE s0 END AS amount_sold,
         num_investors,
         CASE WHEN num_investors > 0 AND num_investors <= 10 THEN 'Small (1-10)'
              WHEN num_investors > 10 AND num_investors <= 50 THEN 'Mid (11-50)'
              WHEN num_investors > 50 AND num_investors <= 200 THEN 'Large (51-200)'
              WHEN num_investors > 200 AND num_investors <= 500 THEN 'Institutional (201-500)'
              WHEN num_investors > 500 AND num_investors <= 99999 THEN 'Mass (500+)' END AS investor_bucket,
         CASE WHEN a0 IS NULL THEN 'Unknown' WHEN a0 < 1e6 THEN 'Micro (<$1M)'
              WHEN a0 < 1e7 THEN 'Small ($1M-$10M)' WHEN a0 < 5e7 THEN 'Lower Mid ($10M-$50M)'
              WHEN a0 < 2.5e8 THEN 'Mid ($50M-$250M)' WHEN a0 < 1e9 THEN 'Large ($250M-$1B)'
              ELSE 'Mega (>$1B)' END AS fund_size_bucket,
         period_of_report, biz_location, is_pooled_investment_fund
  FROM std),
all_rows AS (
  SELECT row_id, producer, accession_number, cik, issuer_name,
         {_name_key('issuer_name')} AS issuer_name_clean,
         fdate AS filing_date, CAST(year(fdate) AS INTEGER) AS filing_year,
         CAST(year(fdate) AS VARCHAR) || 'Q' || CAST(quarter(fdate) AS VARCHAR) AS filing_quarter,
         strftime(fdate, '%Y-%m') AS filing_month,
         form_type, fund_type,
         CASE fund_type
           WHEN 'Venture Capital' THEN 'Private Equity & VC' WHEN 'Private Equity' THEN 'Private Equity & VC'
           WHEN 'Private Equity Buyout' THEN 'Private Equity & VC' WHEN 'Private Equity Growth' THEN 'Private Equity & VC'
           WHEN 'Fund of Funds' THEN 'Private Equity & VC' WHEN 'Hedge Fund' THEN 'Hedge Funds'
           WHEN 'Real Estate Fund' THEN 'Real Assets' WHEN 'Infrastructure' THEN 'Real Assets'
           WHEN 'Natural Resources' THEN 'Real Assets' WHEN 'Private Debt' THEN 'Private Debt'
           ELSE 'Other' END AS asset_class_group,
         federal_exemption, state_of_incorporation,
         a0 AS total_offering_amount,
         CASE WHEN s0 > a0 THEN a0 ELSE s0 END AS amount_sold,
         num_investors,
         CASE WHEN num_investors > 0 AND num_investors <= 10 THEN 'Small (1-10)'
              WHEN num_investors > 10 AND num_investors <= 50 THEN 'Mid (11-50)'
              WHEN num_investors > 50 AND num_investors <= 200 THEN 'Large (51-200)'
              WHEN num_investors > 200 AND num_investors <= 500 THEN 'Institutional (201-500)'
              WHEN num_investors > 500 AND num_investors <= 99999 THEN 'Mass (500+)' END AS investor_bucket,
         CASE WHEN a0 IS NULL THEN 'Unknown' WHEN a0 < 1e6 THEN 'Micro (<$1M)'
              WHEN a0 < 1e7 THEN 'Small ($1M-$10M)' WHEN a0 < 5e7 THEN 'Lower Mid ($10M-$50M)'
              WHEN a0 < 2.5e8 THEN 'Mid ($50M-$250M)' WHEN a0 < 1e9 THEN 'Large ($250M-$1B)'
              ELSE 'Mega (>$1B)' END AS fund_size_bucket,
         period_of_report, biz_location, is_pooled_investment_fund
  FROM parsed),
p99 AS (SELECT quantile_cont(total_offering_amount, 0.99) AS p FROM kept),
clean AS (
  SELECT k.row_id, k.producer, k.accession_number, k.cik, k.issuer_name, k.issuer_name_clean,
         k.filing_date, k.filing_year, k.filing_quarter, k.filing_month, k.form_type, k.fund_type,
         k.asset_class_group, k.federal_exemption, k.state_of_incorporation,
         k.total_offering_amount, k.amount_sold,
         CASE WHEN k.amount_sold IS NULL OR k.total_offering_amount IS NULL OR k.total_offering_amount = 0 THEN NULL
              ELSE {_half_even('least(greatest(k.amount_sold / k.total_offering_amount, 0.0), 1.0)', 4)} END
           AS pct_capital_raised,
         k.num_investors, k.investor_bucket, k.fund_size_bucket,
         row_number() OVER (PARTITION BY k.issuer_name_clean, k.filing_quarter, k.federal_exemption
                            ORDER BY k.row_id) > 1 AS is_duplicate,
         coalesce(k.total_offering_amount > (SELECT p FROM p99), false) AS is_outlier_offering,
         k.period_of_report, k.biz_location, k.is_pooled_investment_fund
  FROM kept k),
flags AS (
  SELECT *,
    {_blank('issuer_name')} AS missing_issuer_name,
    total_offering_amount IS NULL AS missing_offering_amount,
    coalesce(total_offering_amount, 0) = 0 AS zero_offering_amount,
    coalesce(amount_sold, 0) > coalesce(total_offering_amount, 0) AS amount_exceeds_offering,
    coalesce(num_investors, 0) = 0 AS zero_investors,
    coalesce(is_duplicate, false) AS duplicate_filing,
    coalesce(is_outlier_offering, false) AS outlier_offering_amount,
    {_blank('federal_exemption')} AS missing_exemption_type,
    (fund_type IS NULL OR fund_type IN ('Other', 'Unclassified', 'nan', '')) AS unclassified_fund_type
  FROM clean),
flagged AS (
  SELECT *, n_issues > 0 AS has_any_issue,
         CASE n_issues WHEN 0 THEN 'Clean' WHEN 1 THEN 'Minor Issues' WHEN 2 THEN 'Multiple Issues'
                       ELSE 'Critical Issues' END AS quality_tier
  FROM (SELECT *, CAST(missing_issuer_name AS INT) + CAST(missing_offering_amount AS INT)
          + CAST(zero_offering_amount AS INT) + CAST(amount_exceeds_offering AS INT)
          + CAST(zero_investors AS INT) + CAST(duplicate_filing AS INT) + CAST(outlier_offering_amount AS INT)
          + CAST(missing_exemption_type AS INT) + CAST(unclassified_fund_type AS INT) AS n_issues FROM flags)),
form_d AS (
  SELECT row_id AS id, substring(accession_number, 1, 30) AS accession_number, substring(cik, 1, 15) AS cik,
         substring(issuer_name, 1, 255) AS issuer_name, substring(issuer_name_clean, 1, 255) AS issuer_name_clean,
         filing_date, filing_year, substring(filing_quarter, 1, 8) AS filing_quarter,
         substring(filing_month, 1, 8) AS filing_month, substring(form_type, 1, 5) AS form_type,
         substring(fund_type, 1, 60) AS fund_type, substring(asset_class_group, 1, 60) AS asset_class_group,
         substring(federal_exemption, 1, 20) AS federal_exemption,
         substring(state_of_incorporation, 1, 10) AS state_of_incorporation,
         CAST(total_offering_amount AS DECIMAL(20,2)) AS total_offering_amount,
         CAST(amount_sold AS DECIMAL(20,2)) AS amount_sold,
         CAST(pct_capital_raised AS DECIMAL(6,4)) AS pct_capital_raised,
         num_investors, substring(investor_bucket, 1, 30) AS investor_bucket,
         substring(fund_size_bucket, 1, 30) AS fund_size_bucket, substring(quality_tier, 1, 20) AS quality_tier,
         coalesce(is_duplicate, false) AS is_duplicate, coalesce(is_outlier_offering, false) AS is_outlier_offering
  FROM flagged),
clean_form_d AS (SELECT * FROM form_d WHERE quality_tier = 'Clean')
"""


def _with(body: str) -> str:
    return f"WITH {CHAIN.strip()}\n{body.strip()}\n"


def _bn(x: str) -> str:
    return _half_up(f"CAST({x} AS DOUBLE) / 1e9")


def _mn(x: str) -> str:
    return _half_up(f"CAST({x} AS DOUBLE) / 1e6")


def _avg_mn(total: str, count: str) -> str:
    return _half_up(f"(CAST({total} AS DOUBLE) / NULLIF(CAST({count} AS DOUBLE), 0)) / 1e6")


def _share(part: str, whole: str) -> str:
    return _half_up(f"(CAST({part} AS DOUBLE) * 100.0) / NULLIF(CAST({whole} AS DOUBLE), 0)")


def _close(s: str, a: str) -> str:
    return _half_up(f"(CAST({s} AS DOUBLE) / NULLIF(CAST({a} AS DOUBLE), 0)) * 100.0")


FUNDRAISING_BY_QUARTER = _with(f"""
SELECT filing_quarter, CAST(count(*) AS BIGINT) AS total_filings,
       {_bn('sum(total_offering_amount)')} AS capital_raised_bn,
       {_avg_mn('sum(total_offering_amount)', 'count(total_offering_amount)')} AS avg_fund_size_mn,
       {_bn('sum(amount_sold)')} AS capital_closed_bn,
       {_close('sum(amount_sold)', 'sum(total_offering_amount)')} AS close_rate_pct
FROM clean_form_d WHERE filing_quarter IS NOT NULL GROUP BY filing_quarter ORDER BY filing_quarter
""")

CAPITAL_BY_ASSET_CLASS = _with(f"""
SELECT asset_class_group, fund_type, CAST(count(*) AS BIGINT) AS fund_count,
       {_bn('sum(total_offering_amount)')} AS total_capital_bn,
       {_avg_mn('sum(total_offering_amount)', 'count(total_offering_amount)')} AS avg_fund_size_mn,
       {_share('sum(total_offering_amount)', '(SELECT sum(total_offering_amount) FROM clean_form_d)')} AS pct_of_total_capital
FROM clean_form_d GROUP BY asset_class_group, fund_type
ORDER BY sum(total_offering_amount) DESC NULLS LAST, asset_class_group NULLS FIRST, fund_type NULLS FIRST
""")

EXEMPTION_BREAKDOWN = _with(f"""
SELECT federal_exemption, CAST(count(*) AS BIGINT) AS filing_count,
       {_bn('sum(total_offering_amount)')} AS capital_raised_bn,
       {_avg_mn('sum(total_offering_amount)', 'count(total_offering_amount)')} AS avg_offering_mn,
       {_share('count(*)', '(SELECT count(*) FROM clean_form_d)')} AS share_of_filings_pct
FROM clean_form_d GROUP BY federal_exemption ORDER BY filing_count DESC, federal_exemption NULLS FIRST
""")

FUND_SIZE_DISTRIBUTION = _with(f"""
SELECT fund_size_bucket, CAST(count(*) AS BIGINT) AS fund_count,
       {_bn('sum(total_offering_amount)')} AS total_capital_bn,
       {_share('count(*)', '(SELECT count(*) FROM clean_form_d)')} AS pct_of_funds,
       {_share('sum(total_offering_amount)', '(SELECT sum(total_offering_amount) FROM clean_form_d)')} AS pct_of_capital
FROM clean_form_d GROUP BY fund_size_bucket
ORDER BY sum(total_offering_amount) DESC NULLS LAST, fund_size_bucket NULLS FIRST
""")

INVESTOR_CONCENTRATION = _with(f"""
SELECT investor_bucket, CAST(count(*) AS BIGINT) AS fund_count,
       {_bn('sum(total_offering_amount)')} AS capital_raised_bn,
       {_avg_mn('sum(total_offering_amount)', 'count(total_offering_amount)')} AS avg_fund_size_mn,
       {_share('sum(total_offering_amount)', '(SELECT sum(total_offering_amount) FROM clean_form_d)')} AS pct_of_total_capital
FROM clean_form_d GROUP BY investor_bucket
ORDER BY sum(total_offering_amount) DESC NULLS LAST, investor_bucket NULLS FIRST
""")

YOY_BY_ASSET_CLASS = _with(f"""
SELECT filing_year, asset_class_group, CAST(count(*) AS BIGINT) AS fund_count,
       {_bn('sum(total_offering_amount)')} AS capital_raised_bn,
       {_avg_mn('sum(total_offering_amount)', 'count(total_offering_amount)')} AS avg_fund_size_mn
FROM clean_form_d WHERE filing_year BETWEEN 2022 AND 2024 GROUP BY filing_year, asset_class_group
ORDER BY filing_year, sum(total_offering_amount) DESC NULLS LAST, asset_class_group NULLS FIRST
""")

CLOSE_RATE_BY_ASSET_CLASS = _with(f"""
SELECT asset_class_group, fund_type, CAST(count(*) AS BIGINT) AS fund_count,
       {_half_up('(CAST(sum(pct_capital_raised) AS DOUBLE) / CAST(count(*) AS DOUBLE)) * 100.0')} AS avg_close_rate_pct,
       {_half_up('CAST(min(pct_capital_raised) AS DOUBLE) * 100.0')} AS min_close_rate_pct,
       {_half_up('CAST(max(pct_capital_raised) AS DOUBLE) * 100.0')} AS max_close_rate_pct
FROM clean_form_d WHERE pct_capital_raised IS NOT NULL GROUP BY asset_class_group, fund_type
ORDER BY (CAST(sum(pct_capital_raised) AS DOUBLE) / CAST(count(*) AS DOUBLE)) * 100.0 DESC,
         asset_class_group NULLS FIRST, fund_type NULLS FIRST
""")

DUPLICATE_FILINGS = _with(f"""
SELECT issuer_name, filing_quarter, federal_exemption, CAST(count(*) AS BIGINT) AS filing_count,
       {_mn('sum(total_offering_amount)')} AS total_offered_mn
FROM form_d GROUP BY issuer_name, filing_quarter, federal_exemption HAVING count(*) > 1
ORDER BY filing_count DESC, issuer_name NULLS FIRST, filing_quarter NULLS FIRST, federal_exemption NULLS FIRST
LIMIT 20
""")

QUALITY_TIER_SHARES = _with(f"""
SELECT quality_tier, CAST(count(*) AS BIGINT) AS record_count,
       {_share('count(*)', '(SELECT count(*) FROM form_d)')} AS pct_of_total
FROM form_d GROUP BY quality_tier ORDER BY record_count DESC, quality_tier NULLS FIRST
""")

TOP_FUNDRAISES = _with(f"""
SELECT id, issuer_name, fund_type, asset_class_group, federal_exemption, filing_date,
       {_mn('total_offering_amount')} AS offering_mn, {_mn('amount_sold')} AS raised_mn,
       {_half_up('CAST(pct_capital_raised AS DOUBLE) * 100.0', 1)} AS close_rate_pct, num_investors
FROM clean_form_d ORDER BY total_offering_amount DESC NULLS LAST, id LIMIT 25
""")

VINTAGE_COHORTS = _with(f"""
SELECT filing_year AS vintage_year, fund_type, CAST(count(*) AS BIGINT) AS fund_count,
       {_bn('sum(total_offering_amount)')} AS total_target_bn,
       {_bn('sum(amount_sold)')} AS total_closed_bn,
       {_close('sum(amount_sold)', 'sum(total_offering_amount)')} AS overall_close_rate_pct
FROM clean_form_d GROUP BY filing_year, fund_type
ORDER BY vintage_year NULLS FIRST, sum(amount_sold) DESC NULLS LAST, fund_type NULLS FIRST
""")

FIELD_COMPLETENESS = _with(f"""
SELECT field_name, total_records, missing_count, {_share('complete', 'total_records')} AS completeness_pct
FROM (
  SELECT 'total_offering_amount' AS field_name, 0 AS o, CAST(count(*) AS BIGINT) AS total_records,
         CAST(count(*) - count(total_offering_amount) AS BIGINT) AS missing_count, count(total_offering_amount) AS complete FROM form_d
  UNION ALL
  SELECT 'federal_exemption', 1, count(*), count(*) - count(federal_exemption), count(federal_exemption) FROM form_d
  UNION ALL
  SELECT 'num_investors', 2, count(*), count_if(num_investors IS NULL OR num_investors = 0), count_if(num_investors > 0) FROM form_d
  UNION ALL
  SELECT 'pct_capital_raised', 3, count(*), count(*) - count(pct_capital_raised), count(pct_capital_raised) FROM form_d
) ORDER BY completeness_pct NULLS FIRST, o
""")

MASTER_EXTRACT = _with("""
SELECT issuer_name, filing_date, filing_year, filing_quarter, filing_month, fund_type, asset_class_group,
       federal_exemption, state_of_incorporation, total_offering_amount, amount_sold, pct_capital_raised,
       num_investors, investor_bucket, fund_size_bucket, quality_tier, is_duplicate, is_outlier_offering
FROM form_d ORDER BY filing_date DESC NULLS LAST, id
""")

CLEANING_SUMMARY = _with("""
SELECT (SELECT CAST(count(*) AS BIGINT) FROM raw_filings) AS rows_in, CAST(count(*) AS BIGINT) AS rows_out,
       CAST(count_if(is_duplicate) AS BIGINT) AS duplicates, CAST(count_if(is_outlier_offering) AS BIGINT) AS outliers
FROM clean
""")

ISSUE_SUMMARY = _with(f"""
SELECT issue_type, records_affected,
       {_half_even('(CAST(records_affected AS DOUBLE) * 100.0) / NULLIF(CAST(n AS DOUBLE), 0)')} AS rate_pct,
       CASE WHEN {_half_even('(CAST(records_affected AS DOUBLE) * 100.0) / NULLIF(CAST(n AS DOUBLE), 0)')} > 10 THEN 'HIGH'
            WHEN {_half_even('(CAST(records_affected AS DOUBLE) * 100.0) / NULLIF(CAST(n AS DOUBLE), 0)')} > 3 THEN 'MEDIUM'
            ELSE 'LOW' END AS severity
FROM (SELECT count(*) AS n,
        [{{'t': 'missing_issuer_name', 'c': count_if(missing_issuer_name), 'o': 0}},
         {{'t': 'missing_offering_amount', 'c': count_if(missing_offering_amount), 'o': 1}},
         {{'t': 'zero_offering_amount', 'c': count_if(zero_offering_amount), 'o': 2}},
         {{'t': 'amount_exceeds_offering', 'c': count_if(amount_exceeds_offering), 'o': 3}},
         {{'t': 'zero_investors', 'c': count_if(zero_investors), 'o': 4}},
         {{'t': 'duplicate_filing', 'c': count_if(duplicate_filing), 'o': 5}},
         {{'t': 'outlier_offering_amount', 'c': count_if(outlier_offering_amount), 'o': 6}},
         {{'t': 'missing_exemption_type', 'c': count_if(missing_exemption_type), 'o': 7}},
         {{'t': 'unclassified_fund_type', 'c': count_if(unclassified_fund_type), 'o': 8}}] AS items
      FROM flagged) s, LATERAL (SELECT unnest(s.items) AS it) u(it),
     LATERAL (SELECT it.t AS issue_type, CAST(it.c AS BIGINT) AS records_affected, it.o AS o) v
ORDER BY records_affected DESC, o
""")

TIER_DISTRIBUTION = _with(f"""
SELECT quality_tier, CAST(count(*) AS BIGINT) AS record_count,
       {_half_even('(CAST(count(*) AS DOUBLE) * 100.0) / NULLIF(CAST((SELECT count(*) FROM flagged) AS DOUBLE), 0)')} AS pct
FROM flagged GROUP BY quality_tier ORDER BY record_count DESC, quality_tier
""")

QUALITY_TIER = _with("""
SELECT row_id, CAST(n_issues AS INTEGER) AS issue_count, has_any_issue, quality_tier FROM flagged
""")

FLAG_DUPLICATES = _with("""
SELECT row_id, issuer_name_clean, filing_quarter, federal_exemption, is_duplicate FROM clean
""")

FLAG_OUTLIERS = _with("""
SELECT row_id, total_offering_amount, is_outlier_offering FROM clean
""")

NORMALISE_NAME = f"""
SELECT DISTINCT row_id, {_name_key(_strip("CASE WHEN issuer_name IN (" + _TOKENS + ") THEN NULL ELSE issuer_name END"))}
       AS issuer_name_clean
FROM raw_filings
"""

STANDARDISE_AMOUNTS = _with(f"""
SELECT DISTINCT row_id, {_amount('total_offering_amount')} AS total_offering_amount,
       {_amount('amount_sold')} AS amount_sold
FROM raw
""")

PARSE_FILING_DATE = _with("""
SELECT DISTINCT row_id, fdate AS filing_date FROM dated WHERE fdate IS NOT NULL
""")

COERCE_INVESTOR_COUNT = _with(f"""
SELECT DISTINCT row_id, coalesce(TRY_CAST(trunc({_number('num_investors')}) AS INTEGER), 0) AS num_investors FROM raw
""")


def _flag_query(flag: str) -> str:
    return _with(f"SELECT row_id, {flag} FROM flagged")


FLAG_QUERIES = {
    f"flag_{f}": _flag_query(f)
    for f in ("missing_issuer_name", "missing_offering_amount", "zero_offering_amount", "amount_exceeds_offering",
              "zero_investors", "duplicate_filing", "outlier_offering_amount", "missing_exemption_type",
              "unclassified_fund_type")
}

_PCT = (f"CASE WHEN amount_sold IS NULL OR total_offering_amount IS NULL OR total_offering_amount = 0 THEN NULL "
        f"ELSE {_half_even('least(greatest(amount_sold / total_offering_amount, 0.0), 1.0)', 4)} END")

TRIM_ISSUER_NAME = _with("SELECT DISTINCT row_id, issuer_name FROM all_rows")
DERIVE_PERIODS = _with("""
SELECT DISTINCT row_id, filing_year, filing_quarter, filing_month FROM all_rows WHERE filing_date IS NOT NULL
""")
DROP_FUTURE_FILINGS = _with(f"""
SELECT DISTINCT row_id, filing_date FROM all_rows WHERE filing_date <= DATE '{AS_OF}'
""")
INVESTOR_BUCKET = _with("SELECT DISTINCT row_id, num_investors, investor_bucket FROM all_rows")
ASSET_CLASS_GROUP = _with("SELECT DISTINCT row_id, fund_type, asset_class_group FROM all_rows")
FUND_SIZE_BUCKET = _with("SELECT DISTINCT row_id, total_offering_amount, fund_size_bucket FROM all_rows")
CAP_AMOUNT_SOLD = _with("SELECT DISTINCT row_id, total_offering_amount, amount_sold FROM all_rows")
PCT_CAPITAL_RAISED = _with(f"SELECT DISTINCT row_id, {_PCT} AS pct_capital_raised FROM all_rows")

_CLEAN_COLS = ("row_id, producer, accession_number, cik, issuer_name, issuer_name_clean, filing_date, filing_year, "
               "filing_quarter, filing_month, form_type, fund_type, asset_class_group, federal_exemption, "
               "state_of_incorporation, total_offering_amount, amount_sold, pct_capital_raised, num_investors, "
               "investor_bucket, fund_size_bucket, is_duplicate, is_outlier_offering, period_of_report, "
               "biz_location, is_pooled_investment_fund")
_FLAG_COLS = ("missing_issuer_name, missing_offering_amount, zero_offering_amount, amount_exceeds_offering, "
              "zero_investors, duplicate_filing, outlier_offering_amount, missing_exemption_type, "
              "unclassified_fund_type, has_any_issue, quality_tier")

CLEAN_FILINGS = _with(f"SELECT {_CLEAN_COLS} FROM clean")
AUDIT_FILINGS = _with(f"SELECT {_CLEAN_COLS}, {_FLAG_COLS} FROM flagged")
CONFORM_TO_SCHEMA = _with("SELECT * FROM form_d")
PUBLISH_FORM_D = CONFORM_TO_SCHEMA

VERIFY_LOAD = _with("""
SELECT item, value FROM (
  SELECT 'row_count' AS item, CAST(count(*) AS VARCHAR) AS value, 0 AS o1, 0 AS o2 FROM form_d
  UNION ALL SELECT 'first_filing_date', strftime(min(filing_date), '%Y-%m-%d'), 1, 0 FROM form_d
  UNION ALL SELECT 'last_filing_date', strftime(max(filing_date), '%Y-%m-%d'), 2, 0 FROM form_d
  UNION ALL SELECT 'tier:' || coalesce(quality_tier, 'NULL'), CAST(count(*) AS VARCHAR), 3, -count(*)
            FROM form_d GROUP BY quality_tier
) ORDER BY o1, o2, item
""")

_REQUIRED = ("issuer_name", "filing_date", "federal_exemption", "fund_type", "total_offering_amount",
             "amount_sold", "num_investors", "asset_class_group")
_OPTIONAL = ("period_of_report", "cik", "form_type", "filing_year", "filing_quarter", "pct_capital_raised",
             "fund_size_bucket", "investor_bucket")


def _completeness_rows() -> str:
    parts = []
    for k, (f, kind) in enumerate([(f, "required") for f in _REQUIRED] + [(f, "optional") for f in _OPTIONAL]):
        t = _strip(f"CAST({f} AS VARCHAR)")
        parts.append(f"SELECT '{f}' AS field, {k} AS o, '{kind}' AS field_type, CAST(count(*) AS BIGINT) AS total, "
                     f"CAST(count_if({f} IS NOT NULL AND {t} <> '' AND {t} <> 'nan') AS BIGINT) AS populated FROM clean")
    return "\nUNION ALL ".join(parts)


_COMPLETENESS = f"""
completeness AS (
  SELECT field, o, total, populated, total - populated AS missing,
         {_half_even('(CAST(populated AS DOUBLE) * 100.0) / NULLIF(CAST(total AS DOUBLE), 0)')} AS completeness_pct,
         field_type
  FROM ({_completeness_rows()}))
"""

COMPLETENESS_REPORT = _with(f""", {_COMPLETENESS.strip()}
SELECT field, total, populated, missing, completeness_pct, field_type,
       CASE WHEN field_type = 'optional' THEN 'OK' WHEN completeness_pct < 80 THEN 'CRITICAL'
            WHEN completeness_pct < 95 THEN 'WARNING' ELSE 'OK' END AS status
FROM completeness ORDER BY o
""").replace("\n, completeness AS", ",\ncompleteness AS")

QUALITY_SCORECARD = _with(f""", {_COMPLETENESS.strip()},
rates AS (
  SELECT CAST(count(*) AS BIGINT) AS total_records,
         (SELECT avg(completeness_pct) FROM completeness WHERE field_type = 'required') AS req_mean,
         {_half_even("(CAST(count_if(quality_tier = 'Clean') AS DOUBLE) * 100.0) / NULLIF(CAST(count(*) AS DOUBLE), 0)")} AS clean_rate,
         {_half_even("(1.0 - CAST(count_if(duplicate_filing) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0)) * 100.0")} AS dup_free
  FROM flagged)
SELECT total_records, {_half_even('req_mean')} AS required_field_completeness_pct,
       clean_rate AS clean_record_rate_pct, dup_free AS duplicate_free_rate_pct,
       {_half_even('req_mean * 0.5 + clean_rate * 0.35 + dup_free * 0.15')} AS overall_quality_score,
       CASE WHEN {_half_even('req_mean * 0.5 + clean_rate * 0.35 + dup_free * 0.15')} >= 90 THEN 'A'
            WHEN {_half_even('req_mean * 0.5 + clean_rate * 0.35 + dup_free * 0.15')} >= 75 THEN 'B'
            WHEN {_half_even('req_mean * 0.5 + clean_rate * 0.35 + dup_free * 0.15')} >= 60 THEN 'C'
            ELSE 'D' END AS quality_grade
FROM rates
""").replace("\n, completeness AS", ",\ncompleteness AS")


def _body(query: str) -> str:
    """The final SELECT of a composed query (after the shared chain)."""
    return query.split(CHAIN.strip(), 1)[1].strip()


KEY_FINDINGS = _with(f"""
SELECT * FROM (
  SELECT 'peak_quarter' AS finding, filing_quarter AS label, capital_raised_bn AS metric_1,
         CAST(total_filings AS DOUBLE) AS metric_2
  FROM ({_body(FUNDRAISING_BY_QUARTER)}) ORDER BY total_filings DESC, filing_quarter LIMIT 1)
UNION ALL SELECT * FROM (
  SELECT 'largest_asset_class', coalesce(asset_class_group, '') || ' / ' || coalesce(fund_type, ''),
         total_capital_bn, CAST(fund_count AS DOUBLE)
  FROM ({_body(CAPITAL_BY_ASSET_CLASS)}) LIMIT 1)
UNION ALL SELECT * FROM (
  SELECT 'dominant_exemption', federal_exemption, share_of_filings_pct, CAST(filing_count AS DOUBLE)
  FROM ({_body(EXEMPTION_BREAKDOWN)}) LIMIT 1)
UNION ALL SELECT * FROM (
  SELECT 'capital_concentration', fund_size_bucket, pct_of_capital, pct_of_funds
  FROM ({_body(FUND_SIZE_DISTRIBUTION)}) LIMIT 1)
""")

PROFILE_DISTRIBUTION = _with("""
SELECT dimension, value, row_count FROM (
  SELECT 'fund_type' AS dimension, fund_type AS value, CAST(count(*) AS BIGINT) AS row_count, 0 AS o
  FROM raw WHERE fund_type IS NOT NULL GROUP BY fund_type
  UNION ALL
  SELECT 'filing_year', filing_year, CAST(count(*) AS BIGINT), 1 FROM raw WHERE filing_year IS NOT NULL GROUP BY filing_year
) ORDER BY o, CASE WHEN o = 0 THEN -row_count ELSE 0 END, value
""")


def _industry(x: str) -> str:
    from fundscope.functions.lookups import INDUSTRY_KEYWORDS

    cases = " ".join(f"WHEN contains(lower({x}), '{k.lower()}') THEN '{g}'" for k, g in INDUSTRY_KEYWORDS)
    return f"CASE WHEN {x} IS NULL OR {x} = '' THEN 'Unclassified' {cases} ELSE 'Other' END"


def _pad(x: str) -> str:
    return f"CASE WHEN length({x}) < 10 THEN lpad({x}, 10, '0') ELSE {x} END"


MAP_INDUSTRY = f"""
SELECT cik, sicDescription, {_industry('sicDescription')} AS industry_group
FROM (SELECT DISTINCT * FROM issuer_docs)
"""

_ENRICHED = f"""
docs AS (
  SELECT cik_padded, stateOfIncorporation AS doc_state, sic, sicDescription AS sic_description FROM (
    SELECT {_pad('cik')} AS cik_padded, stateOfIncorporation, sic, sicDescription,
           row_number() OVER (PARTITION BY {_pad('cik')}
                              ORDER BY fetched_at DESC, stateOfIncorporation DESC NULLS LAST,
                                       sic DESC NULLS LAST, sicDescription DESC NULLS LAST) AS rn
    FROM issuer_docs WHERE cik IS NOT NULL) WHERE rn = 1),
filings AS (SELECT DISTINCT row_id, cik, accession_number, state_of_incorporation FROM raw),
enriched AS (
  SELECT f.row_id, {_pad('f.cik')} AS cik_padded,
         CASE WHEN d.doc_state IS NOT NULL AND d.doc_state <> '' THEN d.doc_state ELSE f.state_of_incorporation END
           AS state_of_incorporation,
         d.sic, d.sic_description,
         CASE WHEN d.cik_padded IS NOT NULL THEN {_industry('d.sic_description')} END AS industry_group
  FROM filings f LEFT JOIN docs d
    ON f.cik IS NOT NULL AND f.accession_number IS NOT NULL AND {_pad('f.cik')} = d.cik_padded)
"""

ENRICH_ISSUER_DETAILS = _with(f""", {_ENRICHED.strip()}
SELECT row_id, cik_padded, state_of_incorporation, sic, sic_description, industry_group FROM enriched
""").replace("\n, docs AS", ",\ndocs AS")

FILINGS_BY_INDUSTRY = _with(f""", {_ENRICHED.strip()}
SELECT industry_group, CAST(count(*) AS BIGINT) AS filing_count, CAST(count(DISTINCT cik_padded) AS BIGINT) AS issuer_count,
       {_half_up('(CAST(count(*) AS DOUBLE) * 100.0) / NULLIF(CAST((SELECT count(*) FROM enriched) AS DOUBLE), 0)')} AS pct_of_filings
FROM enriched GROUP BY industry_group ORDER BY filing_count DESC, industry_group NULLS FIRST
""").replace("\n, docs AS", ",\ndocs AS")

_OFFERINGS = f"""
once AS (
  SELECT DISTINCT ON (id) id, {_pad('cik')} AS cik, issuer_name_clean, issuer_name, filing_date, form_type, total_offering_amount, amount_sold
  FROM form_d),
begun AS (
  SELECT *, form_type IS DISTINCT FROM 'D/A' OR cik IS NULL
            OR row_number() OVER (PARTITION BY cik, issuer_name_clean ORDER BY filing_date, id) = 1 AS begins FROM once),
numbered AS (
  SELECT *, CASE WHEN cik IS NULL THEN id ELSE sum(CAST(begins AS INT)) OVER (
            PARTITION BY cik, issuer_name_clean ORDER BY filing_date, id ROWS UNBOUNDED PRECEDING) END AS offering FROM begun),
offerings AS (
  SELECT first(id ORDER BY filing_date, id) AS offering_id, cik, issuer_name_clean,
         min(filing_date) AS first_filing_date, max(filing_date) AS last_filing_date, count(*) - 1 AS amendment_count,
         first(total_offering_amount ORDER BY filing_date, id) AS initial_offering_amount,
         last(total_offering_amount ORDER BY filing_date, id) FILTER (total_offering_amount IS NOT NULL) AS current_offering_amount,
         last(amount_sold ORDER BY filing_date, id) FILTER (amount_sold IS NOT NULL) AS current_amount_sold
  FROM numbered GROUP BY cik, issuer_name_clean, offering)
"""

CURRENT_OFFERINGS = _with(f""", {_OFFERINGS.strip()}
SELECT * FROM offerings
""")

_PROFILES = f"""
{_OFFERINGS.strip()},
industries AS (
  SELECT {_pad('cik')} AS cik, {_industry('last(sicDescription ORDER BY fetched_at, sicDescription NULLS FIRST)')} AS industry_group
  FROM issuer_docs WHERE cik IS NOT NULL GROUP BY {_pad('cik')}),
histories AS (
  SELECT cik, last(issuer_name ORDER BY filing_date, id) FILTER (issuer_name <> '') AS issuer_name,
         count(DISTINCT issuer_name_clean) AS name_count, count(*) AS filing_count,
         min(filing_date) AS first_filing_date, max(filing_date) AS last_filing_date
  FROM once WHERE cik IS NOT NULL GROUP BY cik),
capitals AS (
  SELECT cik, count(*) AS offering_count, CAST(sum(current_offering_amount) AS DECIMAL(30,2)) AS current_capital
  FROM offerings WHERE cik IS NOT NULL GROUP BY cik),
profiles AS (SELECT * FROM histories JOIN capitals USING (cik) LEFT JOIN industries USING (cik))
"""

ISSUER_PROFILES = _with(f""", {_PROFILES.strip()}
SELECT * FROM profiles
""")

CAPITAL_CONCENTRATION_CURVE = _with(f""", {_PROFILES.strip()},
ranked AS (
  SELECT row_number() OVER (ORDER BY current_capital DESC) AS place, count(*) OVER () AS m,
         sum(current_capital) OVER (ORDER BY current_capital DESC ROWS UNBOUNDED PRECEDING) AS held, sum(current_capital) OVER () AS all_held
  FROM (SELECT current_capital FROM profiles WHERE current_capital > 0))
SELECT CAST(p AS INT) AS top_pct, place AS issuer_count, {_bn('held')} AS capital_bn, {_share('held', 'all_held')} AS pct_of_capital
FROM ranked JOIN range(1, 101) AS t(p) ON place = (m * p + 99) // 100 ORDER BY top_pct
""")

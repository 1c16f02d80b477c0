"""Jobs follow the landed files; written outputs read back; odd amounts don't stop a run."""

import os

import pytest
from pyspark.sql import functions as F

from fundscope.functions.numeric import half_up
from fundscope.operators import serving
from fundscope.plans import jobs, reports, stages
from fundscope.sources import search_pages
from fundscope.sources.filings import RAW_FILINGS_SCHEMA, read_csv_report, read_raw_filings


def raw_rows(start, n, **values):
    return [{"row_id": i, "producer": "test", "issuer_name": f"Fund {i} LP", "filing_date": "2024-03-15",
             "fund_type": "Hedge Fund", "federal_exemption": "506(b)", "total_offering_amount": "1000000",
             "amount_sold": "500000", "num_investors": "12", **values} for i in range(start, start + n)]


def write_raw(spark, folder, rows):
    spark.createDataFrame(rows, RAW_FILINGS_SCHEMA).coalesce(1).write.option("compression", "none").parquet(f"{folder}/raw_filings.parquet/day=1")


def test_a_file_changed_in_place_changes_the_answer(spark, tmp_path):
    folder = str(tmp_path / "tables")
    write_raw(spark, folder, raw_rows(1, 40))
    assert jobs.fundraising_by_quarter(spark, folder).first().capital_raised_bn == 0.04
    part = next((tmp_path / "tables/raw_filings.parquet/day=1").glob("part-*.parquet"))
    before = part.stat()
    changed = part.read_bytes().replace(b"1000000", b"9000000")
    part.write_bytes(changed)
    part.with_name(f".{part.name}.crc").unlink(missing_ok=True)
    os.utime(part, ns=(before.st_atime_ns, before.st_mtime_ns))
    assert len(changed) == before.st_size
    assert jobs.fundraising_by_quarter(spark, folder).first().capital_raised_bn == 0.36


def test_full_flow_writes_all_rows_in_several_files_and_they_read_back(spark, tmp_path):
    rows = raw_rows(1, 300) + raw_rows(400, 1, total_offering_amount="1e30") + raw_rows(500, 1, issuer_name="  ")
    folder = str(tmp_path / "tables")
    for k in range(0, len(rows), 100):
        spark.createDataFrame(rows[k:k + 100], RAW_FILINGS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/raw_filings.parquet")
    root = str(tmp_path / "out")
    manifest = stages.run_full_flow(read_raw_filings(spark, f"{folder}/raw_filings.parquet"), root, "2026-12-31").collect()
    counts = {r.output_name: r.row_count for r in manifest}
    assert len(manifest) == 21 and counts["form_d"] == counts["clean_filings"] == 302
    form_d = stages.read_form_d(spark, f"{root}/form_d")
    assert form_d.where("id = 400 AND total_offering_amount IS NULL").count() == 1
    unfit = spark.read.option("header", True).csv(f"{root}/reports/unfit_amounts").collect()
    assert {r.column_name: r.unfit for r in unfit} == {"total_offering_amount": "1", "amount_sold": "0"}
    extract = reports.master_extract(form_d)
    back = read_csv_report(spark, f"{root}/reports/master_extract", extract.schema)
    assert sorted(map(str, back.collect())) == sorted(map(str, extract.collect()))
    assert counts["master_extract"] == extract.count()
    for name in ("cleaning_summary", "verify_load"):
        assert spark.read.option("header", True).csv(f"{root}/reports/{name}").count() > 0


@pytest.mark.parametrize("value, digits, want", [(145_000 / 1e6, 2, 0.15), (0.0055 * 100, 1, 0.6), (0.004, 2, 0.0), (2.5, 0, 3.0), (-0.145, 2, -0.15)])
def test_ties_round_up(spark, value, digits, want):
    assert spark.range(1).select(half_up(F.lit(value), digits).alias("x")).first().x == want


def test_text_after_the_object_is_unparseable(spark):
    good = '{"took": 1, "hits": {"total": {"value": 1}, "hits": [{"_id": "a", "_source": {"adsh": "1"}}]}}'
    bodies = [good, f" {good}\n", f"{good} trailing", f"{good},{good}", "[1]", "{}", good[:40], None]
    pages = spark.createDataFrame([(k, k, 0, 200, b) for k, b in enumerate(bodies)], "page_id long, search_id long, page_from long, http_status int, body string")
    reasons = {r.page_id: r.reason for r in search_pages.classify_pages(pages).collect()}
    assert reasons == {0: None, 1: None, 2: "unparseable", 3: "unparseable", 4: "unparseable", 5: "no_hits", 6: "unparseable", 7: "unparseable"}


def test_reports_write_only_the_columns_they_read(spark, sf0001):
    import pyarrow.parquet as pq

    from fundscope.plans import jobs

    files = jobs.exemption_breakdown(spark, sf0001).inputFiles()
    assert files and set(pq.read_schema(files[0].removeprefix("file://")).names) == {
        "_row_position", "row_id", "issuer_name", "issuer_name_clean", "filing_quarter", "federal_exemption", "total_offering_amount",
        "amount_sold", "num_investors", "fund_type"}

"""Files in and out, against values written by hand."""

import json

from fundscope.operators import ingest
from fundscope.sources import sinks
from fundscope.sources.filings import RAW_FILINGS_SCHEMA, read_filings_csv, write_csv


def test_read_filings_csv(spark, tmp_path):
    (tmp_path / "landed.csv").write_text(
        'row_id,issuer_name,total_offering_amount,note\n'
        '1,"Alder, ""A"" Fund\nLP", 1000 ,x\n'
        '2,nan,NULL,\n'
        '3,Nan,n/a,é\n', encoding="utf-8")
    rows = read_filings_csv(spark, str(tmp_path / "landed.csv")).orderBy("row_id").collect()
    assert [(r.row_id, r.issuer_name, r.total_offering_amount, r.note, r.cik) for r in rows] == [
        (1, 'Alder, "A" Fund\nLP', " 1000 ", "x", None), (2, None, None, None, None), (3, "Nan", None, "é", None)]


def test_write_csv_replaces_and_reads_back(spark, tmp_path):
    path = str(tmp_path / "out")
    values = [' padded ', 'a,b', 'say "so"', 'two\nlines', None]
    schema = "row_id long, issuer_name string"
    write_csv(spark.createDataFrame([(9, "old")], schema), path)
    write_csv(spark.createDataFrame(list(enumerate(values)), schema), path)
    back = read_filings_csv(spark, path)
    assert {r.row_id: r.issuer_name for r in back.collect()} == dict(enumerate(values))
    assert set(RAW_FILINGS_SCHEMA.fieldNames()) <= set(back.columns)


def test_partitions_are_written_without_sorting_whole_rows(spark, tmp_path):
    before = spark.conf.get(sinks.OPEN_PARTITIONS_CONF)
    rows = spark.range(0, 1000, 1, 2).selectExpr("id", "2000 + id % 70 AS year")
    sinks.write_table(rows, str(tmp_path / "table"), partition_by=("year",))
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    written = spark._jsparkSession.sharedState().statusStore().executionsList().last().physicalPlanDescription()
    assert "InsertIntoHadoopFsRelationCommand" in written and "Sort" not in written
    assert spark.conf.get(sinks.OPEN_PARTITIONS_CONF) == before
    back = spark.read.parquet(str(tmp_path / "table"))
    assert sorted((r.id, r.year) for r in back.collect()) == [(k, 2000 + k % 70) for k in range(1000)]


def test_scorecard_is_one_json_object(spark, tmp_path):
    path = tmp_path / "scorecard"
    row = (10, 99.5, 80.0, 95.0, 91.2, "A")
    sinks.write_scorecard_json(spark.createDataFrame([row], sinks.SCORECARD_SCHEMA), str(path))
    text = "".join(part.read_text() for part in path.glob("part-*"))
    assert json.loads(text) == dict(zip(sinks.SCORECARD_SCHEMA.fieldNames(), row))
    assert tuple(sinks.read_scorecard_json(spark, str(path)).first()) == row


def test_flatten_hits(spark):
    schema = ("search_id long, hit_index long, adsh string, ciks array<string>, inc_states array<string>, biz_locations array<string>, "
              "file_date string, period_ending string, form string, file_type string")
    hits = [(1, 0, "a-1", ["0005000001", "0005000002"], ["DE", "NY"], ["Tarnby, DE"], "2026-08-17", "2026-06-30", None, "D/A"),
            (1, 1, None, [], None, [], None, None, None, None)]
    rows = ingest.flatten_hits(spark.createDataFrame(hits, schema)).orderBy("hit_index").collect()
    assert [tuple(r) for r in rows] == [
        (1, 0, "a-1", "0005000001", "DE", "Tarnby, DE", "2026-08-17", "2026-06-30", "D/A"),
        (1, 1, None, None, None, None, None, None, "D")]

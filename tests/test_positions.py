"""Decisions that compare rows with each other shuffle the columns they need, not whole rows."""

import re

import pytest

from fundscope.operators import changes, cleaning, ranks, seeding
from fundscope.plans import stages


@pytest.fixture
def large_joins(spark):
    """Joins planned as for large tables."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def shuffled(spark, df):
    """The columns that pass a shuffle."""
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return set(re.findall(r"(\w+)#\d+", " ".join(re.findall(r"\) Exchange\nInput \[\d+\]: \[([^\]]*)\]", plan))))


def test_duplicates_are_flagged_without_shuffling_whole_rows(spark, large_joins):
    rows = spark.range(0, 100_000, 1, 5).selectExpr("id AS row_id", "id % 30011 AS k", "concat('text ', id) AS payload")
    out = cleaning.flag_duplicates(rows, keys=("k",))
    assert "k" in shuffled(spark, out) and "payload" not in shuffled(spark, out)
    assert out.where("is_duplicate = (row_id < 30011)").count() == 0 and out.count() == 100_000


def test_a_copy_is_brought_up_to_date_without_shuffling_whole_rows(spark, large_joins):
    table = "CAST(CAST(id AS STRING) AS BIGINT) AS id", "IF(id % 1000 = 7, NULL, 'a') AS x", "CAST(NULL AS STRING) AS y", "false AS is_duplicate", "'Clean' AS quality_tier"
    old = changes.one_row_per_id(spark.range(0, 50_000, 1, 3).selectExpr(*table))
    assert "id" in shuffled(spark, old) and "x" not in shuffled(spark, old)
    moved = spark.range(10, 50_010, 1, 4).selectExpr(*table).selectExpr("id", "IF(id = 500, y, x) AS x", "IF(id = 500, x, y) AS y", "is_duplicate", "quality_tier")
    found = changes.table_changes(old, moved)
    kinds = {r.change: r["count"] for r in found.groupBy("change").count().collect()}
    assert kinds == {"added": 10, "removed": 10, "changed": 1}
    assert found.where("change = 'changed'").first().changed_columns == ["x", "y"]
    current = changes.apply_changes(old, found)
    assert current.exceptAll(moved).count() == moved.exceptAll(current).count() == 0


def test_seeding_sorts_only_ids_and_names(spark, monkeypatch):
    sorted_columns, write = [], ranks.materialise
    monkeypatch.setattr(ranks, "materialise", lambda df, name: sorted_columns.append(df.columns) or write(df, name))
    raw = spark.range(200).selectExpr("id AS row_id", "'n' AS issuer_name", "'1' AS total_offering_amount", "'1' AS num_investors", "'x' AS federal_exemption")
    assert seeding.inject_quality_issues(raw).count() == 200
    assert sorted_columns == [["row_id", "issuer_name", "_place"]]


def test_publishing_writes_rows_where_they_are_read(spark, tmp_path):
    flagged = spark.range(0, 300, 1, 3).selectExpr("id AS row_id", "DATE'2024-03-15' AS filing_date", "2024 AS filing_year", "'Clean' AS quality_tier",
                                                   "1D AS total_offering_amount", "1D AS amount_sold")
    form_d, _ = stages.publish_form_d(flagged, str(tmp_path))
    files = form_d.inputFiles()
    assert form_d.count() == 300 and len(files) == 3 and all(".zstd." in f for f in files)

"""The stream's table equals a batch ingest, whatever later copies bring."""

import datetime as dt
import json

import pytest

from fundscope.operators import ingest
from fundscope.sources import search_pages
from fundscope.streaming.ingest_stream import SEARCH_PAGES_SCHEMA, PageBatchWriter, read_stream_output


def page(page_id, search_id, names, status=200):
    hits = [{"_id": str(k), "_source": {"adsh": f"{search_id}-{k}", "display_names": [f"{n}  (CIK 0005000123)"], "file_date": "2024-03-01"}}
            for k, n in enumerate(names)]
    body = json.dumps({"took": 1, "hits": {"total": {"value": len(hits)}, "hits": hits}})
    return (page_id, search_id, "2024-03-01", "2024-03-31", 0, dt.datetime(2024, 4, 1, 0, page_id), status, body)


def test_a_later_copy_replaces_or_removes_hits(spark, tmp_path):
    batches = [[page(1, 7, ["bad"], status=500)], [page(2, 7, ["A Fund", "B Fund"]), page(3, 8, ["C Fund"])], [page(4, 7, [])],
               [page(5, 8, ["D Fund", "E Fund"])]]
    writer, landed = PageBatchWriter(str(tmp_path)), []
    for k, rows in enumerate(batches):
        landed += rows
        for _ in range(2):  # a restart repeats a batch
            writer(spark.createDataFrame(rows, SEARCH_PAGES_SCHEMA), k)
        if k:
            pages = spark.createDataFrame(landed, SEARCH_PAGES_SCHEMA)
            want = ingest.ingest_hits(search_pages.read_search_hits(pages), ingest.DEFAULT_SEED)
            got = read_stream_output(spark, str(tmp_path))
            assert sorted(map(str, got.collect())) == sorted(map(str, want.select(*got.columns).collect()))
    assert got.count() == 2


def test_a_store_that_cannot_be_read_stops_the_batch(spark, tmp_path):
    writer = PageBatchWriter(str(tmp_path))
    writer(spark.createDataFrame([page(1, 7, ["A Fund"])], SEARCH_PAGES_SCHEMA), 0)
    part = next((tmp_path / "page_store").rglob("batch_id=0/part-*.parquet"))
    part.write_bytes(b"broken on purpose for this test")
    with pytest.raises(Exception):
        writer(spark.createDataFrame([page(2, 7, ["B Fund"])], SEARCH_PAGES_SCHEMA), 1)

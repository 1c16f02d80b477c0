"""Search-page reading, quarantine, ingest and the incremental stream, on pages built here.

The page bodies below are made up for the tests.
"""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from fundscope.operators import ingest
from fundscope.sources import search_pages
from fundscope.streaming.ingest_stream import SEARCH_PAGES_SCHEMA, read_stream_output, start_page_stream

T0 = dt.datetime(2026, 9, 1, 6, 0, 0)


def hit(n, **extra):
    src = {"adsh": f"000{n:07d}-26-000001", "ciks": [f"{5000000 + n:010d}"],
           "display_names": [f"Issuer {n} Fund LP -  (CIK {5000000 + n:010d})"], "file_date": "2026-08-17",
           "form": "D", "inc_states": ["DE"], "biz_locations": ["Tarnby, DE"], "items": ["06B"]}
    src.update(extra)
    return {"_id": str(n), "_source": src}


def body(hits):
    return json.dumps({"took": 1, "hits": {"total": {"value": len(hits)}, "hits": hits}})


def pages_rows():
    rows = []
    pid = 0

    def add(search_id, page_from, minutes, status, text):
        nonlocal pid
        pid += 1
        rows.append((pid, search_id, "2026-08-01", "2026-08-31", page_from, T0 + dt.timedelta(minutes=minutes), status, text))

    # run 1: pages 0, 100, 200 with a failed first fetch of page 0 and a later re-fetch of page 100
    add(1, 0, 0, 503, "")
    add(1, 0, 5, 200, body([hit(i) for i in range(100)]))
    add(1, 100, 1, 200, body([hit(1000 + i) for i in range(100)]))
    add(1, 100, 90, 200, body([hit(2000 + i) for i in range(100)]))
    add(1, 200, 2, 200, body([hit(3000 + i) for i in range(40)]))
    # run 2: page 100 is missing, so page 200 is not taken; a truncated body is quarantined
    add(2, 0, 3, 200, body([hit(4000 + i, form=None, file_type="D/A", display_names=[]) for i in range(100)]))
    add(2, 200, 4, 200, body([hit(5000 + i) for i in range(100)]))
    add(2, 300, 4, 200, '{"took":1,"hits":{"hi')
    # run 3: page 100 has an empty hit list, which stops the run; a body without hits.hits
    add(3, 0, 6, 200, body([hit(6000 + i, items=["04.1", "3C"]) for i in range(100)]))
    add(3, 100, 7, 200, body([]))
    add(3, 200, 8, 200, body([hit(7000 + i) for i in range(100)]))
    add(3, 300, 9, 200, '{"took": 3}')
    # run 4: more hits than the cap (cap set to 250 in the tests)
    for k in range(4):
        add(4, 100 * k, 10 + k, 200, body([hit(8000 + 100 * k + i) for i in range(100)]))
    return rows


def make_pages(spark):
    return spark.createDataFrame(pages_rows(), SEARCH_PAGES_SCHEMA)


def expected_hits(max_results):
    """Brute force over the same rows: latest good copy per page, contiguous offsets, cap."""
    good = {}
    for pid, sid, _, _, pf, at, status, text in pages_rows():
        try:
            obj = json.loads(text)
        except ValueError:
            continue
        if status != 200 or not isinstance(obj, dict) or not isinstance(obj.get("hits", {}).get("hits"), list):
            continue
        if pf < max_results and ((sid, pf) not in good or good[(sid, pf)][0] < at):
            good[(sid, pf)] = (at, obj["hits"]["hits"])
    out = {}
    for sid in sorted({k[0] for k in good}):
        offset = 0
        while (sid, offset) in good and good[(sid, offset)][1] and offset < max_results:
            for pos, h in enumerate(good[(sid, offset)][1]):
                if offset + pos < max_results:
                    out[(sid, offset + pos)] = h["_source"]
            offset += 100
    return out


def test_read_search_hits_matches_brute_force(spark):
    got = {(r.search_id, r.hit_index): r.adsh for r in search_pages.read_search_hits(make_pages(spark), 250).collect()}
    want = {k: v["adsh"] for k, v in expected_hits(250).items()}
    assert got == want


def test_offsets_between_pages_are_ignored(spark, tmp_path):
    full = [body([hit(100 * k + i) for i in range(100)]) for k in range(3)]
    rows = [(k, 1, "2026-08-01", "2026-08-31", offset, T0, 200, full[k]) for k, offset in enumerate((0, 50, 100))]
    pages = spark.createDataFrame(rows, SEARCH_PAGES_SCHEMA)
    want = {i: f"000{i if i < 100 else 100 + i:07d}-26-000001" for i in range(200)}
    assert {r.hit_index: r.adsh for r in search_pages.read_search_hits(pages).collect()} == want
    run = search_pages.search_run_coverage(pages).first()
    assert (run.taken_hits, run.missing_offsets) == (200, [])
    pages.write.parquet(str(tmp_path / "landing"))
    start_page_stream(spark, str(tmp_path / "landing"), str(tmp_path / "out")).awaitTermination()
    assert {r.row_id - 10000: r.accession_number for r in read_stream_output(spark, str(tmp_path / "out")).collect()} == want


def test_ingested_dates_have_two_digit_months(spark):
    rows = [(1, 1, "2026-08-01", "2026-08-31", 0, T0, 200, body([hit(1), hit(2, file_date="2026-8-7"), hit(3, file_date=None)]))]
    got = ingest.ingest_hits(search_pages.read_search_hits(spark.createDataFrame(rows, SEARCH_PAGES_SCHEMA))).orderBy("row_id").collect()
    assert [r.filing_date for r in got] == [dt.date(2026, 8, 17), None, None]


def test_quarantine_reasons(spark):
    q = {r.page_id: r.reason for r in search_pages.quarantine_pages(make_pages(spark)).collect()}
    assert sorted(q.values()) == ["no_hits", "status", "unparseable"]


def test_run_coverage(spark):
    runs = {r.search_id: r for r in search_pages.search_run_coverage(make_pages(spark), 250).collect()}
    taken = {}
    for run, _ in expected_hits(250):
        taken[run] = taken.get(run, 0) + 1
    assert {k: r.taken_hits for k, r in runs.items()} == taken
    assert [(r.reported_hits, r.expected_hits, r.missing_offsets) for _, r in sorted(runs.items())] == [(100, 100, [])] * 4
    # 250 hits reported and one of three pages truncated; a run whose only page failed; one without hits.
    full = json.dumps({"hits": {"total": {"value": 250}, "hits": [hit(i) for i in range(100)]}})
    rows = [(1, 5, "2026-08-01", "2026-08-31", 0, T0, 200, full), (2, 5, "2026-08-01", "2026-08-31", 100, T0, 200, full[:500]),
            (3, 5, "2026-07-01", "2026-08-31", 200, T0, 200, full), (4, 6, "2026-08-01", "2026-08-31", 0, T0, 503, ""),
            (5, 7, "2026-08-01", "2026-08-31", 0, T0, 200, body([]))]
    got = search_pages.search_run_coverage(spark.createDataFrame(rows, SEARCH_PAGES_SCHEMA)).orderBy("search_id").collect()
    assert [tuple(r) for r in got] == [(5, "2026-07-01", "2026-08-31", 250, 250, 100, [100]), (6, "2026-08-01", "2026-08-31", None, None, 0, [0]),
                                       (7, "2026-08-01", "2026-08-31", 0, 0, 0, [])]


def test_ingest_fields(spark):
    rows = ingest.ingest_hits(search_pages.read_search_hits(make_pages(spark), 250)).collect()
    by_id = {r.row_id: r for r in rows}
    assert 20000 not in by_id  # run 2's hits have no display name and are dropped
    r = by_id[30000]
    assert (r.issuer_name, r.federal_exemption, r.form_type, r.filing_quarter) == ("Issuer 6000 Fund LP", "3C Fund", "D", "2026Q3")
    assert all(1e5 <= x.total_offering_amount <= 5e9 and x.amount_sold <= x.total_offering_amount for x in rows)
    again = {x.row_id: x.total_offering_amount for x in
             ingest.ingest_hits(search_pages.read_search_hits(make_pages(spark).repartition(3), 250)).collect()}
    assert again == {x.row_id: x.total_offering_amount for x in rows}


def test_stream_restart_equals_batch(spark, tmp_path):
    landing = tmp_path / "landing"
    rows = sorted(pages_rows(), key=lambda r: r[5])
    schema = SEARCH_PAGES_SCHEMA
    root = str(tmp_path / "out")

    def land(part, chunk):
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("overwrite").parquet(str(landing / f"part{part}"))

    land(0, rows[:7])
    q = start_page_stream(spark, str(landing) + "/*", root)
    q.awaitTermination()
    land(1, rows[7:14])
    land(2, rows[14:])
    q = start_page_stream(spark, str(landing) + "/*", root)  # restart from the saved progress
    q.awaitTermination()
    got = {r.row_id: r.accession_number for r in read_stream_output(spark, root).collect()}
    batch = ingest.ingest_hits(search_pages.read_search_hits(make_pages(spark)))
    assert got == {r.row_id: r.accession_number for r in batch.collect()}
    assert len(got) == read_stream_output(spark, root).count()


def test_latest_copy_of_a_page_fetched_many_times(spark):
    # One page re-fetched 300 times across partitions; the two latest copies share fetched_at and
    # the larger page_id wins the tie.
    rows = []
    for k in range(300):
        rows.append((k + 1, 9, "2026-08-01", "2026-08-31", 0, T0 + dt.timedelta(minutes=k % 250), 200,
                     body([hit(9000 + k)])))
    rows.append((1000, 9, "2026-08-01", "2026-08-31", 0, T0 + dt.timedelta(minutes=249), 200, body([hit(9999)])))
    rows.append((1001, 9, "2026-08-01", "2026-08-31", 100, T0, 200, body([hit(9500), hit(9501)])))
    pages = spark.createDataFrame(rows, SEARCH_PAGES_SCHEMA).repartition(7)
    taken = search_pages.taken_pages(pages).select("page_from", "page_id").orderBy("page_from").collect()
    assert [(r.page_from, r.page_id) for r in taken] == [(0, 1000), (100, 1001)]
    hits = search_pages.read_search_hits(pages).orderBy("hit_index").collect()
    assert [(r.hit_index, r.adsh) for r in hits] == [(0, hit(9999)["_source"]["adsh"]), (100, hit(9500)["_source"]["adsh"]),
                                                     (101, hit(9501)["_source"]["adsh"])]

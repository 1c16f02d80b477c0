"""Crawl sessions equal a plain pass over all fetches, whatever order the pages land in."""

import datetime as dt
import json
import random

from fundscope.streaming.fetch_sessions import GAP, FetchSpanWriter, fetch_sessions, fetch_spans, stream_fetch_sessions
from fundscope.streaming.ingest_stream import SEARCH_PAGES_SCHEMA

START = dt.datetime(2024, 4, 1)


def page(page_id, search_id, minute, page_from=0, hits=100, total=250, status=200):
    body = json.dumps({"took": 1, "hits": {"total": {"value": total}, "hits": [{"_id": str(k)} for k in range(hits)]}})
    return (page_id, search_id, "2024-03-01", "2024-03-31", page_from, START + dt.timedelta(minutes=minute), status, body)


def plain_sessions(pages):
    newest, rows = max(p[5] for p in pages), []
    for run in {p[1] for p in pages}:
        sessions = []
        for p in sorted((p for p in pages if p[1] == run), key=lambda p: p[5]):
            if not sessions or p[5] - sessions[-1][-1][5] > GAP:
                sessions.append([])
            sessions[-1].append(p)
        reached, expected = 0, None
        for number, fetched in enumerate(sessions, 1):
            for p in fetched:
                if p[6] == 200:
                    found = json.loads(p[7])["hits"]
                    reached = max(reached, min(p[4] + len(found["hits"]), 5000))
                    expected = max(expected or 0, min(found["total"]["value"], 5000))
            last = fetched[-1][5]
            stalled = number == len(sessions) and (expected is None or reached < expected) and newest - last > GAP
            rows.append((run, number, fetched[0][5], last, len(fetched), sum(p[6] != 200 for p in fetched), reached, expected, stalled))
    return sorted(rows)


def collected(sessions):
    return sorted(tuple(row) for row in sessions.collect())


def test_pages_in_any_order_and_restarts_give_the_sessions_of_all(spark, tmp_path):
    rng = random.Random(5)
    pages = [page(k, rng.choice([1, 1, 1, 2, 3, 4]), rng.randrange(3000), 100 * rng.randrange(3), rng.choice([0, 50, 100]), status=rng.choice([200, 200, 503]))
             for k in range(160)]
    landed, root = tmp_path / "landed", str(tmp_path / "out")
    for part in range(4):
        spark.createDataFrame(pages[part::4], SEARCH_PAGES_SCHEMA).coalesce(1).write.mode("append").parquet(str(landed))
        if part in (1, 3):  # the second call goes on after the first one's files
            so_far = [p for k, p in enumerate(pages) if k % 4 <= part]
            got = collected(stream_fetch_sessions(spark, str(landed), root, max_files_per_trigger=1))
            assert got == plain_sessions(so_far)
    FetchSpanWriter(root)(spark.createDataFrame(pages[3::4], SEARCH_PAGES_SCHEMA), 3)  # a repeated batch
    again = fetch_sessions(spark.read.parquet(f"{root}/fetch_spans"))
    assert sum(row.fetches for row in again.collect()) == len(pages)


def test_pauses_at_the_limit_stalled_runs_and_odd_rows(spark):
    pages = [page(1, 1, 0), page(2, 1, 60, 100), page(3, 1, 121, 200, 50),  # an hour's pause stays in the session, 61 minutes don't
             page(4, 2, 0), page(5, 2, 1, 100, status=429),  # stopped at its second page
             page(6, 3, 0, status=500), page(7, 4, 300)]  # never told its total; still going on
    odd = [(8, None, None, None, 0, START, 200, "{}"), (9, 5, None, None, 0, None, 200, "{}")]
    got = collected(fetch_sessions(fetch_spans(spark.createDataFrame(pages + odd, SEARCH_PAGES_SCHEMA))))
    assert got == plain_sessions(pages)
    assert [(row[0], row[1], row[-1]) for row in got] == [(1, 1, False), (1, 2, False), (2, 1, True), (3, 1, True), (4, 1, False)]
    assert collected(fetch_sessions(fetch_spans(spark.createDataFrame([], SEARCH_PAGES_SCHEMA)))) == []

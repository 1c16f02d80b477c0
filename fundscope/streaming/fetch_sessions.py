"""Crawl sessions of search runs, kept current as result pages land.

A session is a run's fetches with no pause longer than ``gap`` between them. Fetches are first summed up by run
and span of one ``gap``: two fetches in one span always share a session, so these sums are all that sessions
need. Each micro-batch writes its own sums, in a partition that a repeated batch replaces; late pages simply add
theirs. So the sessions equal those of all landed pages at once, in whatever order these came, and a run
that is fetched very often costs one row for each span and batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundscope.plans.jobs import run_root, table_path
from fundscope.sources import search_pages
from fundscope.streaming.ingest_stream import overwrite_partitions, read_page_stream

GAP = dt.timedelta(hours=1)

SPAN_SCHEMA = ("search_id bigint, span bigint, first_fetch timestamp, last_fetch timestamp, fetches bigint, failed_fetches bigint, "
               "reached_hits bigint, reported_hits bigint")


def fetch_spans(pages: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """Fetches summed up by run and span of one ``gap``. Pages without a run or a fetch time take no part."""
    width = gap // dt.timedelta(microseconds=1)
    good = F.col("reason").isNull()
    fetched = search_pages.classify_pages(pages.where("search_id IS NOT NULL AND fetched_at IS NOT NULL"))
    return (fetched.withColumn("span", F.floor((F.unix_micros("fetched_at") - F.pmod(F.unix_micros("fetched_at"), F.lit(width))) / width))
            .groupBy("search_id", "span")
            .agg(F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch"), F.count("*").alias("fetches"),
                 F.count_if(~good).alias("failed_fetches"),
                 F.max(F.when(good, F.col("page_from") + F.size("hits"))).alias("reached_hits"),
                 F.max(F.when(good, F.col("reported_hits"))).alias("reported_hits")))


def fetch_sessions(spans: DataFrame, gap: dt.timedelta = GAP, max_results: int = search_pages.MAX_RESULTS) -> DataFrame:
    """One row per session: search_id, session (from 1), first_fetch, last_fetch, fetches, failed_fetches, the hits that the
    run has reached and should reach by then, and whether it is stalled.

    A run is stalled by its latest session if it hasn't reached its last hit, or never told how many it has, and
    its last fetch lies more than ``gap`` before the newest of all runs.
    """
    run = Window.partitionBy("search_id")
    merged = spans.groupBy("search_id", "span").agg(
        F.min("first_fetch").alias("first_fetch"), F.max("last_fetch").alias("last_fetch"),
        *[F.sum(c).alias(c) for c in ("fetches", "failed_fetches")], *[F.max(c).alias(c) for c in ("reached_hits", "reported_hits")])
    paused = F.coalesce(F.col("first_fetch") - F.lag("last_fetch").over(run.orderBy("span")) > F.lit(gap), F.lit(True))
    sessions = (merged.withColumn("paused", paused)
                .withColumn("session", F.count_if("paused").over(run.orderBy("span")))
                .groupBy("search_id", "session")
                .agg(F.min("first_fetch").alias("first_fetch"), F.max("last_fetch").alias("last_fetch"),
                     *[F.sum(c).alias(c) for c in ("fetches", "failed_fetches")], *[F.max(c).alias(c) for c in ("reached_hits", "reported_hits")]))
    so_far = run.orderBy("session")
    reached = F.least(F.coalesce(F.max("reached_hits").over(so_far), F.lit(0)), F.lit(max_results)).cast("bigint")
    reported = F.max("reported_hits").over(so_far)
    expected = F.when(reported.isNotNull(), F.least(reported, F.lit(max_results))).cast("bigint")
    newest = spans.agg(F.max("last_fetch")).scalar()
    return (sessions.withColumns({"reached_hits": reached, "expected_hits": expected, "is_latest": F.col("session") == F.max("session").over(run)})
            .withColumn("stalled", F.col("is_latest") & F.coalesce(F.col("reached_hits") < F.col("expected_hits"), F.lit(True))
                        & (newest - F.col("last_fetch") > F.lit(gap)))
            .select("search_id", "session", "first_fetch", "last_fetch", "fetches", "failed_fetches", "reached_hits", "expected_hits", "stalled"))


class FetchSpanWriter:
    """``foreachBatch`` handler that adds a batch's sums to the table of spans."""

    def __init__(self, root: str, gap: dt.timedelta = GAP):
        self.path, self.gap = f"{root.rstrip('/')}/fetch_spans", gap

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(fetch_spans(batch, self.gap).withColumn("batch_id", F.lit(batch_id)), self.path, "batch_id")


def stream_fetch_sessions(spark: SparkSession, source: str, root: str, gap: dt.timedelta = GAP,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the page files that have landed in ``source`` since the last call; return all sessions.

    ``root`` holds the table of spans and the stream's checkpoint; keep to one ``gap`` for each ``root``.
    """
    writer = FetchSpanWriter(root, gap)
    (read_page_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(writer)
     .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint").trigger(availableNow=True).start().awaitTermination())
    return fetch_sessions(spark.read.schema(SPAN_SCHEMA).parquet(writer.path), gap)


def fetch_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed search pages table; return its crawl sessions."""
    return stream_fetch_sessions(spark, table_path(tables_dir, "search_pages"), run_root(spark, tables_dir, "fetch_sessions"))

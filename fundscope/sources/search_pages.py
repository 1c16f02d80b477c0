"""Landed full-text search result pages: declared body schema, good copies, quarantine and hits.

A page copy is good when its status is 200 and its body is a JSON object whose ``hits.hits`` is an
array. Of several good copies of one (search_id, page_from) the latest fetch counts. A run's pages
are taken in offset order 0, 100, 200, ... until the first of these that is missing or has no hits, and
only below the run's cap; pages at offsets in between are ignored. The latest copy of each page is picked by an aggregate that combines on the
map side, so a page fetched very many times never gathers in one task; the per-run windows then
see at most one copy per offset below the cap, a bounded group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

HIT_SOURCE_SCHEMA = T.StructType([
    T.StructField("adsh", T.StringType()),
    T.StructField("ciks", T.ArrayType(T.StringType())),
    T.StructField("display_names", T.ArrayType(T.StringType())),
    T.StructField("file_date", T.StringType()),
    T.StructField("period_ending", T.StringType()),
    T.StructField("form", T.StringType()),
    T.StructField("file_type", T.StringType()),
    T.StructField("inc_states", T.ArrayType(T.StringType())),
    T.StructField("biz_locations", T.ArrayType(T.StringType())),
    T.StructField("items", T.ArrayType(T.StringType())),
])

PAGE_BODY_SCHEMA = T.StructType([
    T.StructField("took", T.LongType()),
    T.StructField("hits", T.StructType([
        T.StructField("total", T.StructType([T.StructField("value", T.LongType())])),
        T.StructField("hits", T.ArrayType(T.StructType([
            T.StructField("_id", T.StringType()),
            T.StructField("_source", HIT_SOURCE_SCHEMA),
        ]))),
    ])),
])

HIT_COLUMNS = [f.name for f in HIT_SOURCE_SCHEMA.fields]
MAX_RESULTS = 5000
PAGE_SIZE = 100


def classify_pages(pages: DataFrame) -> DataFrame:
    """Add ``hits`` (the parsed hit array), ``reported_hits`` (the body's own total) and ``reason`` (NULL for a
    good copy, else 'status', 'unparseable' or 'no_hits', first match wins)."""
    # As the only element of an array, a body with text after its object fails to parse.
    parsed = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), T.ArrayType(PAGE_BODY_SCHEMA))
    is_object = F.json_object_keys(F.col("body")).isNotNull() & (F.size(parsed) == 1)
    found = F.get(parsed, F.lit(0))["hits"]
    with_body = pages.withColumns({"_is_object": is_object, "hits": found["hits"], "reported_hits": found["total"]["value"]})
    reason = (F.when(F.coalesce(F.col("http_status") != 200, F.lit(True)), F.lit("status"))
              .when(~F.coalesce(F.col("_is_object"), F.lit(False)), F.lit("unparseable"))
              .when(F.col("hits").isNull(), F.lit("no_hits")))
    return with_body.withColumn("reason", reason).drop("_is_object")


def quarantine_pages(pages: DataFrame) -> DataFrame:
    """Page copies that cannot be used, with the reason: page_id, search_id, page_from, http_status, reason."""
    return (classify_pages(pages).where(F.col("reason").isNotNull())
            .select("page_id", "search_id", "page_from", "http_status", "reason"))


def _usable_offset(max_results: int, page_size: int) -> Column:
    return (F.col("page_from") >= 0) & (F.col("page_from") < max_results) & (F.col("page_from") % page_size == 0)


def taken_pages(pages: DataFrame, max_results: int = MAX_RESULTS, page_size: int = PAGE_SIZE) -> DataFrame:
    """The latest good copy of each page that a run takes: contiguous non-empty offsets from 0,
    below the cap. Columns: search_id, page_from, page_id, fetched_at, hits."""
    good = classify_pages(pages).where(F.col("reason").isNull() & _usable_offset(max_results, page_size))
    latest = F.max_by(F.struct("page_id", "fetched_at", "hits"), F.struct("fetched_at", "page_id"))
    current = (good.groupBy("search_id", "page_from").agg(latest.alias("_copy"))
               .select("search_id", "page_from", "_copy.page_id", "_copy.fetched_at", "_copy.hits"))
    return current.withColumn("_taken", _is_taken(F.size("hits"), page_size)).where("_taken").drop("_taken")


def _is_taken(hit_count: Column, page_size: int) -> Column:
    """Whether a run (one row per offset) takes a page: all offsets up to it have hits. NULL counts as not landed."""
    run = Window.partitionBy("search_id")
    nonempty = F.coalesce(hit_count > 0, F.lit(False))
    first_empty = F.min(F.when(hit_count == 0, F.col("page_from"))).over(run)
    rank = F.sum(nonempty.cast("int")).over(run.orderBy("page_from").rowsBetween(Window.unboundedPreceding, 0))
    return nonempty & (F.col("page_from") == (rank - 1) * page_size) & (first_empty.isNull() | (F.col("page_from") < first_empty))


def read_search_hits(pages: DataFrame, max_results: int = MAX_RESULTS, page_size: int = PAGE_SIZE) -> DataFrame:
    """One row per taken hit: search_id, hit_index (page offset + position) and the hit's fields."""
    taken = taken_pages(pages, max_results, page_size)
    hits = taken.select("search_id", "page_from", F.posexplode("hits").alias("pos", "hit"))
    return (hits.select("search_id", (F.col("page_from") + F.col("pos")).cast("bigint").alias("hit_index"),
                        *[F.col("hit._source")[c].alias(c) for c in HIT_COLUMNS])
            .where(F.col("hit_index") < max_results))


def search_run_coverage(pages: DataFrame, max_results: int = MAX_RESULTS, page_size: int = PAGE_SIZE) -> DataFrame:
    """One row per search run: its window, hits reported, expected and taken, and the offsets to fetch again.

    An offset is missing if the run should have hits there and its latest good copy has none, or no good copy
    landed. A run without a reported total has to start over, at offset 0.
    """
    good = F.col("reason").isNull()
    usable = good & _usable_offset(max_results, page_size)
    copies = classify_pages(pages).withColumn("hit_count", F.size("hits"))
    offsets = copies.groupBy("search_id", "page_from").agg(
        F.min("search_start").alias("search_start"), F.max("search_end").alias("search_end"),
        F.max(F.when(good, F.col("reported_hits"))).alias("reported_hits"),
        F.max_by("hit_count", F.when(usable, F.struct("fetched_at", "page_id"))).alias("hit_count"))
    taken = F.when(F.col("taken"), F.least("hit_count", F.lit(max_results) - F.col("page_from")))
    runs = offsets.withColumn("taken", _is_taken(F.col("hit_count"), page_size)).groupBy("search_id").agg(
        F.min("search_start").alias("search_start"), F.max("search_end").alias("search_end"), F.max("reported_hits").alias("reported_hits"),
        F.coalesce(F.sum(taken), F.lit(0)).cast("bigint").alias("taken_hits"),
        F.collect_list(F.when(F.col("hit_count") > 0, F.col("page_from"))).alias("landed"))
    expected = F.when(F.col("reported_hits").isNotNull(), F.least(F.greatest("reported_hits", F.lit(0)), F.lit(max_results))).cast("bigint")
    wanted = (F.when(F.col("expected_hits") > 0, F.sequence(F.lit(0).cast("bigint"), F.col("expected_hits") - 1, F.lit(page_size).cast("bigint")))
              .otherwise(F.array().cast("array<bigint>")))
    missing = (F.when(F.col("expected_hits").isNull(), F.array(F.lit(0).cast("bigint")))
               .otherwise(F.array_except(wanted, F.col("landed"))))
    return runs.withColumn("expected_hits", expected).select(
        "search_id", "search_start", "search_end", "reported_hits", "expected_hits", "taken_hits", missing.alias("missing_offsets"))

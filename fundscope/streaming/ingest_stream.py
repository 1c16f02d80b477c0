"""Incremental ingest of landed search pages with Structured Streaming.

Each micro-batch (``foreachBatch``) is made idempotent, so a restart from the checkpoint that
replays a batch writes the same files again instead of adding rows:

1. bad copies go to the quarantine table, partitioned by ``batch_id``, and good copies to the page
   store, partitioned by ``bucket`` (search runs dealt into a fixed number) and ``batch_id``; both are
   written with dynamic partition overwrite;
2. the runs of the buckets that the batch touches are re-derived from every good copy stored there: the
   latest copy of each page wins, pages are taken in offset order up to the cap, so a late page or a
   re-fetch anywhere in a run is picked up. Other buckets aren't read;
3. the raw filings table is partitioned by ``bucket`` as well, and the touched ones are replaced: an
   upsert by ``row_id``, since a run owns its row ids.

The final table equals a batch ingest over all pages that have landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundscope.operators import ingest
from fundscope.plans.jobs import run_root, table_path
from fundscope.sources import search_pages, sinks

SEARCH_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("search_id", T.LongType()),
    T.StructField("search_start", T.StringType()),
    T.StructField("search_end", T.StringType()),
    T.StructField("page_from", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

STREAM_COLUMNS = ("row_id", "accession_number", "cik", "issuer_name", "filing_date", "form_type", "federal_exemption")


# Both tables have one partition for each bucket of search runs, however many runs there are.
BUCKETS = 64


def overwrite_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    with sinks.open_partitions(df.sparkSession):
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(path))


class PageBatchWriter:
    """``foreachBatch`` handler that keeps the page store, quarantine and raw table current."""

    def __init__(self, root: str, seed: int = ingest.DEFAULT_SEED, max_results: int = search_pages.MAX_RESULTS):
        self.root = root.rstrip("/")
        self.seed = seed
        self.max_results = max_results
        self.store_path = f"{self.root}/page_store"
        self.quarantine_path = f"{self.root}/quarantined_pages"
        self.raw_path = f"{self.root}/raw_filings"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        classified = search_pages.classify_pages(batch).withColumn("batch_id", F.lit(batch_id))
        bad = classified.where(F.col("reason").isNotNull()).select(
            "page_id", "search_id", "page_from", "http_status", "reason", "batch_id")
        overwrite_partitions(bad, self.quarantine_path, "batch_id")
        bucket = F.pmod(F.xxhash64("search_id"), F.lit(BUCKETS)).cast("int")
        good = (classified.where(F.col("reason").isNull()).select(*SEARCH_PAGES_SCHEMA.fieldNames(), "batch_id")
                .withColumn("bucket", bucket))
        overwrite_partitions(good, self.store_path, "bucket", "batch_id")

        touched = [row.bucket for row in good.select("bucket").distinct().collect()]
        if not touched:
            return
        store_schema = T.StructType(SEARCH_PAGES_SCHEMA.fields + [T.StructField("bucket", T.IntegerType()), T.StructField("batch_id", T.LongType())])
        stored = spark.read.schema(store_schema).parquet(self.store_path).where(F.col("bucket").isin(touched))
        rows = ingest.ingest_hits(search_pages.read_search_hits(stored, self.max_results), self.seed)
        owned = rows.withColumn("search_id", F.expr(f"row_id div {ingest.ROW_ID_STRIDE}")).withColumn("bucket", bucket).drop("search_id")
        # Dynamic overwrite replaces only partitions with rows, so a bucket left without hits gets one row
        # without an id, which readers skip.
        every = spark.createDataFrame([(b,) for b in touched], "bucket int")
        overwrite_partitions(every.join(owned, "bucket", "left"), self.raw_path, "bucket")


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def read_page_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the Parquet page files landing in the folder ``source``.

    ``source`` may also be a glob, or name a single Parquet file (its folder is then watched for that
    file name).
    """
    reader = spark.readStream.schema(SEARCH_PAGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    is_glob = any(ch in source for ch in "*?[{")
    if not is_glob and not _is_directory(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        source = folder
    return reader.parquet(source)


def start_page_stream(spark: SparkSession, source: str, root: str, checkpoint: str | None = None,
                      seed: int = ingest.DEFAULT_SEED, max_files_per_trigger: int | None = None,
                      available_now: bool = True):
    """Start the incremental ingest over the page files of ``read_page_stream``."""
    stream = read_page_stream(spark, source, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(PageBatchWriter(root, seed))
              .option("checkpointLocation", checkpoint or f"{root.rstrip('/')}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_stream_output(spark: SparkSession, root: str) -> DataFrame:
    """The raw filings table kept current by the stream (columns as a batch ingest)."""
    path = f"{root.rstrip('/')}/raw_filings"
    return spark.read.parquet(path).where("row_id IS NOT NULL").select(*ingest.INGESTED_COLUMNS)


def stream_ingest_search_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed search pages table into a raw filings table; return the table's rows."""
    root = run_root(spark, tables_dir, "stream_ingest_search_pages")
    query = start_page_stream(spark, table_path(tables_dir, "search_pages"), root)
    query.awaitTermination()
    return read_stream_output(spark, root).select(*STREAM_COLUMNS)

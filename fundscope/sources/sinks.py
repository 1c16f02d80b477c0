"""Sinks: Parquet stage tables, the partitioned serving table and the one-object scorecard JSON."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fundscope.session import checkpoint_root

SCORECARD_SCHEMA = T.StructType([
    T.StructField("total_records", T.LongType()),
    T.StructField("required_field_completeness_pct", T.DoubleType()),
    T.StructField("clean_record_rate_pct", T.DoubleType()),
    T.StructField("duplicate_free_rate_pct", T.DoubleType()),
    T.StructField("overall_quality_score", T.DoubleType()),
    T.StructField("quality_grade", T.StringType()),
])


# Takes about a quarter less space than Spark's default.
COMPRESSION = "zstd"


# Each task keeps the files of up to this many partitions open; only rows of further partitions are sorted.
OPEN_PARTITIONS = 64
OPEN_PARTITIONS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def open_partitions(spark: SparkSession) -> Iterator[None]:
    """Partitioned writes inside put each row straight into its partition's file.

    By default each task sorts all its rows by partition first, and whole rows spill to disk where they don't fit in
    memory. A number that the session already sets is kept.
    """
    before = spark.conf.get(OPEN_PARTITIONS_CONF, "0")
    if before != "0":
        yield
        return
    spark.conf.set(OPEN_PARTITIONS_CONF, OPEN_PARTITIONS)
    try:
        yield
    finally:
        spark.conf.set(OPEN_PARTITIONS_CONF, before)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace the Parquet table at ``path`` (every old file and partition goes)."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", COMPRESSION)
    if not partition_by:
        writer.parquet(path)
        return
    with open_partitions(df.sparkSession):
        writer.partitionBy(*partition_by).parquet(path)


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new table in the cluster's shared checkpoint folder and read it back.

    This cuts the lineage: what follows reads the table instead of computing ``df`` again.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", COMPRESSION).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a Parquet table; ``columns`` restores the column order (partition columns come last)."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def write_scorecard_json(scorecard: DataFrame, path: str) -> None:
    """Write the one-row scorecard as a single JSON object, replacing any earlier one."""
    scorecard.coalesce(1).write.mode("overwrite").json(path)


def read_scorecard_json(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCORECARD_SCHEMA).json(path)

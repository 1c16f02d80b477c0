"""Landed issuer documents (one JSON document per issuer, flattened to columns)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ISSUER_DOC_SCHEMA = T.StructType([
    T.StructField("cik", T.StringType()),
    T.StructField("stateOfIncorporation", T.StringType()),
    T.StructField("sic", T.StringType()),
    T.StructField("sicDescription", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])


def read_issuer_docs(spark: SparkSession, path: str) -> DataFrame:
    """Read landed issuer documents from Parquet."""
    return spark.read.parquet(path).select(*[f.name for f in ISSUER_DOC_SCHEMA.fields])


def read_issuer_docs_json(spark: SparkSession, path: str) -> DataFrame:
    """Read landed issuer documents from JSON lines with the declared schema."""
    return spark.read.schema(ISSUER_DOC_SCHEMA).json(path)

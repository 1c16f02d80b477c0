"""Helpers shared by the corpus operators: table access, stage tables and word rules."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.session import checkpoint_root

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
# ``bytes.split()`` splits UTF-8 text on exactly these characters.
WORD_BREAK = r"[\x20\x09-\x0D]+"
BREAK_CHARACTERS = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the cluster's shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor costs a re-read and not a recomputation, and gives
    the planner the table's real size.
    """
    path = f"{checkpoint_root(df.sparkSession)}/corpus-{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def gather(parts: Iterable[DataFrame], name: str) -> DataFrame:
    """Write each of ``parts`` in turn to one table and read it back; for work done in blocks. At least one part."""
    path = None
    for part in parts:
        path = path or f"{checkpoint_root(part.sparkSession)}/corpus-{name}-{uuid.uuid4().hex}"
        part.write.mode("append").parquet(path)
    return part.sparkSession.read.schema(part.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text (null: none)."""
    trimmed = F.trim(F.coalesce(text, F.lit("")), F.lit(BREAK_CHARACTERS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WORD_BREAK))


def text_key(text: Column) -> Column:
    """A hash that tells texts apart; with the document id it names a row (repeated rows share it)."""
    return F.xxhash64(F.coalesce(text, F.lit("")))

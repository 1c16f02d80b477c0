"""From a raw document table to packed training windows, in five stages.

Each stage takes (spark, documents, tables_dir) and returns the documents it keeps, in the same columns;
the last returns packed pieces. ``run`` writes each stage's result and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundscope.llm.decontamination import drop_contaminated
from fundscope.llm.line_rules import clean_documents
from fundscope.llm.near_duplicates import keep_one_of_each_group
from fundscope.llm.packing import pack_documents, tokenizer_file
from fundscope.llm.personal_data import redact_documents
from fundscope.llm.shared import materialise, read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that fail the rules, and boilerplate lines from the others."""
    return clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data by its kind."""
    return redact_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents' tokens into windows."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packed windows of all documents under ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

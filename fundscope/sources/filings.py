"""Raw filings as landed text: Parquet and headed-CSV readers, and a CSV writer that round-trips.

Every column except ``row_id`` is text. Missing values arrive as NULL or as one of the usual
missing-value tokens; readers turn those tokens into NULL so later stages see one form of missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundscope.functions.positions import with_row_position
from fundscope.functions.text import MISSING_TOKENS, null_missing_tokens_sql, quote_name

RAW_FILINGS_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in (
        "producer", "accession_number", "cik", "issuer_name", "filing_date", "filing_year",
        "filing_quarter", "filing_month", "form_type", "fund_type", "federal_exemption",
        "state_of_incorporation", "total_offering_amount", "amount_sold", "num_investors",
        "period_of_report", "biz_location", "is_pooled_investment_fund", "asset_class_group",
        "pct_capital_raised")]
)


def null_missing_text(df: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS,
                      keep: tuple[str, ...] = ("row_id",)) -> DataFrame:
    """Turn missing-value tokens into NULL in every string column (exact match)."""
    cols = [F.expr(f"{null_missing_tokens_sql(quote_name(f.name), tokens)} AS {quote_name(f.name)}")
            if isinstance(f.dataType, T.StringType) and f.name not in keep else F.col(quote_name(f.name))
            for f in df.schema.fields]
    return df.select(*cols)


def conform_raw(df: DataFrame) -> DataFrame:
    """Declared raw columns first (absent ones as NULL text), then any unknown columns unchanged."""
    known = [f.name for f in RAW_FILINGS_SCHEMA.fields]
    cols = [f"CAST({quote_name(f.name)} AS {f.dataType.simpleString()}) AS {quote_name(f.name)}"
            if f.name in df.columns else f"CAST(NULL AS {f.dataType.simpleString()}) AS {quote_name(f.name)}"
            for f in RAW_FILINGS_SCHEMA.fields]
    return df.selectExpr(*cols, *[quote_name(c) for c in df.columns if c not in known])


def read_raw_filings(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet raw filings table with missing-value tokens as NULL and each row's scan
    position (which tells landed copies apart)."""
    return null_missing_text(conform_raw(with_row_position(spark.read.parquet(path))))


def read_filings_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read headed CSV raw filings as text, with ``row_id`` as BIGINT, missing tokens as NULL and
    each row's scan position.

    Quoted fields may hold commas, doubled quotes, newlines and surrounding spaces. Since a line break
    may stand in quotes, each file is read by one task: land large tables as many files, or pass
    ``multi_line=False`` for files without such breaks, which are then split.
    """
    df = (spark.read.option("header", True).option("inferSchema", False)
          .option("quote", '"').option("escape", '"').option("multiLine", multi_line)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("encoding", "UTF-8").option("mode", "PERMISSIVE")
          .csv(path))
    return null_missing_text(conform_raw(with_row_position(df)))


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a headed CSV folder that replaces the previous one and reads back to the same rows.

    ``single_file`` coalesces to one file; use it only for small reports.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("header", True)
     .option("quote", '"').option("escape", '"').option("quoteAll", False)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8")
     .csv(path))


def read_csv_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a report written by ``write_csv`` with its declared schema.

    Empty text is written in quotes and a NULL without; only a null value that no field can hold tells them apart.
    """
    return (spark.read.schema(schema).option("nullValue", "\u0000").option("header", True).option("quote", '"').option("escape", '"')
            .option("multiLine", True).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(path))

"""Relational copy of the serving table over JDBC.

Connection settings (URL, user, password, driver) always come from the caller. Writes replace the
table and insert in batches; reads split the table into parallel ranges of ``id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column types of the relational table, with the serving table's text widths.
FORM_D_JDBC_TYPES = (
    "accession_number VARCHAR(30), cik VARCHAR(15), issuer_name VARCHAR(255), issuer_name_clean VARCHAR(255), "
    "filing_quarter VARCHAR(8), filing_month VARCHAR(8), form_type VARCHAR(5), fund_type VARCHAR(60), "
    "asset_class_group VARCHAR(60), federal_exemption VARCHAR(20), state_of_incorporation VARCHAR(10), "
    "investor_bucket VARCHAR(30), fund_size_bucket VARCHAR(30), quality_tier VARCHAR(20)"
)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
               batch_size: int = 500, column_types: str | None = FORM_D_JDBC_TYPES,
               num_partitions: int | None = None) -> None:
    """Replace ``table`` with the rows of ``df``, inserting ``batch_size`` rows per batch.

    ``num_partitions`` caps the number of concurrent connections.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    writer = (out.write.mode("overwrite").option("batchsize", batch_size).option("truncate", False))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str = "id", num_partitions: int = 8) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of ``partition_column``.

    The bounds come from one MIN/MAX query that the database answers itself.
    """
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b",
        properties=properties).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions,
                           properties=properties)

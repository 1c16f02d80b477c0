"""The serving table ``form_d``: 23 typed columns with fixed text widths, and a load check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundscope.functions.text import quote_name

# Serving columns: (name, type, text width or None). Text is cut to its width in code points.
FORM_D_COLUMNS = (
    ("id", "bigint", None),
    ("accession_number", "string", 30),
    ("cik", "string", 15),
    ("issuer_name", "string", 255),
    ("issuer_name_clean", "string", 255),
    ("filing_date", "date", None),
    ("filing_year", "int", None),
    ("filing_quarter", "string", 8),
    ("filing_month", "string", 8),
    ("form_type", "string", 5),
    ("fund_type", "string", 60),
    ("asset_class_group", "string", 60),
    ("federal_exemption", "string", 20),
    ("state_of_incorporation", "string", 10),
    ("total_offering_amount", "decimal(20,2)", None),
    ("amount_sold", "decimal(20,2)", None),
    ("pct_capital_raised", "decimal(6,4)", None),
    ("num_investors", "int", None),
    ("investor_bucket", "string", 30),
    ("fund_size_bucket", "string", 30),
    ("quality_tier", "string", 20),
    ("is_duplicate", "boolean", None),
    ("is_outlier_offering", "boolean", None),
)
BOOLEAN_DEFAULT_FALSE = ("is_duplicate", "is_outlier_offering")

_TYPES = {"bigint": T.LongType(), "string": T.StringType(), "date": T.DateType(), "int": T.IntegerType(),
          "decimal(20,2)": T.DecimalType(20, 2), "decimal(6,4)": T.DecimalType(6, 4), "boolean": T.BooleanType()}
FORM_D_SCHEMA = T.StructType([T.StructField(name, _TYPES[kind]) for name, kind, _ in FORM_D_COLUMNS])


def conform_to_schema(flagged: DataFrame, id_column: str = "row_id") -> DataFrame:
    """Project flagged filings onto the serving columns: cut text, cast numbers (half up), default
    the two booleans to false, fill absent columns with NULL and drop everything else. Amounts too large
    for their column become NULL (see ``unfit_amounts``)."""
    cols = []
    for name, kind, width in FORM_D_COLUMNS:
        source = id_column if name == "id" else name
        if source in flagged.columns:
            c = quote_name(source)
            if width is not None:
                c = f"substring(CAST({c} AS STRING), 1, {width})"
            c = f"TRY_CAST({c} AS {kind})" if kind.startswith("decimal") else f"CAST({c} AS {kind})"
        else:
            c = f"CAST(NULL AS {kind})"
        if name in BOOLEAN_DEFAULT_FALSE:
            c = f"coalesce({c}, false)"
        cols.append(f"{c} AS {quote_name(name)}")
    return flagged.selectExpr(*cols)


def unfit_amounts(flagged: DataFrame) -> DataFrame:
    """(column_name, unfit): how many amounts of each money column are too large for the serving table."""
    lost = [F.struct(F.lit(name).alias("column_name"), F.count_if(F.expr(f"{name} IS NOT NULL AND TRY_CAST({name} AS {kind}) IS NULL")).alias("unfit"))
            for name, kind, _ in FORM_D_COLUMNS if kind == "decimal(20,2)"]
    return flagged.agg(F.array(*lost).alias("lost")).select(F.inline("lost"))


def verify_load(form_d: DataFrame) -> DataFrame:
    """Load check as (item, value) text rows: row_count, first and last filing date, then one
    'tier:<name>' row per quality tier, largest first."""
    def item(name: str, value, order: int):
        return F.struct(F.lit(name).alias("item"), value.cast("string").alias("value"),
                        F.lit(order).alias("o1"), F.lit(0).cast("bigint").alias("o2"))

    totals = form_d.agg(
        F.count(F.lit(1)).alias("n"), F.min("filing_date").alias("first"), F.max("filing_date").alias("last")
    ).select(F.inline(F.array(
        item("row_count", F.col("n"), 0),
        item("first_filing_date", F.date_format("first", "yyyy-MM-dd"), 1),
        item("last_filing_date", F.date_format("last", "yyyy-MM-dd"), 2),
    )))
    tiers = form_d.groupBy("quality_tier").agg(F.count(F.lit(1)).alias("n")).select(
        F.concat(F.lit("tier:"), F.coalesce(F.col("quality_tier"), F.lit("NULL"))).alias("item"),
        F.col("n").cast("string").alias("value"), F.lit(3).alias("o1"), (-F.col("n")).alias("o2"))
    return totals.unionByName(tiers).orderBy("o1", "o2", "item").select("item", "value")

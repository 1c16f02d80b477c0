"""Period labels derived from a filing date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def filing_year(d: Column) -> Column:
    return F.year(d).cast("int")


def filing_quarter(d: Column) -> Column:
    """``2024Q4`` style label."""
    return F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string"))


def filing_month(d: Column) -> Column:
    """``2024-11`` style label."""
    return F.date_format(d, "yyyy-MM")

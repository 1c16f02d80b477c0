"""Successive funds of one sponsor, by the numbers in their names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROMAN_NUMBERS = ("I", "II", "III", "IV", "V", "VI", "VII", "VIII", "IX", "X",
                 "XI", "XII", "XIII", "XIV", "XV", "XVI", "XVII", "XVIII", "XIX", "XX")


def with_fund_number(names: DataFrame, name: str = "issuer_name_clean") -> DataFrame:
    """Adds family and fund_number: the words before the last number word of a name, and that number.

    A last word LP is dropped first, and a name without any word then has no family. Number words are Roman
    numerals up to XX and up to nine digits, except as the first word. Without one, the whole name is the
    family and the number is 1.
    """
    romans = F.array(*[F.lit(r) for r in ROMAN_NUMBERS])
    words = F.filter(F.split(F.coalesce(F.col(name), F.lit("")), " "), lambda w: w != "")
    dropped = F.when(F.element_at(words, -1) == "LP", F.slice(words, 1, F.size(words) - 1)).otherwise(words)
    number = lambda w: F.when(w.rlike("^[0-9]{1,9}$"), w.cast("bigint")).otherwise(F.nullif(F.array_position(romans, w), F.lit(0).cast("bigint")))
    with_words = names.withColumn("_words", F.when(F.size(words) > 0, dropped).otherwise(words))
    place = F.array_max(F.transform("_words", lambda w, i: F.when((i > 0) & number(w).isNotNull(), i)))
    placed = with_words.withColumn("_place", place)
    family = F.array_join(F.when(F.col("_place").isNull(), F.col("_words")).otherwise(F.slice("_words", 1, F.greatest("_place", F.lit(0)))), " ")
    return placed.withColumns({"family": F.nullif(family, F.lit("")), "fund_number": F.coalesce(number(F.get("_words", "_place")), F.lit(1).cast("bigint"))}).drop("_words", "_place")


def successor_funds(offerings: DataFrame) -> DataFrame:
    """One row per family and fund number of families with several: first filing, size, and how both follow the fund before.

    A fund's size is its largest current offering. ``step_up`` is its ratio to the size of the fund before,
    NULL if either is unknown or that one is 0.
    """
    funds = (with_fund_number(offerings).where(F.col("family").isNotNull()).groupBy("family", "fund_number")
             .agg(F.min("first_filing_date").alias("first_filing_date"), F.max("current_offering_amount").alias("fund_size")))
    order = Window.partitionBy("family").orderBy("fund_number")
    before = lambda c: F.lag(c).over(order)
    lined = funds.withColumns({"previous_fund_number": before("fund_number"), "_next": F.lead("fund_number").over(order),
                               "days_since_previous": F.datediff("first_filing_date", before("first_filing_date")),
                               "step_up": F.try_divide(F.col("fund_size").cast("double"), before("fund_size").cast("double"))})
    return lined.where(F.col("previous_fund_number").isNotNull() | F.col("_next").isNotNull()).drop("_next")

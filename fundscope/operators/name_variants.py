"""Issuer names that differ only by a slip of the pen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.sources.sinks import materialise

MAX_EDITS = 2
LEAST_LENGTH = 8
# Names up to this length are matched by their characters, longer ones by their words; around it, by both.
SHORT_NAME = 40

# Parts that number a fund: digits only, or Roman digits only.
NUMBER_WORD = "^([0-9]+|[IVX]+)$"

_WITHOUT_ONE = "transform(sequence(1, length(name)), i -> concat(left(name, i - 1), substr(name, i + 1)))"
_WITHOUT_TWO = ("flatten(transform(sequence(1, length(name) - 1), i -> transform(sequence(i + 1, length(name)), "
                "j -> concat(left(name, i - 1), substr(name, i + 1, j - i - 1), substr(name, j + 1)))))")
_WORDS_WITHOUT_TWO = ("flatten(transform(sequence(1, size(words)), i -> transform(sequence(i, size(words)), "
                      "j -> array_join(filter(words, (w, k) -> k + 1 <> i AND k + 1 <> j), ' '))))")


def with_match_keys(names: DataFrame) -> DataFrame:
    """(name, numbers, match_key): hashes of what is left of a name without any two of its characters (or words).

    Names at most two edits apart share a key, and names that share one are nearly equal. So common
    words don't bring unrelated names together, and no key holds a large part of all names.
    """
    split = names.select("name", F.split("name", " ").alias("words")).withColumn(
        "numbers", F.expr(f"array_join(filter(words, w -> w RLIKE '{NUMBER_WORD}'), ' ')"))
    none = "array()"
    short = f"IF(length(name) <= {SHORT_NAME + MAX_EDITS}, concat(array(name), {_WITHOUT_ONE}, {_WITHOUT_TWO}), {none})"
    long = f"IF(length(name) > {SHORT_NAME - MAX_EDITS}, concat(array(name), {_WORDS_WITHOUT_TWO}), {none})"
    keys = f"array_distinct(transform(concat({short}, {long}), left_over -> xxhash64(numbers, left_over)))"
    return split.select("name", "numbers", F.explode(F.expr(keys)).alias("match_key"))


def name_variants(form_d: DataFrame) -> DataFrame:
    """(name_a, name_b, edit_distance, filings_a, filings_b): pairs of clean issuer names one or two edits apart.

    Only names of ``LEAST_LENGTH`` characters or more with the same number words in the same order are
    paired: funds II and III are different funds. Filings are distinct ids. Pairs of names up to 40 characters
    are complete; of longer ones those are missing in which the edits touch more than two words.
    """
    counted = materialise(form_d.where(F.length("issuer_name_clean") >= LEAST_LENGTH).groupBy(F.col("issuer_name_clean").alias("name"))
                          .agg(F.count_distinct("id").alias("filings")), "issuer-names")
    keyed = materialise(with_match_keys(counted.repartition("name")), "match-keys")
    a, b = (keyed.select("match_key", F.col("numbers").alias(f"numbers_{side}"), F.col("name").alias(f"name_{side}")) for side in "ab")
    near = (a.join(b, "match_key").where((F.col("name_a") < F.col("name_b")) & (F.col("numbers_a") == F.col("numbers_b")))
            .select("name_a", "name_b").distinct()
            .withColumn("edit_distance", F.levenshtein("name_a", "name_b", MAX_EDITS)).where(F.col("edit_distance") > 0))
    for side in "ab":
        near = near.join(counted.select(F.col("name").alias(f"name_{side}"), F.col("filings").alias(f"filings_{side}")), f"name_{side}")
    return near.select("name_a", "name_b", "edit_distance", "filings_a", "filings_b")

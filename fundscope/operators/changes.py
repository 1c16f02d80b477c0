"""What changed between two versions of a table, and how to bring the old one up to date.

Most rows are the same in both versions, so keys, hashes and positions are shuffled and whole rows only where
they differ. Tables must be read in a fixed order, such as a scan (see ``fundscope.functions.positions``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.functions.positions import ROW_POSITION, drop_row_position, flag_first, flag_positions, with_row_position
from fundscope.sources.sinks import materialise


def one_row_per_id(form_d: DataFrame) -> DataFrame:
    """The serving table with each id once; of several copies one that isn't flagged as a duplicate, if there is one."""
    return flag_first(with_row_position(form_d), ("id",), ("is_duplicate", "quality_tier"), "_kept").where("_kept").select(*form_d.columns)


def _hashes(columns: list[str]) -> Column:
    """128 bits that tell rows apart. A hash passes over NULLs, so where they stand is hashed as well."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return F.struct(*[F.xxhash64(F.lit(seed), nulls, *columns).alias(f"h{seed}") for seed in (1, 2)])


def table_changes(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """One row per ``key`` that isn't the same in both: key, change, changed_columns, and the columns of ``new``.

    ``change`` is 'added', 'removed' (with the old values) or 'changed'; the differing columns are named in
    ascending order. NULL equals NULL. Both tables hold each key once and have the same columns.
    """
    values = [c for c in new.columns if c != key]
    old, new = with_row_position(old), with_row_position(new)
    hashed = [df.select(key, _hashes(values).alias(f"_hash{k}"), F.col(ROW_POSITION).alias(f"_at{k}")) for k, df in enumerate((old, new))]
    unlike = hashed[0].join(hashed[1], key, "full").where(~F.col("_hash0").eqNullSafe(F.col("_hash1")))
    unlike = materialise(unlike.select("_at0", "_at1"), "unlike-rows")
    old, new = (flag_positions(df, unlike.select(F.col(f"_at{k}").alias(ROW_POSITION)).where(F.col(ROW_POSITION).isNotNull()), "_unlike").where("_unlike")
                for k, df in enumerate((old, new)))
    both = old.select(key, F.struct(*values).alias("_old")).join(new.select(key, F.struct(*values).alias("_new")), key, "full")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in sorted(values)]))
    change = (F.when(F.col("_old").isNull(), F.lit("added")).when(F.col("_new").isNull(), F.lit("removed"))
              .when(F.size(differing) > 0, F.lit("changed")))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .withColumn("changed_columns", F.when(F.col("change") == "changed", differing).otherwise(F.array().cast("array<string>")))
            .withColumn("_row", F.coalesce("_new", "_old")).select(key, "change", "changed_columns", "_row.*"))


def apply_changes(old: DataFrame, changes: DataFrame, key: str = "id") -> DataFrame:
    """``old`` brought up to date with ``table_changes``."""
    current = changes.where(F.col("change") != "removed").select(*old.columns)
    placed = with_row_position(old)
    outdated = placed.select(key, ROW_POSITION).join(changes.select(key), key, "left_semi")
    return drop_row_position(flag_positions(placed, outdated, "_outdated").where("NOT _outdated")).select(*old.columns).unionByName(current)

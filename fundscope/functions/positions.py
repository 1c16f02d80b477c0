"""A stable physical position for each landed row.

Rows that are exact copies of one another can only be told apart by where they were read. The
position is ``monotonically_increasing_id()`` taken directly on the scan, before any shuffle: a file
scan yields the same rows in the same order on every evaluation (task retries after a lost executor
included), so every branch of a plan that reads the scan twice sees the same positions.

Positions also let a few narrow columns decide about wide rows: the decision is worked out on the
narrow columns alone and comes back as one bit per row, so the rows themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW_POSITION = "_row_position"


def with_row_position(df: DataFrame) -> DataFrame:
    """Add ``_row_position`` (unique BIGINT) unless present. Apply it to a scan, before any shuffle."""
    if ROW_POSITION in df.columns:
        return df
    return df.withColumn(ROW_POSITION, F.monotonically_increasing_id())


def drop_row_position(df: DataFrame) -> DataFrame:
    return df.drop(ROW_POSITION)


# Up to this many rows, one bit for each (256 MB) goes to every executor; beyond, Spark chooses the join.
BROADCAST_ROWS = 1 << 31


def flag_positions(df: DataFrame, chosen: DataFrame, flag: str) -> DataFrame:
    """``df`` with the boolean ``flag``: whether the row's position is among those of ``chosen``.

    Positions are gathered in bitmaps of 32,768, which are joined as 512 whole numbers of 64 bits.
    """
    bucket, bit = F.bitmap_bucket_number(ROW_POSITION), F.bitmap_bit_position(ROW_POSITION)
    words = F.expr("transform(sequence(0, 511), k -> CAST(conv(hex(substring(_bits, 8 * k + 1, 8)), 16, -10) AS BIGINT))")
    bitmaps = chosen.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(bit).alias("_bits")).select("_bucket", words.alias("_words"))
    if df.count() <= BROADCAST_ROWS:
        bitmaps = F.broadcast(bitmaps)
    word = F.get("_words", F.shiftright(bit, 6).cast("int"))
    # A bitmap's first byte holds its first 8 bits, but is the highest byte of the number read from it.
    place = bit.bitwiseAND(F.lit(63)).bitwiseXOR(F.lit(56)).cast("int")
    return (df.withColumn("_bucket", bucket).join(bitmaps, "_bucket", "left")
            .withColumn(flag, F.coalesce(F.getbit(word, place) == 1, F.lit(False))).drop("_bucket", "_words"))


def flag_first(df: DataFrame, keys: tuple[str, ...], order: tuple[str, ...], flag: str) -> DataFrame:
    """``df``, which has positions, with ``flag`` true on one row per ``keys``: the first by ``order``, then by position.

    NULL keys are equal to each other. Only the keys, the order and the positions are shuffled.
    """
    first = F.min(F.struct(*order, ROW_POSITION)).alias("_first")
    return flag_positions(df, df.groupBy(*keys).agg(first).select(f"_first.{ROW_POSITION}"), flag)

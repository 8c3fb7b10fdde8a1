"""Keep-first deduplication and exact-duplicate removal."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def keep_first(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The first whole row per key in `order`.

    `row_number() == 1` plans as a group limit on both sides of the shuffle, so
    a hot key (a gift card listed everywhere) is cut to one row per map task
    before it is shuffled.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column (nulls equal, arrays element-wise) kept once."""
    return df.distinct()

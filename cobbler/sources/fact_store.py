"""The daily fact snapshot: Parquet partitioned by year, month and day.

`dwid` stays a data column (a `yyyyMMdd` partition value would read back as an
integer).  Writes use dynamic partition overwrite, so a rerun replaces only the
days it writes and every other day stays untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cobbler.tables import FACT_COLUMNS

PARTITION_COLUMNS = ["year", "month", "day"]


def spread_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """Range-partition by `keys` and a row hash before a partitioned write.

    Hashing only the partition keys would send a whole day to one task; ranges
    over (keys, row hash) split a large day across many tasks in proportion to
    its size, while a small day still lands in few files.
    """
    return df.repartitionByRange(*[F.col(k) for k in keys], F.xxhash64(*[F.col(c) for c in df.columns]))


def write_days(df: DataFrame, root: str) -> None:
    """Replace the day partitions present in `df`; other days are kept."""
    (spread_by(df.select(*FACT_COLUMNS), PARTITION_COLUMNS)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*PARTITION_COLUMNS)
       .parquet(root))


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(root).select(*FACT_COLUMNS)


def dwid_of(year: int, month: int, day: int) -> str:
    return f"{year:04d}{month:02d}{day:02d}"


def scan_fact_by_day(fact: DataFrame, year: int | None = None, month: int | None = None,
                     day: int | None = None, partitioned: bool = False) -> DataFrame:
    """`id, title, subTitle` for one snapshot day, or all days when no date part is given.

    Giving only some of the date parts is an error.  On a partitioned table the
    date also prunes partitions.
    """
    parts = (year, month, day)
    if all(p is None for p in parts):
        picked = fact
    elif any(p is None for p in parts):
        raise ValueError("give year, month and day together, or none of them")
    else:
        cond = F.col("dwid") == dwid_of(year, month, day)
        if partitioned:
            cond = cond & (F.col("year") == year) & (F.col("month") == month) & (F.col("day") == day)
        picked = fact.where(cond)
    return picked.select("id", "title", "subTitle")

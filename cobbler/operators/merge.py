"""Per-key merges: first non-null values, gender unions and size-variant folding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cobbler.functions.gender import union_genders


def first_non_null(c: str, order: str) -> Column:
    """The value of `c` from the earliest row where it is not null.

    `min_by` skips rows whose ordering value is null, so nulling the order for
    null values picks the first present one; partial aggregation keeps hot keys cheap.
    """
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(c)


def merge_first_non_null(df: DataFrame, keys: list[str], columns: list[str], order: str) -> DataFrame:
    return df.groupBy(*keys).agg(*[first_non_null(c, order) for c in columns])


def merged_genders(gender: str = "gender") -> Column:
    return union_genders(F.collect_set(F.col(gender))).alias(gender)

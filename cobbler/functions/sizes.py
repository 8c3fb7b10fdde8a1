"""Size labels: the size list the catalog accepts and its ordering."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Shoe sizes the hoka profile accepts, as text.
SIZES = ["6", "6.5", "7", "7.5", "8", "8.5", "9", "9.5", "10", "10.5", "11", "11.5", "12", "13"]


def size_list() -> Column:
    return F.array(*[F.lit(s) for s in SIZES])


def in_size_list(x: Column) -> Column:
    return F.array_contains(size_list(), x)


def sort_sizes(labels: Column) -> Column:
    """Distinct labels ordered by the number before the first space, ties by label."""
    keyed = F.transform(
        F.array_distinct(labels),
        lambda x: F.struct(
            F.coalesce(F.split(x, " ").getItem(0).try_cast("double"), F.lit(float("inf"))).alias("n"),
            x.alias("label"),
        ),
    )
    return F.transform(F.array_sort(keyed), lambda s: s["label"])


def listed_sizes(candidates: Column) -> Column:
    """Candidates that are in the size list, distinct and ordered."""
    return sort_sizes(F.filter(F.coalesce(candidates, F.array().cast("array<string>")), in_size_list))

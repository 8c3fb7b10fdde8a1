"""Gender cells: decoding list literals and each profile's normalization."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from cobbler.functions.text import strip_ws

_QUOTED = r"'[^']*'|\"[^\"]*\""


def decode_gender(cell: Column) -> Column:
    """Decode a raw gender cell into an array.

    `['male', "female"]` gives its quoted strings in order, `[]` gives an empty
    array, any other non-blank text a one-element array of the cell as written,
    and blank or null gives null.
    """
    t = strip_ws(cell)
    listed = F.transform(
        F.regexp_extract_all(t, F.lit(_QUOTED), 0),
        lambda q: q.substr(F.lit(2), F.length(q) - 2),
    )
    return (
        F.when(cell.isNull() | (t == ""), F.lit(None).cast("array<string>"))
        .when(t.startswith("[") & t.endswith("]"), listed)
        .otherwise(F.array(cell))
    )


def is_list_literal(cell: Column) -> Column:
    t = strip_ws(cell)
    return F.coalesce(t.startswith("[") & t.endswith("]"), F.lit(False))


def lower_all(g: Column) -> Column:
    return F.transform(F.coalesce(g, F.array().cast("array<string>")), lambda x: F.lower(x))


def normalize_gender(g: Column, profile: Column) -> Column:
    """Lower-case every element (null gives []); nike turns exactly {male, female} into unisex."""
    low = lower_all(g)
    both = F.array_sort(F.array_distinct(low)) == F.array(F.lit("female"), F.lit("male"))
    return F.when((profile == "nike") & both, F.array(F.lit("unisex"))).otherwise(low)


def union_genders(collected: Column) -> Column:
    """Merge collected gender arrays: sorted distinct values, or unisex if male and female both occur."""
    merged = F.array_sort(F.array_distinct(F.flatten(collected)))
    return F.when(
        F.array_contains(merged, "male") & F.array_contains(merged, "female"),
        F.array(F.lit("unisex")),
    ).otherwise(merged)

"""Rules that make store links and image URLs absolute."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from cobbler.functions.text import strip_ws
from cobbler.profiles import HOKA_HOST, HOKA_LOCALE_BASE, WORLDBALANCE_HOST


def _absolute(v: Column, host: str, other: Column) -> Column:
    return (
        F.when(v == "", F.lit(""))
        .when(v.startswith("http"), v)
        .when(v.startswith("//"), F.concat(F.lit("https:"), v))
        .when(v.startswith("/"), F.concat(F.lit(host), v))
        .otherwise(other)
    )


def hoka_link(href: Column) -> Column:
    v = strip_ws(F.coalesce(href, F.lit("")))
    return _absolute(v, HOKA_HOST, F.concat(F.lit(HOKA_LOCALE_BASE + "/"), v))


def hoka_image(src: Column) -> Column:
    v = strip_ws(F.coalesce(src, F.lit("")))
    return _absolute(v, HOKA_HOST, v)


def worldbalance_link(href: Column) -> Column:
    v = F.coalesce(href, F.lit(""))
    return F.when(v.startswith("http"), v).otherwise(F.concat(F.lit(WORLDBALANCE_HOST), v))


def worldbalance_image(src: Column) -> Column:
    v = F.coalesce(src, F.lit(""))
    return _absolute(v, WORLDBALANCE_HOST, v)

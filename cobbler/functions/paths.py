"""Raw-zone paths: `.../raw/YYYY/MM/DD/{brand}_{category}_extracted.csv`."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_DAY = r"/raw/(\d{4})/(\d{2})/(\d{2})/([^/_]*)"


def profile_from_path(path: Column) -> Column:
    """First path segment below the day, up to its first `_` (case kept)."""
    return F.regexp_extract(path, _DAY, 4)


def dwid_from_path(path: Column) -> Column:
    return F.concat(F.regexp_extract(path, _DAY, 1), F.regexp_extract(path, _DAY, 2),
                    F.regexp_extract(path, _DAY, 3))


def path_date_parts(path: Column) -> dict[str, Column]:
    return {
        "dwid": dwid_from_path(path),
        "year": F.regexp_extract(path, _DAY, 1).try_cast("int"),
        "month": F.regexp_extract(path, _DAY, 2).try_cast("int"),
        "day": F.regexp_extract(path, _DAY, 3).try_cast("int"),
    }

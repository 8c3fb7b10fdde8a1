"""Table names, product columns and loading of the catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The eleven product columns, in the order the raw zone and the cleaners use.
PRODUCT_COLUMNS = [
    "id", "title", "subTitle", "url", "image", "price_sale", "price_original",
    "gender", "age_group", "brand", "extra",
]

# Product columns that hold text in the raw zone (all but none: every raw cell is text).
RAW_TEXT_COLUMNS = PRODUCT_COLUMNS

# Columns of the published daily fact snapshot, in order.
FACT_COLUMNS = [
    "dwid", "year", "month", "day", "brand", "id", "title", "subTitle", "url", "image",
    "price_sale", "price_original", "gender", "age_group", "extra",
]

PROFILES = ("hoka", "nike", "worldbalance")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one catalog table stored as `<base>/<name>.parquet`."""
    return spark.read.parquet(table_path(base, name))

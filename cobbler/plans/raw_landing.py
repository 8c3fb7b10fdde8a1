"""Landing raw rows as CSV files in the raw zone and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cobbler.functions.paths import dwid_from_path, profile_from_path
from cobbler.sources.raw_zone import read_raw_csv, sink_raw_csv
from cobbler.tables import PRODUCT_COLUMNS, read_table
from cobbler.workspace import new_work_dir


def sink_raw_csv_job(spark: SparkSession, tables: str) -> DataFrame:
    """Land every raw file as one headered CSV and return what reads back."""
    zone = new_work_dir(spark, "raw-zone")
    sink_raw_csv(read_table(spark, tables, "raw_products"), zone)
    return read_raw_csv(spark, zone, zone)


def load_mixed_files(spark: SparkSession, zone: str) -> DataFrame:
    """All rows of a zone whose files differ in columns and their order, such as those collected by hand.

    Cells go to columns by header name, and a column that a file lacks is null in its
    rows.  Store and day come from the file's path, whatever its brand cells say.
    """
    path = F.col("source_file")
    cells = [c for c in PRODUCT_COLUMNS if c != "brand"]
    return read_raw_csv(spark, zone, zone, columns=[*cells, "currency"]).select(
        path, dwid_from_path(path).alias("dwid"), profile_from_path(path).alias("brand"), *cells, "currency")

"""Extraction from the page table: every crawl's records without shuffling a page body."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cobbler.plans.extraction import dispatch_requests, extract_hoka, extract_nike, extract_worldbalance, union_sources
from cobbler.sources.page_table import add_pages, open_page_table
from cobbler.tables import read_table
from cobbler.workspace import new_work_dir


def extract_stored_pages_job(spark: SparkSession, tables: str) -> DataFrame:
    """Keep all landed pages in a page table, then extract the records of the three stores from it."""
    folder = new_work_dir(spark, "page-table")
    name = folder.rsplit("/", 1)[1].replace("-", "_")
    buckets = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    open_page_table(spark, name, folder, buckets)
    add_pages(read_table(spark, tables, "landed_pages"), name, buckets)
    landed, categories = spark.table(name), read_table(spark, tables, "categories")
    dispatched = dispatch_requests(read_table(spark, tables, "extract_requests"), categories)
    return union_sources(extract_hoka(landed, categories, dispatched),
                         extract_worldbalance(landed, categories, dispatched),
                         extract_nike(landed, categories, dispatched))

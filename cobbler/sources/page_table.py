"""Fetched store pages in a table bucketed by crawl.

Extraction matches pages with requests, links and frontiers, always within a crawl.
In this table a crawl's pages lie in one bucket, so those joins move the small side only:
page bodies, by far the largest column of the catalog, are never shuffled.  Joins on
more than the crawl id use the buckets if the session sets
`spark.sql.requireAllClusterKeysForCoPartition` to false.

One task joins one bucket, row by row.  Scans without a join split buckets by size as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

PAGE_SCHEMA = ("page_id bigint, crawl_id bigint, brand string, kind string, category string, size_label string, "
               "page_no int, url string, status int, content_type string, body string, fetched_at timestamp")


def open_page_table(spark: SparkSession, name: str, folder: str, buckets: int) -> DataFrame:
    """The page table `name` with its files in `folder`; created empty where there is none.

    A catalog that has forgotten the table finds the pages in the folder again, given the same
    number of buckets.  Take at least as many buckets as the cluster has cores.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({PAGE_SCHEMA}) USING parquet "
              f"CLUSTERED BY (crawl_id) INTO {int(buckets)} BUCKETS LOCATION '{folder}'")
    return spark.table(name)


def add_pages(pages: DataFrame, name: str, buckets: int) -> None:
    """Append the pages that the table does not hold yet, so a repeated delivery changes nothing.

    A delivery names each page once.  Rows are ranged by bucket and page: small buckets share
    a task and a crawl with very many pages is written by several.
    """
    spark = pages.sparkSession
    table = spark.table(name)
    new = pages.select(*table.columns).join(table.select("crawl_id", "page_id"), ["crawl_id", "page_id"], "left_anti")
    new.select(*table.columns) \
        .repartitionByRange(int(buckets), F.pmod(F.hash("crawl_id"), F.lit(int(buckets))), F.col("page_id")) \
        .write.insertInto(name)

"""Incremental extraction: keep each crawl's product records current as its pages land.

The source is the landing log of fetched responses, whose files are ordered by
store, kind and crawl.  Each micro-batch finds the crawls its pages belong to and
re-extracts those crawls from every page landed so far, so the result never depends
on batch boundaries or on arrival order; records of a crawl are published as a new
build of that crawl.  Parquet's statistics spare most of the pages outside the
batch's range of crawls.  Crawls have no folders of their own: every batch would
have to list them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from cobbler.plans.extraction import dispatch_requests, extract_hoka, extract_nike, extract_worldbalance, union_sources
from cobbler.streaming.republish import publish_builds, read_current

LANDED_SCHEMA = ("page_id bigint, crawl_id bigint, brand string, kind string, category string, size_label string, "
                 "page_no int, url string, status int, content_type string, body string, fetched_at timestamp")
RECORD_COLUMNS = ["crawl_id", "page_id", "position", "id", "title", "subTitle", "url", "image", "price_sale",
                  "price_original", "gender", "age_group", "brand", "extra"]
RECORD_SCHEMA = ("crawl_id bigint, page_id bigint, position int, id string, title string, subTitle string, "
                 "url string, image string, price_sale double, price_original double, gender array<string>, "
                 "age_group string, brand string, extra string")


def extract_crawls(landed: DataFrame, categories: DataFrame, requests: DataFrame) -> DataFrame:
    dispatched = dispatch_requests(requests, categories)
    return union_sources(extract_hoka(landed, categories, dispatched),
                         extract_worldbalance(landed, categories, dispatched),
                         extract_nike(landed, categories, dispatched)).select(*RECORD_COLUMNS)


def land_pages(pages: DataFrame, landing: str) -> None:
    """Append fetched responses to the log, in files ordered by what readers filter on."""
    cols = [c.split()[0] for c in LANDED_SCHEMA.split(", ")]
    pages.select(*cols).sortWithinPartitions("brand", "kind", "crawl_id").write.mode("append").parquet(landing)


def rebuild_crawls(spark: SparkSession, landing: str, categories: DataFrame, requests: DataFrame, root: str,
                   batch: DataFrame, build: int) -> None:
    # The crawls of one batch: one small row per crawl.
    crawls = [r["crawl_id"] for r in batch.select("crawl_id").distinct().collect()]
    if not crawls:
        return
    landed = spark.read.schema(LANDED_SCHEMA).parquet(landing).where(F.col("crawl_id").isin(crawls))
    records = extract_crawls(landed, categories, requests)
    # A crawl with no records is published empty, so stale records never survive.
    publish_builds(spark, root, records, "crawl_id", [(str(c), True) for c in crawls], build, together=True)


def start_page_extraction(spark: SparkSession, landing: str, categories: DataFrame, requests: DataFrame,
                          root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    stream = spark.readStream.schema(LANDED_SCHEMA).parquet(landing)
    writer = (stream.select("crawl_id").writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: rebuild_crawls(spark, landing, categories, requests, root, df,
                                                                batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_records(spark: SparkSession, root: str) -> DataFrame:
    return read_current(spark, root, RECORD_COLUMNS, RECORD_SCHEMA)

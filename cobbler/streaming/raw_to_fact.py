"""Incremental fact build: as raw files land, republish every day they touch.

The source is a landing log of raw rows (the shape of the raw zone rows, one
appended set of rows per landed file), partitioned by snapshot day (`dwid`).
Each micro-batch finds the snapshot days its files belong to, rebuilds those
days from every file landed so far (late files included), gates them, and
publishes a new build of each day; the rebuild reads only those day partitions.
A day whose gate now fails has no rows, even if an earlier build passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from cobbler.functions.paths import dwid_from_path
from cobbler.operators.dedupe import distinct_rows
from cobbler.plans.cleaning import clean_all
from cobbler.plans.fact import gate_report, stringify_for_export, tag_snapshot_date
from cobbler.sources.raw_zone import raw_rows
from cobbler.streaming.republish import publish_builds, read_current
from cobbler.tables import FACT_COLUMNS

LANDING_SCHEMA = ("source_file string, line_no bigint, id string, title string, subTitle string, url string, "
                  "image string, price_sale string, price_original string, gender string, age_group string, "
                  "brand string, extra string, landed_at timestamp")
FACT_SCHEMA = ("dwid string, year int, month int, day int, brand string, id string, title string, subTitle string, "
               "url string, image string, price_sale double, price_original double, gender string, "
               "age_group string, extra string")


LOG_SCHEMA = f"{LANDING_SCHEMA}, dwid string"


def land_raw_rows(rows: DataFrame, landing: str) -> None:
    """Append landed raw rows to the log, partitioned by the snapshot day of their file."""
    rows.select(*[c.split()[0] for c in LANDING_SCHEMA.split(", ")]) \
        .withColumn("dwid", dwid_from_path(F.col("source_file"))) \
        .write.mode("append").partitionBy("dwid").parquet(landing)


def gathered_day_rows(cleaned: DataFrame, days: int) -> DataFrame:
    """Each day's united rows, repeats kept once, in few partitions per day.

    Rows move once: repeats have equal ids, so they meet where a day's share of ids is
    gathered, and the day's files can be written from there.  There are about as many
    shares in all as shuffle partitions, however few days there are.
    """
    shares = max(1, int(cleaned.sparkSession.conf.get("spark.sql.shuffle.partitions")) // days)
    dealt = tag_snapshot_date(cleaned).withColumn("share", F.pmod(F.xxhash64("id"), F.lit(shares)))
    return distinct_rows(dealt.repartition("dwid", "share")).drop("share")


def rebuild_days(spark: SparkSession, landing: str, fact_root: str, batch: DataFrame, build: int) -> None:
    # The days of one batch: one small row per day.
    days = [r["dwid"] for r in batch.select("dwid").distinct().collect()]
    if not days:
        return
    touched = spark.read.schema(LOG_SCHEMA).parquet(landing).where(F.col("dwid").isin(days)).drop("dwid")
    rows = gathered_day_rows(clean_all(raw_rows(touched)), len(days)).cache()
    try:
        verdicts = {r["dwid"]: r["passed"] for r in gate_report(rows).collect()}
        publish_builds(spark, fact_root, stringify_for_export(rows), "dwid",
                       [(d, bool(verdicts.get(d, False))) for d in days], build, gathered=True)
    finally:
        rows.unpersist()


def start_raw_to_fact(spark: SparkSession, landing: str, fact_root: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Start the stream over the landing log; with `available_now` it stops once caught up."""
    stream = spark.readStream.schema(LOG_SCHEMA).parquet(landing)
    writer = (stream.select("dwid").writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: rebuild_days(spark, landing, fact_root, df, batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def published_fact(spark: SparkSession, fact_root: str) -> DataFrame:
    """The current fact: each day's latest build, if it passed its gate."""
    return read_current(spark, fact_root, FACT_COLUMNS, FACT_SCHEMA)

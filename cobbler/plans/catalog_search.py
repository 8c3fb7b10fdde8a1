"""Tables behind the shop's search page: current products with their vectors, and similar products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cobbler.operators.similar import most_similar
from cobbler.operators.sizing import broadcast_if_within
from cobbler.tables import read_table

# Rows of one product and day that differ are ordered by these columns; the first one is shown.
ROW_ORDER = ["price_sale", "price_original", "title", "subTitle", "url", "image", "age_group", "extra", "gender"]
SHOWN = ["title", "subTitle", "url", "image", "price_sale", "price_original", "gender", "age_group", "extra"]


def search_catalog(facts: DataFrame, embeddings: DataFrame) -> DataFrame:
    """One row per brand and product id: its state on the last day it was seen, and its vector.

    `listed` tells whether that day is also the brand's latest.  A product without a
    vector has null there.
    """
    seen = facts.select("brand", "id", F.make_date("year", "month", "day").alias("last_seen"), *SHOWN)
    brand_days = seen.groupBy("brand").agg(F.max("last_seen").alias("_brand_day"))
    newest_first = Window.partitionBy("brand", "id").orderBy(F.desc("last_seen"), *[F.asc_nulls_last(c) for c in ROW_ORDER])
    current = seen.where(F.col("id").isNotNull()).withColumn("_place", F.row_number().over(newest_first)).where("_place = 1")
    return (current.join(broadcast_if_within(brand_days), "brand").join(embeddings.select("id", "embedding"), "id", "left")
            .select("brand", "id", "last_seen", (F.col("last_seen") == F.col("_brand_day")).alias("listed"), *SHOWN, "embedding"))


def search_catalog_job(spark: SparkSession, tables: str) -> DataFrame:
    """The current record of every product of the snapshot."""
    return search_catalog(read_table(spark, tables, "daily_products"), read_table(spark, tables, "product_embeddings"))


def similar_products_job(spark: SparkSession, tables: str) -> DataFrame:
    """The ten most similar other products of every product with a vector."""
    return most_similar(read_table(spark, tables, "product_embeddings"))


# Reference SQL (DuckDB, tables as views).
SEARCH_CATALOG_SQL = r"""
WITH seen AS (SELECT *, make_date(year, month, day) AS last_seen FROM daily_products),
ranked AS (
  SELECT *, max(last_seen) OVER (PARTITION BY brand) AS brand_day,
    row_number() OVER (PARTITION BY brand, id ORDER BY last_seen DESC, price_sale NULLS LAST, price_original NULLS LAST,
      title NULLS LAST, subTitle NULLS LAST, url NULLS LAST, image NULLS LAST, age_group NULLS LAST, extra NULLS LAST,
      gender NULLS LAST) AS place
  FROM seen)
SELECT r.brand, r.id, last_seen, last_seen = brand_day AS listed, title, subTitle, url, image, price_sale, price_original,
  gender, age_group, extra, e.embedding
FROM ranked r LEFT JOIN product_embeddings e ON e.id = r.id
WHERE place = 1 AND r.id IS NOT NULL
"""

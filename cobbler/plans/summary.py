"""Catalog summaries over cleaned rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cobbler.plans.cleaning import clean_all
from cobbler.sources.raw_zone import raw_rows
from cobbler.tables import read_table


def brand_listing_summary(cleaned: DataFrame) -> DataFrame:
    """Per brand: distinct products, distinct products on sale, lowest positive price.

    Rows first collapse to one per (brand, id) with a partial aggregate before
    the shuffle, so an id repeated in every file costs one row per map task;
    the per-brand aggregate then needs no distinct expansion.
    """
    on_sale = (F.col("price_sale") > 0) & (F.col("price_sale") < F.col("price_original"))
    per_id = cleaned.groupBy("brand", "id").agg(
        F.bool_or(F.coalesce(on_sale, F.lit(False))).alias("_on_sale"),
        F.min(F.when(F.col("price_sale") > 0, F.col("price_sale"))).alias("_lowest"))
    return per_id.groupBy("brand").agg(
        F.count("id").alias("products"),
        F.count_if(F.col("_on_sale") & F.col("id").isNotNull()).alias("on_sale"),
        F.min("_lowest").alias("lowest_price"),
    )


def brand_listing_summary_job(spark: SparkSession, tables: str) -> DataFrame:
    """Clean every raw file and summarize listings per brand."""
    return brand_listing_summary(clean_all(raw_rows(read_table(spark, tables, "raw_products"))))

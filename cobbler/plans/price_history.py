"""Price history: which price of each product held from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cobbler.functions.paths import dwid_from_path
from cobbler.plans.cleaning import clean_all
from cobbler.sources.raw_zone import raw_rows
from cobbler.tables import read_table


def price_history(cleaned: DataFrame) -> DataFrame:
    """Periods in which a product's lowest daily price stayed the same.

    Days without a price above 0 neither end a period nor count.  A period ends the day
    before the next one begins; the last one is open.
    """
    day = F.to_date(dwid_from_path(F.col("source_file")), "yyyyMMdd")
    daily = (cleaned.where((F.col("price_sale") > 0) & ~F.isnan("price_sale")).groupBy("brand", "id", day.alias("day"))
             .agg(F.min("price_sale").alias("price_sale")))
    in_order = Window.partitionBy("brand", "id").orderBy("day")
    changed = ~F.col("price_sale").eqNullSafe(F.lag("price_sale").over(in_order))
    periods = (daily.withColumn("_changed", changed.cast("int")).withColumn("_period", F.sum("_changed").over(in_order))
               .groupBy("brand", "id", "_period")
               .agg(F.min("day").alias("valid_from"), F.first("price_sale").alias("price_sale"), F.count("*").alias("days")))
    next_start = F.lead("valid_from").over(Window.partitionBy("brand", "id").orderBy("_period"))
    return periods.select("brand", "id", "valid_from", F.date_sub(next_start, 1).alias("valid_to"), "price_sale", "days")


def price_history_job(spark: SparkSession, tables: str) -> DataFrame:
    """Price periods of every product in the raw files."""
    return price_history(clean_all(raw_rows(read_table(spark, tables, "raw_products"))))

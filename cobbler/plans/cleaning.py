"""Cleaning jobs: each raw file of a store is conformed, coerced, normalized and deduplicated.

The three cleaners are `DataFrame -> DataFrame` transforms over raw rows (see
`cobbler.sources.raw_zone.raw_rows`); each source file is cleaned on its own,
so every key includes `source_file`.  Each cleaner needs one shuffle.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cobbler.functions.extra import normalize_extra
from cobbler.functions.gender import lower_all, normalize_gender
from cobbler.functions.prices import coerce_prices
from cobbler.functions.text import clean_title
from cobbler.functions.paths import dwid_from_path
from cobbler.operators.dedupe import keep_first
from cobbler.operators.merge import first_non_null, merged_genders
from cobbler.sources.fact_store import spread_by
from cobbler.sources.raw_zone import raw_rows
from cobbler.tables import PRODUCT_COLUMNS, read_table
from cobbler.workspace import new_work_dir

log = logging.getLogger(__name__)

CLEAN_COLUMNS = ["source_file", *PRODUCT_COLUMNS]

# Apparel and accessory words that mark a nike listing as not a shoe (substring match).
APPAREL_KEYWORDS = ["sportswear", "tshirt", "drifit", "t-shirt", "cap", "shorts", "short", "jacket",
                    "hoodie", "backpack", "socks", "trousers", "bag"]
APPAREL_PATTERN = "(?iu)(" + "|".join(APPAREL_KEYWORDS) + ")"


def conform(df: DataFrame, require_id: bool = True) -> DataFrame:
    """Add absent product columns as nulls; a table without `id` cannot be cleaned."""
    if require_id and "id" not in df.columns:
        raise ValueError("raw file has no id column")
    for c in PRODUCT_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("array<string>" if c == "gender" else "string"))
    return df


def apparel_keep(title: str = "title", sub_title: str = "subTitle"):
    """False when title or subtitle contains an apparel keyword; null text never matches."""
    hit_t = F.coalesce(F.col(title).rlike(APPAREL_PATTERN), F.lit(False))
    hit_s = F.coalesce(F.col(sub_title).rlike(APPAREL_PATTERN), F.lit(False))
    return ~(hit_t | hit_s)


def filled_image(image: Column) -> Column:
    """A missing or empty image becomes the placeholder image."""
    return F.coalesce(F.nullif(image, F.lit("")), F.lit("no_image.png"))


def _with_prices(df: DataFrame, profile: str) -> DataFrame:
    # Both prices come from the raw cells in one projection, so the fallback
    # reads the coerced sale price, never its text form.
    sale, original = coerce_prices(F.col("price_sale"), F.col("price_original"), F.lit(profile))
    return df.withColumns({"price_sale": sale, "price_original": original})


def clean_hoka(rows: DataFrame) -> DataFrame:
    df = conform(rows).where(F.col("id").isNotNull()).withColumn("brand", F.lit("hoka"))
    df = _with_prices(df, "hoka")
    df = (df.withColumn("title", clean_title(F.col("title")))
            .withColumn("gender", normalize_gender(F.col("gender"), F.lit("hoka")))
            .withColumn("extra", normalize_extra(F.col("extra"), F.lit("hoka")))
            .withColumn("image", filled_image(F.col("image"))))
    return keep_first(df, ["source_file", "id"], ["line_no"]).select(*CLEAN_COLUMNS)


def clean_nike(rows: DataFrame) -> DataFrame:
    df = conform(rows).where(F.col("id").isNotNull()).withColumn("brand", F.lit("nike"))
    df = _with_prices(df, "nike")
    df = df.withColumn("gender", normalize_gender(F.col("gender"), F.lit("nike")))
    df = df.where(apparel_keep())
    df = keep_first(df, ["source_file", "id"], ["line_no"])
    df = df.withColumn("extra", normalize_extra(F.col("extra"), F.lit("nike")))
    return df.select(*CLEAN_COLUMNS)


WB_MERGED = ["title", "subTitle", "url", "image", "price_sale", "price_original", "age_group", "brand", "extra"]


def clean_worldbalance(rows: DataFrame) -> DataFrame:
    df = conform(rows)
    df = _with_prices(df, "worldbalance")
    df = (df.withColumn("gender", lower_all(F.col("gender")))
            .withColumn("brand", F.lit("worldbalance"))
            .where(F.col("id").isNotNull()))
    merged = df.groupBy("source_file", "id").agg(
        *[first_non_null(c, "line_no") for c in WB_MERGED], merged_genders())
    return merged.select(*CLEAN_COLUMNS)


CLEANERS = {"hoka": clean_hoka, "nike": clean_nike, "worldbalance": clean_worldbalance}


def clean_profile(rows: DataFrame, profile: str) -> DataFrame:
    """Clean the raw rows of one store profile."""
    return CLEANERS[profile](rows.where(F.col("profile") == profile))


def clean_all(rows: DataFrame) -> DataFrame:
    """Cleaned rows of every profile in one pass: one scan and one shuffle.

    Every column rule takes the profile as a column, and one `groupBy(source_file,
    id)` serves both deduplication modes: hoka and nike keep their first whole row
    (`min_by` of the row by line number), World Balance takes each column's first
    non-null value and merges genders.  A file belongs to one profile, so each
    group uses one mode, and a row is shuffled only in the form its mode needs.
    The result equals uniting the three cleaners.
    """
    profile, wb = F.col("profile"), F.col("profile") == "worldbalance"
    df = conform(rows).where(profile.isin(*CLEANERS) & F.col("id").isNotNull())
    sale, original = coerce_prices(F.col("price_sale"), F.col("price_original"), profile)
    df = df.withColumns({
        "brand": profile,
        "price_sale": sale,
        "price_original": original,
        "title": F.when(profile == "hoka", clean_title(F.col("title"))).otherwise(F.col("title")),
        "gender": normalize_gender(F.col("gender"), profile),
        "image": F.when(profile == "hoka", filled_image(F.col("image"))).otherwise(F.col("image")),
        "extra": F.when(profile == "worldbalance", F.col("extra")).otherwise(normalize_extra(F.col("extra"), profile)),
    })
    df = df.where((profile != "nike") | apparel_keep())
    kept = [c for c in PRODUCT_COLUMNS if c != "id"]
    df = df.select("source_file", "id", "profile", "line_no", F.when(~wb, F.struct(*kept)).alias("_whole"),
                   *[F.when(wb, F.col(c)).alias(f"_wb_{c}") for c in kept])
    merged = df.groupBy("source_file", "id").agg(
        F.first("profile").alias("profile"),
        F.min_by("_whole", "line_no").alias("_first"),
        *[first_non_null(f"_wb_{c}", "line_no") for c in WB_MERGED],
        merged_genders("_wb_gender"),
    )
    return merged.select("source_file", "id", *[
        F.when(wb, F.col(f"_wb_{c}")).otherwise(F.col(f"_first.{c}")).alias(c) for c in kept])


def write_by_day(cleaned: DataFrame, root: str) -> None:
    """Write rows as Parquet partitioned by snapshot day; only the days at hand are replaced."""
    (spread_by(cleaned.withColumn("dwid", dwid_from_path(F.col("source_file"))), ["dwid"])
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dwid").parquet(root))


def publish_cleaned(spark: SparkSession, cleaned: DataFrame, clean_root: str) -> tuple[DataFrame, DataFrame]:
    """Write cleaned rows to the clean zone (never over the raw file) and read them back.

    The clean zone is Parquet partitioned by snapshot day, so the fact build for
    a day reads only that day.  Returns (rows, report) where the report gives
    each file's cleaned row count and location.
    """
    write_by_day(cleaned, clean_root)
    back = spark.read.parquet(clean_root)
    report = back.groupBy("source_file", "dwid").agg(F.count(F.lit(1)).alias("rows")) \
        .select("source_file", "rows", F.concat(F.lit(clean_root.rstrip("/") + "/dwid="), F.col("dwid")).alias("location"))
    return back.select(*CLEAN_COLUMNS), report


def sink_cleaned_job(spark: SparkSession, tables: str) -> DataFrame:
    """Clean every raw file into a fresh clean zone; report each file's cleaned row count and location."""
    rows = raw_rows(read_table(spark, tables, "raw_products"))
    _, report = publish_cleaned(spark, clean_all(rows), new_work_dir(spark, "clean"))
    return report


def _clean_job(spark: SparkSession, tables: str, profile: str) -> DataFrame:
    rows = raw_rows(read_table(spark, tables, "raw_products"))
    cleaned = clean_profile(rows, profile)
    back, report = publish_cleaned(spark, cleaned, new_work_dir(spark, f"clean-{profile}"))
    for r in report.orderBy("source_file").toLocalIterator():
        log.info("%s: %d rows in %s", r["source_file"], r["rows"], r["location"])
    return back


def clean_hoka_job(spark: SparkSession, tables: str) -> DataFrame:
    """Clean every hoka raw file into the clean zone and return the cleaned rows."""
    return _clean_job(spark, tables, "hoka")


def clean_nike_job(spark: SparkSession, tables: str) -> DataFrame:
    """Clean every nike raw file into the clean zone and return the cleaned rows."""
    return _clean_job(spark, tables, "nike")


def clean_worldbalance_job(spark: SparkSession, tables: str) -> DataFrame:
    """Clean every World Balance raw file into the clean zone and return the cleaned rows."""
    return _clean_job(spark, tables, "worldbalance")

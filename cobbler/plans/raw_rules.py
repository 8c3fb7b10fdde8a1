"""Row-level rules applied to the raw zone, one job per rule.

Each job reads the raw product rows and returns the rule's result keyed by
`(source_file, line_no)`, the position of the row in its file.  The cleaners
compose the same column rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cobbler.functions.extra import normalize_extra
from cobbler.functions.gender import lower_all, normalize_gender
from cobbler.functions.paths import path_date_parts, profile_from_path
from cobbler.functions.prices import coerce_prices, number_or_zero
from cobbler.functions.text import clean_title, title_from_url
from cobbler.operators.dedupe import keep_first
from cobbler.operators.merge import first_non_null, merged_genders
from cobbler.plans.cleaning import CLEANERS, WB_MERGED, apparel_keep, conform, filled_image
from cobbler.sources.raw_zone import csv_cells, raw_rows
from cobbler.tables import PRODUCT_COLUMNS, read_table

ROW_KEY = ["source_file", "line_no"]


def _rows(spark: SparkSession, tables: str) -> DataFrame:
    return raw_rows(read_table(spark, tables, "raw_products"))


def _one_per_line(df: DataFrame) -> DataFrame:
    # Rows equal in file and line number are copies of one CSV line.
    return df.dropDuplicates(ROW_KEY)


def brand_from_filename(raw: DataFrame) -> DataFrame:
    files = raw.select("source_file").distinct()
    parts = path_date_parts(F.col("source_file"))
    return files.select("source_file", profile_from_path(F.col("source_file")).alias("brand"),
                        parts["dwid"].alias("dwid"), parts["year"].alias("year"),
                        parts["month"].alias("month"), parts["day"].alias("day"))


def brand_from_filename_job(spark: SparkSession, tables: str) -> DataFrame:
    """Profile brand and snapshot date of every raw file, read from its path."""
    return brand_from_filename(read_table(spark, tables, "raw_products"))


def coerce_prices_job(spark: SparkSession, tables: str) -> DataFrame:
    """Numeric prices of every raw line under its file's profile policy."""
    rows = _one_per_line(_rows(spark, tables))
    sale, original = coerce_prices(F.col("price_sale"), F.col("price_original"), F.col("profile"))
    return rows.select(*ROW_KEY, sale.alias("price_sale"), original.alias("price_original"))


def exclude_keywords_job(spark: SparkSession, tables: str) -> DataFrame:
    """For nike lines: keep is false when the title or subtitle names apparel."""
    rows = _one_per_line(_rows(spark, tables).where(F.col("profile") == "nike"))
    return rows.select(*ROW_KEY, apparel_keep().alias("keep"))


def clean_title_job(spark: SparkSession, tables: str) -> DataFrame:
    """For hoka lines: the title without a leading gender word, white space normalized."""
    rows = _one_per_line(_rows(spark, tables).where(F.col("profile") == "hoka"))
    return rows.select(*ROW_KEY, clean_title(F.col("title")).alias("title"))


def normalize_gender_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every line's gender as a lower-case list under its profile's rule."""
    rows = _one_per_line(_rows(spark, tables))
    return rows.select(*ROW_KEY, normalize_gender(F.col("gender"), F.col("profile")).alias("gender"))


def normalize_extra_job(spark: SparkSession, tables: str) -> DataFrame:
    """For hoka and nike lines: extra forced to exactly a category and a size list."""
    rows = _one_per_line(_rows(spark, tables).where(F.col("profile").isin("hoka", "nike")))
    return rows.select(*ROW_KEY, normalize_extra(F.col("extra"), F.col("profile")).alias("extra"))


def dedupe_keep_first_job(spark: SparkSession, tables: str) -> DataFrame:
    """The first line per id within each hoka or nike file."""
    rows = _rows(spark, tables).where(F.col("profile").isin("hoka", "nike") & F.col("id").isNotNull())
    first = keep_first(rows.select("source_file", "id", "line_no"), ["source_file", "id"], ["line_no"])
    return first.select("source_file", "id", "line_no")


def merge_first_non_null_job(spark: SparkSession, tables: str) -> DataFrame:
    """World Balance: per file and id, each column's first non-null raw value."""
    rows = csv_cells(read_table(spark, tables, "raw_products"))
    rows = rows.where((profile_from_path(F.col("source_file")) == "worldbalance") & F.col("id").isNotNull())
    return rows.groupBy("source_file", "id").agg(*[first_non_null(c, "line_no") for c in WB_MERGED])


def union_genders_job(spark: SparkSession, tables: str) -> DataFrame:
    """World Balance: per file and id, the merged genders (male plus female is unisex)."""
    rows = _rows(spark, tables).where((F.col("profile") == "worldbalance") & F.col("id").isNotNull())
    rows = rows.withColumn("gender", lower_all(F.col("gender")))
    return rows.groupBy("source_file", "id").agg(merged_genders())


def conform_schema_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every raw line with all eleven product columns, absent ones null; a file without ids cannot be read."""
    rows = _one_per_line(conform(_rows(spark, tables)))
    return rows.select(*ROW_KEY, *PRODUCT_COLUMNS)


def stamp_brand_job(spark: SparkSession, tables: str) -> DataFrame:
    """The brand every cleaned line carries: its store profile, whatever the brand cell says."""
    rows = _one_per_line(_rows(spark, tables).where(F.col("profile").isin(*CLEANERS)))
    return rows.select(*ROW_KEY, F.col("profile").alias("brand"))


def drop_missing_id_job(spark: SparkSession, tables: str) -> DataFrame:
    """The store lines that survive cleaning's first filter: those with a product id."""
    rows = _one_per_line(_rows(spark, tables).where(F.col("profile").isin(*CLEANERS) & F.col("id").isNotNull()))
    return rows.select(*ROW_KEY, "id")


def fallback_original_price_job(spark: SparkSession, tables: str) -> DataFrame:
    """Hoka and nike lines: an original price of 0 or less takes the sale price; `fell_back` marks those."""
    rows = _one_per_line(_rows(spark, tables).where(F.col("profile").isin("hoka", "nike")))
    sale, original = coerce_prices(F.col("price_sale"), F.col("price_original"), F.col("profile"))
    clipped = F.when(F.col("profile") == "nike", F.greatest(number_or_zero(F.col("price_original")), F.lit(0.0))) \
        .otherwise(number_or_zero(F.col("price_original")))
    return rows.select(*ROW_KEY, sale.alias("price_sale"), original.alias("price_original"),
                       (clipped <= 0).alias("fell_back"))


def fill_missing_image_job(spark: SparkSession, tables: str) -> DataFrame:
    """Hoka lines: a missing image becomes the placeholder image."""
    rows = _one_per_line(_rows(spark, tables).where(F.col("profile") == "hoka"))
    return rows.select(*ROW_KEY, filled_image(F.col("image")).alias("image"))


def title_from_url_job(spark: SparkSession, tables: str) -> DataFrame:
    """A readable title for every distinct product URL of the raw zone."""
    urls = read_table(spark, tables, "raw_products").select("url").where(
        F.col("url").isNotNull() & (F.col("url") != "")).distinct()
    return urls.select("url", title_from_url(F.col("url")).alias("title"))


# Reference SQL (DuckDB, tables as views) for the rules SQL can state exactly.
_PROFILE_SQL = r"regexp_extract(source_file, '/raw/\d{4}/\d{2}/\d{2}/([^/_]*)', 1)"

BRAND_FROM_FILENAME_SQL = r"""
SELECT source_file,
       regexp_extract(source_file, '/raw/(\d{4})/(\d{2})/(\d{2})/([^/_]*)', 4) AS brand,
       regexp_extract(source_file, '/raw/(\d{4})/(\d{2})/(\d{2})/', 1)
         || regexp_extract(source_file, '/raw/(\d{4})/(\d{2})/(\d{2})/', 2)
         || regexp_extract(source_file, '/raw/(\d{4})/(\d{2})/(\d{2})/', 3) AS dwid,
       TRY_CAST(regexp_extract(source_file, '/raw/(\d{4})/(\d{2})/(\d{2})/', 1) AS INTEGER) AS year,
       TRY_CAST(regexp_extract(source_file, '/raw/(\d{4})/(\d{2})/(\d{2})/', 2) AS INTEGER) AS month,
       TRY_CAST(regexp_extract(source_file, '/raw/(\d{4})/(\d{2})/(\d{2})/', 3) AS INTEGER) AS day
FROM (SELECT DISTINCT source_file FROM raw_products)
"""

COERCE_PRICES_SQL = r"""
WITH r AS (
  SELECT DISTINCT source_file, line_no, price_sale, price_original, """ + _PROFILE_SQL + r""" AS profile
  FROM raw_products),
n AS (
  SELECT source_file, line_no, profile,
    CASE WHEN regexp_full_match(trim(price_sale), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN CAST(trim(price_sale) AS DOUBLE) ELSE 0 END AS s,
    CASE WHEN regexp_full_match(trim(price_original), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN CAST(trim(price_original) AS DOUBLE) ELSE 0 END AS o
  FROM r),
c AS (
  SELECT source_file, line_no, profile,
    CASE WHEN profile IN ('nike', 'worldbalance') THEN greatest(s, 0) ELSE s END AS s,
    CASE WHEN profile IN ('nike', 'worldbalance') THEN greatest(o, 0) ELSE o END AS o
  FROM n)
SELECT source_file, line_no, CAST(s AS DOUBLE) AS price_sale,
       CAST(CASE WHEN profile IN ('hoka', 'nike') AND o <= 0 THEN s ELSE o END AS DOUBLE) AS price_original
FROM c
"""

EXCLUDE_KEYWORDS_SQL = r"""
SELECT DISTINCT source_file, line_no,
  NOT (coalesce(regexp_matches(nullif(title, ''), '(?i)(sportswear|tshirt|drifit|t-shirt|cap|shorts|short|jacket|hoodie|backpack|socks|trousers|bag)'), false)
    OR coalesce(regexp_matches(nullif(subTitle, ''), '(?i)(sportswear|tshirt|drifit|t-shirt|cap|shorts|short|jacket|hoodie|backpack|socks|trousers|bag)'), false)) AS keep
FROM raw_products
WHERE """ + _PROFILE_SQL + r""" = 'nike'
"""

DEDUPE_KEEP_FIRST_SQL = r"""
SELECT source_file, id, min(line_no) AS line_no
FROM raw_products
WHERE """ + _PROFILE_SQL + r""" IN ('hoka', 'nike') AND nullif(id, '') IS NOT NULL
GROUP BY source_file, id
"""

MERGE_FIRST_NON_NULL_SQL = r"""
SELECT source_file, id,
""" + ",\n".join(
    f"  arg_min(nullif({c}, ''), line_no) FILTER (WHERE nullif({c}, '') IS NOT NULL) AS {c}"
    for c in ["title", "subTitle", "url", "image", "price_sale", "price_original", "age_group", "brand", "extra"]
) + r"""
FROM raw_products
WHERE """ + _PROFILE_SQL + r""" = 'worldbalance' AND nullif(id, '') IS NOT NULL
GROUP BY source_file, id
"""

STAMP_BRAND_SQL = r"""
SELECT DISTINCT source_file, line_no, """ + _PROFILE_SQL + r""" AS brand
FROM raw_products
WHERE """ + _PROFILE_SQL + r""" IN ('hoka', 'nike', 'worldbalance')
"""

DROP_MISSING_ID_SQL = r"""
SELECT DISTINCT source_file, line_no, id
FROM raw_products
WHERE """ + _PROFILE_SQL + r""" IN ('hoka', 'nike', 'worldbalance') AND nullif(id, '') IS NOT NULL
"""

FILL_MISSING_IMAGE_SQL = r"""
SELECT DISTINCT source_file, line_no, coalesce(nullif(image, ''), 'no_image.png') AS image
FROM raw_products
WHERE """ + _PROFILE_SQL + r""" = 'hoka'
"""

FALLBACK_ORIGINAL_PRICE_SQL = r"""
WITH n AS (
  SELECT DISTINCT source_file, line_no, """ + _PROFILE_SQL + r""" AS profile,
    CASE WHEN regexp_full_match(trim(price_sale), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN CAST(trim(price_sale) AS DOUBLE) ELSE 0 END AS s,
    CASE WHEN regexp_full_match(trim(price_original), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN CAST(trim(price_original) AS DOUBLE) ELSE 0 END AS o
  FROM raw_products
  WHERE """ + _PROFILE_SQL + r""" IN ('hoka', 'nike')),
c AS (
  SELECT source_file, line_no,
    CASE WHEN profile = 'nike' THEN greatest(s, 0) ELSE s END AS s,
    CASE WHEN profile = 'nike' THEN greatest(o, 0) ELSE o END AS o
  FROM n)
SELECT source_file, line_no, s AS price_sale, CASE WHEN o <= 0 THEN s ELSE o END AS price_original,
       o <= 0 AS fell_back
FROM c
"""

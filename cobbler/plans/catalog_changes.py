"""What changed in the catalog from one daily snapshot to the next, for services that keep a copy.

A product is a brand and an id.  Each day on which a brand has any row is compared with the
brand's day before it, the first one with nothing.  Applying a brand's changes in order of
their days gives exactly that day's products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cobbler.operators.sizing import broadcast_if_within
from cobbler.plans.catalog_search import ROW_ORDER, SHOWN
from cobbler.tables import read_table


def snapshot_days(facts: DataFrame) -> DataFrame:
    """`(brand, day, number, next_day)`: the days of each brand's snapshots in order."""
    in_order = Window.partitionBy("brand").orderBy("day")
    days = facts.select("brand", F.make_date("year", "month", "day").alias("day")).distinct()
    return days.select("brand", "day", F.row_number().over(in_order).alias("number"), F.lead("day").over(in_order).alias("next_day"))


def catalog_changes(facts: DataFrame) -> DataFrame:
    """One row per product and day on which it was added, changed or removed.

    `changed` names the columns that an update gives new values.  Of a product's rows of one
    day that differ, the one that the search catalog shows counts.  Rows without an id are
    no products.
    """
    shown = F.struct(*SHOWN)
    products = (facts.where(F.col("id").isNotNull())
                .groupBy("brand", "id", F.make_date("year", "month", "day").alias("day"))
                .agg(F.min(F.struct(*[part for c in ROW_ORDER for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])).alias("first"))
                .select("brand", "id", "day", *[f"first.{c}" for c in SHOWN])
                .join(broadcast_if_within(snapshot_days(facts)), ["brand", "day"]))
    history = Window.partitionBy("brand", "id").orderBy("number")
    products = (products.withColumns({"before": F.lag(shown).over(history), "seen": F.lag("number").over(history), "again": F.lead("number").over(history)})
                .withColumn("stayed", F.coalesce(F.col("seen") == F.col("number") - 1, F.lit(False))))
    differing = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in SHOWN]), lambda c: c.isNotNull())
    nothing = F.array().cast("array<string>")
    here = (products.withColumn("changed", F.when(F.col("stayed"), differing).otherwise(nothing))
            .where(~F.col("stayed") | (F.size("changed") > 0))
            .select("brand", "id", "day", F.when(F.col("stayed"), "update").otherwise("insert").alias("op"), *SHOWN, "changed"))
    gone = (products.where(F.col("next_day").isNotNull() & F.coalesce(F.col("again") != F.col("number") + 1, F.lit(True)))
            .select("brand", "id", F.col("next_day").alias("day"), F.lit("delete").alias("op"),
                    *[F.lit(None).cast(facts.schema[c].dataType).alias(c) for c in SHOWN], nothing.alias("changed")))
    return here.unionByName(gone)


def catalog_changes_job(spark: SparkSession, tables: str) -> DataFrame:
    """The change feed of the daily snapshots."""
    return catalog_changes(read_table(spark, tables, "daily_products"))


# Reference SQL (DuckDB, tables as views): each day is joined in full with the brand's day before it.
CATALOG_CHANGES_SQL = r"""
WITH seen AS (SELECT *, make_date(year, month, day) AS d FROM daily_products),
days AS (SELECT brand, d, row_number() OVER (PARTITION BY brand ORDER BY d) AS n FROM (SELECT DISTINCT brand, d FROM seen)),
products AS (
  SELECT brand, id, n, title, subTitle, url, image, price_sale, price_original, gender, age_group, extra
  FROM seen JOIN days USING (brand, d) WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY brand, id, n ORDER BY price_sale NULLS LAST, price_original NULLS LAST,
    title NULLS LAST, subTitle NULLS LAST, url NULLS LAST, image NULLS LAST, age_group NULLS LAST, extra NULLS LAST,
    gender NULLS LAST) = 1),
pairs AS (
  SELECT coalesce(l.brand, e.brand) AS brand, coalesce(l.id, e.id) AS id, coalesce(l.n, e.n + 1) AS n,
    CASE WHEN e.id IS NULL THEN 'insert' WHEN l.id IS NULL THEN 'delete' ELSE 'update' END AS op,
    l.* EXCLUDE (brand, id, n),
    list_filter([CASE WHEN l.title IS DISTINCT FROM e.title THEN 'title' END,
      CASE WHEN l.subTitle IS DISTINCT FROM e.subTitle THEN 'subTitle' END, CASE WHEN l.url IS DISTINCT FROM e.url THEN 'url' END,
      CASE WHEN l.image IS DISTINCT FROM e.image THEN 'image' END,
      CASE WHEN l.price_sale IS DISTINCT FROM e.price_sale THEN 'price_sale' END,
      CASE WHEN l.price_original IS DISTINCT FROM e.price_original THEN 'price_original' END,
      CASE WHEN l.gender IS DISTINCT FROM e.gender THEN 'gender' END,
      CASE WHEN l.age_group IS DISTINCT FROM e.age_group THEN 'age_group' END,
      CASE WHEN l.extra IS DISTINCT FROM e.extra THEN 'extra' END], lambda c: c IS NOT NULL) AS differs
  FROM products l FULL JOIN products e ON l.brand = e.brand AND l.id = e.id AND l.n = e.n + 1)
SELECT p.brand, id, days.d AS day, op, title, subTitle, url, image, price_sale, price_original, gender, age_group, extra,
  CASE WHEN op = 'update' THEN differs ELSE [] END AS changed
FROM pairs p JOIN days ON days.brand = p.brand AND days.n = p.n
WHERE op <> 'update' OR len(differs) > 0
"""

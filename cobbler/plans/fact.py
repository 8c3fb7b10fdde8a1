"""The daily fact job: consolidate each day's cleaned files into a gated snapshot partition.

Per day, cleaned files are united by column name, exact repeats are dropped,
and the day is gated: conflicting `(brand, id)` keys, columns empty in every
row and missing prices, ids or brands fail it.  Passing days are written as
Parquet partitions; a failing day writes nothing and is reported.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, NumericType

from cobbler.functions.paths import path_date_parts, profile_from_path
from cobbler.operators.dedupe import distinct_rows
from cobbler.plans.cleaning import clean_all, publish_cleaned
from cobbler.sources.fact_store import read_fact, scan_fact_by_day, write_days
from cobbler.sources.raw_zone import raw_rows, select_day
from cobbler.tables import FACT_COLUMNS, read_table
from cobbler.workspace import new_work_dir

log = logging.getLogger(__name__)

FACT_GATE_CHECKS = ("duplicate_keys", "empty_columns", "null_price_sale", "null_id", "null_brand")


def tag_snapshot_date(cleaned: DataFrame) -> DataFrame:
    """Fact columns from cleaned rows: date and brand from the file path, in fact order."""
    parts = path_date_parts(F.col("source_file"))
    tagged = cleaned.withColumn("brand", profile_from_path(F.col("source_file")))
    for name, expr in parts.items():
        tagged = tagged.withColumn(name, expr)
    return tagged.select(*FACT_COLUMNS)


def day_rows(cleaned: DataFrame) -> DataFrame:
    """Each day's united rows, repeats in every column kept once."""
    return distinct_rows(tag_snapshot_date(cleaned))


def gate_report(rows: DataFrame) -> DataFrame:
    """Per day: conflicting keys, empty columns, missing values and the verdict."""
    def missing(c: str):
        col = F.col(c)
        if isinstance(rows.schema[c].dataType, (DoubleType, FloatType)):
            return col.isNull() | F.isnan(col)
        return col.isNull()

    agg = rows.groupBy("dwid").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct("brand", "id"))).alias("duplicate_keys"),
        *[F.count(F.col(c)).alias(f"_n_{c}") for c in FACT_COLUMNS],
        F.count_if(missing("price_sale")).alias("null_price_sale"),
        F.count_if(missing("id")).alias("null_id"),
        F.count_if(missing("brand")).alias("null_brand"),
    )
    empty = F.array_sort(F.array_compact(F.array(
        *[F.when(F.col(f"_n_{c}") == 0, F.lit(c)) for c in FACT_COLUMNS])))
    out = agg.select("dwid", "rows", "duplicate_keys", empty.alias("empty_columns"),
                     "null_price_sale", "null_id", "null_brand")
    passed = ((F.col("duplicate_keys") == 0) & (F.size("empty_columns") == 0) & (F.col("null_price_sale") == 0)
              & (F.col("null_id") == 0) & (F.col("null_brand") == 0))
    return out.withColumn("passed", passed)


def stringify_for_export(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Non-numeric columns but those to `keep` as text (arrays and structs as compact JSON), nulls as ''."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in keep or isinstance(f.dataType, NumericType):
            cols.append(c)
        elif isinstance(f.dataType, (ArrayType,)) or f.dataType.typeName() in ("struct", "map"):
            cols.append(F.coalesce(F.to_json(c), F.lit("")).alias(f.name))
        else:
            cols.append(F.coalesce(c.cast("string"), F.lit("")).alias(f.name))
    return df.select(*cols)


def build_daily_fact(spark: SparkSession, cleaned: DataFrame, fact_root: str) -> tuple[DataFrame, DataFrame]:
    """Gate and publish every day present in `cleaned`; returns (published days, gate report).

    The distinct day rows feed both the gate and the write, so they are kept
    in memory and on disk for the length of the job.  Only passing days are
    written; the set of days is tiny, so the verdicts are broadcast.
    """
    rows = day_rows(cleaned).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report = gate_report(rows)
        verdicts = report.collect()
        passing = [r["dwid"] for r in verdicts if r["passed"]]
        if passing:
            write_days(stringify_for_export(rows.where(F.col("dwid").isin(passing))), fact_root)
        report = spark.createDataFrame(verdicts, report.schema)
    finally:
        rows.unpersist()
    if not passing:
        empty = spark.createDataFrame([], stringify_for_export(day_rows(cleaned)).schema)
        return empty.select(*FACT_COLUMNS), report
    return read_fact(spark, fact_root).where(F.col("dwid").isin(passing)), report


def clean_and_publish(spark: SparkSession, tables: str, day: dt.date | None = None) -> DataFrame:
    """Clean every raw file, or one day's, into a fresh clean zone and return the cleaned rows."""
    raw = read_table(spark, tables, "raw_products")
    rows = raw_rows(raw if day is None else select_day(raw, day))
    back, _ = publish_cleaned(spark, clean_all(rows), new_work_dir(spark, "clean"))
    return back


def build_daily_fact_job(spark: SparkSession, tables: str, day: dt.date | None = None) -> DataFrame:
    """Clean the raw files, then publish one gated fact partition per passing day.

    With a `day` only that day is built, and it is an error if it has no files.
    """
    published, _ = build_daily_fact(spark, clean_and_publish(spark, tables, day), new_work_dir(spark, "fact"))
    return published


class FactGateError(RuntimeError):
    """A day's rows failed the fact gate; the message names every failure."""


def publish_fact_day(spark: SparkSession, raw: DataFrame, day: dt.date, fact_root: str) -> None:
    """Build one day from its raw files and put it in place of that day in the snapshot table.

    A day without files or with a failed gate ends in an error and leaves the table as it was.
    """
    rows = day_rows(clean_all(raw_rows(select_day(raw, day)))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        verdict = gate_report(rows).first()
        if verdict is None:
            raise FactGateError(f"{day}: no rows are left after cleaning")
        if not verdict["passed"]:
            failures = {name: verdict[name] for name in FACT_GATE_CHECKS if verdict[name]}
            raise FactGateError(f"{day}: {failures}")
        write_days(stringify_for_export(rows, keep=("gender",)), fact_root)
    finally:
        rows.unpersist()


def publish_fact_day_job(spark: SparkSession, tables: str,
                         days: tuple[dt.date, ...] = (dt.date(2025, 3, 10), dt.date(2025, 3, 12))) -> DataFrame:
    """The snapshot table after one publishing run for each of `days`; a day that fails doesn't stop the next."""
    root = new_work_dir(spark, "fact")
    write_days(read_table(spark, tables, "daily_products"), root)
    for day in days:
        try:
            publish_fact_day(spark, read_table(spark, tables, "raw_products"), day, root)
        except (FactGateError, FileNotFoundError) as error:
            log.error("not published: %s", error)
    return read_fact(spark, root)


def fact_gate_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per snapshot day: every fact-gate failure, computed before anything is written."""
    return gate_report(day_rows(clean_all(raw_rows(read_table(spark, tables, "raw_products")))))


def tag_snapshot_date_job(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned rows in fact layout: snapshot date and brand taken from each file's path, in fact column order."""
    return tag_snapshot_date(clean_all(raw_rows(read_table(spark, tables, "raw_products"))))


def sink_fact_parquet_job(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the snapshot as Parquet partitioned by year, month and day, and read the table back."""
    root = new_work_dir(spark, "fact")
    write_days(read_table(spark, tables, "daily_products"), root)
    return read_fact(spark, root)


def distinct_fact_rows_job(spark: SparkSession, tables: str) -> DataFrame:
    """Snapshot rows with exact repeats dropped."""
    return distinct_rows(read_table(spark, tables, "daily_products"))


def stringify_for_export_job(spark: SparkSession, tables: str) -> DataFrame:
    """Snapshot rows ready for a text-only export."""
    return stringify_for_export(read_table(spark, tables, "daily_products").select(*FACT_COLUMNS))


def replace_fact_day(spark: SparkSession, fact_root: str, day: dt.date, rows: DataFrame) -> DataFrame:
    """Rewrite one day partition of a fact table with `rows`, leaving other days alone.

    The rows are staged first: overwriting a partition while reading it would
    destroy the input.
    """
    staging = new_work_dir(spark, "fact-day")
    rows.where((F.col("year") == day.year) & (F.col("month") == day.month) & (F.col("day") == day.day)) \
        .select(*FACT_COLUMNS).write.parquet(staging)
    write_days(spark.read.parquet(staging), fact_root)
    return read_fact(spark, fact_root)


def replace_fact_day_job(spark: SparkSession, tables: str, day: dt.date = dt.date(2025, 3, 5)) -> DataFrame:
    """Publish the snapshot as a partitioned table, then rewrite one day with its distinct rows."""
    root = new_work_dir(spark, "fact")
    write_days(read_table(spark, tables, "daily_products"), root)
    table = read_fact(spark, root)
    day_only = table.where((F.col("year") == day.year) & (F.col("month") == day.month) & (F.col("day") == day.day))
    return replace_fact_day(spark, root, day, distinct_rows(day_only))


def scan_fact_by_day_job(spark: SparkSession, tables: str, year: int | None = 2025, month: int | None = 4,
                         day: int | None = 1) -> DataFrame:
    """`id, title, subTitle` of one snapshot day (2025-04-01 unless told otherwise)."""
    return scan_fact_by_day(read_table(spark, tables, "daily_products"), year, month, day)


def scan_day_partition_job(spark: SparkSession, tables: str, day: dt.date = dt.date(2025, 3, 10)) -> DataFrame:
    """Rows of every raw CSV file landed under one day's prefix; no file is an error."""
    return select_day(read_table(spark, tables, "raw_products"), day).drop("profile")


# Reference SQL (DuckDB, tables as views).
DISTINCT_FACT_ROWS_SQL = "SELECT DISTINCT * FROM daily_products"

STRINGIFY_FOR_EXPORT_SQL = r"""
SELECT coalesce(dwid, '') AS dwid, year, month, day, coalesce(brand, '') AS brand, coalesce(id, '') AS id,
       coalesce(title, '') AS title, coalesce(subTitle, '') AS subTitle, coalesce(url, '') AS url,
       coalesce(image, '') AS image, price_sale, price_original,
       coalesce(CAST(to_json(gender) AS VARCHAR), '') AS gender, coalesce(age_group, '') AS age_group,
       coalesce(extra, '') AS extra
FROM daily_products
"""

SCAN_FACT_BY_DAY_SQL = "SELECT id, title, subTitle FROM daily_products WHERE dwid = '20250401'"

SCAN_DAY_PARTITION_SQL = r"""
SELECT * FROM raw_products
WHERE contains(source_file, '/raw/2025/03/10/') AND lower(source_file) LIKE '%.csv'
"""

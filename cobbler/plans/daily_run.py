"""The daily run: dispatch, extract, land raw CSV, clean, check and publish gated files.

Every accepted request is extracted from its landed pages and landed as one
raw CSV per crawl.  The files just landed are read back (so cleaning sees exactly what
was landed, and a day costs as much as the one before it), cleaned in one pass under
each file's store profile and checked with the profile's suite.  Files that pass every
check replace their published versions; failing ones are withdrawn and reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cobbler.operators.quality import gate
from cobbler.plans.cleaning import clean_all
from cobbler.plans.extraction import dispatch_requests, extract_hoka, extract_nike, extract_worldbalance, land_extracted
from cobbler.plans.quality_jobs import quality_report_for
from cobbler.sources.published_files import PublishedFiles
from cobbler.sources.raw_zone import scan_product_csv
from cobbler.tables import PRODUCT_COLUMNS, read_table
from cobbler.workspace import checkpoint_root, new_work_dir

EXTRACTORS = {"hoka": extract_hoka, "nike": extract_nike, "worldbalance": extract_worldbalance}
NO_ROWS = "source_file string, line_no long, profile string, " + ", ".join(
    f"{c} {'array<string>' if c == 'gender' else 'string'}" for c in PRODUCT_COLUMNS)


def brand_daily_run(spark: SparkSession, landed: DataFrame, categories: DataFrame, requests: DataFrame,
                    root: str) -> DataFrame:
    """Run the whole chain; returns one row per landed raw file with its verdict and publication."""
    checkpoint_root(spark)
    dispatched = dispatch_requests(requests, categories).checkpoint()
    zone = f"{root}/raw"
    errors, landed_files = [], []
    for brand, extract in EXTRACTORS.items():
        records = extract(landed, categories, dispatched).checkpoint()
        files, empty = land_extracted(spark, records, requests, dispatched, brand, zone)
        landed_files += [r["path"] for r in files.collect()]
        errors.extend((c, brand) for c in empty)
    if landed_files:
        rows = scan_product_csv(spark, landed_files, zone, scheme="/", required=("id",)).checkpoint()
    else:
        rows = spark.createDataFrame([], NO_ROWS)
    cleaned = clean_all(rows).checkpoint()
    report = quality_report_for({profile: cleaned.where(F.col("brand") == profile) for profile in EXTRACTORS}, rows)
    verdicts = gate(report).checkpoint()
    PublishedFiles(spark, f"{root}/published").publish(cleaned, verdicts)
    counts = report.select("source_file", "rows").distinct()
    out = verdicts.join(counts, "source_file", "left").withColumn("published", F.col("passed"))
    if errors:
        empty = spark.createDataFrame([(f"crawl {c} ({b}): no records", False, ["no_records"], 0, False)
                                       for c, b in errors], out.select("source_file", "passed", "failed_checks",
                                                                       "rows", "published").schema)
        out = out.select("source_file", "passed", "failed_checks", "rows", "published").unionByName(empty)
    return out.select("source_file", "passed", "failed_checks", "rows", "published")


def brand_daily_run_job(spark: SparkSession, tables: str) -> DataFrame:
    """The daily run over every request and landed page."""
    return brand_daily_run(spark, read_table(spark, tables, "landed_pages"), read_table(spark, tables, "categories"),
                           read_table(spark, tables, "extract_requests"), new_work_dir(spark, "daily-run"))

"""Publishing whole units (a snapshot day, a crawl) as numbered builds.

A streaming batch that touches a unit rebuilds it completely and writes the
rows under `<root>/units/unit=<u>/build=<b>/`, then appends `(unit, build,
passed, decided_at)` to `<root>/_manifest`.  Readers take each unit's latest build and show
its rows only if it passed, so a unit that starts failing disappears without
anything being deleted.  Rewriting the same batch id replaces the same
partitions, and of its verdicts the last one counts.

Where units are many and small, a build's rows share the folder `<root>/units/build=<b>/`:
a folder for each unit would cost more to write and list than the rows themselves.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, functions as F

from cobbler.operators.sizing import broadcast_if_within
from cobbler.sources.fact_store import spread_by


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def publish_builds(spark: SparkSession, root: str, rows: DataFrame, unit_col: str,
                   verdicts: list[tuple[str, bool]], build: int, gathered: bool = False, together: bool = False) -> None:
    """Write the rows of passing units as build `build` and record every unit's verdict.

    Rows are spread by unit first, unless they are `gathered`: each unit in few partitions already.
    With `together`, all units of the build share one folder, and rows are written where they are.
    A root keeps to one of the two layouts.
    """
    passing = [u for u, ok in verdicts if ok]
    if passing:
        picked = rows.where(F.col(unit_col).cast("string").isin(passing)) \
            .withColumn("unit", F.col(unit_col).cast("string")).withColumn("build", F.lit(build))
        ((picked if gathered or together else spread_by(picked, ["unit"]))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(*["build"] if together else ["unit", "build"]).parquet(f"{root}/units"))
    now = time.time_ns()
    manifest = spark.createDataFrame([(u, build, ok, now) for u, ok in verdicts], "unit string, build bigint, passed boolean, decided_at bigint")
    manifest.coalesce(1).write.mode("append").parquet(f"{root}/_manifest")


def read_current(spark: SparkSession, root: str, columns: list[str], schema: str) -> DataFrame:
    """Rows of each unit's latest build, for units whose latest build passed."""
    if not _exists(spark, f"{root}/_manifest"):
        return spark.createDataFrame([], schema)
    manifest = spark.read.parquet(f"{root}/_manifest")
    latest = manifest.groupBy("unit").agg(F.max_by("passed", F.struct("build", "decided_at")).alias("passed"), F.max("build").alias("build"))
    live = latest.where("passed").select("unit", "build")
    if not _exists(spark, f"{root}/units") or live.limit(1).count() == 0:
        return spark.createDataFrame([], schema)
    units = spark.read.option("basePath", f"{root}/units").schema(
        f"{schema}, unit string, build bigint").parquet(f"{root}/units")
    # One manifest row per unit: broadcast while the count of units stays within the bound.
    return units.join(broadcast_if_within(live), ["unit", "build"], "left_semi").select(*columns)

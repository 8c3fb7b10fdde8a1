"""The raw zone: headered UTF-8 CSV files, one per extraction run.

A file lives at `<zone>/<bucket>/raw/YYYY/MM/DD/<brand>_<category>_extracted.csv`
and mirrors the object key `s3://<bucket>/raw/...`.  Spark writes every file as
a folder of headered part files, each a contiguous run of the file's lines,
whose names sort in line order; a reader numbers lines across the parts in name
order, so line numbers follow the order written.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cobbler.functions.gender import decode_gender
from cobbler.functions.paths import profile_from_path
from cobbler.functions.text import empty_to_null
from cobbler.sources.csv_records import read_records
from cobbler.tables import PRODUCT_COLUMNS

# CSV dialect of the raw zone: doubled quotes, multi-line cells, no trimming.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
}

_KEY = "_location"


def csv_cells(df: DataFrame) -> DataFrame:
    """What a CSV reader yields for raw rows: empty cells become null."""
    return df.select(
        *[empty_to_null(F.col(c)).alias(c) if c in PRODUCT_COLUMNS else F.col(c) for c in df.columns]
    )


def with_profile(df: DataFrame, path_col: str = "source_file") -> DataFrame:
    return df.withColumn("profile", profile_from_path(F.col(path_col)))


def raw_rows(raw_products: DataFrame) -> DataFrame:
    """Raw rows as the cleaners see them: empty cells null, gender decoded, profile from the path."""
    cells = with_profile(csv_cells(raw_products))
    return cells.withColumn("gender", decode_gender(F.col("gender")))


def relative_location(source_file: Column) -> Column:
    """`s3://bucket/raw/...` -> `bucket/raw/...`; other paths keep everything after a scheme."""
    return F.regexp_replace(source_file, r"^[A-Za-z][A-Za-z0-9+.-]*://", "")


def land_csv(df: DataFrame, zone: str, location: Column, order: Column,
             columns: list[str] | None = None) -> DataFrame:
    """Write each location's rows, in `order`, as one headered CSV under `zone`.

    Returns one row per written file (location, path).  Empty input is an error
    and writes nothing.  Rows are range-partitioned by (location, order): small
    files spread over all tasks, and a file holding a large share of the rows
    spans several consecutive partitions, each writing one contiguous part whose
    name (its partition number) sorts in line order.  Files are then published
    by renaming their folders (metadata only).  A file already at a location is
    moved aside first, so landing again leaves the same files as landing once.
    """
    columns = columns or PRODUCT_COLUMNS
    spark = df.sparkSession

    def as_text(c: str) -> Column:
        t = df.schema[c].dataType.typeName()
        return (F.to_json(F.col(c)) if t in ("array", "struct", "map") else F.col(c).cast("string")).alias(c)

    keyed = df.select(location.alias(_KEY), order.alias("_order"), *[as_text(c) for c in columns])
    if keyed.limit(1).count() == 0:
        raise ValueError("nothing to land: the input has no rows")
    staging = f"{zone.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    (keyed.repartitionByRange(F.col(_KEY), F.col("_order"))
          .sortWithinPartitions(_KEY, "_order")
          .select(_KEY, *columns)
          .write.mode("errorifexists").options(**CSV_WRITE_OPTIONS)
          .partitionBy(_KEY).csv(staging))
    jvm = spark._jvm
    Path = jvm.org.apache.hadoop.fs.Path
    stage_path = Path(staging)
    fs = stage_path.getFileSystem(spark._jsc.hadoopConfiguration())
    replaced = f"{zone.rstrip('/')}/_replaced-{uuid.uuid4().hex[:12]}"

    def publish(folder) -> tuple[str, str]:
        rel = unquote(folder.getName()[len(_KEY) + 1:])
        target = Path(f"{zone.rstrip('/')}/{rel}")
        fs.mkdirs(target.getParent())
        if fs.exists(target):
            aside = Path(f"{replaced}/{rel}")
            fs.mkdirs(aside.getParent())
            fs.rename(target, aside)
        if not fs.rename(folder, target):
            raise OSError(f"could not publish {target}")
        return rel, target.toString()

    folders = [st.getPath() for st in fs.listStatus(stage_path) if st.getPath().getName().startswith(f"{_KEY}=")]
    with ThreadPoolExecutor(16) as publishers:
        return spark.createDataFrame(list(publishers.map(publish, folders)), "location string, path string")


def sink_raw_csv(raw_products: DataFrame, zone: str, columns: list[str] | None = None) -> DataFrame:
    """Land raw-zone rows as CSV files mirroring their `source_file` keys."""
    return land_csv(raw_products, zone, relative_location(F.col("source_file")), F.col("line_no"), columns)


def read_raw_csv(spark: SparkSession, paths: str | list[str], zone: str | None = None, scheme: str = "s3://",
                 columns: list[str] = PRODUCT_COLUMNS, required: tuple[str, ...] = ()) -> DataFrame:
    """Read raw-zone CSV files as text with their file key and 1-based line numbers.

    Cells go to `columns` by the names in each file's header; a column that a file
    lacks is null, and one that is `required` then fails the read.  `source_file` is
    the logical file: the folder Spark wrote (when the part file sits in a folder
    named `*.csv`) or the file itself.  With `zone` given, the key is turned back
    into `<scheme><path below the zone>`.  `landed_at` is the file's column of that
    name, else its modification time.
    """
    def logical(path: Column) -> Column:
        path = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
        parent = F.regexp_extract(path, r"^(.*)/[^/]*$", 1)
        return F.when(F.lower(parent).endswith(".csv"), parent).otherwise(path)

    rows = read_records(spark, paths, logical, required).withColumn("_file", logical(F.col("path")))
    if zone is not None:
        rel = F.regexp_replace(F.col("_file"), r"^(file:)?/*", "/")
        zone_rel = F.regexp_replace(F.lit(zone.rstrip("/")), r"^(file:)?/*", "/")
        source = F.when(rel.startswith(F.concat(zone_rel, F.lit("/"))),
                        F.concat(F.lit(scheme), rel.substr(F.length(zone_rel) + 2, F.lit(1 << 30)))).otherwise(F.col("_file"))
    else:
        source = F.col("_file")

    def named(c: str) -> Column:
        return empty_to_null(F.get("cells", F.array_position("header", c).cast("int") - 1)).alias(c)

    return rows.select(source.alias("source_file"), "line_no", *[named(c) for c in columns],
                       F.coalesce(named("landed_at").try_cast("timestamp"), F.col("written")).alias("landed_at"))


def scan_product_csv(spark: SparkSession, paths: str | list[str], zone: str | None = None,
                     scheme: str = "s3://", required: tuple[str, ...] = ()) -> DataFrame:
    """Raw product rows with a declared schema: text cells, ids as text, gender decoded."""
    df = read_raw_csv(spark, paths, zone, scheme, required=required)
    df = df.withColumn("profile", profile_from_path(F.col("source_file"))) \
        .withColumn("gender", decode_gender(F.col("gender")))
    return df.select("source_file", "line_no", "profile", *PRODUCT_COLUMNS, "landed_at")


def day_prefix(day: dt.date) -> str:
    return f"/raw/{day:%Y/%m/%d}/"


def select_day(raw: DataFrame, day: dt.date) -> DataFrame:
    """Rows of every `.csv` file (any case, any depth) under one day's prefix; none is an error."""
    prefix = day_prefix(day)
    picked = raw.where(F.col("source_file").contains(prefix) & F.lower(F.col("source_file")).endswith(".csv"))
    if picked.select("source_file").limit(1).count() == 0:
        raise FileNotFoundError(f"no raw csv file under {prefix}")
    return picked


def read_day_files(spark: SparkSession, zone: str, day: dt.date) -> DataFrame:
    """Read every CSV file landed under one day's prefix in any bucket of a raw zone."""
    pattern = f"{zone.rstrip('/')}/*{day_prefix(day).rstrip('/')}"
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    matches = fs.globStatus(p)
    if not matches:
        raise FileNotFoundError(f"no raw csv file under {day_prefix(day)}")
    return read_raw_csv(spark, [m.getPath().toString() for m in matches], zone)

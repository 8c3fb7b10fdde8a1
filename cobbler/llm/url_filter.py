"""URL filtering by a list of hosts and folders, with a Bloom filter before an exact join.

Each listed entry speaks for its host and all subdomains: `host/path/` for every page
whose path starts with the entry's, `host/page` for that page alone, and `host` for
every page.  A url is looked up under each ending of its host, alone and joined with
each folder of its path and with the whole path.  A blocked Bloom filter, small enough
to broadcast whatever the list's length, drops nearly all of these candidates
where they are made; a hash join with the list settles the rest.

A url that is null or has no `://` has an empty host and path and matches nothing.
Urls that no entry fits get the default verdict.  Repeated rows get equal
verdicts; other columns of the input, whatever their names, play no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cobbler.operators.sizing import broadcast_if_within
from cobbler.tables import read_table

BLOCKS = 1 << 16          # 64-bit blocks of the filter: half a MB in all
BITS = 6                  # bits that one entry sets in its block

SITE_LIST = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


def host_of(url: Column) -> Column:
    """Text between the first `://` and the path, A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _block(entry: Column) -> Column:
    return F.pmod(F.xxhash64(entry), F.lit(BLOCKS)).cast("int")


def _mask(entry: Column) -> Column:
    """The bits that an entry sets in its block."""
    h = F.xxhash64(entry, F.lit("bits"))
    mask = F.lit(0).cast("long")
    for k in range(BITS):
        bit = F.shiftright(h, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return mask


def bloom_filter(entries: DataFrame) -> DataFrame:
    """`(block, bits)` of the listed entries: at most BLOCKS rows for a list of any length."""
    return (entries.groupBy(_block(F.col("entry")).alias("block"))
            .agg(F.bit_or(_mask(F.col("entry"))).alias("bits")))


def _candidates(host: Column, path: Column, labels: int, folders: int, whole: bool) -> Column:
    """Host endings joined with the path's folders, no deeper than the list goes.

    With `whole` also host endings alone and with the whole path.
    """
    parts = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))),
                        lambda k: F.array_join(F.slice(parts, -k, k), "."))
    steps = F.split(path, "/")
    paths = F.transform(F.sequence(F.lit(1), F.least(F.size(steps) - 1, F.lit(folders))),
                        lambda k: F.concat(F.array_join(F.slice(steps, 1, k), "/"), F.lit("/")))
    if whole:
        paths = F.array_distinct(F.concat(F.when(path != "", paths).otherwise(F.array().cast("array<string>")), F.array(F.lit(""), path)))
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))


def match_urls(urls: DataFrame, entries: DataFrame) -> DataFrame:
    """The longest entry that fits each distinct url: `(url, entry, verdict)`; urls without one are absent.

    `urls` has a column `url`; `entries` has `entry` (a host, a folder
    that ends with `/`, or a page) and `verdict`.  Of equally long entries the first in text order wins.
    """
    entries = entries.filter("entry != ''").groupBy("entry").agg(F.min("verdict").alias("verdict"))
    host_part = F.split_part(F.col("entry"), F.lit("/"), F.lit(1))
    depth = entries.agg(F.max(F.size(F.split(host_part, r"\."))), F.max(F.size(F.split("entry", "/")) - 1),
                        F.max(~F.col("entry").endswith("/"))).first()
    distinct = urls.select("url").distinct().select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    looked_up = (distinct.filter((F.col("host") != "") & (F.col("path").startswith("/") | F.lit(bool(depth[2]))))
                 .select("url", F.explode(_candidates(F.col("host"), F.col("path"), depth[0] or 1, depth[1] or 1, bool(depth[2]))).alias("entry")))
    possible = (looked_up.withColumn("block", _block(F.col("entry")))
                .join(F.broadcast(bloom_filter(entries)), "block")
                .filter(F.col("bits").bitwiseAND(_mask(F.col("entry"))) == _mask(F.col("entry")))
                .select("url", "entry"))
    found = possible.join(broadcast_if_within(entries), "entry")
    best = found.groupBy("url").agg(F.min(F.struct(-F.length("entry"), F.col("entry"), F.col("verdict"))).alias("best"))
    return best.select("url", "best.entry", "best.verdict")


def judge_urls(pages: DataFrame, entries: DataFrame, default: str = "allow", key: str = "page_id") -> DataFrame:
    """Host, path, the entry that decided (null if none) and the verdict for every row of `pages`."""
    matched = match_urls(pages, entries).select(F.col("url").alias("matched_url"), F.col("entry").alias("rule"), "verdict")
    pages = pages.select(F.col(key), "url")
    return (pages.join(matched, pages["url"] == matched["matched_url"], "left")
            .select(key, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "rule",
                    F.coalesce("verdict", F.lit(default)).alias("verdict")))


def url_filter_job(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict on every page's url by the site list."""
    return judge_urls(read_table(spark, tables, "pages"), spark.createDataFrame(SITE_LIST, "entry string, verdict string"))

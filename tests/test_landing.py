"""Landing and reading raw files, and what becomes of crawls and files without rows."""

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cobbler.operators import html_parse
from cobbler.plans.extraction import (dispatch_requests, land_all_stores, land_extracted, landed_records, max_page_number,
                                      named_size, union_sources_job)
from cobbler.plans.price_history import price_history
from cobbler.sources.raw_zone import land_csv, read_raw_csv, relative_location
from cobbler.tables import PRODUCT_COLUMNS, read_table
from cobbler.workspace import new_work_dir


def write_text(spark, path, text):
    """One file with this text, wherever Spark keeps its files."""
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = fs_path.getFileSystem(spark._jsc.hadoopConfiguration()).create(fs_path)
    out.write(bytearray(text.encode()))
    out.close()


def test_cells_are_assigned_by_header_name(spark):
    zone = new_work_dir(spark, "test")
    write_text(spark, f"{zone}/b/raw/2025/03/01/hoka_x y_extracted.csv", 'title,id,extra\n"Ridge, ""low""\nsole",007,\nFjord,008,{}\n')
    write_text(spark, f"{zone}/b/raw/2025/03/01/hoka_z_extracted.csv", "id,currency,title\n009,PHP,Trail\n")
    rows = {r["id"]: r for r in read_raw_csv(spark, zone, zone, columns=[*PRODUCT_COLUMNS, "currency"]).collect()}
    assert rows["007"]["title"] == 'Ridge, "low"\nsole' and rows["007"]["extra"] is None and rows["008"]["line_no"] == 2
    assert rows["007"]["source_file"] == "s3://b/raw/2025/03/01/hoka_x y_extracted.csv"
    assert (rows["009"]["title"], rows["009"]["currency"], rows["009"]["url"]) == ("Trail", "PHP", None)
    write_text(spark, f"{zone}/b/raw/2025/03/01/hoka_w_extracted.csv", "title,url\nNo id,u\n")
    with pytest.raises(Exception, match="no id column"):
        read_raw_csv(spark, zone, zone, required=("id",)).collect()


def test_landing_again_replaces_the_file(spark):
    zone = new_work_dir(spark, "test")
    for titles in (["old", "older"], ["new"]):
        rows = spark.createDataFrame([("s3://b/raw/2025/03/01/nike_all_extracted.csv", i, t) for i, t in enumerate(titles)],
                                     "source_file string, line_no long, title string")
        land_csv(rows, zone, relative_location(F.col("source_file")), F.col("line_no"), ["title"])
    assert [r["title"] for r in read_raw_csv(spark, zone, zone).collect()] == ["new"]


def test_only_crawls_of_the_same_store_with_records_share_a_path(spark, tables):
    day = dt.datetime(2025, 3, 1, 8)
    requests = spark.createDataFrame(
        [(1, "hoka", "all", "1", day), (2, "nike", "all", "1", day), (3, "hoka", "all", "1", day.replace(hour=7)),
         (4, "hoka", "all", "1", day.replace(hour=9)), (5, "nobody", "all", "1", day.replace(hour=10))],
        "request_id long, brand string, category string, pages string, requested_at timestamp")
    dispatched = dispatch_requests(requests, read_table(spark, tables, "categories"))
    records = spark.createDataFrame([(1, "a"), (3, "b")], "crawl_id long, id string")
    for c in PRODUCT_COLUMNS[1:]:
        records = records.withColumn(c, F.lit("x"))
    zone = new_work_dir(spark, "test")
    landed, empty = land_extracted(spark, records, requests, dispatched, "hoka", zone)
    assert landed.count() == 1 and empty == [4]
    assert [r["id"] for r in read_raw_csv(spark, zone, zone).collect()] == ["a"]


def test_page_counts_take_whole_numbers_only(spark):
    body = '<div class="pagination"><a>2</a><a>7\n</a><a>x9</a></div>'
    page = spark.createDataFrame([(1, 1, "worldbalance", "listing", "/c", 0, "u", 200, body)],
                                 "page_id long, crawl_id long, brand string, kind string, category string, page_no int, url string, status int, body string")
    assert max_page_number(page).first()["n"] == 2


def test_a_size_element_is_read_from_its_value_then_its_labels(spark):
    names = ("text", *html_parse.SIZE_VALUES)
    cases = [(("t", "7", "8", "9", "l", "x"), "7"), (("t", "", "8", "9", "l", "x"), "8"), (("t", None, None, " 9 ", "l", "x"), "9"),
             (("t", None, None, "", "l", "x"), "t"), ((None, None, None, None, " l ", "x"), "l"), (("t", " ", "8", None, "", "x"), "x"), ((None,) * 6, None)]
    rows = spark.createDataFrame([(i, dict(zip(names, values))) for i, (values, _) in enumerate(cases)],
                                 f"i int, e struct<{','.join(f'{n}:string' for n in names)}>")
    assert [r["s"] for r in rows.orderBy("i").select(named_size(F.col("e")).alias("s")).collect()] == [size for _, size in cases]


def test_text_around_a_bare_angle_bracket_is_one_text():
    assert html_parse.parse_html("<p>Fjord <3 Pro <![x[y]]></p>").text(" ", strip=True).startswith("Fjord <3 Pro")


def test_rows_of_many_pages_leave_a_task_in_small_parts():
    # Made up for the test: pages of 100,000 characters with one tile each.
    body = '<div class="product" data-pid="p"></div>' + "<p>shoe</p>" * 9_100
    pages = pa.RecordBatch.from_pydict({"page_id": range(30), "crawl_id": [1] * 30, "category": ["c"] * 30, "body": [body] * 30})
    parts = list(html_parse.page_rows(html_parse.product_tiles, html_parse.TILE_SCHEMA)(iter([pages])))
    assert [i for part in parts for i in part.column("page_id").to_pylist()] == list(range(30))
    assert max(part.num_rows for part in parts) <= 11


def test_price_periods(spark):
    rows = [("1", 3, 10.0), ("1", 1, 10.0), ("1", 1, 12.0), ("1", 5, 0.0), ("1", 7, 8.0), ("1", 9, 10.0), ("2", 1, 0.0)]
    cleaned = spark.createDataFrame([(f"s3://b/raw/2025/03/{d:02}/hoka_a_extracted.csv", "hoka", i, p) for i, d, p in rows],
                                    "source_file string, brand string, id string, price_sale double")
    date = lambda d: dt.date(2025, 3, d)
    assert sorted(tuple(r) for r in price_history(cleaned).collect() if r["valid_to"]) == [
        ("hoka", "1", date(1), date(6), 10.0, 2), ("hoka", "1", date(7), date(8), 8.0, 1)]
    assert price_history(cleaned).where("valid_to IS NULL").count() == 1


def test_landing_all_stores_twice_leaves_the_same_records(spark, tables):
    zone = new_work_dir(spark, "test")
    land_all_stores(spark, tables, zone)
    once = landed_records(spark, zone).checkpoint()
    land_all_stores(spark, tables, zone)
    twice = landed_records(spark, zone)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    # One crawl owns each file, and all of its records are in it.
    assert once.groupBy("path").agg(F.count_distinct("crawl_id").alias("n")).where("n > 1").count() == 0
    extracted = union_sources_job(spark, tables).join(once.select("crawl_id", "brand").distinct(), ["crawl_id", "brand"], "left_semi")
    cells = ["crawl_id", "id", "price_sale", "price_original", "brand", "age_group"]
    assert once.count() > 0 and once.select(*cells).exceptAll(extracted.select(*cells)).count() == 0
    assert once.count() == extracted.count()

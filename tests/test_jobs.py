"""Job-level cases: dedupe and merges, quality gates, the fact build, upserts, the embedder."""

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F
from cobbler.operators.quality import QualityGateError, enforce, gate, suite_report
from cobbler.plans import cleaning as C
from cobbler.plans import fact as FA
from cobbler.sources.published_files import PublishedFiles
from cobbler.sources.raw_zone import raw_rows, read_raw_csv, sink_raw_csv
from cobbler.streaming.raw_to_fact import gathered_day_rows
from cobbler.tables import read_table
from cobbler.workspace import new_work_dir

RAW = ("source_file string, line_no bigint, id string, title string, subTitle string, url string, image string, "
       "price_sale string, price_original string, gender string, age_group string, brand string, extra string, "
       "landed_at timestamp")
TS = dt.datetime(2025, 5, 4, 12, 0)


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW)


def line(path, n, id_, title="t", image=None, sale="100", orig="120", gender="['male']", extra=None, sub="road"):
    return (path, n, id_, title, sub, "https://x.example.com/p/a.html", image, sale, orig, gender, "adult", "b",
            extra, TS)


def test_keep_first_and_first_non_null(spark):
    h = "s3://b/raw/2025/05/04/hoka_all_extracted.csv"
    w = "s3://b/raw/2025/05/04/worldbalance_all_extracted.csv"
    rows = raw_rows(raw(spark, [line(h, 1, "1", "a", None), line(h, 2, "1", "b", "i.png"),
                                line(w, 1, "1", "a", None), line(w, 2, "1", "b", "i.png")]))
    hoka = C.clean_profile(rows, "hoka").collect()
    assert [(r["title"], r["image"]) for r in hoka] == [("a", "no_image.png")]
    wb = C.clean_profile(rows, "worldbalance").collect()
    assert [(r["title"], r["image"]) for r in wb] == [("a", "i.png")]


def test_nike_filter_runs_before_dedupe(spark):
    n = "s3://b/raw/2025/05/04/nike_all_extracted.csv"
    rows = raw_rows(raw(spark, [line(n, 1, "9", "Run Jacket"), line(n, 2, "9", "Run")]))
    assert [r["title"] for r in C.clean_profile(rows, "nike").collect()] == ["Run"]


def test_wb_first_row_zero_price_wins(spark):
    w = "s3://b/raw/2025/05/04/worldbalance_all_extracted.csv"
    rows = raw_rows(raw(spark, [line(w, 1, "5", sale="n/a", gender="['male']"),
                                line(w, 2, "5", sale="300", gender="['female']")]))
    r = C.clean_profile(rows, "worldbalance").first()
    assert r["price_sale"] == 0.0 and r["gender"] == ["unisex"]


def test_suite_report_and_gate(spark):
    df = spark.createDataFrame([("f", "a", None), ("f", "a", "{bad"), ("f", "a", None), ("f", "b", None)],
                               "source_file string, id string, extra string")
    report = {r["check"]: r for r in suite_report(df, "worldbalance").collect()}
    assert report["duplicate_ids"]["violations"] == 2
    assert report["extra_valid_json"]["violations"] == 1
    assert report["price_nulls"]["violations"] == 2 and not report["price_nulls"]["passed"]
    assert report["subtitle_and_extra"]["violations"] == 1
    gated = gate(suite_report(df, "worldbalance")).first()
    assert not gated["passed"] and gated["failed_checks"] == sorted(gated["failed_checks"])
    with pytest.raises(QualityGateError):
        enforce(gate(suite_report(df, "worldbalance")))


def test_cleaned_files_pass_and_keys_unique(spark, tables):
    rows = raw_rows(read_table(spark, tables, "raw_products"))
    for profile in ("hoka", "nike", "worldbalance"):
        cleaned = C.clean_profile(rows, profile)
        assert cleaned.groupBy("source_file", "id").count().where("count > 1").count() == 0
        report = suite_report(cleaned, profile)
        # World Balance keeps the raw attribute text, which may not parse.
        failed = report.where(~F.col("passed") & ~((F.lit(profile) == "worldbalance")
                                                     & (F.col("check") == "extra_valid_json")))
        assert failed.count() == 0, failed.collect()[:3]


def test_fact_gate_blocks_conflicting_day(spark):
    ok = "s3://b/raw/2025/05/04/hoka_all_extracted.csv"
    bad = "s3://b/raw/2025/05/05/hoka_all_extracted.csv"
    bad2 = "s3://b/raw/2025/05/05/hoka_men_extracted.csv"
    other = "s3://b/raw/2025/05/06/hoka_all_extracted.csv"
    rows = raw_rows(raw(spark, [line(ok, 1, "1"), line(ok, 1, "1"), line(bad, 1, "1", sale="10"),
                                line(bad2, 1, "1", sale="20"), line(other, 1, "7")]))
    cleaned = C.clean_all(rows)
    root = new_work_dir(spark, "fact-test")
    published, report = FA.build_daily_fact(spark, cleaned, root)
    verdicts = {r["dwid"]: r for r in report.collect()}
    assert verdicts["20250504"]["passed"] and not verdicts["20250505"]["passed"]
    assert verdicts["20250505"]["duplicate_keys"] == 1
    assert sorted(r["dwid"] for r in published.collect()) == ["20250504", "20250506"]
    # A rerun of one day leaves the other written day alone.
    FA.build_daily_fact(spark, C.clean_all(raw_rows(raw(spark, [line(ok, 1, "2")]))), root)
    assert sorted(r["id"] for r in spark.read.parquet(root).collect()) == ["2", "7"]


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_replace_day_keeps_other_days(spark, tables):
    out = FA.replace_fact_day_job(spark, tables, dt.date(2025, 3, 5)).select(*FA.FACT_COLUMNS)
    src = read_table(spark, tables, "daily_products").select(*FA.FACT_COLUMNS)
    day = F.col("dwid") == "20250305"
    assert same_rows(out.where(~day), src.where(~day))
    assert same_rows(out.where(day), src.where(day).distinct())


def test_publishing_a_day_replaces_it_or_fails_and_changes_nothing(spark):
    def path(day, name="all"):
        return f"s3://b/raw/2025/05/{day}/hoka_{name}_extracted.csv"

    def published():
        return sorted((r["dwid"], r["id"], r["gender"]) for r in spark.read.parquet(root).collect())

    root = new_work_dir(spark, "fact-day-test")
    before = raw(spark, [line(path("04"), 1, "1"), line(path("05"), 1, "5")])
    FA.write_days(FA.day_rows(C.clean_all(raw_rows(before))), root)
    now = raw(spark, [line(path("04"), 1, "2"), line(path("05"), 1, "5", sale="10"), line(path("05", "men"), 1, "5", sale="20")])
    want = [("20250504", "2", ["male"]), ("20250505", "5", ["male"])]
    for _ in range(2):
        FA.publish_fact_day(spark, now, dt.date(2025, 5, 4), root)
        assert published() == want
    with pytest.raises(FA.FactGateError, match="duplicate_keys"):
        FA.publish_fact_day(spark, now, dt.date(2025, 5, 5), root)
    with pytest.raises(FileNotFoundError):
        FA.publish_fact_day(spark, now, dt.date(2025, 5, 6), root)
    assert published() == want


def test_only_one_whole_json_value_is_valid(spark):
    from cobbler.functions.extra import parses_as_json
    # Texts made up for the test; the second half has something after the first value, or no value.
    good = ['{"a": 1}', ' [1, 2] ', '"x"', "0", "null"]
    bad = ['{"a": 1} x', '{"a": 1}{}', "1, 2", "1]x", "1}x", '1, "b": 2', "{'a': 1}", '{"a": 1', "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)], "i int, t string")
    got = [r["ok"] for r in rows.select("i", parses_as_json(F.col("t")).alias("ok")).orderBy("i").collect()]
    assert got == [True] * len(good) + [False] * len(bad)


def test_csv_round_trip_is_lossless(spark):
    # Cells made up to exercise quoting: commas, doubled quotes, new lines, list literals, Unicode.
    p = "s3://b/raw/2025/05/04/hoka_/men-road_extracted.csv"
    rows = [line(p, 1, "007", 'say "hi", ok', extra='{"category": "a,b"}'),
            line(p, 2, "008", "two\nlines", gender="['male', \"female\"]", sub="Kids’ ñ"),
            line(p, 3, "", " padded ", image="")]
    zone = new_work_dir(spark, "zone-test")
    sink_raw_csv(raw(spark, rows), zone)
    back = read_raw_csv(spark, zone, zone).orderBy("line_no").collect()
    assert [r["source_file"] for r in back] == [p] * 3
    assert [r["line_no"] for r in back] == [1, 2, 3]
    assert back[0]["title"] == 'say "hi", ok' and back[0]["extra"] == '{"category": "a,b"}'
    assert back[1]["title"] == "two\nlines" and back[1]["gender"] == "['male', \"female\"]"
    assert back[1]["subTitle"] == "Kids’ ñ"
    assert back[2]["id"] is None and back[2]["title"] == " padded " and back[2]["image"] is None
    with pytest.raises(ValueError):
        sink_raw_csv(raw(spark, []), new_work_dir(spark, "zone-empty"))


def test_large_file_lands_as_ordered_parts(spark):
    import glob
    hot = "s3://b/raw/2025/05/04/hoka_all_extracted.csv"
    small = "s3://b/raw/2025/05/04/nike_all_extracted.csv"
    rows = [line(hot, n, str(n), f"t{n}") for n in range(1, 401)] + [line(small, 1, "1", "s")]
    zone = new_work_dir(spark, "zone-parts")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        sink_raw_csv(raw(spark, rows).repartition(5), zone)
    finally:
        spark.conf.set(key, before)
    local = zone.removeprefix("file:")
    parts = glob.glob(f"{local}/b/raw/2025/05/04/hoka_all_extracted.csv/*.csv")
    assert len(parts) > 1
    back = read_raw_csv(spark, zone, zone).where(F.col("source_file") == hot).collect()
    assert sorted((r["line_no"], r["title"]) for r in back) == [(n, f"t{n}") for n in range(1, 401)]


def test_results_do_not_depend_on_partitioning(spark, tables):
    rows = raw_rows(read_table(spark, tables, "raw_products"))
    a = C.clean_all(rows)
    b = C.clean_all(rows.repartition(7, "id"))
    cols = a.columns
    assert a.select(*cols).exceptAll(b.select(*cols)).count() == 0
    assert b.select(*cols).exceptAll(a.select(*cols)).count() == 0


def test_single_pass_clean_equals_per_store_cleaners(spark, tables_001):
    rows = raw_rows(read_table(spark, tables_001, "raw_products"))
    one = C.clean_all(rows)
    parts = [C.clean_profile(rows, p) for p in ("hoka", "nike", "worldbalance")]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    cols = one.columns
    assert one.count() == union.count()
    assert one.select(*cols).exceptAll(union.select(*cols)).count() == 0


def test_rows_of_a_rebuilt_day_are_merged_and_gathered_in_two_shuffles(spark):
    files = [f"s3://b/raw/2025/05/{day}/{name}_extracted.csv" for day in ("04", "05") for name in ("hoka_a", "hoka_b", "worldbalance_a")]
    cleaned = C.clean_all(raw_rows(raw(spark, [line(f, n, str(n // 2)) for f in files for n in range(40)])))
    rows = gathered_day_rows(cleaned, 2)
    assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert Counter(map(str, rows.collect())) == Counter(map(str, FA.day_rows(cleaned).collect())) and rows.count() == 80
    # Each day's share of ids lies in one partition, so no further shuffle is needed to write few files.
    places = rows.select("dwid", "id", F.spark_partition_id().alias("at")).distinct()
    assert places.groupBy("dwid", "id").count().where("count > 1").count() == 0


def test_sink_cleaned_reports_every_cleaned_file(spark, tables):
    report = C.sink_cleaned_job(spark, tables)
    cleaned = C.clean_all(raw_rows(read_table(spark, tables, "raw_products")))
    want = {r["source_file"]: r["n"] for r in cleaned.groupBy("source_file").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = report.collect()
    assert {r["source_file"]: r["rows"] for r in got} == want
    assert all("/dwid=" in r["location"] for r in got)


def test_tag_snapshot_date_takes_date_and_brand_from_path(spark):
    h = "s3://b/raw/2025/05/04/hoka_all_extracted.csv"
    tagged = FA.tag_snapshot_date(C.clean_all(raw_rows(raw(spark, [line(h, 1, "1")])))).collect()
    assert tagged[0].asDict()["dwid"] == "20250504"
    assert (tagged[0]["year"], tagged[0]["month"], tagged[0]["day"], tagged[0]["brand"]) == (2025, 5, 4, "hoka")
    assert list(tagged[0].asDict()) == FA.FACT_COLUMNS


def test_sink_fact_parquet_round_trip(spark, tables):
    got = FA.sink_fact_parquet_job(spark, tables)
    want = read_table(spark, tables, "daily_products").select(*FA.FACT_COLUMNS)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_conform_schema_adds_absent_columns(spark):
    from cobbler.plans.cleaning import conform
    df = spark.createDataFrame([("1", "a")], "id string, title string")
    out = conform(df)
    assert set(out.columns) >= {"subTitle", "extra", "gender"}
    assert out.collect()[0]["extra"] is None
    with pytest.raises(ValueError):
        conform(spark.createDataFrame([("a",)], "title string"))


def test_pack_extra_is_json_with_category(spark, tables):
    from cobbler.plans import extraction as X
    rows = X.pack_extra_job(spark, tables).collect()
    assert rows
    for r in rows:
        assert "category" in json.loads(r["extra"]) or "category_path" in json.loads(r["extra"])


def test_broadcast_only_within_bound(spark):
    from cobbler.operators.sizing import broadcast_if_within
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        small = spark.range(10).withColumnRenamed("id", "k")

        def plan(df):
            return df._jdf.queryExecution().executedPlan().toString()

        assert "BroadcastHashJoin" in plan(big.join(broadcast_if_within(small, 10), "k"))
        assert "BroadcastHashJoin" not in plan(big.join(broadcast_if_within(small, 9), "k"))
        assert big.join(broadcast_if_within(small, 9), "k").count() == 10
    finally:
        spark.conf.set(key, before)


def test_daily_run_publishes_only_passing_files(spark, tables):
    from cobbler.plans import daily_run as D
    root = new_work_dir(spark, "daily-run-test")
    out = D.brand_daily_run(spark, read_table(spark, tables, "landed_pages"), read_table(spark, tables, "categories"),
                            read_table(spark, tables, "extract_requests"), root).collect()
    files = [r for r in out if not r["source_file"].startswith("crawl ")]
    assert files and all(r["published"] == r["passed"] for r in out)
    published = PublishedFiles(spark, f"{root}/published")
    got = {r["source_file"]: r["n"] for r in published.read().groupBy("source_file").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == {r["source_file"]: r["rows"] for r in files if r["passed"] and r["rows"]}
    assert {r["source_file"] for r in published.files().collect()} == {r["source_file"] for r in files if r["passed"]}
    assert all(r["failed_checks"] == [] for r in files if r["passed"])

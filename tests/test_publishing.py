"""Published files: replaced, withdrawn and left alone; refreshed vectors."""

import datetime as dt

import pytest

from cobbler.operators.quality import QualityGateError
from cobbler.plans.publishing import clean_and_publish
from cobbler.sources import published_files
from cobbler.sources.published_files import PublishedFiles
from cobbler.streaming.republish import publish_builds, read_current
from cobbler.tables import PRODUCT_COLUMNS
from cobbler.workspace import new_work_dir

FILE = "s3://b/raw/2025/03/{:02}/{}_extracted.csv"
RAW = "source_file string, line_no long, " + ", ".join(f"{c} string" for c in PRODUCT_COLUMNS) + ", landed_at timestamp"
NOW = dt.datetime(2025, 5, 2, 3)


def raw_files(spark, files):
    """Raw lines with one product each; `extra` decides whether a World Balance file passes."""
    return spark.createDataFrame([(FILE.format(day, name), n, i, "A", "s", "u", "i", "5", "6", "['male']", "adult", "x", extra, NOW)
                                  for day, name, ids, extra in files for n, i in enumerate(ids, 1)], RAW)


def shown(published):
    return sorted((r["source_file"].split("/")[-1].split("_")[0] + r["source_file"].split("/")[-2], r["id"]) for r in published.read().collect())


def test_a_file_that_starts_to_fail_disappears(spark):
    published = PublishedFiles(spark, new_work_dir(spark, "test"))
    assert published.read().count() == 0
    first = raw_files(spark, [(1, "worldbalance_a", "12", "{}"), (2, "worldbalance_a", "3", "{}"), (1, "nike_b", "4", "{}")])
    clean_and_publish(first, published)
    assert shown(published) == [("nike01", "4"), ("worldbalance01", "1"), ("worldbalance01", "2"), ("worldbalance02", "3")]
    second = raw_files(spark, [(1, "worldbalance_a", "12", "{bad"), (2, "worldbalance_a", "5", "{}"), (1, "nike_b", [None], "{}")])
    with pytest.raises(QualityGateError, match="2025/03/01/worldbalance_a.*extra_valid_json"):
        clean_and_publish(second, published)
    # Day 1 of World Balance fails and goes, day 2 is replaced, and no row of the nike file is left.
    assert shown(published) == [("worldbalance02", "5")] and published.files().count() == 2


def test_a_run_touches_only_its_store_and_day(spark, monkeypatch):
    monkeypatch.setattr(published_files, "MOST_RUNS", 2)
    published = PublishedFiles(spark, new_work_dir(spark, "test"))
    names = [(day, store) for day in (1, 2) for store in ("hoka_a", "nike_a")]
    clean_and_publish(raw_files(spark, [(day, store, "1", "{}") for day, store in names]), published)
    later = raw_files(spark, [(day, store, "2", "{}") for day, store in names])
    clean_and_publish(later, published, store="hoka", day=dt.date(2025, 3, 1))
    assert shown(published) == [("hoka01", "2"), ("hoka02", "1"), ("nike01", "1"), ("nike02", "1")]
    clean_and_publish(later, published, day=dt.date(2025, 3, 2))
    assert shown(published) == [("hoka01", "2"), ("hoka02", "2"), ("nike01", "1"), ("nike02", "2")]
    assert published.files().select("run").distinct().count() <= 2


def test_the_last_verdict_of_a_repeated_batch_counts(spark):
    root, schema = new_work_dir(spark, "test"), "day string, v long"
    rows = spark.createDataFrame([("1", 5)], schema)
    for passed in (True, False, True, False):
        publish_builds(spark, root, rows, "day", [("1", passed)], build=7)
        assert read_current(spark, root, ["day", "v"], schema).count() == passed

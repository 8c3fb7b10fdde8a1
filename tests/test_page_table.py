"""Pages kept by crawl: deliveries, reopening, and joins that leave page bodies where they are."""

import re

from cobbler.operators import sizing
from cobbler.plans import extraction
from cobbler.plans.stored_pages import extract_stored_pages_job
from cobbler.sources.page_table import add_pages, open_page_table
from cobbler.tables import read_table
from cobbler.workspace import new_work_dir

BUCKETS = 8


def page_table(spark, name, pages):
    folder = new_work_dir(spark, "test")
    open_page_table(spark, name, folder, BUCKETS)
    add_pages(pages, name, BUCKETS)
    return folder


def steps_on_bodies(df):
    """The exchanges and sorts of a plan that page bodies go through."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    steps = df._jdf.queryExecution().explainString(mode).split("\n\n")
    return [s for s in steps if re.match(r"\s*\(\d+\) (Exchange|Sort)\b", s) and "body#" in s]


def test_repeated_deliveries_and_a_forgotten_table(spark, tables):
    landed = read_table(spark, tables, "landed_pages")
    folder = page_table(spark, "pages_delivered", landed.where("page_id % 3 > 0"))
    add_pages(landed, "pages_delivered", BUCKETS)
    add_pages(landed, "pages_delivered", BUCKETS)
    spark.sql("DROP TABLE pages_delivered")
    again = open_page_table(spark, "pages_found", folder, BUCKETS)
    assert again.count() == landed.count() and landed.exceptAll(again.select(*landed.columns)).count() == 0
    add_pages(landed.limit(0), "pages_found", BUCKETS)
    assert spark.table("pages_found").count() == landed.count()


def test_page_bodies_stay_in_their_buckets(spark, tables, monkeypatch):
    landed, requests, categories = (read_table(spark, tables, t) for t in ("landed_pages", "extract_requests", "categories"))
    dispatched = extraction.dispatch_requests(requests, categories)
    page_table(spark, "pages_in_buckets", landed)
    # As with more crawls and links than may be broadcast.
    monkeypatch.setattr(extraction, "broadcast_if_within", lambda df, beyond=None: sizing.broadcast_if_within(df, -1, beyond))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.requireAllClusterKeysForCoPartition": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for job in (extraction.pagination_cutoff, lambda pages, d: extraction.accepted_replies(extraction.of_accepted_crawls(pages, d))):
            stored, scattered = job(spark.table("pages_in_buckets"), dispatched), job(landed, dispatched)
            assert steps_on_bodies(scattered) and not steps_on_bodies(stored)
            assert sorted(r["page_id"] for r in stored.select("page_id").collect()) \
                == sorted(r["page_id"] for r in scattered.select("page_id").collect()) != []
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_stored_pages_give_the_same_records(spark, tables):
    stored, direct = extract_stored_pages_job(spark, tables), extraction.union_sources_job(spark, tables)
    assert stored.columns == direct.columns and stored.count() == direct.count() > 0
    assert stored.exceptAll(direct).count() == 0

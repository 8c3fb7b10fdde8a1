"""Embedding products again whose text changed since their vector was made.

The daily snapshots tell which text a product had on which day.  A vector stands for the
text of the latest day up to its own date; where the product's present text is another,
a search would find it by words that it no longer has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from cobbler.operators.embed import Embedder, HashEmbedder, embed_texts, round_vector
from cobbler.plans.backfill import RUN_CLOCK, embedding_text, stage_embeddings
from cobbler.sources.embedding_store import EmbeddingTable
from cobbler.tables import read_table, table_path
from cobbler.workspace import new_work_dir

DAY_SECONDS = 86_400


def daily_texts(facts: DataFrame) -> DataFrame:
    """`(id, day, text)`: the smallest text, in code point order, that a product had on each day."""
    return (embedding_text(facts.where(F.col("id").isNotNull()))
            .groupBy("id", F.make_date("year", "month", "day").alias("day")).agg(F.min("text").alias("text")))


def stale_texts(facts: DataFrame, embeddings: DataFrame) -> DataFrame:
    """`(id, text)`: the present text of every product whose vector was made from another one.

    A vector older than all snapshots counts as made from the first.  Products without a
    vector or without a snapshot aren't stale.
    """
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("last_updated") / DAY_SECONDS).cast("int"))
    made = embeddings.where(F.col("embedding").isNotNull()).select("id", utc_day.alias("made"))
    known = F.col("day") <= F.col("made")
    return (daily_texts(facts).join(made, "id").groupBy("id")
            .agg(F.max_by("text", "day").alias("text"),
                 F.coalesce(F.max_by("text", F.when(known, F.col("day"))), F.min_by("text", "day")).alias("embedded"))
            .where(F.col("text") != F.col("embedded")).select("id", "text"))


def refresh_stale(spark: SparkSession, facts: DataFrame, table: EmbeddingTable, clock: dt.datetime,
                  embedder: Embedder | None = None) -> DataFrame:
    """Replace the vectors of changed products and return the table; a second run finds none."""
    fresh = embed_texts(stale_texts(facts, table.read()), embedder or HashEmbedder())
    fresh = fresh.withColumn("embedding", round_vector(F.col("embedding")))
    return table.put(stage_embeddings(spark, fresh, clock, new_work_dir(spark, "refreshed")))


def refresh_stale_embeddings_job(spark: SparkSession, tables: str, clock: dt.datetime = RUN_CLOCK) -> DataFrame:
    """The embedding table after products with a changed title or subtitle were embedded again."""
    table = EmbeddingTable(spark, new_work_dir(spark, "embeddings"), seed=table_path(tables, "product_embeddings"))
    return refresh_stale(spark, read_table(spark, tables, "daily_products"), table, clock)

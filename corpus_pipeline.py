"""From raw documents to token ids: filter, deduplicate, redact, mix and encode.

Each stage takes the session, the documents that the stage before it kept, and the
folder of all tables.  Its result is written as Parquet and read again, so a stage
never runs twice and a lost executor costs no more than the stage at hand.  Rows with
nulls pass through by the rules that each operator states; an empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cobbler.llm import byte_bpe, mixing, near_duplicates, private_data, quality_rules
from cobbler.tables import read_table
from cobbler.workspace import new_work_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that break no quality rule."""
    return quality_rules.keep_good(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group that a similarity of 0.8 or more links: the one with the smallest id."""
    return near_duplicates.drop_near_duplicates(docs, percent=80)


def redact_private_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with personal data replaced by its kind, and their new lengths."""
    return private_data.redact(docs, private_data.fit(docs)).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights, in random order."""
    return mixing.mix(docs, mixing.repetition_rates(docs))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Each document's token ids."""
    return byte_bpe.encode_texts(docs, byte_bpe.read_ranks())


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_near_copies),
    ("personal data", redact_private_data),
    ("source mixing", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, tables, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

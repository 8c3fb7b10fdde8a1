"""Token totals by source, language and tokenizer, kept current by signed changes.

A batch of changes adds documents and takes others away; a revised document is one
of each.  Each committed batch leaves only its sums, so the totals are the sums over
all batches and never need the documents again.  A batch is committed once: its files
are written aside and then renamed to the batch's own folder, and committing a name
that is already there changes nothing, so a failed or repeated run is safe.

Null texts count as empty.  A null source or language is a group of its own.  Equal
rows count each.  An empty table of changes is a valid batch that changes nothing.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F

from cobbler.llm.byte_bpe import SPLIT, VOCABULARY, read_ranks
from cobbler.tables import read_table
from cobbler.workspace import new_work_dir

GROUP = ["source", "lang", "tokenizer"]
SUMS = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, folder: str | None = None, name: str = VOCABULARY) -> DataFrame:
    """`(doc_id, source, lang, tokenizer, tokens)` for every row of `docs`."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(folder, name))
    tokenizer = os.path.splitext(name)[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tiktoken.Encoding(tokenizer, pat_str=SPLIT, mergeable_ranks=ranks.value, special_tokens={}).encode_ordinary
        for batch in batches:
            counts = pa.array([len(encode(x or "")) for x in batch.column(3).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array([tokenizer] * len(counts), pa.string()), counts],
                                             names=["doc_id", *GROUP, "tokens"])

    docs = docs.select("doc_id", "source", "lang", "text")
    return docs.mapInArrow(run, f"doc_id {docs.dtypes[0][1]}, source string, lang string, tokenizer string, tokens long")


def inserts(counted: DataFrame) -> DataFrame:
    return counted.withColumn("sign", F.lit(1))


def deletes(counted: DataFrame) -> DataFrame:
    return counted.withColumn("sign", F.lit(-1))


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace the counts of the same documents."""
    return deletes(before).unionByName(inserts(after))


class TokenTotals:
    """The totals kept under one folder, which all executors share."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch of signed changes; False, and no change, if it was committed before."""
        target = self._path(f"{self.folder}/committed/{batch}")
        if self._fs.exists(target):
            return False
        written = f"{self.folder}/written/{uuid.uuid4().hex}"
        (changes.groupBy(*GROUP).agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
         .write.parquet(written))
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._path(written), target):
            raise OSError(f"batch {batch} could not be committed to {target}")
        return True

    def read(self) -> DataFrame:
        """Current totals; groups whose documents are all gone are absent."""
        if not self._fs.exists(self._path(f"{self.folder}/committed")):
            return self.spark.createDataFrame([], SUMS)
        sums = self.spark.read.schema(SUMS).parquet(f"{self.folder}/committed/*/*.parquet")
        return sums.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).filter("documents != 0")


def token_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Token totals of all documents after loads in batches, revisions and deletes.

    A twentieth of the documents comes as its first half and is revised to the full text.
    Another twentieth is loaded twice, and the surplus is deleted.  One batch is sent again.
    """
    totals = TokenTotals(spark, new_work_dir(spark, "token-totals"))
    docs, part = read_table(spark, tables, "documents"), F.pmod(F.xxhash64("doc_id"), F.lit(20))
    counted = count_tokens(docs).checkpoint()
    halves = count_tokens(docs.filter(part == 0).withColumn("text", F.expr("left(text, CAST(length(text) / 2 AS INT))"))).checkpoint()
    loaded = inserts(counted.filter(part != 0).unionByName(halves))
    for batch in (0, 1, 2, 3, 0):
        totals.commit(f"load-{batch}", loaded.filter(part % 4 == batch))
    totals.commit("full-texts", revisions(halves, counted.filter(part == 0)))
    totals.commit("loaded-twice", inserts(counted.filter(part == 1)))
    totals.commit("surplus", deletes(counted.filter(part == 1)))
    return totals.read()

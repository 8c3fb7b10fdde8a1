"""Ranked search for texts by weighted terms, scoring each distinct bag of terms once.

A document matters to a search only through its length class m and how often it holds each
term that is asked for.  Most copies and near copies agree in both, so:

1. Documents are reduced to their bags: counts of the terms that any item asks for.
2. Equal bags with equal m form a class.  Spark groups them by hash and compares them in
   full.
3. Each class is scored once for every item, and the best classes of each item are kept.
   Ordered by score and smallest id, no more classes than asked-for documents can matter.
4. The classes chosen are expanded to their members by rising id.

Items are asked in blocks whose terms fit into every task; each block reads the documents
once more.  Terms are runs of ASCII letters and digits and of any other characters beyond
ASCII; only A-Z are lower-cased.

Null texts hold no terms, and items without terms find nothing.  Items that share an id are
one item with the terms of all.  Documents with a null id come last among equal scores;
repeated rows count and rank each.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, Window

from cobbler.operators.sizing import broadcast_if_within
from cobbler.tables import read_table
from cobbler.workspace import new_work_dir

BEST = 50
TERMS = 200_000           # of the items in a block, about
CELLS = 4_000_000         # counts that are scored together
LISTED = 100_000          # classes that are broadcast at most
LAST = 2 ** 63 - 1        # stands for a null id

# Letters and digits of ASCII, lower-cased, and all bytes beyond it are parts of terms.
AS_TERMS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(AS_TERMS).split()


def item_terms(items: DataFrame, key: str, text: str) -> DataFrame:
    """`(item, term binary)`: the distinct terms of each item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [terms(value.as_py()) for value in batch.column("text")]
            row = pa.array(np.repeat(np.arange(len(found)), list(map(len, found))))
            yield pa.RecordBatch.from_arrays([batch.column("item").take(row), pa.array([t for one in found for t in one], pa.binary())], names=["item", "term"])

    items = items.select(F.col(key).alias("item"), F.col(text).cast("binary").alias("text"))
    return items.mapInArrow(run, f"item {items.dtypes[0][1]}, term binary").distinct()


def count_terms(docs: DataFrame, place: dict[bytes, int], key: str, text: str) -> DataFrame:
    """`(id, n, bag binary)` of every document with a term: all its terms, and counts of those that have a place."""
    shared = docs.sparkSession.sparkContext.broadcast(place)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, bags = [], []
            for value in batch.column("text"):
                found = terms(value.as_py())
                counts = Counter(map(shared.value.get, found))
                counts.pop(None, None)
                sizes.append(len(found))
                bags.append(np.array(sorted(counts.items()), np.int32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(bags, pa.binary())], names=["id", "n", "bag"])

    return (docs.select(F.coalesce(F.col(key).cast("long"), F.lit(LAST)).alias("id"), F.col(text).cast("binary").alias("text"))
            .mapInArrow(run, "id long, n long, bag binary").filter("n > 0"))


def document_frequencies(bags: DataFrame, n_terms: int) -> np.ndarray:
    """How many bags hold each term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n_terms, np.int64)
        for batch in batches:
            held += np.bincount(np.frombuffer(b"".join(batch.column("bag").to_pylist()), np.int32)[::2], minlength=n_terms)
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(held[at])], names=["term", "df"])

    found = bags.select("bag").mapInArrow(run, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).toPandas()
    held = np.zeros(n_terms, np.int64)
    held[found["term"]] = found["df"]
    return held


def best_classes(classes: DataFrame, asked: list[np.ndarray], weight: np.ndarray, best: int) -> DataFrame:
    """`(number, score, first, bag, m)`: for each item the classes that can hold its best documents."""
    shared = classes.sparkSession.sparkContext.broadcast((asked, weight))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weight = shared.value
        step = max(1, CELLS // max(1, len(weight)))
        for batch in batches:
            for part in (batch.slice(k, step) for k in range(0, batch.num_rows, step)):
                first, m = (part.column(c).to_numpy() for c in ("first", "m"))
                bags = part.column("bag").to_pylist()
                row = np.repeat(np.arange(len(bags)), [len(bag) // 8 for bag in bags])
                term, tf = np.frombuffer(b"".join(bags), np.int32).reshape(-1, 2).astype(np.int64).T
                worth = np.zeros((len(weight), len(bags)), np.int64)
                worth[term, row] = weight[term] * (1_000_000_000 * tf // (1000 * tf + 20 * m[row]))
                chosen = [np.zeros((0, 3), np.int64)]
                for number, places in enumerate(asked):
                    score = worth[places].sum(axis=0)
                    at = np.flatnonzero(score)
                    if len(at) > best:      # all that tie with the last one stay for now
                        at = at[score[at] >= np.partition(score[at], -best)[-best]]
                        at = at[np.lexsort((first[at], -score[at]))[:best]]
                    chosen.append(np.column_stack([np.full(len(at), number), score[at], at]))
                number, score, at = np.concatenate(chosen).T
                at = pa.array(at)
                yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(score), *(part.column(c).take(at) for c in ("first", "bag", "m"))],
                                                 names=["number", "score", "first", "bag", "m"])

    ordered = Window.partitionBy("number").orderBy(F.desc("score"), "first", "m", "bag")
    return (classes.select("first", "bag", "m").mapInArrow(run, "number long, score long, first long, bag binary, m long")
            .withColumn("place", F.row_number().over(ordered)).filter(F.col("place") <= best).drop("place"))


def search_block(docs: DataFrame, items: list[tuple], key: str, text: str, best: int) -> DataFrame:
    """`(number, rank, doc_id, score)`: the best documents of each item, a pair of id and terms, by its number."""
    spark = docs.sparkSession
    place = {term: i for i, term in enumerate(sorted({t for _, found in items for t in found}))}
    folder = new_work_dir(spark, "bags")
    count_terms(docs, place, key, text).write.parquet(folder)
    bags = spark.read.parquet(folder)
    texts, total = bags.agg(F.count("*"), F.sum("n")).first()
    held = document_frequencies(bags, len(place))
    weight = np.array([floor(1000 * log((2 * texts + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
    m = F.expr(f"50 + CAST(50 * n AS DECIMAL(19, 0)) * CAST({texts} AS DECIMAL(19, 0)) div {total or 1}").alias("m")
    members = bags.filter("length(bag) > 0").select("id", "bag", m)
    classes = members.groupBy("bag", "m").agg(F.min("id").alias("first"))
    chosen = best_classes(classes, [np.array([place[t] for t in found], np.int64) for _, found in items], weight, best).checkpoint()
    # A class gives an item as many documents as are asked for at most: those with the smallest ids.
    among = Window.partitionBy("bag", "m").orderBy("id")
    found = (members.join(broadcast_if_within(chosen.select("bag", "m").distinct(), LISTED), ["bag", "m"], "left_semi")
             .withColumn("place", F.row_number().over(among)).filter(F.col("place") <= best))
    ranks = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), "id"))
    return (chosen.join(found, ["bag", "m"]).withColumn("rank", ranks).filter(F.col("rank") <= best)
            .select("number", "rank", F.nullif("id", F.lit(LAST)).alias(key), "score"))


def search(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text",
           best: int = BEST) -> DataFrame:
    """`(item_key, rank, key, score)`: the highest-scoring documents of each item, with equal scores by rising id."""
    spark = docs.sparkSession
    asked = item_terms(items, item_key, item_text).checkpoint()
    blocks = -(-asked.count() // TERMS)
    results = []
    for block in range(blocks):
        some = asked.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).groupBy("item").agg(F.collect_list("term").alias("terms")).collect()
        if some:
            names = spark.createDataFrame([(i, r["item"]) for i, r in enumerate(some)], f"number long, `{item_key}` {asked.dtypes[0][1]}")
            results.append(search_block(docs, [(r["item"], r["terms"]) for r in some], key, text, best).join(F.broadcast(names), "number")
                           .select(item_key, "rank", key, "score"))
    if not results:
        return spark.createDataFrame([], f"`{item_key}` {asked.dtypes[0][1]}, rank int, `{key}` long, score long")
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found


def lexical_search_job(spark: SparkSession, tables: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return search(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))

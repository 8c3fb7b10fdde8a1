"""The most similar other items of every item, by the cosine of their vectors.

Equal vectors are compared once, under their smallest id, with only as many of their
ids as a result can name.  Vectors are dealt into cells around sampled pivots; each one
is compared with the cells nearest to it, until these hold a set share of all vectors.
Large cells are cut into blocks, so no task receives more than a bounded number.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window, functions as F

from cobbler.workspace import checkpoint_root

# Code here runs inside tasks, which need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIVOTS = 4_000          # cells at most; there are never more than four times the square root of the vectors
BLOCK_ROWS = 2_000      # vectors on either side of a comparison
REACH_SHARE = 0.1      # share of all vectors that each one is compared with
REACH_ROWS = 4_000      # and at least so many
TOGETHER = 1 << 20      # similarities that a task sorts at once


def unit(vector: Column) -> Column:
    """The vector scaled to length 1; null for one that is null, all zeros or not finite."""
    length = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x))
    return F.when((length > 0) & (length < float("inf")), F.transform(vector, lambda x: x / length))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy())


def _slices(rows: int, columns: int) -> Iterator[slice]:
    """Parts of a table of similarities that hold a bounded number of them, however wide it is."""
    step = max(1, TOGETHER // max(columns, 1))
    return (slice(start, start + step) for start in range(0, rows, step))


def _cells_of(batch: pd.DataFrame, pivots: np.ndarray, sizes: np.ndarray | None, reach: int) -> Iterator[pd.DataFrame]:
    """The batch in parts, each vector with its nearest cell, or with its nearest ones until they hold `reach` vectors."""
    for part in (batch.iloc[s] for s in _slices(len(batch), len(pivots))):
        likeness = _matrix(part["vector"]) @ pivots.T
        if sizes is None:
            cells = likeness.argmax(axis=1)[:, None].tolist()
        else:
            order = np.argsort(-likeness, axis=1)
            held_before = np.cumsum(sizes[order], axis=1) - sizes[order]
            cells = [row[held < reach] for row, held in zip(order, held_before)]
        yield pd.DataFrame({"item": part["item"].to_numpy(), "vector": part["vector"].to_numpy(), "cells": cells})


def _nearest_cells(vectors: DataFrame, pivots: np.ndarray, sizes: np.ndarray | None = None, reach: int = 0) -> DataFrame:
    """Each vector with its nearest cell, or with its nearest ones until they hold `reach` vectors."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from _cells_of(batch, pivots, sizes, reach)

    return vectors.mapInPandas(run, "item string, vector array<double>, cells array<int>") \
        .select("item", "vector", F.explode("cells").alias("cell"))


def _cell_sizes(placed: DataFrame, cells: int) -> np.ndarray:
    sizes = np.zeros(cells, dtype=int)
    for row in placed.groupBy("cell").count().collect():       # one row per cell
        sizes[row["cell"]] = row["count"]
    return sizes


def _blocks(sizes: np.ndarray) -> Column:
    """How many blocks of bounded size the row's cell is cut into."""
    return F.get(F.lit([max(1, -(-int(size) // BLOCK_ROWS)) for size in sizes]), F.col("cell"))


def _compare(keep: int):
    """Per group of vectors and candidates: each vector's `keep` nearest candidates."""

    def run(asked: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or candidates.empty:
            return pd.DataFrame({"item": [], "other": [], "similarity": []})
        likeness = _matrix(asked["vector"]) @ _matrix(candidates["vector"]).T
        n = min(keep, len(candidates))
        best = np.concatenate([np.argpartition(-likeness[s], n - 1, axis=1)[:, :n] for s in _slices(*likeness.shape)])
        return pd.DataFrame({"item": np.repeat(asked["item"].to_numpy(), n), "other": candidates["item"].to_numpy()[best.ravel()],
                             "similarity": np.take_along_axis(likeness, best, axis=1).ravel()})

    return run


def most_similar(items: DataFrame, n: int = 10, reach_share: float = REACH_SHARE, reach_rows: int = REACH_ROWS) -> DataFrame:
    """(id, similar_id, similarity): the `n` most similar other ids of each id, or all others if there are fewer.

    Takes (id, embedding) with unique ids; null and zero vectors take no part.
    """
    checkpoint_root(items.sparkSession)
    vectors = items.select("id", unit(F.col("embedding")).alias("vector")).where(F.col("vector").isNotNull())
    few = Window.partitionBy("vector").orderBy("id")
    distinct = (vectors.withColumn("_place", F.row_number().over(few)).where(F.col("_place") <= n + 1)
                .groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
                .select(F.col("ids")[0].alias("item"), "vector", "ids").checkpoint())
    total = distinct.count()
    # A bounded number of vectors, drawn by the hash of their id, become the centres of cells.
    drawn = distinct.orderBy(F.xxhash64("item"), "item").limit(min(PIVOTS, 4 * int(total ** 0.5) + 1)).select("vector").collect()
    if not drawn:
        return vectors.select("id", F.col("id").alias("similar_id"), F.lit(0.0).alias("similarity"))
    pivots = np.array([r["vector"] for r in drawn])

    placed = _nearest_cells(distinct.select("item", "vector"), pivots).checkpoint()
    sizes = _cell_sizes(placed, len(pivots))
    asking = _nearest_cells(distinct.select("item", "vector"), pivots, sizes, max(reach_rows, int(reach_share * total)))

    # Both sides of a cell are cut into blocks, and every block meets every block of the other side.
    cell_blocks, ask_blocks = _blocks(sizes), _blocks(_cell_sizes(asking, len(pivots)))
    part = F.pmod(F.xxhash64("item"), F.lit(1 << 30)).cast("int")
    candidates = placed.withColumn("block", part % cell_blocks) \
        .withColumn("asking", F.explode(F.sequence(F.lit(0), ask_blocks - 1)))
    asking = asking.withColumn("block", F.explode(F.sequence(F.lit(0), cell_blocks - 1))) \
        .withColumn("asking", part % ask_blocks)
    keys = ("cell", "block", "asking")
    found = asking.groupBy(*keys).cogroup(candidates.groupBy(*keys)) \
        .applyInPandas(_compare(n + 1), "item string, other string, similarity double")

    nearest = Window.partitionBy("item").orderBy(F.desc("similarity"), "other")
    named = (found.withColumn("_place", F.row_number().over(nearest)).where(F.col("_place") <= n + 1)
             .join(distinct.select(F.col("item").alias("other"), "ids"), "other")
             .groupBy("item").agg(F.array_sort(F.flatten(F.collect_list(F.transform("ids", lambda i: F.struct(
                 (-F.col("similarity")).alias("distance"), i.alias("id")))))).alias("near")))
    groups = distinct.select("vector", "item").join(named, "item").select("vector", "near")
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("id")), 1, n)
    return vectors.join(groups, "vector").select("id", F.explode(others).alias("_o")) \
        .select("id", F.col("_o.id").alias("similar_id"), F.least(-F.col("_o.distance"), F.lit(1.0)).alias("similarity"))

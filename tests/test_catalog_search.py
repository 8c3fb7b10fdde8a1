"""Similar products against a brute-force search, and the embedder of text pieces."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from cobbler.operators.similar import _cells_of, most_similar

SCHEMA = "id string, embedding array<double>"


def test_similar_items_match_a_brute_force_search(spark):
    vectors = np.random.default_rng(7).normal(size=(8000, 16))
    vectors[:900] = vectors[0]                      # one vector shared by many products
    vectors[900:905] = vectors[900]
    rows = [(f"{i:05d}", v.tolist()) for i, v in enumerate(vectors)] + [("none", None), ("zero", [0.0] * 16), ("nan", [float("nan")] * 16)]
    got = most_similar(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert (got.groupby("id").size() == 10).all() and got["id"].nunique() == 8000
    assert not (got["id"] == got["similar_id"]).any() and not got.duplicated(["id", "similar_id"]).any()
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    likeness = units @ units.T
    true = likeness[got["id"].astype(int), got["similar_id"].astype(int)]
    assert np.allclose(true, got["similarity"])
    np.fill_diagonal(likeness, -2)
    tenth = -np.sort(-likeness, axis=1)[:, 9]
    hit = true >= tenth[got["id"].astype(int)] - 1e-6
    assert hit[(got["id"].astype(int) >= 905).to_numpy()].mean() >= 0.95


def test_few_items_name_all_others(spark):
    rows = [("a", [1.0, 0.0]), ("b", [-1.0, 0.0]), ("c", [2.0, 0.0])]
    got = {(r["id"], r["similar_id"]): r["similarity"] for r in most_similar(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {("a", "b"): -1, ("a", "c"): 1, ("b", "a"): -1, ("b", "c"): -1, ("c", "a"): 1, ("c", "b"): -1}
    assert most_similar(spark.createDataFrame([], SCHEMA)).count() == 0


def test_cells_are_searched_in_bounded_memory():
    chance = np.random.default_rng(3)
    batch = pd.DataFrame({"item": [str(i) for i in range(6000)], "vector": list(chance.normal(size=(6000, 4)))})
    pivots, sizes = chance.normal(size=(2000, 4)), np.full(2000, 3)
    tracemalloc.start()
    try:
        found = sum(len(part) for part in _cells_of(batch, pivots, sizes, reach=30))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == 6000
    assert peak < 6000 * 2000 * 8       # less than all similarities of the batch at once

"""Near-duplicate documents by SetSketch registers, confirmed on their full shingle sets.

A document is the set of its five-word shingles.  Each register of its sketch keeps
the smallest of the set's exponential variates on a logarithmic scale, so sketches of
parts merge by maximum and similar sets agree in many registers.

1. Equal sets are represented by one of them; copies cost nothing further.
2. Runs of eight registers are hashed to keys.  Documents that share a key are chained
   together, which makes loose clusters out of linearly many pairs.
3. Within a cluster the similarity of two documents is first estimated by the joint
   likelihood of all registers; what may reach the threshold is counted exactly, unless
   both are linked already.  Large clusters are dealt out in pairs of bounded parts.
4. Links are followed to the smallest id.

At a similarity of 0.85 two documents share no key with a chance of 3 in a million, at
0.80 of 6 in ten thousand.

A document without words is linked with nothing.  Rows with a null id stand alone, with
a null component unless a copy has an id.  Repeated rows share their id's component.  An
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from cobbler.operators.sizing import broadcast_if_within
from cobbler.tables import read_table
from cobbler.workspace import checkpoint_root

WORDS = 5
BANDS, BAND = 40, 8       # keys of a document, registers in each
SCALE, RATE = 1.001, 20.0
PERCENT = 85              # similarity at which two documents are linked
MARGIN = 0.09             # more than four standard errors of the estimate
PART_DOCS, PART_SHINGLES = 1_000, 2_000_000
LISTED = 500_000          # rows of ids that are broadcast at most
ROW = "id_and_text_hash"  # column that names a row while copies are dropped
MIX = np.uint64(0x9E3779B97F4A7C15)
FACTORS = np.random.default_rng(7).integers(0, 2 ** 64, BANDS * BAND, np.uint64) | np.uint64(1)


def shingles(text: bytes | None) -> np.ndarray:
    """Sorted hashes of the distinct five-word shingles; a shorter text is one shingle."""
    words = (text or b"").lower().split()
    if len(words) < WORDS:
        return np.array([xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    word = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - WORDS + 1
    joined = word[:n]
    for k in range(1, WORDS):
        joined = (joined ^ joined >> np.uint64(31)) * MIX + word[k:k + n]
    return np.unique(joined)


def registers(found: np.ndarray) -> np.ndarray:
    """The set's sketch; that of a union is the element-wise maximum."""
    least = np.full(len(FACTORS), 2 ** 64 - 1, np.uint64)
    for start in range(0, len(found), 1024):
        np.minimum(least, (FACTORS[:, None] * found[None, start:start + 1024]).min(axis=1), out=least)
    variates = -np.log1p(-(least.astype(np.float64) + 1) / (2.0 ** 64 + 4096))
    return np.clip(1 + np.log(RATE / variates) / np.log(SCALE), 0, 65535).astype(np.uint16)


def similarity(sketch: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Most likely similarity of one set with each of others, given all registers and the sizes."""
    above, below = (sketch > others).sum(axis=1), (sketch < others).sum(axis=1)
    u, v = size / (size + sizes), sizes / (size + sizes)
    m = len(sketch)
    a, b = u * u * (m - above), v * v * (m - below)
    return (a + b - np.sqrt((a - b) ** 2 + 4 * above * below * u * u * v * v)) / (2 * m * u * v)


def link(sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Pairs of positions whose links join all sets that links join at all."""
    sizes = np.array([len(s) for s in sets])
    sketches = np.stack([registers(s) for s in sets])
    likely = []
    for i in range(len(sets) - 1):
        estimate = similarity(sketches[i], sizes[i], sketches[i + 1:], sizes[i + 1:])
        fits = 100 * np.minimum(sizes[i], sizes[i + 1:]) >= percent * np.maximum(sizes[i], sizes[i + 1:])
        at = np.flatnonzero(fits & (estimate >= percent / 100 - MARGIN))
        likely.append(np.column_stack([-estimate[at], np.full(len(at), i), at + i + 1]))
    likely = np.concatenate(likely)
    root, links = list(range(len(sets))), []

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i, j in likely[np.argsort(likely[:, 0], kind="stable"), 1:].astype(int).tolist():
        if (a := top(i)) != (b := top(j)):
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                root[a] = b
                links.append((i, j))
    return links


def components(pairs: DataFrame) -> DataFrame:
    """`(node, component)`: the smallest node that pairs `(a, b)` lead to, for every node in a pair.

    Each round hangs a node's larger neighbours, then its smaller ones, below the
    smallest of them, until all hang below their component's smallest node.
    """
    def signature(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    def with_least(edges: DataFrame) -> DataFrame:
        """Each edge with the smallest `b` of its `a`, which is aggregated before it is dealt out."""
        return edges.join(edges.groupBy("a").agg(F.min("b").alias("least")), "a")

    edges = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct().checkpoint()
    before, now = None, signature(edges)
    while now != before:
        large = (with_least(edges.union(edges.select("b", "a"))).filter("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        edges = (with_least(large).select(F.col("least").alias("a"), F.explode(F.array("a", "b")).alias("b"))
                 .filter("a < b").distinct().checkpoint())
        before, now = now, signature(edges)
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(edges.select("a", "a").distinct())


def sketch(docs: DataFrame, key: str, text: str) -> DataFrame:
    """`(id, n_shingles, set_hash, keys)` of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, hashes, keys = [], [], []
            for value in batch.column(1):
                found = shingles(value.as_py())
                bands = registers(found).reshape(BANDS, BAND) if len(found) else ()
                sizes.append(len(found))
                hashes.append(xxh3_128_digest(found.tobytes()))
                keys.append(np.array([xxh3_64_intdigest(band.tobytes(), seed=i) for i, band in enumerate(bands)], np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(hashes, pa.binary()),
                                              pa.array(keys, pa.list_(pa.int64()))], names=["id", "n_shingles", "set_hash", "keys"])

    return (docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary"))
            .mapInArrow(run, "id long, n_shingles long, set_hash binary, keys array<long>"))


def confirmed_links(docs: DataFrame, clustered: DataFrame, key: str, text: str, percent: int) -> DataFrame:
    """Links `(a, b)` within the clusters, enough to join all that belong together.

    `clustered` has `(node, cluster, n_shingles, set_hash)`.  Only its documents' texts are read again.
    """
    parts = (clustered.groupBy("cluster").agg(F.greatest(F.count("*") / PART_DOCS, F.sum("n_shingles") / PART_SHINGLES).cast("int").alias("more")))
    placed = (clustered.join(parts, "cluster").withColumn("part", F.pmod(F.xxhash64("node"), F.col("more") + 1))
              .select("node", "cluster", "set_hash", "part", "more"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(value.as_py()) for value in batch.column("text")]
            same = [xxh3_128_digest(s.tobytes()) == h for s, h in zip(sets, batch.column("set_hash").to_pylist())]
            table = pa.RecordBatch.from_arrays([batch.column(c) for c in ("node", "cluster", "part", "more")] +
                                               [pa.array([s.tobytes() for s in sets], pa.binary())], names=["node", "cluster", "part", "more", "found"])
            yield table.filter(pa.array(same, pa.bool_()))

    texts = docs.select(F.col(key).cast("long").alias("node"), F.col(text).cast("binary").alias("text"))
    found = (texts.join(broadcast_if_within(placed, LISTED), "node")
             .mapInArrow(run, "node long, cluster long, part long, more int, found binary")
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("more").cast("long")))))

    def linked(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_pylist()
        links = link([np.frombuffer(b, np.uint64) for b in table.column("found").to_pylist()], percent) if len(nodes) > 1 else []
        return pa.table({"a": pa.array([nodes[i] for i, _ in links], pa.int64()), "b": pa.array([nodes[j] for _, j in links], pa.int64())})

    return (found.groupBy("cluster", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
            .applyInArrow(linked, "a long, b long"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """`(key, n_shingles, component_id, kept)` for every row: one document of each component is kept."""
    checkpoint_root(docs.sparkSession)
    sketched = sketch(docs, key, text).checkpoint()
    sets = (sketched.filter("n_shingles > 0").groupBy("set_hash", "n_shingles")
            .agg(F.min("id").alias("node"), F.count("*").alias("copies"), F.any_value("keys").alias("keys")).filter("node IS NOT NULL"))
    keyed = sets.select("node", F.explode("keys").alias("band"))
    shared_keys = keyed.groupBy("band").agg(F.min("node").alias("a"), F.count("*").alias("n")).filter("n > 1").select("band", "a").checkpoint()
    sharing = keyed.join(broadcast_if_within(shared_keys, LISTED), "band").filter("a < node").select("a", F.col("node").alias("b"))
    clustered = components(sharing).withColumnRenamed("component", "cluster").join(sets.select("node", "n_shingles", "set_hash"), "node").checkpoint()
    linked = components(confirmed_links(docs, clustered, key, text, percent))
    # Sets that stand for themselves alone need no entry.
    shared = (sets.select("node", "set_hash", "copies").join(linked, "node", "left").filter("copies > 1 OR component IS NOT NULL")
              .select("set_hash", F.coalesce("component", "node").alias("component")))
    return (sketched.select("id", "n_shingles", "set_hash").join(broadcast_if_within(shared, LISTED), "set_hash", "left")
            .select(F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.col("component_id").isNull())))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """One row of each component, with all its columns: that with the smallest id, or any if all ids are null.

    Rows are told apart by id and text, so different texts with one id are judged each for
    itself, and of rows equal in both one is kept.  Rows without words all stay.
    """
    named = docs.withColumn(ROW, F.xxhash64(key, text))
    found = (near_duplicates(named, ROW, text, percent).filter("n_shingles > 0")
             .groupBy(ROW, "component_id").agg(F.count("*").alias("times")).checkpoint())
    best = F.min(F.struct(F.col(key).isNull(), F.col(key), F.col(ROW)))[ROW].alias(ROW)
    chosen = named.select(ROW, key).join(found, ROW).groupBy("component_id").agg(best).select(ROW)
    repeated = found.filter("times > 1").join(chosen, ROW, "left_semi").select(ROW).checkpoint()
    others = found.join(chosen, ROW, "left_anti").select(ROW).union(repeated).checkpoint()
    return (named.join(broadcast_if_within(others, LISTED), ROW, "left_anti")
            .unionByName(named.join(broadcast_if_within(repeated, LISTED), ROW, "left_semi").dropDuplicates([ROW])).select(*docs.columns))


def near_duplicates_job(spark: SparkSession, tables: str) -> DataFrame:
    """Component of every document at a similarity of 0.85."""
    return near_duplicates(read_table(spark, tables, "documents"))

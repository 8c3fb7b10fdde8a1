"""Removing passages of twenty words or more that stand earlier in the corpus, by recompression.

A text's words are named by hashes.  In the first round each run of one word becomes one
symbol; in each later round every symbol falls on one of two sides by its name, and a left
one followed by a right one becomes a new symbol.  Names depend on nothing but what they
stand for, so equal passages hold equal symbols except near their ends, in any task and
without an exchange.  For every symbol the words that decide it are known.

1. A text that occurs more than once is read once, where it stands first.
2. Symbols of four words or more are counted over the corpus.  One that occurs once tells
   that no window around the words that decide it is repeated.
3. The windows that are left are compared in full by 128-bit hashes: the earliest of equal
   ones stays, the words of all others go.

All three steps send results back by document, so a passage that a third of all documents
share is aggregated before any exchange and never gathered.

Null texts and texts without words have no words to remove; an empty table gives an empty
result.  Rows with a null id come after all others.  Texts that share an id are ordered by
their hashes; rows equal in id and text are one document and get the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from xxhash import xxh3_64_intdigest

from cobbler.tables import read_table

WINDOW = 20               # words that have to repeat
LEAST = 4                 # words of a symbol that is looked up
ROUNDS = 7
TOGETHER = 2_000_000      # bytes of text that are parsed at once
LAST = 2 ** 63 - 1        # stands for a null id
MIX, ALSO = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def symbols(word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """`(start, end, name)` of each symbol that is looked up: words start to end decide it.

    Positions before the first and after the last word may be among those that decide.
    """
    first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
    length = np.diff(first, append=len(word))
    name = (word[first] ^ length.astype(np.uint64)) * MIX
    start, end = first - 1, first + length + 1
    found = []
    for turn in range(ROUNDS):
        right = (name * (MIX + np.uint64(2 * turn)) >> np.uint64(40) & np.uint64(1)).astype(bool)
        joins = np.append(~right[:-1] & right[1:], False)
        joined = np.append(False, joins[:-1])
        # A symbol that stays alone does so because of its neighbour on the side where it could have joined.
        after, before = np.append(end[1:], len(word) + 1), np.append(-1, start[:-1])
        stop = np.where(joins | ~right, np.maximum(end, after), end)
        begin = np.where(right & ~joined, np.minimum(start, before), start)
        at = np.flatnonzero(joins)
        begin[at] = np.minimum(start[at], start[at + 1])
        whole = length[at] + length[at + 1]
        new = (name[at] ^ name[at] >> np.uint64(31)) * MIX + name[at + 1]
        asked = (whole >= LEAST) & (np.maximum(length[at], length[at + 1]) < LEAST) & (stop[at] - begin[at] <= WINDOW)
        found.append((begin[at][asked], stop[at][asked], new[asked]))
        name, length = name.copy(), length.copy()
        name[at], length[at] = new, whole
        name, length, start, end = name[~joined], length[~joined], begin[~joined], stop[~joined]
    return tuple(map(np.concatenate, zip(*found)))


def fingerprints(word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of the window that begins at each of the positions."""
    a, b = np.zeros(len(at), np.uint64), np.zeros(len(at), np.uint64)
    for k in range(WINDOW):
        a = (a ^ a >> np.uint64(31)) * MIX + word[at + k]
        b = (b ^ b >> np.uint64(29)) * ALSO + word[at + k]
    return a, b


def possible(n: int, single: np.ndarray) -> np.ndarray:
    """For each window of n words, whether it may be repeated; `single` has the decisive words of symbols that occur once."""
    start, size = np.divmod(single, WINDOW + 1)
    depth = np.zeros(max(n - WINDOW + 1, 0) + 1, np.int64)
    np.add.at(depth, np.clip(start + size - WINDOW, 0, len(depth) - 1), 1)
    np.add.at(depth, np.clip(start + 1, 0, len(depth) - 1), -1)
    return np.cumsum(depth)[:-1] == 0


def _in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in batches of bounded text."""
    for batch in batches:
        sizes = np.cumsum([len(text.as_buffer()) if text.is_valid else 0 for text in batch.column("text")])
        cuts = [0, *(np.flatnonzero(np.diff(sizes // TOGETHER)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def _hashed(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, with a gap between texts, and where each text begins; the last entry is the end."""
    texts = [(text or b"").split() for text in batch.column("text").to_pylist()]
    begins = np.cumsum([0, *(len(words) + 1 for words in texts)])
    word = np.zeros(begins[-1], np.uint64)
    inside = np.ones(len(word), bool)
    inside[begins[1:] - 1] = False
    word[inside] = np.fromiter((xxh3_64_intdigest(w) for words in texts for w in words), np.uint64, len(word) - len(texts))
    return word, begins


def _rows(batch: pa.RecordBatch, row: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """New rows that carry the id and mark of the text they come from."""
    which = pa.array(row)
    return pa.RecordBatch.from_arrays([batch.column("id").take(which), batch.column("mark").take(which), *map(pa.array, columns.values())],
                                      names=["id", "mark", *columns])


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _in_parts(batches):
        word, begins = _hashed(batch)
        start, end, name = symbols(word) if len(word) else (np.zeros(0, np.int64),) * 3
        row = np.searchsorted(begins, start, side="right") - 1
        inside = (start >= 0) & (end < begins[np.minimum(row + 1, len(begins) - 1)])
        start, end, name, row = start[inside], end[inside], name[inside], row[inside]
        yield _rows(batch, row, span=(start - begins[row]) * (WINDOW + 1) + end - start, name=name.view(np.int64))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _in_parts(batches):
        word, begins = _hashed(batch)
        at, row = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i, single in enumerate(batch.column("single")):
            open_ = np.flatnonzero(possible(begins[i + 1] - begins[i] - 1, np.array(single.as_py() or (), np.int64)))
            at.append(open_ + begins[i])
            row.append(np.full(len(open_), i))
        at, row = np.concatenate(at), np.concatenate(row)
        a, b = (np.concatenate(found) for found in zip(*(fingerprints(word, at[k:k + 500_000]) for k in range(0, max(len(at), 1), 500_000))))
        # Of windows that are equal here, only the earliest can be the earliest of all.
        place = np.empty(batch.num_rows, np.int64)
        place[np.lexsort([batch.column(c).to_numpy() for c in ("mark", "id")])] = np.arange(batch.num_rows)
        order = np.lexsort([at, place[row], b, a])
        same = (a[order[1:]] == a[order[:-1]]) & (b[order[1:]] == b[order[:-1]])
        least = np.sort(order[np.append(True, ~same)[:len(order)]])
        at, row = at[least], row[least]
        yield _rows(batch, row, at=(at - begins[row]).astype(np.int32), a=a[least].view(np.int64), b=b[least].view(np.int64))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _in_parts(batches):
        sizes, removed, kept = [], [], []
        for text, first, single, earliest in zip(*(batch.column(c) for c in ("text", "first", "single", "earliest"))):
            words = (text.as_py() or b"").split()
            n = len(words)
            gone = np.ones(max(n - WINDOW + 1, 0), bool)
            if first.is_valid:
                gone = possible(n, np.array(single.as_py() or (), np.int64))
                gone[np.array(earliest.as_py() or (), np.int64)] = False
            if gone.any():
                at = np.flatnonzero(gone)
                edges = np.bincount(at, minlength=n + 1) - np.bincount(at + WINDOW, minlength=n + 1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edges)[:n] == 0).tolist()]
            sizes.append(n)
            removed.append(n - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
                                         names=["id", "n_words", "n_removed", "kept"])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`(key, n_words, n_removed, kept binary)` for every row: the words left, joined by one space, as UTF-8."""
    name, rows = ["id", "mark"], docs.select(F.coalesce(F.col(key).cast("long"), F.lit(LAST)).alias("id"), F.xxhash64(text).alias("mark"),
                                             F.col(text).cast("binary").alias("text"))
    # One exchange deals the texts by document; what is found out about them comes to them by the same key.
    firsts = (rows.groupBy(F.md5("text").alias("content")).agg(F.min(F.struct(*name)).alias("at")).select("at.*", F.lit(True).alias("first")))
    texts = rows.join(firsts, name, "left")
    single = (texts.filter("first").select(*name, "text").mapInArrow(_look_up, "id long, mark long, span long, name long")
              .groupBy("name").agg(F.count("*").alias("n"), *(F.min(c).alias(c) for c in (*name, "span"))).filter("n = 1")
              .groupBy(*name).agg(F.collect_list("span").alias("single")))
    texts = texts.join(single, name, "left")
    earliest = (texts.filter("first").select(*name, "text", "single").mapInArrow(_compare, "id long, mark long, at int, a long, b long")
                .repartition("a", "b").groupBy("a", "b").agg(F.min(F.struct(*name, "at")).alias("least")).select("least.*")
                .groupBy(*name).agg(F.collect_list("at").alias("earliest")))
    return (texts.join(earliest, name, "left").mapInArrow(_remove, "id long, n_words long, n_removed long, kept binary")
            .withColumn("id", F.nullif("id", F.lit(LAST))).withColumnRenamed("id", key))


def repeated_passages_job(spark: SparkSession, tables: str) -> DataFrame:
    """Words removed from every document, and a digest of those left."""
    left = remove_repeats(read_table(spark, tables, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

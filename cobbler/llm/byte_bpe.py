"""Byte-level BPE encoding and decoding with a queue of merges ordered by rank.

A text is split into pre-tokens; within one, the adjacent pair of lowest rank,
leftmost first, merges until none is left.  All pre-tokens that a batch of texts
brings up for the first time lie in one linked list and share one queue: each
rank has a bucket of list positions, a two-level bitmap marks the filled buckets,
and the first set bit names the next rank.  Its whole bucket merges at once, less
the entries whose pair has changed since.  The cost per merge doesn't depend on a
pre-token's length, so runs of a million letters encode in about linear time.

Null texts count as empty; an empty text has no tokens and decodes to no bytes.
Rows are encoded one by one: repeated rows give equal results, an empty table an
empty one.
"""

from __future__ import annotations

import base64
import hashlib
import os
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from cobbler.tables import read_table

# How the vocabulary's texts are cut into pre-tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
REMEMBERED = 400_000      # encoded pre-tokens that a worker keeps; all are dropped when it has so many
LONGEST_REMEMBERED = 40   # characters
TOGETHER = 2_000_000      # characters of text whose new pre-tokens share a queue
HELD = 1_000_000          # token ids in an output batch, or one text's


def read_ranks(folder: str | None = None, name: str = VOCABULARY) -> dict[bytes, int]:
    """Token bytes and their ranks, which are also their ids."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merges:
    """What a vocabulary's pairs of tokens merge into, looked up for many pairs at once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.span = max(ranks.values()) + 1
        pairs = sorted((ranks[token[:k]] * self.span + ranks[token[k:]], rank) for token, rank in ranks.items()
                       for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks)
        self.keys, self.merged = np.array([*pairs, (self.span ** 2, -1)], np.int64).T.copy()
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        # Ranks after whose merge a lower one can turn up beside it.
        left, right = np.divmod(self.keys[:-1], self.span)
        self.lowering = set(left[self.merged[:-1] < left].tolist()) | set(right[self.merged[:-1] < right].tolist())

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, -1 where it isn't in the vocabulary."""
        pairs = left * self.span + right
        at = np.searchsorted(self.keys, pairs)
        return np.where(self.keys[at] == pairs, self.merged[at], -1)


def encode_pieces(pieces: list[bytes], merges: Merges) -> list[bytes]:
    """Token ids of each (non-empty) pre-token, as 32-bit integers one after the other."""
    whole = [merges.ranks.get(piece) for piece in pieces]
    rest = [piece for piece, rank in zip(pieces, whole) if rank is None]
    merged = iter(_merge(rest, merges) if rest else ())
    return [next(merged) if rank is None else rank.to_bytes(4, sys.byteorder) for rank in whole]


def _merge(pieces: list[bytes], merges: Merges) -> list[bytes]:
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    n = int(lengths.sum())
    # Position n stands for "nothing": it belongs to no piece.
    piece = np.append(np.repeat(np.arange(len(pieces)), lengths), -1)
    token = np.append(merges.of_byte[np.frombuffer(b"".join(pieces), np.uint8)], 0)
    after, before = np.minimum(np.arange(1, n + 2), n), np.arange(-1, n)
    before[0] = n
    waiting, alive = np.full(n + 1, -1), np.ones(n, bool)
    buckets: dict[int, list[np.ndarray]] = {}
    leaves, filled = [0] * (merges.span // 256 + 1), 0

    def put(at: np.ndarray) -> None:
        """Queue the pairs that begin at these positions, none of them given twice."""
        nonlocal filled
        follower = after[at]
        ranks = np.where(piece[at] == piece[follower], merges.of(token[at], token[follower]), -1)
        waiting[at] = ranks
        order = np.argsort(ranks, kind="stable")
        order = order[np.searchsorted(ranks, 0, sorter=order):]
        ranks, at = ranks[order], at[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for rank, start, end in zip(ranks[starts].tolist(), starts, [*starts[1:], len(at)]):
            if rank in buckets:
                buckets[rank].append(at[start:end])
            else:
                buckets[rank] = [at[start:end]]
                leaves[rank >> 8] |= 1 << (rank & 255)
                filled |= 1 << (rank >> 8)

    put(np.arange(n))
    while filled:
        high = (filled & -filled).bit_length() - 1
        leaf = leaves[high]
        rank = high << 8 | (leaf & -leaf).bit_length() - 1
        leaves[high] = leaf & (leaf - 1)
        if not leaves[high]:
            filled &= filled - 1
        at = buckets.pop(rank)
        at = np.sort(np.concatenate(at)) if len(at) > 1 else at[0]
        at = at[waiting[at] == rank]
        later = None
        if len(at) > 1 and rank in merges.lowering:
            # Where a merge brings up a lower rank, what follows in its piece has to wait.
            beside = np.stack([merges.of(token[before[at]], rank), merges.of(rank, token[after[after[at]]]),
                               np.full(len(at), merges.of(rank, rank))])
            lowers = np.cumsum(((beside >= 0) & (beside < rank)).any(axis=0))
            start = np.maximum.accumulate(np.where(np.diff(piece[at], prepend=-1) != 0, np.arange(len(at)), 0))
            waits = np.append(0, lowers)[:-1] > np.append(0, lowers)[start]
            at, later = at[~waits], at[waits]
        if len(at) > 1 and (touching := after[at[:-1]] == at[1:]).any():
            # Of pairs that overlap in a row, every other one merges, from the left.
            place = np.arange(len(at))
            run = np.maximum.accumulate(np.where(np.append(False, touching), 0, place))
            at = at[(place - run) % 2 == 0]
        if not len(at):
            continue
        gone = after[at]
        end = after[gone]
        token[at], after[at], before[end] = rank, end, at
        alive[gone], waiting[gone], waiting[at] = False, -1, -2
        left = before[at]
        left = left[(piece[left] == piece[at]) & (waiting[left] != -2)]
        if later is not None and len(later):
            waiting[later[~alive[later]]] = -1
            left = np.union1d(left, later[alive[later] & (waiting[later] == rank)])
        put(np.concatenate([at, left]))
    ids = token[:-1][alive].astype(np.int32).tobytes()
    ends = (4 * np.cumsum(np.bincount(piece[:-1][alive], minlength=len(pieces)))).tolist()
    return [ids[a:b] for a, b in zip([0, *ends], ends)]


def encoder(merges: Merges, remembered: dict[str, bytes]) -> Callable[[pa.Array], Iterator[np.ndarray]]:
    """A function from texts to their token ids; `remembered` holds the pre-tokens encoded so far."""
    split = regex.compile(SPLIT).findall

    def encode(texts: pa.Array) -> Iterator[np.ndarray]:
        start = 0
        while start < len(texts):
            end, size, new = start, 0, set()
            cut = []
            while end < len(texts) and size < TOGETHER:
                text = texts[end].as_py() or ""
                cut.append(split(text))
                new.update(set(cut[-1]).difference(remembered))
                size += len(text)
                end += 1
            found = dict(zip(new, encode_pieces([p.encode() for p in new], merges)))
            if len(remembered) > REMEMBERED:
                found.update((p, remembered[p]) for pieces in cut for p in pieces if p not in found)
                remembered.clear()
            remembered.update(found)
            for pieces in cut:
                yield np.frombuffer(b"".join(map(remembered.__getitem__, pieces)), np.int32)
            for p in found:
                if len(p) > LONGEST_REMEMBERED:
                    del remembered[p]
            start = end

    return encode


def decoder(ranks: dict[bytes, int]) -> Callable[[list[int]], bytes]:
    """A function from token ids to the text's UTF-8 bytes."""
    tokens = dict(zip(ranks.values(), ranks))
    return lambda ids: b"".join(map(tokens.__getitem__, ids))


def _shared(spark: SparkSession, ranks: dict[bytes, int]):
    """The vocabulary, and a memory of pre-tokens that each worker fills for itself."""
    return spark.sparkContext.broadcast((ranks, {}))


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """`(key, ids array<int>)` for every row."""
    shared = _shared(docs.sparkSession, ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, remembered = shared.value
        encode = encoder(Merges(ranks), remembered)
        for batch in batches:
            held, size, start = [], 0, 0
            for end, ids in enumerate(encode(batch.column(1)), 1):
                held.append(ids)
                size += len(ids)
                if size >= HELD or end == batch.num_rows:
                    lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, held)], dtype=np.int32), pa.array(np.concatenate(held)))
                    yield pa.RecordBatch.from_arrays([batch.column(0)[start:end], lists], names=[key, "ids"])
                    held, size, start = [], 0, end

    docs = docs.select(key, text)
    return docs.mapInArrow(run, f"`{key}` {docs.dtypes[0][1]}, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """`(key, decoded binary)`: the UTF-8 bytes that the ids stand for; null ids decode to none."""
    shared = _shared(encoded.sparkSession, ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = decoder(shared.value[0])
        for batch in batches:
            decoded = pa.array([decode(x or ()) for x in batch.column(1).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), decoded], names=[key, "decoded"])

    encoded = encoded.select(key, ids)
    return encoded.mapInArrow(run, f"`{key}` {encoded.dtypes[0][1]}, decoded binary")


def round_trip(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every text in one pass; return the token count and digests of ids and decoded bytes."""
    shared = _shared(docs.sparkSession, ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, remembered = shared.value
        encode, decode = encoder(Merges(ranks), remembered), decoder(ranks)
        printed = list(map(str, range(max(ranks.values()) + 1)))
        for batch in batches:
            rows = []
            for ids in map(np.ndarray.tolist, encode(batch.column(1))):
                rows.append((len(ids), hashlib.sha256(",".join(map(printed.__getitem__, ids)).encode()).hexdigest(),
                             hashlib.sha256(decode(ids)).hexdigest()))
            n, coded, decoded = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(coded, pa.string()),
                                              pa.array(decoded, pa.string())],
                                             names=[key, "n_tokens", "ids_sha256", "decoded_sha256"])

    docs = docs.select(key, text)
    return docs.mapInArrow(run, f"`{key}` {docs.dtypes[0][1]}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def byte_bpe_job(spark: SparkSession, tables: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    return round_trip(read_table(spark, tables, "documents"), read_ranks())

"""The trie of conversations against one built from nested prefixes in plain Python."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cobbler.llm import prefix_trie
from cobbler.workspace import new_work_dir

SCHEMA = "conv_id long, turn long, role string, text string, path string, node string, depth string"
DIGITS = "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"


def rebuilt(rows):
    """Each conversation's turns after its first ones were taken from the first of its hundred."""
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", hashlib.md5((text or "").encode()).hexdigest(), text or ""))
    own = {conv: [(role, text) for *_, role, _, text in sorted(turns)] for conv, turns in own.items()}
    shared = {conv: zlib.crc32(str(conv).encode()) % 6 for conv in own}
    return {conv: own.get(conv - conv % 100, [])[:shared[conv]] + turns[shared[conv]:] for conv, turns in own.items()}


def nodes(conversations):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    found = []
    for prefix, convs in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = [p for p in below if not any(q[:-1] == p and q for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(prefix))))
        found.append((min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs), len(children), len(leaves), saved,
                      hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


@pytest.fixture
def rows():
    """Short turns made up for the test, with nulls, repeated rows and one conversation that many repeat."""
    dice, rows = random.Random(8), []
    for conv in [*range(0, 260, 2), 1001, 1002]:
        for turn in range(dice.choice([1, 2, 3, 7, 9])):
            rows.append((conv, turn, "user" if turn % 2 == 0 else "assistant", f"turn {dice.randint(0, 2)}" * (turn + 1)))
    rows += [(conv, turn, "user", "the same") for conv in range(301, 341) for turn in range(6)]
    rows += [(400, None, None, None), (400, None, "user", "first"), (400, 1, None, "é\U0001f600"), (None, 1, "user", "nobody's"), rows[3], rows[3]]
    dice.shuffle(rows)
    return rows


def test_every_node_has_its_totals(spark, rows):
    folder = new_work_dir(spark, "test")
    spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA).write.parquet(f"{folder}/conversations.parquet")
    found = prefix_trie.prefix_trie_job(spark, folder).collect()
    assert sorted((tuple(r[c] for c in DIGITS) for r in found), key=str) == nodes(rebuilt(rows))


def test_conversations_without_shared_turns_and_none_at_all(spark, rows):
    turns = spark.createDataFrame([(*r, "x", "y", "z") for r in rows if r[0] is not None and r[0] > 300 and r[0] != 400], SCHEMA)
    root = prefix_trie.trie(prefix_trie.paths(turns)).filter("depth = 0").first()
    assert (root.conv_id, root.n_convs, root.parent_conv_id) == (301, 42, None)
    assert prefix_trie.trie(prefix_trie.paths(turns.limit(0))).count() == 0


def test_queue_spills_and_stays_in_order():
    dice, queue, taken = random.Random(3), prefix_trie.SpillingQueue(held=50), []
    for i in range(2000):
        queue.push((dice.randint(i, i + 700), i))
        if i % 3 == 0:
            assert queue.first() == (item := queue.pop())
            taken.append(item)
    while queue.first():
        taken.append(queue.pop())
    assert len(set(taken)) == 2000 and taken[667:] == sorted(taken[667:])

"""Ranked search against a plain scan of all documents for each item."""

import math
import random
import re
from collections import Counter

from cobbler.llm import lexical_search


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def ranked(docs, items, best):
    bags = [(key, Counter(terms(text))) for key, text in docs if terms(text)]
    n, total = len(bags), sum(sum(bag.values()) for _, bag in bags)
    held = Counter(t for _, bag in bags for t in bag)
    found = []
    for item, text in items:
        scores = []
        for key, bag in bags:
            m = 50 + 50 * sum(bag.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10 ** 9 * bag[t] // (1000 * bag[t] + 20 * m)) for t in set(terms(text)) if t in bag)
            scores += [(-score, key is None, key)] if score else []
        found += [(item, rank + 1, key, -score) for rank, (score, _, key) in enumerate(sorted(scores)[:best])]
    return found


def asked(spark, items):
    return spark.createDataFrame([(*i, "x", "y") for i in items], "item_id long, text string, term string, doc_id string")


def test_ranks_match_a_plain_scan(spark, make_docs, odd_rows, monkeypatch):
    dice = random.Random(9)
    words = [f"Word{i}" for i in range(60)] + ["É1é", "a-b", "x_y", "5,000"]
    docs = [(i, text) for i, text, *_ in odd_rows] + [(1000 + i, " ".join(dice.choices(words, k=dice.randint(1, 40)))) for i in range(300)]
    docs += [(2000 + i, dice.choice(docs[-20:])[1]) for i in range(200)]
    items = [(i, " ".join(dice.choices(words + ["the", "of"], k=6))) for i in range(12)] + [(50, None), (51, "..."), (52, "nowhere"), (None, "Word1 word2")]
    table = make_docs([(i, text, "en", "s") for i, text in docs])
    expected = sorted(ranked(docs, items, 50), key=str)
    found = lambda **more: sorted(map(tuple, lexical_search.search(table, asked(spark, items), **more).collect()), key=str)
    assert found() == expected
    monkeypatch.setattr(lexical_search, "TERMS", 30)          # three blocks
    monkeypatch.setattr(lexical_search, "CELLS", 2000)
    assert found() == expected
    assert found(best=3) == sorted(ranked(docs, items, 3), key=str)


def test_nothing_to_search(spark, make_docs, no_docs):
    assert lexical_search.search(no_docs, asked(spark, [(1, "word")])).count() == 0
    assert lexical_search.search(make_docs([(1, "word", "en", "s")]), asked(spark, [])).count() == 0

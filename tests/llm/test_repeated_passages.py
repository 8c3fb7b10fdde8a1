"""Repeated passages against a plain walk over all windows."""

import random

import pytest

from cobbler.llm import repeated_passages


def plainly(rows):
    """Per id: words, words removed and what is left, by looking at every window in order."""
    seen, left = set(), {}
    for key, text in sorted(rows, key=lambda row: row[0]):
        words, gone = (text or "").encode().split(), set()
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        left[key] = len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone)
    return left


@pytest.mark.parametrize("vocabulary", [2, 40, 1000])
def test_earlier_passages_are_removed(make_docs, vocabulary):
    dice, known = random.Random(vocabulary), [f"w{i}" for i in range(vocabulary)]
    passages = [" ".join(dice.choices(known, k=dice.randint(15, 60))) for _ in range(20)] + ["again " * 30]
    rows = []
    for i in range(150):
        parts = [dice.choice(passages) if dice.random() < 0.5 else " ".join(dice.choices(known, k=dice.randint(1, 80))) for _ in range(dice.randint(0, 4))]
        rows.append((i, " ".join(parts)))
    rows += [(200 + i, rows[i][1]) for i in range(20)]
    dice.shuffle(rows)
    found = repeated_passages.remove_repeats(make_docs([(i, text, "en", "s") for i, text in rows])).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == plainly(rows)


def test_odd_rows_keep_their_places(make_docs, odd_rows, no_docs):
    found = repeated_passages.remove_repeats(make_docs(odd_rows)).collect()
    assert len(found) == len(odd_rows)
    expected = plainly({i: text for i, text, *_ in odd_rows if i is not None}.items())
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found if r.doc_id is not None} == expected
    assert sorted((r.n_words, len(r.kept)) for r in found if r.doc_id is None) == [(0, 0), (len(odd_rows[5][1].split()), 0)]
    assert repeated_passages.remove_repeats(no_docs).count() == 0


def test_texts_with_one_id_are_judged_each(make_docs):
    one, two = (" ".join(f"{name}{i}" for i in range(30)) for name in "ab")
    found = repeated_passages.remove_repeats(make_docs([(1, one, "en", "s"), (1, one, "en", "s"), (1, two, "en", "s"), (2, two, "en", "s")])).collect()
    assert sorted((r.doc_id, r.n_removed) for r in found) == [(1, 0), (1, 0), (1, 0), (2, 30)]

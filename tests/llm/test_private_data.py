"""Exact spans against the plain patterns, and what the model decides on the others.  All addresses and numbers are made up."""

import random
import re

from cobbler.llm import private_data

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def check_digit(digits):
    return next(d for d in "0123456789" if private_data.luhn(digits + d))


def holds(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {"email": True, "ip": kind != "ip" or all(int(part) <= 255 for part in match.split(".")),
            "card": 12 <= len(digits) <= 19 and private_data.luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def test_exact_spans_match_the_plain_patterns():
    draw = random.Random(5)
    pieces = ["@", ".", "-", " ", "+", "(", ")", "a", "é", "_", "0", "1", "25", "256", "4111 1111", "1111-1111", "10.0.0.", "x@b.co", "+1 555", "\n"]
    found = 0
    for _ in range(20_000):
        text = "".join(draw.choices(pieces, k=draw.randrange(1, 14)))
        plain = [(m.start(), kind, m.end()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if holds(kind, m[0])]
        spans = private_data.candidates(text)["+"]
        assert sorted(plain) == sorted(map(tuple, spans)), text
        found += len(spans)
    assert found > 5_000


def test_model_tells_cards_from_other_numbers(make_docs):
    draw = random.Random(8)
    number = lambda: "".join(draw.choices("0123456789", k=15))

    def card():
        return (digits := number()) + check_digit(digits)

    def no_card():
        return (digits := number()) + str((int(check_digit(digits)) + draw.randrange(1, 10)) % 10)

    rows = [(i, f"the {card() if i % 2 else no_card()} of 10.0.0.{i % 250} in", "en", "s") for i in range(400)]
    model = private_data.fit(make_docs(rows))
    # No address failed its check so far; the first one that does is no address.
    assert private_data.all_spans("of 10.0.0.256 in", model) == ([], [])
    for _ in range(50):
        # Two cards side by side are one long match to the exact pattern; other numbers are left alone.
        exact, spans = private_data.all_spans(f"see {card()} {card()} now", model)
        assert [(s.start, s.end) for s in spans] == [(4, 20), (21, 37)] or exact
        assert private_data.all_spans(f"see {no_card()} now", model) == ([], [])

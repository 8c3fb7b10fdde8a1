"""Finding personal data by labelers that vote, weighted by how reliable they prove.

Exact patterns find e-mail and IP addresses, card and phone numbers; these spans
always stand.  More spans are proposed: what wider patterns find (addresses with
accented letters, numbers in national style or next to other numbers, IPv6), and
matches that fail their check (a card's last digit, an address part above 255, a phone
number's length), most of which are other numbers.  Three labelers vote on every span:
its pattern, a gazetteer of known beginnings and endings, and the words before it.
Expectation maximisation estimates from all documents how often each labeler is right,
without labelled data.  The resulting probabilities train a naive Bayes classifier on
the span's shape and check, which decides on the proposed spans.

Null texts count as empty and have no spans.  Positions are code points, ends
exclusive.  Rows are searched one by one; repeated rows get equal results.  With no
spans at all, as in an empty table, the classifier keeps only exact ones.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cobbler.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Spans worth a vote though the exact patterns pass them by.
WIDE_HOST = re.compile(r"[\w-]+(?:\.[\w-]+)+")
WIDE = (("ip", re.compile(r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])")),
        ("card", re.compile(r"(?<![0-9.])[0-9]{4}(?:([ .-]?)[0-9]{4})(?:\1[0-9]{4}){2}(?![0-9.])")),
        ("phone", re.compile(r"(?<![0-9+.])(?:\([0-9]{2,4}\) ?|0?[0-9]{2,4}[ /.-])[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9.])")))
# Gazetteer: endings of hosts, first digits of card issuers, calling codes and area codes.
HOST_ENDINGS = ("com", "org", "net", "edu", "gov", "mil", "int", "info", "biz", "io", "dev", "app", "at", "au", "be", "br", "ca", "ch", "cn",
                "cz", "de", "dk", "es", "eu", "fi", "fr", "gr", "ie", "in", "it", "jp", "kr", "mx", "nl", "no", "nz", "pl", "pt", "ru", "se", "uk", "us")
CARD_ISSUERS = ("30", "34", "35", "36", "37", "38", "4", "50", "51", "52", "53", "54", "55", "56", "57", "58", "6011", "62", "63", "64", "65", "67")
CALLING_CODES = ("+1", "+30", "+31", "+32", "+33", "+34", "+351", "+353", "+358", "+39", "+41", "+420", "+43", "+44", "+45", "+46", "+47", "+48",
                 "+49", "+52", "+55", "+61", "+64", "+7", "+81", "+82", "+86", "+91", "(", "0")
# Words that announce personal data, and words that announce other numbers.
ANNOUNCING = re.compile(r"\b(?:e-?mail|mail|call|phone|tel|mobile|fax|contact|reach|card|visa|account|ip|address|from|user)\b", re.I)
OTHER_NUMBERS = re.compile(r"\b(?:version|isbn|issn|page|order|part|model|build|section|article|patent|license)\b", re.I)
CONTEXT = 40              # characters before a span that the context labeler reads
FAILURES_BEFORE = 10.0    # spans of each kind taken to have failed their check and been other numbers, before any text is read


class Span(NamedTuple):
    start: int
    kind: str
    end: int


class Model(NamedTuple):
    """Log odds that a proposed span is personal data: one start value per kind, one step per feature."""
    prior: dict[str, float]
    steps: dict[tuple[str, int, str], float]

    def accepts(self, kind: str, features: list[str]) -> bool:
        return self.prior.get(kind, -1.0) + sum(self.steps.get((kind, i, f), 0.0) for i, f in enumerate(features)) > 0


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def pattern_matches(text: str) -> tuple[list[Span], list[Span]]:
    """Leftmost, non-overlapping matches of each kind: those that pass its check, and those that fail it."""
    spans, failed, free, at = [], [], 0, text.find("@")
    while at >= 0:
        local = text[free:at]
        length = len(local) - len(local.rstrip(LOCAL))
        if length and (domain := DOMAIN.match(text, at + 1)):
            spans.append(Span(at - length, "email", free := domain.end()))
        else:
            free = at + 1
        at = text.find("@", free)
    for m in IP.finditer(text):
        passes = all(len(part := x.lstrip("0")) < 4 and int(part or 0) < 256 for x in m[0].split("."))
        (spans if passes else failed).append(Span(m.start(), "ip", m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() > 11 and len(digits := re.sub("[^0-9]", "", m[0])) > 11:
            (spans if len(digits) < 20 and luhn(digits) else failed).append(Span(m.start(), "card", m.end()))
    for m in PHONE.finditer(text):
        passes = 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15
        (spans if passes else failed).append(Span(m.start(), "phone", m.end()))
    return in_order(spans), failed


def wide_matches(text: str) -> list[Span]:
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        local = text[free:at]
        word = "" if not local or local[-1].isspace() else local.rsplit(None, 1)[-1].lstrip("<([\"'")
        if word and (domain := WIDE_HOST.match(text, at + 1)):
            found.append(Span(at - len(word), "email", domain.end()))
        free = at + 1
        at = text.find("@", free)
    return found + [Span(m.start(), kind, m.end()) for kind, pattern in WIDE for m in pattern.finditer(text)
                    if kind != "card" or luhn(re.sub("[^0-9]", "", m[0]))]


def apart(found: list[Span], taken: list[Span]) -> list[Span]:
    """The spans of `found`, from the left, that touch neither a taken one nor each other."""
    taken = sorted(taken)
    starts, reach = [s.start for s in taken], list(accumulate((s.end for s in taken), max))
    kept, last = [], 0
    for s in sorted(found):
        before = bisect_left(starts, s.end)
        if s.start >= last and (not before or reach[before - 1] <= s.start):
            kept.append(s)
            last = s.end
    return kept


def candidates(text: str) -> dict[str, list[Span]]:
    """Spans by their pattern's vote: + for exact ones, 0 for wide ones, - for those that fail their check."""
    exact, failed = pattern_matches(text)
    wide = apart(wide_matches(text), exact)
    return {"+": exact, "0": wide, "-": apart(failed, exact + wide)}


def votes(text: str, s: Span, pattern: str) -> str:
    """One character for each labeler: + for personal data, - against, 0 for no opinion."""
    own, before = text[s.start:s.end], text[max(0, s.start - CONTEXT):s.start]
    if s.kind == "email":
        known = own.rpartition(".")[2].lower() in HOST_ENDINGS
    elif s.kind == "ip":
        known = not own.startswith(("0.", "1.", "2.0", "127.", "255."))
    else:
        known = own.startswith(CARD_ISSUERS if s.kind == "card" else CALLING_CODES)
    context = "+" if ANNOUNCING.search(before) else "-" if OTHER_NUMBERS.search(before) else "0"
    return pattern + ("+" if known else "-") + context


def shape(text: str, s: Span, pattern: str) -> list[str]:
    """Features of a span, each with a few values only."""
    own = text[s.start:s.end]
    edge = lambda c: "space" if not c or c.isspace() else "word" if c.isalnum() else "mark"
    return ["fails" if pattern == "-" else "passes", edge(text[max(0, s.start - 1):s.start]), edge(text[s.end:s.end + 1]),
            str(min(sum(c.isdigit() for c in own) // 4, 5)), str(min(sum(not c.isalnum() for c in own), 5))]


def reliabilities(patterns: dict[tuple[str, str], float], rounds: int = 30) -> dict[tuple[str, str], float]:
    """Probability that a span with these (kind, votes) is personal data, by expectation maximisation.

    Exact spans stand in any case, so they count as right throughout.  Without that anchor, labelers
    that vote independently would leave open which of them to believe.
    """
    chance = {p: 1.0 if p[1][0] == "+" else (1 + p[1].count("+")) / (2 + p[1].count("+") + p[1].count("-")) for p in patterns}
    for _ in range(rounds):
        total, seen = defaultdict(lambda: 2.0), defaultdict(lambda: 0.5)
        for (kind, vote), n in patterns.items():
            for true, weight in ((1, chance[kind, vote] * n), (0, (1 - chance[kind, vote]) * n)):
                total[kind, true] += weight
                for i, v in enumerate(vote):
                    seen[kind, true, i, v] += weight
        for kind, vote in patterns:
            odds = math.log(total[kind, 1] / total[kind, 0]) + sum(
                math.log(seen[kind, 1, i, v] / total[kind, 1]) - math.log(seen[kind, 0, i, v] / total[kind, 0])
                for i, v in enumerate(vote) if v != "0")
            chance[kind, vote] = 1.0 if vote[0] == "+" else 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return chance


def fit(docs: DataFrame, text: str = "text") -> Model:
    """Train the classifier on the spans of all documents.

    What reaches the driver is one row for each combination of votes and shape;
    there are a few thousand at most, however many documents.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[tuple[str, ...], int] = defaultdict(int)
            for value in filter(None, batch.column(0).to_pylist()):
                for pattern, spans in candidates(value).items():
                    for s in spans:
                        counts[s.kind, votes(value, s, pattern), *shape(value, s, pattern)] += 1
            rows = [(k[0], k[1], list(k[2:]), n) for k, n in counts.items()]
            yield pa.RecordBatch.from_pylist([dict(zip(("kind", "votes", "shape", "n"), r)) for r in rows], schema=pa.schema(
                [("kind", pa.string()), ("votes", pa.string()), ("shape", pa.list_(pa.string())), ("n", pa.int64())]))

    seen = (docs.select(text).mapInArrow(run, "kind string, votes string, shape array<string>, n long")
            .groupBy("kind", "votes", "shape").agg(F.sum("n").alias("n")).collect())
    patterns: dict[tuple[str, str], float] = defaultdict(float)
    for r in seen:
        patterns[r.kind, r.votes] += r.n
    chance = reliabilities(dict(patterns))
    weight: dict[tuple, float] = defaultdict(lambda: 1.0)
    for r in seen:
        for true, w in ((1, chance[r.kind, r.votes] * r.n), (0, (1 - chance[r.kind, r.votes]) * r.n)):
            weight[r.kind, true] += w
            for i, value in enumerate(r["shape"]):
                weight[r.kind, true, i, value] += w

    def step(kind: str, i: int, value: str) -> float:
        # What is assumed about failed checks says nothing about the other features.
        assumed = FAILURES_BEFORE if i == 0 else 0.0
        against = (weight[kind, 0, i, value] + assumed * (value == "fails")) / (weight[kind, 0] + assumed)
        return math.log(weight[kind, 1, i, value] / weight[kind, 1]) - math.log(against)

    prior = {kind: math.log(weight[kind, 1] / (weight[kind, 0] + FAILURES_BEFORE)) for kind in KINDS}
    features = {(r.kind, i, v) for r in seen for i, v in enumerate(r["shape"])} | {(kind, 0, "fails") for kind in KINDS}
    steps = {feature: step(*feature) for feature in features}
    return Model(prior, steps)


def all_spans(text: str, model: Model) -> tuple[list[Span], list[Span]]:
    """The exact spans, and these with the proposed ones that the model accepts."""
    found = candidates(text)
    added = [s for pattern in "0-" for s in found[pattern] if model.accepts(s.kind, shape(text, s, pattern))]
    return found["+"], in_order(found["+"] + added)


def find(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of every row as `kind:start:end`, comma-joined, with counts by kind and a digest of the exact ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [all_spans(value or "", model) for value in batch.column(1).to_pylist()]
            listed = lambda spans: ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)
            counts = [pa.array([sum(s.kind == kind for s in exact) for exact, _ in found], pa.int64()) for kind in KINDS]
            digests = [hashlib.sha256(listed(exact).encode()).hexdigest() for exact, _ in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts, pa.array(digests, pa.string()), pa.array([listed(s) for _, s in found], pa.string())],
                names=[key, *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])

    docs = docs.select(key, text)
    return docs.mapInArrow(run, f"`{key}` {docs.dtypes[0][1]}, {', '.join(f'n_{k} long' for k in KINDS)}, base_sha256 string, spans string")


def redact(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """`docs` with every span replaced by its kind in brackets; nulls stay null."""
    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        return texts.map(lambda value: masked(value, model), na_action="ignore")

    return docs.withColumn(text, cleaned(F.col(text)))


def masked(text: str, model: Model) -> str:
    parts, done = [], 0
    for s in all_spans(text, model)[1]:
        if s.end > done:
            parts += [text[done:max(done, s.start)], f"[{s.kind}]"]
            done = s.end
    return "".join(parts) + text[done:]


def private_data_job(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document."""
    docs = read_table(spark, tables, "documents")
    return find(docs, fit(docs))

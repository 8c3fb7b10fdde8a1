import random

import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "kept string, size string, shard string, word string, row string, node string, entry string, rate string")


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text, lang, source), with more columns whose names operators use themselves."""
    return lambda rows: spark.createDataFrame([(*r, len(r[1] or ""), *["other"] * 8) for r in rows], SCHEMA)


@pytest.fixture(scope="session")
def odd_rows():
    """Texts made up for the tests: null, empty, blank, repeated, very long, and ordinary ones."""
    dice = random.Random(5)
    vocabulary = ["the", "of", "and", "to", "in"] * 8 + [f"{a}{b}" for a in ("stone", "river", "cloud", "field") for b in ("wood", "land", "side", "way", "ton")]
    prose = [" ".join(dice.choices(vocabulary, k=dice.randint(40, 200))) + "." for _ in range(40)]
    rows = [(i, text, "en", f"s{i % 3}") for i, text in enumerate(prose)]
    rows += [(100 + i, prose[i % 4], "en", "s0") for i in range(12)]
    rows += [(200, None, None, None), (201, "", "en", "s1"), (202, " \n\t ", None, "s1"), (203, "short text", "en", None),
             (204, "x" * 200_000, "en", "s2"), (205, "la vie \U0001f600 est belle\x85ici", "fr", "s2"), (None, prose[5], "en", "s0"), (None, None, None, None)]
    return rows + [rows[7], rows[7]]


@pytest.fixture(scope="session")
def odd_docs(make_docs, odd_rows):
    return make_docs(odd_rows).cache()


@pytest.fixture(scope="session")
def no_docs(make_docs):
    return make_docs([])

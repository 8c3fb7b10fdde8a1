"""Quality rules: a table of thresholds compiled into one projection.

A rule bounds the ratio of two measures of a text.  All measures and rules are
built-in column expressions, so judging needs neither a shuffle nor Python.

A null, empty or blank text has no words and is rejected.  Rows are judged one
by one: repeated rows get equal verdicts, an empty table gives an empty result.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cobbler.llm.expressions import let, words
from cobbler.tables import read_table

SYMBOLS = "#*$%&|<>"
# Very frequent words of English, French, German and Spanish: prose is full of them, lists and debris are not.
STOP_WORDS = (
    "the of and to in that is it for as with was on be by this are at or an from not but they you "
    "le la de et des les un une en que qui du au pour par dans sur est il elle "
    "der die das und ist den von mit zu ein eine im auf für nicht sich dem "
    "el los las y del se por con una no para es su lo al").split()
STOP_WORDS += [w.capitalize() for w in STOP_WORDS]
WINDOW = 5


class Rule(NamedTuple):
    """`low * per <= measure <= high * per`; an open end is None."""
    name: str
    measure: str
    per: str
    low: float | None
    high: float | None


RULES = (
    Rule("word length", "word_chars", "n_words", 2.5, 12.0),
    Rule("symbols", "n_symbols", "n_words", None, 0.1),
    Rule("stop words", "n_stop_words", "n_words", 0.05, None),
    Rule("repeated lines", "n_dup_lines", "n_lines", None, 0.35),
)


def _repeated_words(tokens: Column) -> Column:
    """Words that lie in a window of five words found twice or more in the text.

    Windows are compared by 64-bit hash, put together from the hashes of words and
    of word pairs.  Sorting them with their positions puts equal ones side by side;
    each repeated window then adds the words that the next one doesn't cover.
    """
    def joined(a: Column, b: Column) -> Column:
        return F.zip_with(a, b, lambda x, y: F.xxhash64(x, y))

    def windows(word: Column) -> Column:
        n = F.size(word)
        pairs = joined(word, F.slice(word, 2, n))
        fours = let(pairs, lambda p: joined(p, F.slice(p, 3, n)))
        return F.slice(joined(fours, F.slice(word, WINDOW, n)), 1, F.greatest(n - (WINDOW - 1), F.lit(0)))

    def covered(hashes: Column) -> Column:
        by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(by_hash, lambda s: F.flatten(F.zip_with(
            s, F.slice(s, 2, F.size(s)),
            lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")))))
        return let(F.sort_array(F.array_distinct(repeated)), lambda p: F.aggregate(
            F.zip_with(p, F.slice(p, 2, F.size(p)), lambda a, b: F.least(b - a, F.lit(WINDOW))),
            F.lit(0), lambda total, step: total + step))

    return let(let(F.transform(tokens, lambda w: F.xxhash64(w)), windows), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def measures(text: Column) -> Column:
    """One struct of whole-number measures of a text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(tokens: Column) -> Column:
        return let(lines, lambda found: F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
            (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
            _repeated_words(tokens).cast("long").alias("n_repeat_words"),
            F.size(found).cast("long").alias("n_lines"),
            F.size(F.filter(tokens, lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words")))

    return let(words(text), of_words)


def base_failed(m: Column) -> Column:
    """Too short to judge, or more than a fifth of its words repeated."""
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def broken_rules(m: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Names of the rules that the measures break."""
    def broken(r: Rule) -> Column:
        low = m[r.measure] < r.low * m[r.per] if r.low is not None else F.lit(False)
        high = m[r.measure] > r.high * m[r.per] if r.high is not None else F.lit(False)
        return F.when(low | high, F.lit(r.name))
    return F.array_compact(F.array(*[broken(r) for r in rules]))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Measures and verdict of every row: the key, the measures, `base_failed`, `kept` and `broken_rules`."""
    measured = docs.select(F.col(key), measures(F.col(text)).alias("m"))
    judged = measured.select(key, "m", base_failed(F.col("m")).alias("base_failed"),
                             broken_rules(F.col("m"), rules).alias("broken_rules"))
    return judged.select(key, *[f"m.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                         "base_failed", (~F.col("base_failed") & (F.size("broken_rules") == 0)).alias("kept"),
                         "broken_rules", "m.n_lines", "m.n_stop_words")


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """The rows whose text breaks no rule, with all their columns."""
    return docs.filter(let(measures(F.col(text)), lambda m: ~base_failed(m) & (F.size(broken_rules(m, rules)) == 0)))


def quality_rules_job(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(read_table(spark, tables, "documents"))

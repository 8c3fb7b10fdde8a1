"""Mixing sources to target weights by Poisson replication.

A source's repetition rate is its target share of the output's characters over
its own characters.  A hash of the seed and the document picks a point of the
Poisson distribution with that mean; the document is written that many times.
Counts never depend on partitioning, so a lost task repeats the same draw.

A null source is a source of its own.  Null and empty texts count as one
character, so every source has a size.  Documents with equal ids get equal
counts; a null id is replaced by the text.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cobbler.llm.expressions import uniform
from cobbler.operators.sizing import broadcast_if_within
from cobbler.tables import read_table

TEMPERATURE = 0.7         # weight of a source: its size to this power, which lifts small sources
SEED = 20


def _poisson_steps(rate: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2, ... up to where the tail is below 1e-12."""
    last = F.ceil(rate + 10 * F.sqrt(rate) + 20)
    start = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("below"), F.array(F.exp(-rate)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(rate) - F.log(k.cast("double"))
        below = state["below"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), below.alias("below"), F.concat(state["steps"], F.array(below)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1).cast("long"), last), start, add, lambda s: s["steps"])


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, epochs: float = 1.0,
                     source: str = "source", text: str = "text") -> DataFrame:
    """`(source, rate)`: mean copies of a document so that sources meet their target weights.

    `weights` holds `(source, weight)`; sources it lacks get weight 0.  Without it a
    source weighs its size to the power of TEMPERATURE.  The output has `epochs`
    times the characters of the input.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sum(F.greatest(F.coalesce(F.length(text), F.lit(1)), F.lit(1))).cast("double").alias("size"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(TEMPERATURE)))
    else:
        w = weights.groupBy(F.col("source").alias("weighted")).agg(F.sum("weight").alias("weight"))
        weighted = sizes.join(w, F.col("source").eqNullSafe(F.col("weighted")), "left").fillna(0.0, ["weight"])
    weighted = weighted.select("source", "size", "weight")
    total = weighted.agg(F.sum("size"), F.sum("weight")).first()
    scale = epochs * total[0] / total[1] if total[1] else 0.0
    return weighted.select("source", (F.col("weight") * F.lit(scale) / F.col("size")).alias("rate"))


def mix(docs: DataFrame, rates: DataFrame, seed: int = SEED, key: str = "doc_id", source: str = "source",
        text: str = "text") -> DataFrame:
    """Every document as often as drawn, all copies in one random order, with the columns of `docs` unchanged.

    The copies are dealt to partitions by a random key and sorted by it there, so
    partitions read in order are one global shuffle.
    """
    steps = rates.select(F.struct(F.col("source").alias("of")).alias("_mix_source"),
                         F.when(F.col("rate") > 0, _poisson_steps(F.col("rate"))).alias("_mix_steps"))
    own_key = F.when(F.col(key).isNull(), F.col(text))
    point = uniform(F.lit(seed), F.col(key), own_key)
    drawn = (docs.withColumn("_mix_source", F.struct(F.col(source).alias("of")))
             .join(broadcast_if_within(steps), "_mix_source")
             .withColumn("_mix_count", F.size(F.filter("_mix_steps", lambda s: s <= point)))
             .filter(F.col("_mix_count") > 0)
             .withColumn("_mix_copy", F.explode(F.sequence(F.lit(1), F.col("_mix_count"))))
             .withColumn("_mix_order", F.xxhash64(F.lit(seed), F.col(key), own_key, F.col("_mix_copy"))))
    return drawn.repartition("_mix_order").sortWithinPartitions("_mix_order").select(*[drawn[c] for c in docs.columns])


def mixing_job(spark: SparkSession, tables: str) -> DataFrame:
    """All documents, repeated so that sources weigh their size to the power of 0.7, in random order."""
    docs = read_table(spark, tables, "documents")
    return mix(docs, repetition_rates(docs))

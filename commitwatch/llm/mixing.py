"""Mixing sources to target weights by Poisson replication.

Each source has a target share of the mixed corpus, which fixes how often its
documents repeat on average.  A document's own number of copies is a Poisson draw
with that mean, made by inverting the distribution at a number hashed from the
document and a seed.  So the mix needs no counting across documents beyond the
source sizes, comes out the same on every run, and repeats rare sources without
lumping.  The copies are then shuffled globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commitwatch.llm.tables import free_names, read_table, written


def poisson_steps(mean: Column) -> Column:
    """Cumulative Poisson probabilities for 0, 1, 2, ... far into the upper tail."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    start = F.struct((-mean).alias("log"), F.exp(-mean).alias("total"), F.array(F.exp(-mean)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log = state["log"] + F.log(mean) - F.log(k.cast("double"))
        total = state["total"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("total"), F.concat(state["steps"], F.array(total)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), last), start, add, lambda state: state["steps"])


def source_rates(docs: DataFrame, weights: DataFrame | None = None, power: float = 0.5,
                 size: float = 1.0) -> DataFrame:
    """Mean number of copies per document of each source: ``source, rate``.

    ``weights`` has a positive ``weight`` per ``source``; sources without one get no copies.
    Without ``weights`` a source weighs its number of documents to the ``power``, which
    lifts small sources.  ``size`` is the expected size of the mix relative to ``docs``.
    """
    counts = docs.groupBy("source").agg(F.count("*").alias("n"))
    if weights is None:
        weighed = counts.withColumn("weight", F.pow(F.col("n").cast("double"), F.lit(power)))
    else:
        given = weights.groupBy(F.col("source").alias("given")).agg(F.max("weight").cast("double").alias("weight"))
        weighed = counts.join(given, F.col("source").eqNullSafe(F.col("given"))).where("weight > 0")
    weighed = written(weighed.select("source", "n", "weight"), "source-weights")
    whole = weighed.agg(F.sum("weight").alias("all_weight"))
    total = counts.agg(F.sum("n").alias("all_docs"))
    return weighed.join(whole).join(total).select(
        "source", (F.col("weight") / F.col("all_weight") * F.col("all_docs") * size / F.col("n")).alias("rate"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, power: float = 0.5, size: float = 1.0,
                seed: int = 0) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares, in shuffled order.

    Returns the columns of ``docs`` and ``copy`` (from 1; renamed with underscores if
    ``docs`` has such a column).  See :func:`source_rates` for the targets.  A null
    source is a source of its own.  Rows that are equal in ``doc_id`` and ``text`` draw
    the same number of copies.
    """
    name, steps, draw, copy, place = free_names(docs, "mix_source", "mix_steps", "mix_draw", "copy", "mix_place")
    rates = written(source_rates(docs, weights, power, size), "source-rates").select(
        F.col("source").alias(name), poisson_steps(F.col("rate")).alias(steps))
    # 53 bits of the hash make an even draw from [0, 1)
    even = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / F.lit(float(1 << 53))
    count = F.size(F.filter(F.col(steps), lambda step: step <= F.col(draw)))
    copies = (docs.withColumn(draw, even).join(rates, docs["source"].eqNullSafe(F.col(name)))
              .withColumn(draw, count).where(F.col(draw) > 0)
              .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(draw)))).drop(name, steps, draw))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shuffled = copies.withColumn(place, F.xxhash64(F.lit(seed + 1), "doc_id", copy, F.xxhash64("text")))
    return shuffled.repartition(partitions, place).sortWithinPartitions(place).drop(place)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents mixed so that a source's share follows the square root of its size."""
    return mix_sources(read_table(spark, root, "documents"))

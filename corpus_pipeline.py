"""Preparation of a text corpus for training, as a chain of stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is written
as Parquet and read again as the next stage's ``docs``.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitwatch.llm.decontamination import benchmark_overlaps
from commitwatch.llm.jaccard_join import near_duplicates
from commitwatch.llm.line_dedup import drop_shared_lines
from commitwatch.llm.mixing import mix_sources
from commitwatch.llm.tables import read_table, written
from commitwatch.llm.toxicity import toxicity_scores


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` whose ``doc_id`` is not among ``rejected``; rows without an id stay."""
    ids = written(rejected.select(F.col("doc_id").alias("rejected_id")).distinct(), "rejected")
    return docs.join(ids, docs["doc_id"] == ids["rejected_id"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    return without(docs, toxicity_scores(docs, read_table(spark, sf_dir, "labels")).where("predicted = 1"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop long lines that three or more documents share from all of them but one."""
    shorter = drop_shared_lines(docs)
    if "n_chars" in docs.columns:
        shorter = shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return shorter


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near duplicates."""
    return without(docs, near_duplicates(docs, words=5, percent=80).where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    return without(docs, benchmark_overlaps(docs, read_table(spark, sf_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that a source's share follows the square root of its size, in shuffled order."""
    return mix_sources(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), f"stage-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)

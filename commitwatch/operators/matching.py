"""Key matching and copy expansion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Copies are expanded in chunks of this many rows, so no single row ever holds a
# longer array, even for counts near 10**12, and a hot row's chunks can be spread
# over tasks.
_CHUNK = 1 << 16


def exclude_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` equals none of ``keys[key]``, repeats kept.

    An anti-join, not ``NOT IN``: a NULL key never matches, so it is kept, and a
    NULL among ``keys`` does not empty the result.
    """
    return df.join(keys.select(key), on=key, how="left_anti")


def keep_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` equals one of ``keys[key]``, each row once."""
    return df.join(keys.select(key), on=key, how="left_semi")


def split_copies(df: DataFrame, count: str, chunk: int = _CHUNK) -> DataFrame:
    """First half of :func:`expand_copies`: one row per chunk of at most ``chunk`` copies.

    Adds ``_chunk`` (chunk index) and ``_chunk_rows`` and drops ``count``; rows
    with a count below one vanish.  Between the halves the chunks can be sorted or
    shuffled, so the copies of one hot row are generated by several tasks.
    """
    n = F.col(count)
    chunks = F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / F.lit(chunk)).cast("long"))
    out = df.where(n > 0).withColumn("_chunk", F.explode(chunks))
    rows = F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * F.lit(chunk))
    return out.withColumn("_chunk_rows", rows).drop(count)


def explode_chunks(df: DataFrame) -> DataFrame:
    """Second half of :func:`expand_copies`: each chunk row becomes ``_chunk_rows`` rows."""
    out = df.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_chunk_rows"))))
    return out.drop("_chunk", "_chunk_rows", "_copy")


def expand_copies(df: DataFrame, count: str, chunk: int = _CHUNK, spread: bool = False) -> DataFrame:
    """Repeat each row ``count`` times and drop the ``count`` column.

    Used where a join was done against a pre-grouped side that carries a
    multiplicity instead of its repeated rows.  Expansion is two-level (chunks,
    then rows within a chunk) so memory per row stays bounded for huge counts.
    With ``spread`` the chunks are dealt evenly between the two levels, so no task
    generates all copies of a heavily repeated row.  The number of tasks is explicit,
    because Spark would otherwise size them by the few unexpanded rows.  It is the
    number of cores, since more tasks would not finish sooner, and a small report
    should not run as hundreds of empty tasks.  This costs one shuffle of those rows.
    """
    chunks = split_copies(df, count, chunk)
    if spread:
        spark = df.sparkSession
        chunks = chunks.repartition(min(spark.sparkContext.defaultParallelism,
                                        int(spark.conf.get("spark.sql.shuffle.partitions"))))
    return explode_chunks(chunks)

"""Top-1 per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """Keep the row ranked first by ``order`` within each ``key``.

    Written as ``row_number() = 1`` so that Catalyst plans a partial
    ``WindowGroupLimit`` before the shuffle: each map task keeps one row per key,
    which also cuts a hot key down to one row per task before it is exchanged.
    ``order`` must break every tie that the output can show, or the winner is
    not deterministic.
    """
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")

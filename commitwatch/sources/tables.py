"""Scans of the audit's source tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commitwatch.schemas import SOURCE_SCHEMAS


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table stored as ``{root}/{name}.parquet`` with its declared schema.

    Column pruning and filter pushdown reach the Parquet scan because the plan that
    uses the result is declared lazily on top of it.
    """
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Sources:
    """One snapshot of every source table.

    Each table is scanned through a single DataFrame, so plans that use a table
    several times share one scan definition, and both audits of a run see the
    same files.  ``frames`` maps a table name to a DataFrame supplied by the
    caller, e.g. a streaming read or a table loaded from another system.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"no DataFrame given for source table {name!r}")
            self._frames[name] = read_source(self.spark, self.root, name)
        return self._frames[name]

    def with_table(self, name: str, df: DataFrame) -> "Sources":
        """A copy of this snapshot in which ``name`` is replaced by ``df``."""
        frames = dict(self._frames)
        frames[name] = df
        return Sources(self.spark, self.root, frames)

"""Reading source tables and writing intermediate ones.

Intermediate results are written as Parquet under the session's shared checkpoint
folder (``spark.checkpoint.dir``) and read back.  That cuts the lineage, so a lost
executor costs a few re-read files and not a recomputation, and it gives Spark
plain scans on both sides of a later join, whose hot keys it can then split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commitwatch.session import new_run_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table stored as ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back."""
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each prefixed with underscores until no column of ``df`` has it (letter case ignored)."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        out.append(name)
    return out

"""Parallel reads from a relational database.

The audit's sources may live in a SQL database rather than in files.  Spark's
JDBC source splits a read into ``num_partitions`` range queries on a numeric
column; the ranges cover every value -- the first and last are open-ended and
NULLs go to the first -- so no row is lost or read twice at a boundary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  properties: dict[str, str] | None = None) -> tuple[int | None, int | None]:
    """Smallest and largest value of ``column``, computed inside the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).select(
        F.col("lo").cast("long"), F.col("hi").cast("long")).first()
    return (row[0], row[1]) if row else (None, None)


def read_table_in_ranges(spark: SparkSession, url: str, table: str, column: str,
                         num_partitions: int, properties: dict[str, str] | None = None,
                         schema: str | None = None) -> DataFrame:
    """Read ``table`` through ``num_partitions`` parallel range queries on ``column``.

    Bounds come from the table itself, so the stride fits the data.  Filters and
    projections of the returned DataFrame are pushed into the range queries.
    The last range has no upper end, so the largest value is read too.
    ``schema`` (Spark DDL) fixes the column types read, e.g. to keep IDs as text.
    """
    props = dict(properties or {})
    if schema:
        props["customSchema"] = schema
    lo, hi = column_bounds(spark, url, table, column, properties)
    if lo is None or hi is None or num_partitions <= 1 or lo == hi:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=lo, upperBound=hi,
                           numPartitions=num_partitions, properties=props)

"""A heavily repeated row is generated by several tasks."""

from pyspark.sql import functions as F

from commitwatch.operators import expand_copies
from commitwatch.plans.jobs import sorted_override_report
from commitwatch.schemas import OVERRIDE_COLUMNS


def test_copies_of_one_row_spread_over_tasks(spark):
    hot = spark.createDataFrame([("hot", 8000)], "k STRING, n LONG")
    out = expand_copies(hot, "n", chunk=500, spread=True).groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in out) == 8000 and len(out) >= 4 and max(r["count"] for r in out) <= 4000


def test_a_small_report_has_no_more_tasks_than_cores(spark):
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "500")
    try:
        rows = expand_copies(spark.createDataFrame([("a", 2), ("b", 1)], "k STRING, n LONG"), "n", spread=True)
        assert rows.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def test_copies_of_one_row_spread_over_a_sorted_report(spark):
    values = [F.lit(None).alias(c) if c != "key" else F.col("id").cast("string").alias(c) for c in OVERRIDE_COLUMNS]
    rows = spark.range(20).select(*values, F.current_timestamp().alias("override_created_at"),
                                  F.when(F.col("id") == 7, 8000).otherwise(1).alias("n_copies"))
    report = sorted_override_report(rows, file_rows=1000).withColumn("task", F.spark_partition_id()).collect()
    sizes = [sum(r.task == t for r in report) for t in {r.task for r in report}]
    assert len(report) == 8019 and len(sizes) >= 8 and max(sizes) <= 2500
    assert [r.key for r in report] == sorted(r.key for r in report)

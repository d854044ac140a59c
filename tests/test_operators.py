"""Generic operators on small made-up frames."""

from pyspark.sql import functions as F

from commitwatch.operators import (
    exclude_keys,
    expand_copies,
    explode_chunks,
    first_per_key,
    keep_keys,
    project_once,
    split_copies,
)


def test_expand_copies_across_chunks(spark):
    df = spark.createDataFrame([(i, i) for i in range(8)], "v INT, n LONG")
    counts = {r.v: r["count"] for r in expand_copies(df, "n", chunk=3).groupBy("v").count().collect()}
    assert counts == {i: i for i in range(1, 8)}
    assert expand_copies(df, "n", chunk=3).columns == ["v"]


def test_split_then_explode_after_a_shuffle(spark):
    df = spark.createDataFrame([("a", 10), ("b", 1)], "v STRING, n LONG")
    chunks = split_copies(df, "n", chunk=4)
    assert chunks.count() == 4
    out = explode_chunks(chunks.repartition(3))
    assert sorted((r.v, r["count"]) for r in out.groupBy("v").count().collect()) == [("a", 10), ("b", 1)]


def test_exclude_and_keep_keys_with_nulls(spark):
    df = spark.createDataFrame([("k1",), ("k2",), (None,), ("k1",)], "key STRING")
    keys = spark.createDataFrame([("k1",), (None,), ("k1",)], "key STRING")
    assert sorted(r.key or "" for r in exclude_keys(df, keys, "key").collect()) == ["", "k2"]
    assert [r.key for r in keep_keys(df, keys, "key").collect()] == ["k1", "k1"]


def test_first_per_key_is_order_independent(spark):
    rows = [("a", 1, "x"), ("a", 3, "y"), ("a", 3, "b"), ("b", None, "z"), ("b", 2, "q")]
    order = [F.col("t").desc_nulls_last(), F.col("s").asc_nulls_last()]
    for data in (rows, rows[::-1]):
        got = sorted(tuple(r) for r in first_per_key(spark.createDataFrame(data, "k STRING, t INT, s STRING"),
                                                     "k", order).collect())
        assert got == [("a", 3, "b"), ("b", 2, "q")]


def test_project_once_keeps_filters_above_the_parse(spark):
    df = spark.createDataFrame([(1, '{"a": "x"}'), (2, "bad")], "id INT, doc STRING")
    parsed = df.select("id", F.from_json("doc", "a STRING").alias("p"))
    out = project_once(parsed, ["id"], a=F.col("p.a"))
    joined = out.join(spark.createDataFrame([("x",)], "a STRING"), "a")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
    assert [(r.id, r.a) for r in joined.collect()] == [(1, "x")]

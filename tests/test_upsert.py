"""Monthly merges of ledger rows into the latest-commit table: idempotence and resume."""

import datetime
import os
import uuid

from pyspark.sql import functions as F

from commitwatch.plans.upsert import merge_in_batches, merge_latest, utc_month
from commitwatch.schemas import LINE_SCHEMA
from tests.oracle import canon_rows

ROWS = [
    ("A_1", datetime.datetime(2024, 1, 31, 23, 30), "Ineligible", datetime.datetime(2024, 1, 2)),
    ("A_1", datetime.datetime(2024, 3, 1, 0, 0), "Hit funding cap", datetime.datetime(2024, 1, 2)),
    ("A_1", datetime.datetime(2024, 3, 1, 0, 0), "Full Payment Facilitated", datetime.datetime(2024, 1, 2)),
    ("B_2", None, "Other Payment Status", datetime.datetime(2024, 2, 2)),
    ("B_2", datetime.datetime(2024, 2, 5), None, None),
    ("C_3", None, "Ineligible", None),
    ("a_1 ", datetime.datetime(2023, 12, 1), "Ineligible", None),
]
EXPECTED = {
    ("A_1", "2024-03-01 00:00:00.000000", "Full Payment Facilitated", "2024-01-02 00:00:00.000000"),
    ("B_2", "2024-02-05 00:00:00.000000", None, None),
    ("C_3", None, "Ineligible", None),
    ("a_1 ", "2023-12-01 00:00:00.000000", "Ineligible", None),
}


def _rows(spark):
    df = spark.createDataFrame(ROWS, LINE_SCHEMA)
    return df.withColumn("batch", utc_month(F.col("commit_date")))


def test_months_are_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        months = [r.batch for r in _rows(spark).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert months[:2] == ["2024-01", "2024-03"] and months[3] is None


def test_merges_reach_the_latest_table(spark, scratch):
    final = merge_in_batches(spark, _rows(spark), os.path.join(scratch, "state"))
    assert set(canon_rows(final.collect())) == EXPECTED


def test_resume_after_stop_and_remerge(spark, scratch):
    state = os.path.join(scratch, "state")
    rows = _rows(spark)
    partial = merge_in_batches(spark, rows.where("batch < '2024-02'"), state)
    assert partial.count() < len(EXPECTED)
    os.makedirs(os.path.join(state, f"batch-00000009-2024-02-1.0-20240101T000000000000-{uuid.uuid4().hex[:8]}"))
    final = merge_in_batches(spark, rows, state)
    assert set(canon_rows(final.collect())) == EXPECTED
    again = merge_latest(final, rows.drop("batch"))
    assert set(canon_rows(again.collect())) == EXPECTED


def test_same_rows_add_no_version(spark, scratch):
    state = os.path.join(scratch, "state")
    merge_in_batches(spark, _rows(spark), state)
    before = sorted(os.listdir(state))
    merge_in_batches(spark, _rows(spark), state)
    assert sorted(os.listdir(state)) == before


def test_second_run_merges_new_rows_of_any_month(spark, scratch):
    """The first run ends with rows without a commit time; later rows still count."""
    state = os.path.join(scratch, "state")
    merge_in_batches(spark, _rows(spark), state)
    later = [
        ("A_1", datetime.datetime(2024, 5, 1), "Ineligible", None),         # newer commit
        ("B_2", datetime.datetime(2024, 2, 20), "Ineligible", None),        # newer, in a merged month
        ("C_3", datetime.datetime(2019, 1, 1), "Hit funding cap", None),    # late arrival before all months
        ("D_4", datetime.datetime(2024, 3, 3), "Ineligible", None),         # new key
        ("a_1 ", datetime.datetime(2023, 11, 1), "Hit funding cap", None),  # older: changes nothing
    ]
    rows = spark.createDataFrame(later, LINE_SCHEMA).withColumn("batch", utc_month(F.col("commit_date")))
    final = {r.key: (r.commit_date, r.payment_reason) for r in merge_in_batches(spark, rows, state).collect()}
    assert final == {row[0]: row[1:3] for row in later[:4]} | {"a_1 ": (datetime.datetime(2023, 12, 1), "Ineligible")}

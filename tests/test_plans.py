"""Physical plan checks: no cross products, no Python in the hot path, pushdown reaches the scans."""

import pytest

from commitwatch.plans import flags, ledger, overrides
from tests.oracle import assert_matches_sql

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

QUERIES = [ledger.latest_line_by_student, ledger.latest_line_by_member, flags.late_funding_flags,
           flags.unmatched_funding_flags, overrides.late_overrides, overrides.unmatched_overrides,
           overrides.override_verdicts]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", QUERIES, ids=lambda f: f.__name__)
def test_no_cross_products_or_python(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    for node in FORBIDDEN:
        assert node not in plan, node


def test_state_history_is_reduced_before_the_shuffle(spark, sf001):
    plan = _plan(ledger.latest_line_by_member(spark, sf001))
    assert "partial_max(set_on" in plan or "partial_max(commit_date" in plan
    assert "WindowGroupLimit" in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = ledger.latest_line_by_student(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(name), EqualTo(name,Committed)" in plan
    assert "ReadSchema: struct<student_term_line_item_id:bigint,name:string,set_on:timestamp>" in plan


def test_results_hold_without_broadcasts(spark, sf001):
    """At scale only the fixed dimensions fit the broadcast threshold; with no
    broadcast at all, every join falls back to a sort-merge join and the reports
    stay the same."""
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        for fn, sql in ((overrides.late_overrides, overrides.LATE_OVERRIDES_SQL),
                        (flags.late_funding_flags, flags.LATE_FUNDING_FLAGS_SQL)):
            df = fn(spark, sf001)
            plan = _plan(df)
            assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
            assert_matches_sql(df, sf001, sql)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)

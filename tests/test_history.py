"""The history of a payment, on a small made-up snapshot worked out by hand."""

import datetime

from commitwatch.plans.history import payment_events, with_last_commit
from tests.builders import day, make_sources


def test_each_event_shows_the_commit_before_it(spark):
    hour = datetime.timedelta(hours=1)
    src = make_sources(
        spark,
        student_term_lines=[(1, "T1", "A", "u-1", 1, 1, None, "Committed", day(1))],
        # committed twice on one day; one row is repeated
        line_states=[(1, "Review", day(2)), (1, "Committed", day(5)), (1, "Committed", day(5)), (1, "Committed", day(5) + 2 * hour)],
        legacy_lines=[("T1", None, "u-2", None, 100, 70)],
        eligibility_overrides=[(7, "T1", "A", 1, 1, "other", True, "n", day(2), day(5) + hour),
                               (8, "T1", "A", 1, 1, "other", None, "n", day(2), day(9)),
                               (9, "T1", None, 1, 1, "other", True, "n", day(2), day(9))],
        funding_flags=[(3, "T1", "u-1", 1, 5, "more", day(5), day(30))])
    rows = {(r.member_uuid, r.event, r.at, r.detail, r.id): r.last_commit for r in with_last_commit(payment_events(src)).collect()}
    assert rows == {
        ("u-1", "state", day(2), "Review", 1): None,
        ("u-1", "state", day(5), "Committed", 1): None,
        ("u-1", "state", day(5) + 2 * hour, "Committed", 1): day(5),
        ("u-1", "override", day(5) + hour, "true", 7): day(5),
        ("u-1", "override", day(9), None, 8): day(5) + 2 * hour,
        ("u-1", "flag", day(5), "more", 3): None,
        ("u-1", "flag_deleted", day(30), "more", 3): day(5) + 2 * hour,
        ("u-2", "legacy", None, None, None): None,
    }


def test_whole_events_are_shuffled_once_and_repeats_removed(spark):
    src = make_sources(
        spark,
        student_term_lines=[(1, "T1", "A", "u-1", 1, 1, None, "Committed", day(1))],
        line_states=[(1, "Committed", day(5)), (1, "Committed", day(5))],
        legacy_lines=[("T1", "A", "u-1", None, 100, 70), ("T1", "A", "u-1", None, 100, 70)],
        eligibility_overrides=[(7, "T1", "A", 1, 1, "other", True, "n", day(2), day(9))] * 2)
    events = payment_events(src).localCheckpoint()
    history = with_last_commit(events)
    assert sorted((r.event, r.last_commit) for r in history.collect() if r.at) == [("override", day(5)), ("state", None)]
    assert history.where("event = 'legacy'").count() == 1
    plan = history._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    shuffles = [line for line in plan.splitlines() if "REPARTITION_BY_COL" in line]
    assert ["ReusedExchange" in line for line in shuffles].count(False) == 1

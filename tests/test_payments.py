"""Questions about payments, on small made-up snapshots worked out by hand."""

import glob

from commitwatch.plans.payments import contradicted_payments, judged_by_own_school, paid_lines, paid_repeatedly, payments_to_correct, why_unmatched
from tests.builders import day, make_sources


def test_payments_of_several_systems_count_once_each(spark):
    src = make_sources(
        spark, partners=[(1, "School A")],
        # committed twice, but one payment; the second line was refused
        student_term_lines=[(1, "T1", "A", "U-1", 1, 1, None, "Committed", day(1)), (2, "T1", "A", "U-1", 1, 2, None, "Committed", day(1))],
        line_states=[(1, "Committed", day(5)), (1, "Committed", day(9)), (2, "Committed", day(6))],
        payment_decisions=[(1, "Hit funding cap", None), (2, "Ineligible", None)],
        student_lines=[(1, 7, 1, "B", "u-1", day(1), [("T1", 900, 500), ("T2", 900, 0)])],
        invoices=[(7, "COMMITTED", day(4))] * 2,
        legacy_lines=[("T1", "A", "u-1", day(2), 100, 70)] * 2 + [("T1", None, "u-2", day(2), 100, 70)])
    rows = [tuple(r) for r in paid_repeatedly(paid_lines(src)).collect()]
    assert rows == [("T1", "u-1", 1, 1, 1, 2, 570, day(2), day(9))]


def test_overrides_judged_by_another_school(spark):
    # both schools have a student A; school 2 committed later, and only its override is really late
    src = make_sources(
        spark, partners=[(1, "School A"), (2, "School B")], staff=[(1, "Lee")],
        student_term_lines=[(1, "T1", "A", "u-1", 1, 1, None, "Committed", day(1)), (2, "T1", "A", "u-2", 2, 1, None, "Committed", day(1)),
                            (3, "T1", "C", "u-3", 2, 1, None, "Committed", day(1))],
        line_states=[(1, "Committed", day(5)), (2, "Committed", day(30)), (3, "Committed", day(5))],
        payment_decisions=[(1, "Other", None)],
        eligibility_overrides=[(1, "T1", "A", 1, 1, "other", True, "n", day(2), day(10)),
                               (2, "T1", "A", 2, 1, "other", True, "n", day(2), day(10)),
                               (3, "T1", "C", 1, 1, "other", True, "n", day(2), day(10))] * 2)
    rows = {(r.id, r.verdict, r.own_school_verdict) for r in judged_by_own_school(src).collect()}
    assert rows == {(1, "on_time", "late"), (3, "late", "unmatched")}


def test_reasons_for_unmatched_adjustments(spark):
    src = make_sources(
        spark, partners=[(1, "School A")], staff=[(1, "Lee")],
        student_term_lines=[(1, "T1", "A", "u-1", 1, 1, None, "Pending Review", day(1)), (2, "T1", "B", "u-2", 1, 1, None, " COMMITTED ", day(1))],
        student_lines=[(1, 7, 1, "A", "u-1", day(1), [("T1", 900, 500)]), (2, 8, 1, "A", "u-9", day(1), [("T1", 900, 500)])],
        invoices=[(7, "SENT", day(4))] * 2,
        eligibility_overrides=[(i, "T1", s, 1, 1, "other", True, "n", day(2), day(10)) for i, s in enumerate(["A", "B", "C", None])] * 2,
        funding_flags=[(1, "T1", "u-1", 1, 5, "n", day(3), None)])
    rows = {(r.kind, r.id): (r.reason, r.n_payments, r.states) for r in why_unmatched(src).collect()}
    assert rows == {("override", 0): ("not_committed", 3, ["Pending Review", "SENT"]), ("override", 1): ("unseen_commit", 1, [" COMMITTED "]),
                    ("override", 2): ("no_payment", 0, []), ("override", 3): ("no_key", 0, []),
                    ("flag", 1): ("not_committed", 2, ["Pending Review", "SENT"])}


def test_only_the_newest_decision_counts_against_a_payment(spark):
    src = make_sources(
        spark, partners=[(1, "School A")], staff=[(1, "Lee")],
        student_term_lines=[(i, "T1", s, f"u-{s}", 1, i, None, "Committed", day(1)) for i, s in enumerate("AB", 1)],
        line_states=[(i, "Committed", day(5)) for i in (1, 2)],
        payment_decisions=[(1, "Full Payment Facilitated", None), (2, "Ineligible", None)],
        # A: refused before the commit, then again after it; B: refused, which agrees with the payment
        eligibility_overrides=[(1, "T1", "A", 1, 1, "other", False, "n", day(2), day(3)), (2, "T1", "A", 1, 1, "other", False, "n", day(2), day(8)),
                               (3, "T1", "B", 1, 1, "other", True, "n", day(2), day(3)), (4, "T1", "B", 1, 1, "other", False, "n", day(2), day(4))] * 2)
    assert [(r.id, r.after_commit) for r in contradicted_payments(src).collect()] == [(2, True)]


def test_each_school_gets_a_worklist(spark, sf001, scratch):
    found = payments_to_correct(spark, sf001, scratch)
    lists = {int(path.rsplit("=", 1)[1]) for path in glob.glob(f"{scratch}/*/school=*")}
    assert lists == {row.academic_partner_id for row in found.collect()} and lists

"""Override verdicts, payment labels and structural cases, worked out by hand."""

import pytest

from commitwatch.operators import expand_copies
from commitwatch.plans.flags import flag_verdicts_of, flags_with_verdict
from commitwatch.plans.ledger import committed_ledger_rows, compact_ledger, latest_lines
from commitwatch.plans.overrides import judged_of, member_employers, with_verdict
from commitwatch.schemas import OVERRIDE_COLUMNS
from tests.builders import day, evidence, make_sources

# (case, reason, eligible, updated on day, line's payment reason, reported)
OVERRIDE_CASES = [
    ("V1", "mp3override", True, 5, "Ineligible", False),
    ("V2", "other", True, 15, "Ineligible", False),
    ("V3", "mp3override", True, 15, "Ineligible", True),
    ("V4", "mp3override", True, 10, "Ineligible", False),
    ("V5", "other", True, 20, "Ineligible", False),
    ("V6", "other", True, 21, "Ineligible", True),
    ("V7", "other", True, 21, "Full Payment Facilitated", False),
    ("V8", "other", True, 21, "Hit Annual TA Cap", False),
    ("V9", "other", True, 21, "Hit funding cap", True),
    ("V10", "other", True, 21, "Other Payment Status", True),
    ("V11", "other", False, 21, "Ineligible", False),
    ("V12", "other", False, 21, "Did Not Meet Corporate Requirement(s)", False),
    ("V13", "other", False, 21, "Full Payment Facilitated", True),
    ("V14", "other", False, 21, "Other Payment Status", True),
    ("V15", "other", None, 21, "Full Payment Facilitated", True),
    ("V16", "other", True, 21, None, True),
    ("V17", None, True, 15, "Ineligible", False),
    ("V18", None, True, 21, "Ineligible", True),
    ("V19", "MP3OVERRIDE", True, 15, "Ineligible", False),
    ("V20", "mp3override", True, 15, "Full Payment Facilitated", False),
]


def _override_world(spark, cases):
    """One current line per case, created on day 10 and committed on day 20."""
    lines, states, decisions, overrides = [], [], [], []
    for i, (case, reason, eligible, updated, line_reason, _) in enumerate(cases, start=1):
        lines.append((i, "T1", case, f"u-{i}", 1, i, None, "Committed", day(10)))
        states.append((i, "Committed", day(20)))
        decisions.append((i, line_reason, evidence()))
        overrides.append((i, "T1", case, 1, 1, reason, eligible, f"note {case}", day(1), day(updated)))
    return make_sources(spark, student_term_lines=lines, line_states=states, payment_decisions=decisions,
                        eligibility_overrides=overrides, partners=[(1, "School A")], staff=[(1, "Lee")],
                        employers=[("e-1", "Acme")])


def _reported_keys(judged):
    return sorted(r.key for r in with_verdict(judged, "late").collect())


def test_override_verdict_table(spark):
    src = _override_world(spark, OVERRIDE_CASES)
    got = _reported_keys(judged_of(src))
    want = sorted(f"T1_{case}" for case, *_, reported in OVERRIDE_CASES if reported)
    assert got == want


@pytest.mark.parametrize("cost,funded,label", [
    (100, 100, "Full Payment Facilitated"),
    (0, 0, "Full Payment Facilitated"),
    (100, 40, "Hit funding cap"),
    (100, 150, "Hit funding cap"),
    (None, 40, "Hit funding cap"),
    (100, 0, "Other Payment Status"),
    (100, -5, "Other Payment Status"),
    (None, None, "Other Payment Status"),
])
def test_payment_label(spark, cost, funded, label):
    src = make_sources(spark, legacy_lines=[("T1", "S1", "u-1", day(3), cost, funded)])
    assert [r.payment_reason for r in committed_ledger_rows(src).collect()] == [label]


def _flag_world(spark, flags, commits, lines_state="Committed"):
    lines = [(1, "T1", "S1", "u-1", 1, 1, None, lines_state, day(1))]
    states = [(1, "Committed", day(d)) for d in commits]
    return make_sources(spark, student_term_lines=lines, line_states=states,
                        payment_decisions=[(1, "Ineligible", None)], partners=[(1, "School A")],
                        funding_flags=flags)


def _flag(i, created, member="u-1", deleted=None):
    return (i, "T1", member, 1, 2500, f"flag {i}", day(created), day(deleted))


def test_flags_around_one_commit(spark):
    src = _flag_world(spark, [_flag(1, 19), _flag(2, 20), _flag(3, 21)], commits=[20])
    verdicts = flag_verdicts_of(src)
    assert [r.description for r in flags_with_verdict(verdicts, "late").collect()] == ["flag 3"]
    assert flags_with_verdict(verdicts, "unmatched").count() == 0


def test_only_the_latest_commit_counts(spark):
    src = _flag_world(spark, [_flag(1, 25)], commits=[20, 30])
    assert flags_with_verdict(flag_verdicts_of(src), "late").count() == 0


def test_unmatched_and_deleted_flags(spark):
    src = _flag_world(spark, [_flag(1, 25, member="u-9"), _flag(2, 25, member="u-9", deleted=26)], commits=[20])
    unmatched = flags_with_verdict(flag_verdicts_of(src), "unmatched").collect()
    assert [r.description for r in unmatched] == ["flag 1"]


def test_null_flag_time_is_not_late(spark):
    src = _flag_world(spark, [_flag(1, None)], commits=[20])
    verdicts = {r.verdict for r in flag_verdicts_of(src).collect()}
    assert verdicts == {"on_time"}


def test_line_no_longer_committed_leaves_the_ledger(spark):
    src = _flag_world(spark, [], commits=[20], lines_state="Reopened")
    assert committed_ledger_rows(src).count() == 0


def test_unknown_partner_drops_invoice_line_but_not_current_line(spark):
    src = make_sources(
        spark,
        student_term_lines=[(1, "T1", "S1", "u-1", 99, 1, None, "Committed", day(1))],
        line_states=[(1, "Committed", day(5))],
        payment_decisions=[(1, "Ineligible", None)],
        student_lines=[(7, 70, 99, "S2", "u-2", day(1), [("T1", 100, 100)])],
        invoices=[(70, "COMMITTED", day(6))],
        partners=[(1, "School A")])
    assert sorted(r.source for r in committed_ledger_rows(src).collect()) == ["current"]


def test_invoice_copies_repeat_ledger_rows(spark):
    src = make_sources(
        spark, student_lines=[(7, 70, 1, "S2", "u-2", day(1), [("T1", 100, 100), ("T2", 5, 0)])],
        invoices=[(70, "COMMITTED", day(6)), (70, "COMMITTED", day(6)), (70, "DRAFT", day(7))],
        partners=[(1, "School A")])
    assert committed_ledger_rows(src).count() == 4


def test_tie_break_is_deterministic(spark):
    lines = [(i, "T1", "S1", f"u-{i}", 1, i, None, "Committed", day(c)) for i, c in ((1, 3), (2, 4), (3, 4))]
    states = [(1, "Committed", day(20)), (2, "Committed", day(20)), (3, "Committed", day(20))]
    decisions = [(1, "Ineligible", None), (2, "Hit Annual TA Cap", None), (3, "Full Payment Facilitated", None)]
    winners = set()
    for order in (lines, lines[::-1], [lines[1], lines[2], lines[0]]):
        src = make_sources(spark, student_term_lines=order, line_states=states, payment_decisions=decisions,
                           partners=[(1, "School A")])
        winners.add(tuple(latest_lines(compact_ledger(src), "student").collect()[0]))
    assert len(winners) == 1
    assert list(winners)[0][2] == "Full Payment Facilitated"


def _enrichment_world(spark, overrides, allowlist=(), lines=None, decisions=None, staff=((1, "Lee"),)):
    lines = lines or [(1, "T1", "S1", "u-1", 1, 1, None, "Committed", day(1)),
                      (2, "T1", "S1", "u-2", 1, 2, None, "Committed", day(1))]
    decisions = decisions or [(1, "Ineligible", evidence("e-1", "E1")), (2, "Ineligible", evidence("e-1", "E2"))]
    states = [(line[0], "Committed", day(20)) for line in lines]
    return make_sources(spark, student_term_lines=lines, line_states=states, payment_decisions=decisions,
                        partners=[(1, "School A")], staff=list(staff), employers=[("e-1", "Acme")],
                        eligibility_overrides=overrides, allowlist=list(allowlist))


def _override(i, student="S1", actor=1, partner=1, updated=30, term="T1"):
    return (i, term, student, partner, actor, "other", True, f"note {i}", day(2), day(updated))


def _late_rows(src):
    return [tuple(r) for r in with_verdict(judged_of(src), "late").collect()]


def test_fan_out_gives_identical_rows(spark):
    rows = _late_rows(_enrichment_world(spark, [_override(1)]))
    assert len(rows) == 2 and rows[0] == rows[1] and rows[0][-1] == "Acme"


def test_missing_employer_id_keeps_override_without_employer(spark):
    decisions = [(1, "Ineligible", '{"user": {"employeeId": "E1"}}'), (2, "Ineligible", "{not json")]
    src = _enrichment_world(spark, [_override(1)], decisions=decisions)
    assert member_employers(src).count() == 0
    rows = _late_rows(src)
    assert len(rows) == 1 and rows[0][OVERRIDE_COLUMNS.index("ep_name")] is None


def test_unknown_actor_or_partner_drops_override(spark):
    src = _enrichment_world(spark, [_override(1, actor=5), _override(2, partner=5)])
    assert judged_of(src).count() == 0


def test_allowlist_rules(spark):
    allowlist = [("T1_S1", None), ("T1_S1", None), ("T1_S2 ", None), ("T1_S3", "second field")]
    overrides = [_override(1, "S1"), _override(2, "S2"), _override(3, "S3")]
    lines = [(i, "T1", f"S{i}", f"u-{i}", 1, i, None, "Committed", day(1)) for i in (1, 2, 3)]
    decisions = [(i, "Ineligible", None) for i in (1, 2, 3)]
    src = _enrichment_world(spark, overrides, allowlist, lines, decisions)
    assert sorted(r[0] for r in _late_rows(src)) == ["T1_S2", "T1_S3"]


def test_unmatched_holds_only_unmatched(spark):
    src = _enrichment_world(spark, [_override(1, "S1"), _override(2, "S9")])
    assert [r.key for r in with_verdict(judged_of(src), "unmatched").collect()] == ["T1_S9"]


def test_null_student_id_matches_nothing(spark):
    lines = [(1, "T1", None, "u-1", 1, 1, None, "Committed", day(1))]
    src = _enrichment_world(spark, [_override(1, student=None)], lines=lines,
                            decisions=[(1, "Ineligible", evidence())])
    unmatched = with_verdict(judged_of(src), "unmatched").collect()
    assert len(unmatched) == 1 and unmatched[0].key is None


def test_expansion_counts_match_compact_counts(spark):
    src = _enrichment_world(spark, [_override(1), _override(1), _override(2, "S9")])
    judged = judged_of(src)
    expanded = expand_copies(judged.select("n_copies", "key"), "n_copies").count()
    assert expanded == judged.agg({"n_copies": "sum"}).first()[0] == 5

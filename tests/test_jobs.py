"""Audit jobs: report files, order, counts and reruns."""

import glob
import os

from commitwatch.plans.jobs import audit_run, late_override_audit_job, ledger_refresh
from commitwatch.schemas import FLAG_HEADER, OVERRIDE_HEADER
from commitwatch.sources.versioned import complete_versions, latest_version
from tests.builders import day, make_sources


def _text(spark, base):
    path = latest_version(spark, base)
    parts = sorted(glob.glob(os.path.join(path[len("file:"):] if path.startswith("file:") else path, "part-*")))
    return "".join(open(p, encoding="utf-8").read() for p in parts), parts


def test_audit_run_writes_three_reports_and_reruns_equal(spark, sf001, scratch):
    first = {r.report: r.n_rows for r in audit_run(spark, sf001, out_dir=scratch).collect()}
    second = {r.report: r.n_rows for r in audit_run(spark, sf001, out_dir=scratch).collect()}
    assert first == second and set(first) == {"late_funding_flags", "unmatched_funding_flags", "late_overrides"}
    for report, header in (("late_funding_flags", FLAG_HEADER), ("unmatched_funding_flags", FLAG_HEADER),
                           ("late_overrides", OVERRIDE_HEADER)):
        base = os.path.join(scratch, report)
        assert len(complete_versions(spark, base)) == 2
        text, parts = _text(spark, base)
        assert all(open(p, encoding="utf-8").readline() == ",".join(header) + "\n" for p in parts)
        versions = complete_versions(spark, base)
        old = sorted(glob.glob(os.path.join(versions[0][len("file:"):] if versions[0].startswith("file:")
                                            else versions[0], "part-*")))
        assert "".join(open(p, encoding="utf-8").read() for p in old) == text


def test_override_report_is_newest_first(spark, scratch):
    # Made-up overrides: five students, created on days 5, 1, 9, None and 3, all late.
    created = {"S1": 5, "S2": 1, "S3": 9, "S4": None, "S5": 3}
    lines = [(i, "T1", s, f"u-{i}", 1, i, None, "Committed", day(1)) for i, s in enumerate(created, 1)]
    states = [(i, "Committed", day(20)) for i in range(1, 6)]
    decisions = [(i, "Ineligible", None) for i in range(1, 6)]
    overrides = [(i, "T1", s, 1, 1, "other", True, "n", day(c), day(30)) for i, (s, c) in enumerate(created.items(), 1)]
    src = make_sources(spark, student_term_lines=lines, line_states=states, payment_decisions=decisions,
                       partners=[(1, "School A")], staff=[(1, "Lee")], eligibility_overrides=overrides)
    allowlist = os.path.join(scratch, "allowlist.csv")
    with open(allowlist, "w", encoding="utf-8") as f:
        f.write("T9_none\n\n")
    root = os.path.join(scratch, "tables")
    for name in ("partners", "employers", "staff", "student_term_lines", "line_states", "payment_decisions",
                 "student_lines", "invoices", "legacy_lines", "eligibility_overrides", "funding_flags", "allowlist"):
        src[name].write.parquet(os.path.join(root, f"{name}.parquet"))
    rows, path, n = late_override_audit_job(spark, root, allowlist, os.path.join(scratch, "out"))
    assert n == 5 and rows.count() == 5
    text, _ = _text(spark, os.path.dirname(path))
    keys = [line.split(",")[0] for line in text.splitlines() if line and not line.startswith("KEY")]
    assert keys == ["T1_S3", "T1_S1", "T1_S5", "T1_S2", "T1_S4"]


def test_empty_reports_still_have_headers(spark, scratch):
    src = make_sources(spark, partners=[(1, "School A")])
    root = os.path.join(scratch, "tables")
    for name in ("partners", "employers", "staff", "student_term_lines", "line_states", "payment_decisions",
                 "student_lines", "invoices", "legacy_lines", "eligibility_overrides", "funding_flags", "allowlist"):
        src[name].write.parquet(os.path.join(root, f"{name}.parquet"))
    counts = {r.report: r.n_rows for r in audit_run(spark, root, out_dir=os.path.join(scratch, "out")).collect()}
    assert counts == {"late_funding_flags": 0, "unmatched_funding_flags": 0, "late_overrides": 0}
    text, _ = _text(spark, os.path.join(scratch, "out", "late_overrides"))
    assert text == ",".join(OVERRIDE_HEADER) + "\n"


def test_ledger_refresh_publishes_unique_tables(spark, sf001, scratch):
    df = ledger_refresh(spark, sf001, out_dir=scratch)
    assert df.count() == df.select("key_kind", "key").distinct().count()
    assert latest_version(spark, os.path.join(scratch, "latest_line_by_member")) is not None

"""Laws that tie the queries together, checked on the sf0.001 and odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from commitwatch.plans import breakdowns, flags, ledger, overrides, summary
from commitwatch.plans.flags import flag_verdicts_of
from commitwatch.plans.ledger import compact_ledger, latest_lines
from commitwatch.plans.overrides import accepted_keys, enriched_compact, judge_overrides, key_lookup
from commitwatch.sources import Sources
from tests.conftest import DATA_DIR
from tests.oracle import canon_rows

ROOTS = ["sf0.001", "odd"]


def _root(name):
    path = os.path.join(DATA_DIR, name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


@pytest.mark.parametrize("name", ROOTS)
def test_flag_verdicts_partition_active_flags(spark, name):
    root = _root(name)
    verdicts = flags.funding_flag_verdicts(spark, root)
    assert verdicts.count() == flags.active_funding_flags(spark, root).count()
    assert {r.verdict for r in verdicts.select("verdict").distinct().collect()} <= {"late", "on_time", "unmatched"}
    late = flags.late_funding_flags(spark, root)
    assert canon_rows(late.collect()) == canon_rows(
        verdicts.where("verdict = 'late'").drop("verdict", "commit_date").collect())


@pytest.mark.parametrize("name", ROOTS)
def test_latest_lines_unique_on_key(spark, name):
    root = _root(name)
    for fn in (ledger.latest_line_by_student, ledger.latest_line_by_member):
        df = fn(spark, root)
        assert df.count() == df.select("key").distinct().count()


@pytest.mark.parametrize("name", ROOTS)
def test_allowlist_splits_enriched_overrides(spark, name):
    root = _root(name)
    total = overrides.enriched_overrides(spark, root).count()
    hidden = overrides.allowlisted_overrides(spark, root).count()
    kept = overrides.overrides_after_allowlist(spark, root).count()
    assert hidden + kept == total


def test_growing_the_allowlist_never_adds_rows(spark, sf001):
    src = Sources(spark, sf001)
    ledger_rows = compact_ledger(src)
    compact = enriched_compact(src)
    latest = latest_lines(ledger_rows, "student")
    base = judge_overrides(compact, key_lookup(accepted_keys(src), latest))
    more_keys = accepted_keys(src).unionByName(compact.select("key").where(F.col("key").isNotNull()).limit(50))
    grown = judge_overrides(compact, key_lookup(more_keys.distinct(), latest))

    def late(j):
        return j.where("verdict = 'late'").agg(F.sum("n_copies")).first()[0] or 0
    assert late(grown) <= late(base)


def test_result_independent_of_partitioning(spark, sf001):
    src = Sources(spark, sf001)
    shuffled = Sources(spark, None, {name: src[name].repartition(7) for name in (
        "partners", "employers", "staff", "student_term_lines", "line_states", "payment_decisions",
        "student_lines", "invoices", "legacy_lines", "eligibility_overrides", "funding_flags", "allowlist")})
    for build in (lambda s: flag_verdicts_of(s),
                  lambda s: latest_lines(compact_ledger(s), "student")):
        assert canon_rows(build(src).collect()) == canon_rows(build(shuffled).collect())


@pytest.mark.parametrize("name", ROOTS)
def test_breakdowns_add_up_to_the_summary(spark, name):
    root = _root(name)
    totals = {r.report: r.n_rows for r in summary.audit_summary(spark, root).collect()}
    schools = breakdowns.adjustment_counts_by_school(spark, root).agg(
        F.sum("n_late_override_rows"), F.sum("n_late_flags"), F.sum("n_active_flags")).first()
    staff = breakdowns.override_verdict_counts_by_staff(spark, root).agg(
        F.sum("n_late"), F.sum("n_override_rows")).first()
    assert schools[0] == staff[0] == totals["late_overrides"]
    assert schools[1] == totals["late_funding_flags"]
    assert schools[2] == flags.active_funding_flags(spark, root).count()
    assert staff[1] == overrides.enriched_overrides(spark, root).count()

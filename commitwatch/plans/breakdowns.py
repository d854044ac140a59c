"""Per-school and per-staff breakdowns of the audit's verdicts.

These tell an audit team where late adjustments come from: which schools have
late overrides and flags, and which staff members log overrides that turn out
late, no-ops or unmatched.  Both are keyed aggregations over the verdict tables.
Partial (map-side) aggregation keeps a dominant school or staff member to one row
per task before the shuffle, and override rows are counted from the compact form
by summing copy counts, so the employer fan-out is never expanded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitwatch.config import AuditConfig, DEFAULT_CONFIG
from commitwatch.plans.flags import ACTIVE_FLAGS_CTE, FLAG_VERDICTS_CTE, flag_verdicts_of
from commitwatch.plans.ledger import LEDGER_CTES, compact_ledger
from commitwatch.plans.overrides import ENRICHED_CTE, MEMBER_EMPLOYERS_CTE, VERDICTS_CTE, judged_of
from commitwatch.sources import Sources

OVERRIDE_VERDICTS = ("late", "no_op", "on_time", "unmatched", "allowlisted")


def _rows_with(verdict: str) -> F.Column:
    return F.coalesce(F.sum(F.when(F.col("verdict") == F.lit(verdict), F.col("n_copies"))), F.lit(0)).cast("long")


def school_counts(src: Sources, flag_verdicts: DataFrame, judged: DataFrame) -> DataFrame:
    """One row per school with any enriched override or active flag, with their verdict counts."""
    overrides = judged.groupBy("ap_id").agg(
        F.sum("n_copies").cast("long").alias("n_override_rows"),
        _rows_with("late").alias("n_late_override_rows"))
    flags = flag_verdicts.groupBy("ap_id").agg(
        F.count(F.lit(1)).alias("n_active_flags"),
        F.count(F.when(F.col("verdict") == "late", F.lit(1))).alias("n_late_flags"),
        F.count(F.when(F.col("verdict") == "unmatched", F.lit(1))).alias("n_unmatched_flags"))
    partners = src["partners"].select(F.col("id").alias("ap_id"), F.col("name").alias("ap_name"))
    both = overrides.join(flags, "ap_id", "full_outer").join(partners, "ap_id")
    counts = ["n_override_rows", "n_late_override_rows", "n_active_flags", "n_late_flags", "n_unmatched_flags"]
    return both.select("ap_id", "ap_name", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def staff_counts(src: Sources, judged: DataFrame) -> DataFrame:
    """One row per staff member who logged an enriched override, with rows per verdict."""
    per_actor = judged.groupBy("actor_id").agg(
        F.sum("n_copies").cast("long").alias("n_override_rows"),
        *[_rows_with(v).alias(f"n_{v}") for v in OVERRIDE_VERDICTS])
    staff = src["staff"].select(F.col("id").alias("actor_id"), F.col("last_name").alias("override_logged_by"))
    return per_actor.join(staff, "actor_id").select(
        "actor_id", "override_logged_by", "n_override_rows", *[f"n_{v}" for v in OVERRIDE_VERDICTS])


def adjustment_counts_by_school(spark: SparkSession, root: str, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per school: enriched override rows and late ones, active flags, late and unmatched flags."""
    src = Sources(spark, root)
    ledger = compact_ledger(src, config)
    return school_counts(src, flag_verdicts_of(src, config, ledger), judged_of(src, config, ledger))


def override_verdict_counts_by_staff(spark: SparkSession, root: str,
                                     config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per staff member: enriched override rows they logged, split by the audit's verdict."""
    src = Sources(spark, root)
    return staff_counts(src, judged_of(src, config))


# ---- expected-result SQL (DuckDB) -------------------------------------------------------

_CTES = ",".join([LEDGER_CTES, ACTIVE_FLAGS_CTE, FLAG_VERDICTS_CTE, MEMBER_EMPLOYERS_CTE, ENRICHED_CTE,
                  VERDICTS_CTE])

ADJUSTMENT_COUNTS_BY_SCHOOL_SQL = f"""
WITH {_CTES},
o AS (SELECT ap_id, count(*) AS n_override_rows, count(*) FILTER (WHERE verdict = 'late') AS n_late
      FROM judged GROUP BY ap_id),
f AS (SELECT ap_id, count(*) AS n_active_flags, count(*) FILTER (WHERE verdict = 'late') AS n_late_flags,
             count(*) FILTER (WHERE verdict = 'unmatched') AS n_unmatched_flags
      FROM funding_flag_verdicts GROUP BY ap_id),
ids AS (SELECT ap_id FROM o UNION SELECT ap_id FROM f)
SELECT i.ap_id, p.name AS ap_name,
       coalesce(o.n_override_rows, 0) AS n_override_rows, coalesce(o.n_late, 0) AS n_late_override_rows,
       coalesce(f.n_active_flags, 0) AS n_active_flags, coalesce(f.n_late_flags, 0) AS n_late_flags,
       coalesce(f.n_unmatched_flags, 0) AS n_unmatched_flags
FROM ids i JOIN partners p ON p.id = i.ap_id
LEFT JOIN o ON o.ap_id = i.ap_id LEFT JOIN f ON f.ap_id = i.ap_id
"""

OVERRIDE_VERDICT_COUNTS_BY_STAFF_SQL = f"""
WITH {_CTES}
SELECT j.actor_id, s.last_name AS override_logged_by, count(*) AS n_override_rows,
       count(*) FILTER (WHERE verdict = 'late') AS n_late,
       count(*) FILTER (WHERE verdict = 'no_op') AS n_no_op,
       count(*) FILTER (WHERE verdict = 'on_time') AS n_on_time,
       count(*) FILTER (WHERE verdict = 'unmatched') AS n_unmatched,
       count(*) FILTER (WHERE verdict = 'allowlisted') AS n_allowlisted
FROM judged j JOIN staff s ON s.id = j.actor_id
GROUP BY j.actor_id, s.last_name
"""

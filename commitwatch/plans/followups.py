"""Follow-up questions to the audits: what changed, how late, what slipped through.

All of them work on adjustments, which are eligibility overrides (kind 'override')
and funding flags (kind 'flag') counted once per id, however often the row repeats
or an employer name fans it out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commitwatch.config import AuditConfig, DEFAULT_CONFIG
from commitwatch.functions import is_late_override, is_no_op, strictly_after
from commitwatch.operators import keep_keys
from commitwatch.plans.flags import ACTIVE_FLAGS_CTE, FLAG_VERDICTS_CTE, flag_verdicts_of
from commitwatch.plans.ledger import LEDGER_CTES, committed_ledger_rows, compact_ledger, keyed, latest_lines
from commitwatch.plans.overrides import (
    ENRICHED_CTE,
    MEMBER_EMPLOYERS_CTE,
    VERDICTS_CTE,
    accepted_keys,
    accepted_rows,
    judge_overrides,
    judged_rows,
    key_lookup,
    logged_overrides,
)
from commitwatch.plans.upsert import utc_month
from commitwatch.session import scratch_root
from commitwatch.sources import Sources

# Time column by which a row counts as already there at an earlier moment.
ARRIVAL = {"line_states": "set_on", "invoices": "updated_at", "legacy_lines": "benefit_locked_on",
           "eligibility_overrides": "updated_at", "funding_flags": "created_at"}
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def adjustments(src: Sources, verdict: str, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Overrides and flags with ``verdict``, once per id: ``kind, id, key, ap_id, ap_name, logged_at, commit_date``."""
    ledger = compact_ledger(src, config)
    parts = []
    for kind, judged, logged in (("override", judged_rows(src, config, ledger), "updated_at"),
                                 ("flag", flag_verdicts_of(src, config, ledger), "created_at")):
        parts.append(judged.where(F.col("verdict") == verdict).dropDuplicates(["id"]).select(
            F.lit(kind).alias("kind"), "id", "key", "ap_id", "ap_name", F.col(logged).alias("logged_at"),
            "commit_date"))
    return parts[0].unionByName(parts[1])


def as_of(src: Sources, moment: Column) -> Sources:
    """The snapshot without rows that arrived at or after ``moment`` and with later deletions undone.

    Rows without a time, and tables that carry none, stay as they are.
    """
    for table, column in ARRIVAL.items():
        rows = src[table].where(F.col(column).isNull() | (F.col(column) < moment))
        if table == "funding_flags":
            rows = rows.withColumn("deleted_at", F.when(F.col("deleted_at") < moment, F.col("deleted_at")))
        src = src.with_table(table, rows)
    return src


def late_changes(src: Sources, moment: Column, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Adjustments that are late now but were not at ``moment`` ('new'), or the other way round ('cleared')."""
    columns = ["key", "ap_name", "logged_at"]
    now, before = (adjustments(s, "late", config).select("kind", "id", F.struct(*columns).alias(name))
                   for s, name in ((src, "now"), (as_of(src, moment), "before")))
    return (now.join(before, ["kind", "id"], "full_outer").where("now IS NULL OR before IS NULL")
            .select("kind", "id", F.when(F.col("before").isNull(), "new").otherwise("cleared").alias("change"),
                    F.coalesce("now", "before").alias("row"))
            .select("kind", "id", "change", *[f"row.{c}" for c in columns]))


def around(points: DataFrame, commits: DataFrame) -> DataFrame:
    """``points`` (``key, at``) with the last commit strictly before and the first one at or after.

    Both tables are cut by key and day.  A running window finds the neighbours within
    a day, and another one over the days of a key, of which there are few, those
    further away.  So a key with very many commits spreads over tasks, and no point is
    ever paired with all commits of its key.
    """
    both = (points.select("key", "at", F.lit(None).cast("timestamp").alias("commit")).distinct()
            .unionByName(commits.select("key", F.col("commit_date").alias("at"), F.col("commit_date").alias("commit"))
                         .where("commit IS NOT NULL").distinct())
            .withColumn("day", F.to_date("at")))
    days = both.groupBy("key", "day").agg(F.min("commit").alias("first"), F.max("commit").alias("last"))
    key = Window.partitionBy("key").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("key", "day", F.last("last", True).over(key.orderBy("day")).alias("earlier"),
                       F.last("first", True).over(key.orderBy(F.desc("day"))).alias("later"))
    # a point sorts before a commit of the same instant, which therefore counts as after it
    day = Window.partitionBy("key", "day").rowsBetween(Window.unboundedPreceding, 0)
    near = both.select(
        "key", "day", "at", "commit",
        F.last("commit", True).over(day.orderBy("at", F.col("commit").asc_nulls_first())).alias("before"),
        F.last("commit", True).over(day.orderBy(F.desc("at"), F.col("commit").desc_nulls_last())).alias("after"))
    return near.where("commit IS NULL").join(days, ["key", "day"]).select(
        "key", "at", F.coalesce("before", "earlier").alias("commit_before"),
        F.coalesce("after", "later").alias("commit_after"))


def recommitted(src: Sources, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """On-time adjustments that were logged after one commit of their key and before a later one."""
    on_time = adjustments(src, "on_time", config).where("logged_at IS NOT NULL")
    ledger = committed_ledger_rows(src, config)
    parts = []
    for kind, by in (("override", "student"), ("flag", "member")):
        rows = on_time.where(F.col("kind") == kind)
        found = around(rows.select("key", F.col("logged_at").alias("at")), keyed(ledger, by))
        parts.append(rows.join(found.where("commit_before IS NOT NULL").withColumnRenamed("at", "logged_at"),
                               ["key", "logged_at"]))
    return parts[0].unionByName(parts[1]).select(
        "kind", "id", "key", "ap_name", "logged_at", "commit_before", "commit_after")


def loose_key(key: Column) -> Column:
    """``key`` without spaces and with A-Z in lower case."""
    return F.translate(key, _UPPER + " ", _UPPER.lower())


def near_misses(src: Sources, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keys of unmatched adjustments and the line keys they equal when case and spaces are ignored."""
    ledger = compact_ledger(src, config)
    parts = []
    for kind, judged, by in (("override", judged_rows(src, config, ledger), "student"),
                             ("flag", flag_verdicts_of(src, config, ledger), "member")):
        unmatched = judged.where("verdict = 'unmatched' AND key IS NOT NULL").dropDuplicates(["id"])
        lines = latest_lines(ledger, by).select(
            loose_key(F.col("key")).alias("loose"), F.col("key").alias("line_key"),
            F.struct("commit_date", "created_at", "payment_reason").alias("line"))
        if kind == "override":
            late = (is_late_override(F.col("updated_at"), F.col("line.commit_date"), F.col("line.created_at"),
                                     F.col("reason"), config)
                    & ~is_no_op(F.col("tuition_eligible"), F.col("line.payment_reason"), config))
        else:
            late = strictly_after(F.col("created_at"), F.col("line.commit_date"))
        parts.append(unmatched.withColumn("loose", loose_key(F.col("key"))).join(lines, "loose")
                     .groupBy(F.lit(kind).alias("kind"), "key", "line_key")
                     .agg(F.count(F.lit(1)).alias("n_adjustments"), F.count_if(late).alias("n_late")))
    return parts[0].unionByName(parts[1])


def hidden_by_key(src: Sources, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per accepted allowlist key, the overrides it covers and those it keeps out of the late report."""
    covered = keep_keys(logged_overrides(src, config), accepted_rows(src), "key").dropDuplicates(["id"])
    keys = accepted_keys(src)
    lines = key_lookup(keys.where("false"), latest_lines(compact_ledger(src, config), "student")).hint("rebalance")
    hidden = F.col("verdict") == "late"
    counts = judge_overrides(covered, lines, config).groupBy("key").agg(
        F.count(F.lit(1)).alias("n_overrides"), F.count_if(hidden).alias("n_hidden"),
        F.max(F.when(hidden, F.col("updated_at"))).alias("last_hidden_at"))
    return keys.join(counts, "key", "left").select(
        "key", F.coalesce("n_overrides", F.lit(0)).alias("n_overrides"),
        F.coalesce("n_hidden", F.lit(0)).alias("n_hidden"), "last_hidden_at")


def exact_medians(values: DataFrame, group: list[str], value: str) -> DataFrame:
    """Median of ``value`` per ``group``, exact; the mean of the middle two for an even number.

    Counts per whole number tell where the middle lies, and only the values there are
    sorted, so a large group is never gathered in one task.
    """
    whole = F.floor(value).alias("whole")
    counts = values.groupBy(*group, whole).agg(F.count(F.lit(1)).alias("n"))
    key = Window.partitionBy(*group)
    below = F.sum("n").over(key.orderBy("whole").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    middle = (counts.select("*", below.alias("below"), F.sum("n").over(key).alias("total"))
              .where("below < total div 2 + 1 AND below + n >= (total + 1) div 2"))
    rank = F.row_number().over(Window.partitionBy(*group, "whole").orderBy(value)) + F.col("below")
    return (values.select(*group, value, whole).join(middle, [*group, "whole"]).withColumn("rank", rank)
            .where("rank BETWEEN (total + 1) div 2 AND total div 2 + 1").groupBy(*group)
            .agg(F.avg(value).alias("median")))


def lags(late: DataFrame) -> DataFrame:
    """Days between commit and late adjustment, per kind, school and UTC month of the adjustment."""
    micros = F.unix_micros("logged_at") - F.unix_micros("commit_date")
    group = ["kind", "academic_partner_id", "month"]
    rows = late.select(
        "kind", F.col("ap_id").alias("academic_partner_id"), F.to_date(utc_month(F.col("logged_at")), "yyyy-MM").alias("month"), "ap_name",
        F.when(micros > 0, micros / F.lit(86400e6)).alias("days"))
    totals = rows.groupBy(*group).agg(
        F.max("ap_name").alias("ap_name"), F.count(F.lit(1)).alias("n_late"), F.count("days").alias("n_after_commit"),
        F.min("days").alias("min_days"), F.max("days").alias("max_days"))
    medians = exact_medians(rows.where("days IS NOT NULL"), group, "days")
    return totals.join(medians, group, "left").select(
        *group, "ap_name", "n_late", "n_after_commit", "min_days", F.col("median").alias("median_days"), "max_days")


# ---- queries over a folder of source tables -------------------------------------------

def audit_changes(spark: SparkSession, root: str, moment: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Late overrides and flags that are new since ``moment``, and those cleared since."""
    return late_changes(Sources(spark, root), F.lit(moment).cast("timestamp"))


def recommitted_adjustments(spark: SparkSession, root: str) -> DataFrame:
    """Adjustments that pass as on time only because their key was committed once more."""
    return recommitted(Sources(spark, root))


def near_miss_keys(spark: SparkSession, root: str) -> DataFrame:
    """Unmatched keys that would find a committed line if case and spaces were ignored."""
    return near_misses(Sources(spark, root))


def allowlist_effect(spark: SparkSession, root: str) -> DataFrame:
    """What each accepted allowlist key hides from the override audit."""
    return hidden_by_key(Sources(spark, root))


def late_adjustment_lag(spark: SparkSession, root: str) -> DataFrame:
    """How long after the commit late adjustments were logged, by school and month."""
    scratch_root(spark)
    return lags(adjustments(Sources(spark, root), "late").checkpoint(eager=True))


# ---- expected-result SQL (DuckDB) -------------------------------------------------------------

_CTES = ",".join([LEDGER_CTES, ACTIVE_FLAGS_CTE, FLAG_VERDICTS_CTE, MEMBER_EMPLOYERS_CTE, ENRICHED_CTE, VERDICTS_CTE])
_ADJUSTMENTS_CTE = """
adjustments AS (
    SELECT DISTINCT 'override' AS kind, id, key, ap_id, ap_name, updated_at AS logged_at, verdict, commit_date
    FROM judged
    UNION ALL
    SELECT DISTINCT 'flag', id, key, ap_id, ap_name, created_at, verdict, commit_date FROM funding_flag_verdicts
)"""

LATE_ADJUSTMENT_LAG_SQL = f"""
WITH {_CTES}, {_ADJUSTMENTS_CTE},
late AS (SELECT *, CASE WHEN logged_at > commit_date
                        THEN (epoch_us(logged_at) - epoch_us(commit_date)) / 86400e6 END AS days
         FROM adjustments WHERE verdict = 'late')
SELECT kind, ap_id AS academic_partner_id, CAST(date_trunc('month', logged_at) AS DATE) AS month,
       max(ap_name) AS ap_name, count(*) AS n_late, count(days) AS n_after_commit,
       min(days) AS min_days, median(days) AS median_days, max(days) AS max_days
FROM late GROUP BY ALL
"""

RECOMMITTED_ADJUSTMENTS_SQL = f"""
WITH {_CTES}, {_ADJUSTMENTS_CTE},
commits AS (
    SELECT 'override' AS kind, term_code || '_' || student_id AS key, commit_date FROM committed_ledger
    UNION ALL
    SELECT 'flag', term_code || '_' || member_uuid, commit_date FROM committed_ledger
)
SELECT a.kind, a.id, a.key, a.ap_name, a.logged_at,
       max(c.commit_date) FILTER (WHERE c.commit_date < a.logged_at) AS commit_before,
       min(c.commit_date) FILTER (WHERE c.commit_date >= a.logged_at) AS commit_after
FROM adjustments a JOIN commits c ON c.kind = a.kind AND c.key = a.key
WHERE a.verdict = 'on_time'
GROUP BY a.kind, a.id, a.key, a.ap_name, a.logged_at
HAVING commit_before IS NOT NULL
"""

NEAR_MISS_KEYS_SQL = f"""
WITH {_CTES},
lines AS (SELECT 'override' AS kind, * FROM latest_line_by_student
          UNION ALL SELECT 'flag', * FROM latest_line_by_member),
unmatched AS (
    SELECT DISTINCT 'override' AS kind, id, key, updated_at AS logged_at, reason, tuition_eligible
    FROM judged WHERE verdict = 'unmatched'
    UNION ALL
    SELECT DISTINCT 'flag', id, key, created_at, NULL, NULL FROM funding_flag_verdicts WHERE verdict = 'unmatched'
)
SELECT u.kind, u.key, l.key AS line_key, count(*) AS n_adjustments,
       count(*) FILTER (WHERE (u.logged_at > l.commit_date
                               OR (u.reason = 'mp3override' AND u.logged_at > l.created_at))
           AND NOT coalesce((u.tuition_eligible AND l.payment_reason IN
                                 ('Full Payment Facilitated', 'Hit Annual TA Cap'))
                            OR (NOT u.tuition_eligible AND l.payment_reason IN
                                 ('Ineligible', 'Did Not Meet Corporate Requirement(s)')), false)) AS n_late
FROM unmatched u JOIN lines l ON l.kind = u.kind
 AND translate(l.key, '{_UPPER} ', '{_UPPER.lower()}') = translate(u.key, '{_UPPER} ', '{_UPPER.lower()}')
GROUP BY u.kind, u.key, l.key
"""

ALLOWLIST_EFFECT_SQL = f"""
WITH {_CTES.replace("allowlist_keys a ON a.key = e.key", "allowlist_keys a ON false")},
hidden AS (SELECT DISTINCT id, key, updated_at, verdict FROM judged)
SELECT k.key, count(h.id) AS n_overrides, count(*) FILTER (WHERE h.verdict = 'late') AS n_hidden,
       max(h.updated_at) FILTER (WHERE h.verdict = 'late') AS last_hidden_at
FROM allowlist_keys k LEFT JOIN hidden h ON h.key = k.key GROUP BY k.key
"""

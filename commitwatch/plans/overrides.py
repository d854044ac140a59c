"""The eligibility-override audit.

Each override is enriched with the staff member who logged it, its school, a
search link, and the employer names of the committed member-employer tuples that
share its student ID (ignoring school and term, so one override can fan out into
several rows).  Overrides on allowlisted keys are hidden.  The rest are judged
against the latest committed line of their term and student key: late if updated
after the commit, or after the line's creation for the early reason, unless the
override agrees with the line's payment reason (a no-op).

The employer lookup is joined in a pre-grouped form -- one row per
(student ID, employer name) with a copy count -- and the copies are expanded only
at the end.  A student ID shared by thousands of members (such as a placeholder
ID) therefore costs one row per distinct employer name in the join, not one row
per member, and the judging work runs on the compact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitwatch.config import AuditConfig, DEFAULT_CONFIG
from commitwatch.functions import (
    composite_key,
    is_late_override,
    is_no_op,
    parse_evidence,
    student_search_link,
    evidence_id,
)
from commitwatch.operators import exclude_keys, expand_copies, keep_keys, project_once
from commitwatch.plans.ledger import LEDGER_CTES, compact_ledger, latest_lines
from commitwatch.schemas import OVERRIDE_COLUMNS
from commitwatch.sources import Sources

ENRICHED_COLUMNS = OVERRIDE_COLUMNS + ["override_created_at"]
VERDICT_COLUMNS = ENRICHED_COLUMNS + ["verdict", "commit_date", "line_created_at", "line_payment_reason"]


def decision_employers(src: Sources) -> DataFrame:
    """Decisions whose evidence names a known employer: ``decision_id, ep_id, employer_uuid, ep_name``.

    The evidence is parsed once per decision, before any join, so the joins and
    shuffles that follow carry two short IDs instead of the JSON documents.
    """
    parsed = src["payment_decisions"].select(
        F.col("id").alias("decision_id"), parse_evidence(F.col("supporting_information")).alias("ev"))
    ids = project_once(parsed, ["decision_id"],
                       ep_id=evidence_id(F.col("ev"), "employeeId"),
                       employer_uuid=evidence_id(F.col("ev"), "employerId"))
    employers = src["employers"].select(F.col("uuid").alias("employer_uuid"), F.col("name").alias("ep_name"))
    return ids.join(employers, "employer_uuid")


def member_employers(src: Sources, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct (member, student, school, employee, employer) tuples of committed lines.

    Lines are currently committed current-system lines of known schools (their
    state history is not consulted); the employee and employer IDs come from the
    current decision's JSON evidence, and lines whose employer ID names no known
    employer drop out.
    """
    partners = src["partners"].select(F.col("id").alias("academic_partner_id"),
                                      F.col("name").alias("ap_name"))
    lines = (src["student_term_lines"]
             .where(F.col("current_state_name") == F.lit(config.line_committed_state))
             .select("member_uuid", "partner_student_id", "academic_partner_id",
                     F.col("current_payment_decision_id").alias("decision_id"))
             .join(partners, "academic_partner_id"))
    return (lines.join(decision_employers(src), "decision_id")
            .select("member_uuid", F.col("partner_student_id").alias("student_id"), "ap_name",
                    F.col("academic_partner_id").alias("ap_id"), "ep_id", "employer_uuid", "ep_name")
            .distinct())


def employer_names_by_student(tuples: DataFrame) -> DataFrame:
    """The member-employer tuples grouped to (student ID, employer name, copies)."""
    return (tuples.where(F.col("student_id").isNotNull())
            .groupBy("student_id", "ep_name").agg(F.count(F.lit(1)).alias("n_copies")))


def logged_overrides(src: Sources, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per override row of a known staff member and school, without employer names.

    Also keeps the override ``id``, its ``actor_id`` and its school's ``ap_id`` for
    diagnostics and breakdowns.
    """
    staff = src["staff"].select(F.col("id").alias("actor_id"), F.col("last_name").alias("override_logged_by"))
    partners = src["partners"].select(F.col("id").alias("academic_partner_id"), F.col("name").alias("ap_name"))
    overrides = src["eligibility_overrides"].join(staff, "actor_id").join(partners, "academic_partner_id")
    return overrides.select(
        "id", "actor_id", F.col("academic_partner_id").alias("ap_id"),
        composite_key(F.col("term_code"), F.col("student_external_id")).alias("key"),
        "updated_at", "override_logged_by", "ap_name", "reason", "tuition_eligible",
        "student_external_id", "term_code", "comment",
        student_search_link(F.col("student_external_id"), config).alias("mp_search_url"),
        F.col("created_at").alias("override_created_at"))


def with_employers(overrides: DataFrame, employer_names: DataFrame) -> DataFrame:
    """``overrides`` with ``ep_name``: one row per override row and matching employer name.

    ``n_copies`` is the number of enriched rows it stands for (1 when nothing matched).
    """
    names = employer_names.withColumnRenamed("student_id", "student_external_id")
    return overrides.join(names, "student_external_id", "left").select(
        *overrides.columns, "ep_name", F.coalesce(F.col("n_copies"), F.lit(1).cast("long")).alias("n_copies"))


def enriched_compact(src: Sources, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Enriched overrides before copy expansion."""
    return with_employers(logged_overrides(src, config), employer_names_by_student(member_employers(src, config)))


def accepted_rows(src: Sources) -> DataFrame:
    """Allowlist keys of single-field rows, exactly as stored, repeats kept."""
    return src["allowlist"].where(F.col("remark").isNull()).select("key")


def accepted_keys(src: Sources) -> DataFrame:
    """The distinct keys among :func:`accepted_rows`."""
    return accepted_rows(src).distinct()


def key_lookup(keys: DataFrame, latest_by_student: DataFrame) -> DataFrame:
    """All an override is judged by, one row per key that is allowlisted or has a committed line."""
    hidden = keys.select("key", F.lit(True).alias("allowlisted"))
    latest = latest_by_student.select(
        "key", "commit_date", F.col("created_at").alias("line_created_at"),
        F.col("payment_reason").alias("line_payment_reason"), F.lit(True).alias("matched"))
    return latest.join(hidden, "key", "full_outer")


def judge_overrides(overrides: DataFrame, lookup: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """``overrides`` with the audit's verdict and the line judged against, from one join with :func:`key_lookup`.

    Verdict is the first that applies: allowlisted, unmatched, on_time, no_op, late.
    """
    joined = overrides.join(lookup, "key", "left")
    late = is_late_override(F.col("updated_at"), F.col("commit_date"), F.col("line_created_at"),
                            F.col("reason"), config)
    verdict = (F.when(F.col("allowlisted").isNotNull(), F.lit("allowlisted"))
               .when(F.col("matched").isNull(), F.lit("unmatched"))
               .when(~late, F.lit("on_time"))
               .when(is_no_op(F.col("tuition_eligible"), F.col("line_payment_reason"), config), F.lit("no_op"))
               .otherwise(F.lit("late")))
    return joined.withColumn("verdict", verdict).drop("allowlisted", "matched")


def judged_rows(src: Sources, config: AuditConfig = DEFAULT_CONFIG, ledger: DataFrame | None = None) -> DataFrame:
    """Judged override rows of a snapshot, without employer names.

    The lookup is rebalanced, which puts a plain shuffle on both sides of the join, so
    that Spark can split a hot key; it does not split a join that reads a window.
    """
    if ledger is None:
        ledger = compact_ledger(src, config)
    lookup = key_lookup(accepted_keys(src), latest_lines(ledger, "student")).hint("rebalance")
    return judge_overrides(logged_overrides(src, config), lookup, config)


def judged_of(src: Sources, config: AuditConfig = DEFAULT_CONFIG,
              ledger: DataFrame | None = None) -> DataFrame:
    """Judged compact overrides of a snapshot; ``ledger`` lets jobs share one compact ledger.

    Employer names come last: a filter on the verdict then runs before that join,
    and only the rows it keeps are looked up.
    """
    return with_employers(judged_rows(src, config, ledger), employer_names_by_student(member_employers(src, config)))


def with_verdict(judged: DataFrame, verdict: str) -> DataFrame:
    """Expanded report rows of one verdict, in report columns.

    Copies are spread over tasks (see :func:`~commitwatch.operators.expand_copies`).
    """
    rows = judged.where(F.col("verdict") == F.lit(verdict)).select(*OVERRIDE_COLUMNS, "n_copies")
    return expand_copies(rows, "n_copies", spread=True)


def fan_out(compact: DataFrame) -> DataFrame:
    """Override ids whose rows yield more than one enriched row."""
    per_id = compact.groupBy("id").agg(
        F.max("key").alias("key"),
        F.sum("n_copies").cast("long").alias("n_rows"),
        F.count_distinct("ep_name").cast("long").alias("n_employers"))
    return per_id.where(F.col("n_rows") > 1)


# ---- queries over a folder of source tables -------------------------------------------

def committed_member_employers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct member, student, school and employer tuples of committed current lines."""
    return member_employers(Sources(spark, root))


def enriched_overrides(spark: SparkSession, root: str) -> DataFrame:
    """Every override with key, logging staff member, school, search link and employer names."""
    compact = enriched_compact(Sources(spark, root))
    return expand_copies(compact.select(*ENRICHED_COLUMNS, "n_copies"), "n_copies", spread=True)


def allowlist_keys(spark: SparkSession, root: str) -> DataFrame:
    """The distinct keys the allowlist actually accepts."""
    return accepted_keys(Sources(spark, root))


def allowlisted_overrides(spark: SparkSession, root: str) -> DataFrame:
    """Enriched overrides hidden from the audit because their key is allowlisted."""
    src = Sources(spark, root)
    rows = with_employers(keep_keys(logged_overrides(src), accepted_rows(src), "key"),
                          employer_names_by_student(member_employers(src)))
    return expand_copies(rows.select(*OVERRIDE_COLUMNS, "n_copies"), "n_copies", spread=True)


def overrides_after_allowlist(spark: SparkSession, root: str) -> DataFrame:
    """Enriched overrides still subject to the audit after the allowlist exclusion."""
    src = Sources(spark, root)
    rows = with_employers(exclude_keys(logged_overrides(src), accepted_rows(src), "key"),
                          employer_names_by_student(member_employers(src)))
    return expand_copies(rows.select(*ENRICHED_COLUMNS, "n_copies"), "n_copies", spread=True)


def override_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every enriched override with the audit's verdict and the latest line it was judged against."""
    judged = judged_of(Sources(spark, root))
    return expand_copies(judged.select(*VERDICT_COLUMNS, "n_copies"), "n_copies", spread=True)


def late_overrides(spark: SparkSession, root: str) -> DataFrame:
    """Flagship report: late, non-allowlisted overrides that change the line's outcome."""
    return with_verdict(judged_of(Sources(spark, root)), "late")


def unmatched_overrides(spark: SparkSession, root: str) -> DataFrame:
    """Non-allowlisted overrides whose term and student key has no committed line."""
    return with_verdict(judged_of(Sources(spark, root)), "unmatched")


def fanned_out_overrides(spark: SparkSession, root: str) -> DataFrame:
    """Overrides that appear more than once among the enriched overrides."""
    return fan_out(enriched_compact(Sources(spark, root)))


# ---- expected-result SQL (DuckDB) -------------------------------------------------------------

MEMBER_EMPLOYERS_CTE = """
evidence AS (
    SELECT l.member_uuid, l.partner_student_id AS student_id, p.name AS ap_name, p.id AS ap_id,
           CASE WHEN json_valid(d.supporting_information)
                THEN replace(json_extract_string(d.supporting_information, '$.user.employeeId'), '"', '')
           END AS ep_id,
           CASE WHEN json_valid(d.supporting_information)
                THEN replace(json_extract_string(d.supporting_information, '$.user.employerId'), '"', '')
           END AS employer_uuid
    FROM student_term_lines l
    JOIN payment_decisions d ON d.id = l.current_payment_decision_id
    JOIN partners p ON p.id = l.academic_partner_id
    WHERE l.current_state_name = 'Committed'
),
committed_member_employers AS (
    SELECT DISTINCT v.member_uuid, v.student_id, v.ap_name, v.ap_id, v.ep_id, v.employer_uuid,
           e.name AS ep_name
    FROM evidence v JOIN employers e ON e.uuid = v.employer_uuid
)"""

ENRICHED_CTE = """
enriched AS (
    SELECT o.id, o.term_code || '_' || o.student_external_id AS key, o.updated_at,
           s.last_name AS override_logged_by, p.name AS ap_name, o.reason, o.tuition_eligible,
           o.student_external_id, o.term_code, o.comment,
           'https://example.com/payments?searchTerm=' || o.student_external_id
               || '&page=0&attribute=studentId' AS mp_search_url,
           c.ep_name, o.created_at AS override_created_at, o.actor_id, o.academic_partner_id AS ap_id
    FROM eligibility_overrides o
    JOIN staff s ON s.id = o.actor_id
    JOIN partners p ON p.id = o.academic_partner_id
    LEFT JOIN committed_member_employers c ON c.student_id = o.student_external_id
),
allowlist_keys AS (
    SELECT DISTINCT key FROM allowlist WHERE remark IS NULL
)"""

VERDICTS_CTE = """
judged AS (
    SELECT e.*,
           CASE WHEN a.key IS NOT NULL THEN 'allowlisted'
                WHEN l.key IS NULL THEN 'unmatched'
                WHEN NOT coalesce(e.updated_at > l.commit_date
                                  OR (e.updated_at > l.created_at AND e.reason = 'mp3override'), false)
                     THEN 'on_time'
                WHEN coalesce((e.tuition_eligible = true AND l.payment_reason IN
                                   ('Full Payment Facilitated', 'Hit Annual TA Cap'))
                              OR (e.tuition_eligible = false AND l.payment_reason IN
                                   ('Ineligible', 'Did Not Meet Corporate Requirement(s)')), false)
                     THEN 'no_op'
                ELSE 'late' END AS verdict,
           l.commit_date, l.created_at AS line_created_at, l.payment_reason AS line_payment_reason
    FROM enriched e
    LEFT JOIN allowlist_keys a ON a.key = e.key
    LEFT JOIN latest_line_by_student l ON l.key = e.key
)"""

OVERRIDE_CTES = ",".join([LEDGER_CTES, MEMBER_EMPLOYERS_CTE, ENRICHED_CTE, VERDICTS_CTE])
_REPORT = ("key, updated_at, override_logged_by, ap_name, reason, tuition_eligible, "
           "student_external_id, term_code, comment, mp_search_url, ep_name")
_ENRICHED = _REPORT + ", override_created_at"

COMMITTED_MEMBER_EMPLOYERS_SQL = f"WITH {MEMBER_EMPLOYERS_CTE} SELECT * FROM committed_member_employers"
ENRICHED_OVERRIDES_SQL = f"WITH {MEMBER_EMPLOYERS_CTE}, {ENRICHED_CTE} SELECT {_ENRICHED} FROM enriched"
ALLOWLIST_KEYS_SQL = "SELECT DISTINCT key FROM allowlist WHERE remark IS NULL"
ALLOWLISTED_OVERRIDES_SQL = (f"WITH {MEMBER_EMPLOYERS_CTE}, {ENRICHED_CTE} SELECT {_REPORT} FROM enriched "
                             "WHERE key IN (SELECT key FROM allowlist_keys)")
OVERRIDES_AFTER_ALLOWLIST_SQL = (f"WITH {MEMBER_EMPLOYERS_CTE}, {ENRICHED_CTE} SELECT {_ENRICHED} "
                                 "FROM enriched e WHERE NOT EXISTS "
                                 "(SELECT 1 FROM allowlist_keys a WHERE a.key = e.key)")
OVERRIDE_VERDICTS_SQL = (f"WITH {OVERRIDE_CTES} SELECT {_ENRICHED}, verdict, commit_date, "
                         "line_created_at, line_payment_reason FROM judged")
LATE_OVERRIDES_SQL = f"WITH {OVERRIDE_CTES} SELECT {_REPORT} FROM judged WHERE verdict = 'late'"
UNMATCHED_OVERRIDES_SQL = f"WITH {OVERRIDE_CTES} SELECT {_REPORT} FROM judged WHERE verdict = 'unmatched'"
FANNED_OUT_OVERRIDES_SQL = f"""
WITH {MEMBER_EMPLOYERS_CTE}, {ENRICHED_CTE}
SELECT id, max(key) AS key, count(*) AS n_rows, count(DISTINCT ep_name) AS n_employers
FROM enriched GROUP BY id HAVING count(*) > 1
"""

"""Questions about the payments themselves: paid twice, judged by another school's payment, or not found.

The audits look at the latest committed line of a key only.  These queries go back to the
payments behind the lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commitwatch.config import AuditConfig, DEFAULT_CONFIG
from commitwatch.functions import composite_key
from commitwatch.operators import first_per_key
from commitwatch.plans.flags import ACTIVE_FLAGS_CTE, FLAG_VERDICTS_CTE, flag_verdicts_of
from commitwatch.plans.ledger import (
    LEDGER_CTES,
    committed_current_lines,
    committed_invoices,
    committed_states,
    compact_ledger,
    invoice_rows,
    latest_lines,
    legacy_rows,
    line_order,
)
from commitwatch.plans.overrides import (
    ENRICHED_CTE,
    MEMBER_EMPLOYERS_CTE,
    VERDICTS_CTE,
    accepted_keys,
    judge_overrides,
    judged_rows,
    logged_overrides,
)
from commitwatch.session import new_run_dir, scratch_root
from commitwatch.sources import Sources
from commitwatch.sources.csv import write_report_csv
from commitwatch.sources.versioned import new_version

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other letters as they are."""
    return F.translate(text, _UPPER, _UPPER.lower())


def _span(commits: DataFrame, key: str) -> DataFrame:
    """First and last commit of each ``key``."""
    return commits.groupBy(key).agg(F.min("commit_date").alias("first_commit"), F.max("commit_date").alias("last_commit"))


def paid_lines(src: Sources, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Committed payments with money behind them, each once, with their first and last commit.

    A line that was committed several times is one payment, and so are repeated legacy rows.
    Current-system lines hold no amounts, so their ``cents`` are NULL.
    """
    columns = ["source", "term_code", "student_id", "member_uuid", "cents", "first_commit", "last_commit"]
    lines, decisions = committed_current_lines(src, config)
    current = (lines.join(decisions.where(F.col("payment_reason").isin(*config.paid_labels, config.cap_label)), "decision_id")
               .join(_span(committed_states(src, config), "line_id"), "line_id")
               .withColumns({"source": F.lit("current"), "cents": F.lit(None).cast("long")}))
    schools = src["partners"].select(F.col("id").alias("academic_partner_id"))
    invoice = (src["student_lines"].join(schools, "academic_partner_id", "left_semi")
               .select("invoice_id", F.col("student_external_id").alias("student_id"), "member_uuid", F.inline("term_lines"))
               .where("funded_cents > 0").join(_span(committed_invoices(src, config), "invoice_id"), "invoice_id")
               .withColumns({"source": F.lit("invoice"), "cents": F.col("funded_cents")}))
    legacy = (src["legacy_lines"].where("employer_payment_obligation > 0").distinct()
              .withColumns({"source": F.lit("legacy"), "cents": F.col("employer_payment_obligation"),
                            "student_id": F.col("partner_student_id"), "first_commit": F.col("benefit_locked_on"),
                            "last_commit": F.col("benefit_locked_on")}))
    return reduce(DataFrame.unionByName, [part.select(*columns) for part in (current, invoice, legacy)])


def paid_repeatedly(payments: DataFrame) -> DataFrame:
    """Terms and members with two or more of the :func:`paid_lines`."""
    def of(source: str) -> Column:
        return F.count_if(F.col("source") == source).alias(f"n_{source}")

    member = lower_ascii(F.col("member_uuid"))
    return (payments.where("term_code IS NOT NULL AND member_uuid IS NOT NULL")
            .groupBy("term_code", member.alias("member_uuid"))
            .agg(of("current"), of("invoice"), of("legacy"), F.count_distinct("student_id").alias("n_student_ids"),
                 F.coalesce(F.sum("cents"), F.lit(0)).alias("known_cents"),
                 F.min("first_commit").alias("first_commit"), F.max("last_commit").alias("last_commit"))
            .where("n_current + n_invoice + n_legacy >= 2"))


def lines_by_school(src: Sources, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Latest committed line per student key and school; legacy lines name no school and have a NULL one."""
    lines, decisions = committed_current_lines(src, config)
    schools = src["student_term_lines"].select(F.col("id").alias("line_id"), F.col("academic_partner_id").alias("school"))
    newest = _span(committed_states(src, config), "line_id").withColumnRenamed("last_commit", "commit_date")
    current = lines.join(schools, "line_id").join(newest, "line_id").join(decisions, "decision_id")
    known = src["partners"].select(F.col("id").alias("academic_partner_id"))
    elements = (src["student_lines"].join(known, "academic_partner_id", "left_semi")
                .select("invoice_id", F.col("student_external_id").alias("student_id"), "member_uuid", "created_at",
                        F.col("academic_partner_id").alias("school"), F.explode("term_lines").alias("tl")))
    invoices = _span(committed_invoices(src, config), "invoice_id").withColumnRenamed("last_commit", "commit_date")
    parts = [current, invoice_rows(elements, invoices, config, ["school"]),
             legacy_rows(src, config).withColumn("school", F.lit(None).cast("long"))]
    key = composite_key(F.col("term_code"), F.col("student_id")).alias("key")
    rows = reduce(DataFrame.unionByName, [p.select(key, "school", "commit_date", "payment_reason", "created_at") for p in parts])
    return (first_per_key(rows.where("key IS NOT NULL").withColumn("place", F.struct("key", "school")), "place", line_order())
            .select("key", "school", "commit_date", "payment_reason", "created_at"))


def judged_by_own_school(src: Sources, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Overrides whose verdict changes once only their own school's and legacy payments count."""
    judged = judged_rows(src, config).where("verdict <> 'allowlisted'").dropDuplicates(["id"])
    overrides = judged.select("id", "key", "ap_id", "ap_name", "updated_at", "reason", "tuition_eligible", "verdict")
    asked = overrides.where("key IS NOT NULL").select("key", "ap_id").distinct()
    seen = asked.join(lines_by_school(src, config), "key").where("school IS NULL OR school = ap_id")
    own = first_per_key(seen.withColumn("place", F.struct("key", "ap_id")), "place", line_order()).select(
        F.col("place").alias("key"), "commit_date", F.col("payment_reason").alias("line_payment_reason"),
        F.col("created_at").alias("line_created_at"), F.lit(True).alias("matched"), F.lit(None).cast("boolean").alias("allowlisted"))
    again = judge_overrides(
        overrides.withColumnsRenamed({"key": "student_key", "verdict": "audit_verdict"})
        .withColumn("key", F.struct(F.col("student_key").alias("key"), "ap_id")), own, config)
    return again.where("verdict <> audit_verdict").select(
        "id", F.col("student_key").alias("key"), F.col("ap_id").alias("academic_partner_id"), "ap_name", "updated_at",
        F.col("audit_verdict").alias("verdict"), F.col("verdict").alias("own_school_verdict"))


def payments_in_any_state(src: Sources) -> DataFrame:
    """Current and invoice payments by override key and by flag key, whatever their state: ``kind, key, state``."""
    current = src["student_term_lines"].select(
        "term_code", F.col("partner_student_id").alias("student_id"), "member_uuid", F.col("current_state_name").alias("state"))
    states = src["invoices"].groupBy(F.col("id").alias("invoice_id")).agg(F.max("state").alias("state"))
    invoice = (src["student_lines"].select("invoice_id", F.col("student_external_id").alias("student_id"), "member_uuid",
                                           F.inline("term_lines"))
               .join(states, "invoice_id", "left").select("term_code", "student_id", "member_uuid", "state"))
    keys = F.array(*[F.struct(F.lit(kind).alias("kind"), composite_key(F.col("term_code"), F.col(part)).alias("key"))
                     for kind, part in (("override", "student_id"), ("flag", "member_uuid"))])
    return current.union(invoice).select("state", F.inline(keys)).where("key IS NOT NULL").select("kind", "key", "state")


def why_unmatched(src: Sources, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Unmatched overrides and flags, once per id, with the payments of their key and the reason none was found."""
    ledger = compact_ledger(src, config)
    parts = [judged.where("verdict = 'unmatched'").dropDuplicates(["id"]).select(F.lit(kind).alias("kind"), "id", "key", "ap_name")
             for kind, judged in (("override", judged_rows(src, config, ledger)), ("flag", flag_verdicts_of(src, config, ledger)))]
    committed = lower_ascii(F.trim(F.col("state"))) == "committed"
    payments = payments_in_any_state(src).groupBy("kind", "key").agg(
        F.count("*").alias("n"), F.array_sort(F.collect_set("state")).alias("found"), F.bool_or(committed).alias("unseen"))
    reason = (F.when(F.col("key").isNull(), "no_key").when(F.col("n").isNull(), "no_payment")
              .when(F.col("unseen"), "unseen_commit").otherwise("not_committed"))
    return parts[0].union(parts[1]).join(payments, ["kind", "key"], "left").select(
        "kind", "id", "key", "ap_name", reason.alias("reason"), F.coalesce("n", F.lit(0)).alias("n_payments"),
        F.coalesce("found", F.array().cast("array<string>")).alias("states"))


def contradicted_payments(src: Sources, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Latest committed payments that contradict the eligibility decision now in force, one row per decision.

    The newest decision of a key is in force, and if several are equally new, each of them is.
    """
    decisions = (logged_overrides(src, config).where("key IS NOT NULL AND updated_at IS NOT NULL AND tuition_eligible IS NOT NULL")
                 .select("id", "key", F.col("ap_id").alias("academic_partner_id"), "ap_name", "override_logged_by",
                         "tuition_eligible", "updated_at").dropDuplicates(["id"]))
    newest = decisions.groupBy("key").agg(F.max("updated_at").alias("updated_at"))
    payments = latest_lines(compact_ledger(src, config), "student").select("key", "payment_reason", "commit_date")
    eligible, reason = F.col("tuition_eligible"), F.col("payment_reason")
    contradiction = ((eligible & reason.isin(*config.denied_labels))
                     | (~eligible & reason.isin(*config.paid_labels, config.cap_label)))
    return (decisions.join(newest, ["key", "updated_at"]).join(payments, "key").where(contradiction)
            .join(accepted_keys(src), "key", "left_anti")
            .select("id", "key", "academic_partner_id", "ap_name", "override_logged_by", "tuition_eligible", "updated_at",
                    "payment_reason", "commit_date",
                    F.coalesce(F.col("updated_at") > F.col("commit_date"), F.lit(False)).alias("after_commit")))


# ---- queries over a folder of source tables -------------------------------------------

def double_payments(spark: SparkSession, root: str) -> DataFrame:
    """Enrollments that look paid more than once, so that the money can be reclaimed."""
    return paid_repeatedly(paid_lines(Sources(spark, root)))


def cross_school_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Overrides judged by another school's payment, because schools share student IDs."""
    return judged_by_own_school(Sources(spark, root))


def unmatched_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Why the audits find no committed payment for an override or a flag."""
    return why_unmatched(Sources(spark, root))


def payments_to_correct(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Payments that contradict the decision in force, also written as one CSV worklist per school.

    The worklists are folders ``school=<id>`` in a new version folder under ``out_dir``.  Rows are
    rebalanced by school, so a school has few files, and a very large one is still written by several tasks.
    """
    scratch_root(spark)
    found = contradicted_payments(Sources(spark, root)).checkpoint()
    lists = found.withColumn("school", F.col("academic_partner_id")).hint("rebalance", "school")
    write_report_csv(lists, new_version(out_dir or new_run_dir(spark, "payments-to-correct")), lists.columns, folder_by="school")
    return found


# ---- expected-result SQL (DuckDB) -------------------------------------------------------------

_LOWER = f"translate({{}}, '{_UPPER}', '{_UPPER.lower()}')"

DOUBLE_PAYMENTS_SQL = f"""
WITH payments AS (
    SELECT 'current' AS source, l.term_code, l.partner_student_id AS student_id, l.member_uuid, NULL AS cents,
           min(s.set_on) AS first_commit, max(s.set_on) AS last_commit
    FROM student_term_lines l
    JOIN payment_decisions d ON d.id = l.current_payment_decision_id
    JOIN line_states s ON s.student_term_line_item_id = l.id AND s.name = 'Committed'
    WHERE l.current_state_name = 'Committed' AND d.payment_reason IN
        ('Full Payment Facilitated', 'Hit Annual TA Cap', 'Hit funding cap')
    GROUP BY l.id, l.term_code, l.partner_student_id, l.member_uuid
    UNION ALL
    SELECT 'invoice', e.tl.term_code, e.student_external_id, e.member_uuid, e.tl.funded_cents, i.first_commit, i.last_commit
    FROM (SELECT *, unnest(term_lines) AS tl FROM student_lines
          WHERE academic_partner_id IN (SELECT id FROM partners)) e
    JOIN (SELECT id, min(updated_at) AS first_commit, max(updated_at) AS last_commit
          FROM invoices WHERE state = 'COMMITTED' GROUP BY id) i ON i.id = e.invoice_id
    WHERE e.tl.funded_cents > 0
    UNION ALL
    SELECT 'legacy', term_code, partner_student_id, member_uuid, employer_payment_obligation, benefit_locked_on, benefit_locked_on
    FROM (SELECT DISTINCT * FROM legacy_lines) WHERE employer_payment_obligation > 0
)
SELECT term_code, {_LOWER.format("member_uuid")} AS member_uuid,
       count(*) FILTER (WHERE source = 'current') AS n_current, count(*) FILTER (WHERE source = 'invoice') AS n_invoice,
       count(*) FILTER (WHERE source = 'legacy') AS n_legacy, count(DISTINCT student_id) AS n_student_ids,
       CAST(coalesce(sum(cents), 0) AS BIGINT) AS known_cents, min(first_commit) AS first_commit, max(last_commit) AS last_commit
FROM payments WHERE term_code IS NOT NULL AND member_uuid IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2
"""

_CTES = ",".join([LEDGER_CTES, ACTIVE_FLAGS_CTE, FLAG_VERDICTS_CTE, MEMBER_EMPLOYERS_CTE, ENRICHED_CTE, VERDICTS_CTE])

UNMATCHED_REASONS_SQL = f"""
WITH {_CTES},
unmatched AS (
    SELECT DISTINCT 'override' AS kind, id, key, ap_name FROM judged WHERE verdict = 'unmatched'
    UNION ALL
    SELECT DISTINCT 'flag', id, key, ap_name FROM funding_flag_verdicts WHERE verdict = 'unmatched'
),
payments AS (
    SELECT term_code, partner_student_id AS student_id, member_uuid, current_state_name AS state FROM student_term_lines
    UNION ALL
    SELECT e.tl.term_code, e.student_external_id, e.member_uuid, i.state
    FROM (SELECT *, unnest(term_lines) AS tl FROM student_lines) e
    LEFT JOIN (SELECT DISTINCT id, state FROM invoices) i ON i.id = e.invoice_id
),
keyed AS (
    SELECT 'override' AS kind, term_code || '_' || student_id AS key, state FROM payments
    UNION ALL
    SELECT 'flag', term_code || '_' || member_uuid, state FROM payments
)
SELECT u.kind, u.id, u.key, u.ap_name,
       CASE WHEN u.key IS NULL THEN 'no_key' WHEN count(k.key) = 0 THEN 'no_payment'
            WHEN bool_or({_LOWER.format("trim(k.state, ' ')")} = 'committed') THEN 'unseen_commit'
            ELSE 'not_committed' END AS reason,
       count(k.key) AS n_payments,
       coalesce(list_sort(list(DISTINCT k.state) FILTER (WHERE k.state IS NOT NULL)), []) AS states
FROM unmatched u LEFT JOIN keyed k ON k.kind = u.kind AND k.key = u.key
GROUP BY u.kind, u.id, u.key, u.ap_name
"""

CROSS_SCHOOL_VERDICTS_SQL = f"""
WITH {_CTES},
school_lines AS (
    SELECT l.term_code || '_' || l.partner_student_id AS key, l.academic_partner_id AS school, s.set_on AS commit_date,
           d.payment_reason, l.created_at
    FROM line_states s JOIN student_term_lines l ON l.id = s.student_term_line_item_id
    JOIN payment_decisions d ON d.id = l.current_payment_decision_id
    WHERE s.name = 'Committed' AND l.current_state_name = 'Committed'
    UNION ALL
    SELECT e.tl.term_code || '_' || e.student_external_id, e.academic_partner_id, i.updated_at,
           CASE WHEN e.tl.cost_cents = e.tl.funded_cents THEN 'Full Payment Facilitated'
                WHEN e.tl.funded_cents > 0 THEN 'Hit funding cap' ELSE 'Other Payment Status' END, e.created_at
    FROM (SELECT *, unnest(term_lines) AS tl FROM student_lines WHERE academic_partner_id IN (SELECT id FROM partners)) e
    JOIN invoices i ON i.id = e.invoice_id AND i.state = 'COMMITTED'
    UNION ALL
    SELECT term_code || '_' || student_id, NULL, commit_date, payment_reason, created_at
    FROM committed_ledger WHERE source = 'legacy'
),
asked AS (SELECT DISTINCT id, key, ap_id, ap_name, updated_at, reason, tuition_eligible, verdict
          FROM judged WHERE verdict <> 'allowlisted'),
own AS (
    SELECT a.*, l.key IS NOT NULL AS matched, l.commit_date, l.payment_reason, l.created_at,
           row_number() OVER (PARTITION BY a.id ORDER BY l.commit_date DESC NULLS LAST, l.created_at DESC NULLS LAST,
                              l.payment_reason ASC NULLS LAST) AS place
    FROM asked a LEFT JOIN school_lines l ON l.key = a.key AND (l.school IS NULL OR l.school = a.ap_id)
),
again AS (
    SELECT *, CASE WHEN NOT matched THEN 'unmatched'
                   WHEN NOT coalesce(updated_at > commit_date OR (updated_at > created_at AND reason = 'mp3override'), false)
                        THEN 'on_time'
                   WHEN coalesce((tuition_eligible AND payment_reason IN ('Full Payment Facilitated', 'Hit Annual TA Cap'))
                                 OR (NOT tuition_eligible AND payment_reason IN
                                     ('Ineligible', 'Did Not Meet Corporate Requirement(s)')), false) THEN 'no_op'
                   ELSE 'late' END AS own_school_verdict
    FROM own WHERE place = 1
)
SELECT id, key, ap_id AS academic_partner_id, ap_name, updated_at, verdict, own_school_verdict
FROM again WHERE verdict <> own_school_verdict
"""

PAYMENTS_TO_CORRECT_SQL = f"""
WITH {_CTES},
decisions AS (SELECT DISTINCT id, key, ap_id, ap_name, override_logged_by, tuition_eligible, updated_at FROM enriched
              WHERE key IS NOT NULL AND updated_at IS NOT NULL AND tuition_eligible IS NOT NULL)
SELECT d.id, d.key, d.ap_id AS academic_partner_id, d.ap_name, d.override_logged_by, d.tuition_eligible, d.updated_at,
       l.payment_reason, l.commit_date, coalesce(d.updated_at > l.commit_date, false) AS after_commit
FROM decisions d JOIN latest_line_by_student l ON l.key = d.key
WHERE d.updated_at = (SELECT max(updated_at) FROM decisions n WHERE n.key = d.key)
  AND d.key NOT IN (SELECT key FROM allowlist_keys)
  AND ((d.tuition_eligible AND l.payment_reason IN ('Ineligible', 'Did Not Meet Corporate Requirement(s)'))
       OR (NOT d.tuition_eligible AND l.payment_reason IN ('Full Payment Facilitated', 'Hit Annual TA Cap', 'Hit funding cap')))
"""

"""The committed ledger and the latest committed line per key.

The ledger is the bag union of committed payment lines from three systems:

* current -- every ``Committed`` state row of a line whose current state is
  ``Committed`` and whose current decision exists; committed at the state's time;
* invoice -- every term element of an invoice line of a known school, once per
  ``COMMITTED`` invoice row; committed at the invoice's update time;
* legacy  -- every legacy row; committed (and created) when its benefit was locked.

The latest-line queries only need each line's newest commit, so they read a
*compact* ledger in which the state history is first reduced to one row per line
(newest commit and row count).  That aggregation runs map-side before any
shuffle, so a line whose state flaps thousands of times never reaches a join or
a window as more than one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitwatch.config import AuditConfig, DEFAULT_CONFIG
from commitwatch.functions import composite_key, payment_label
from commitwatch.operators import first_per_key
from commitwatch.schemas import LEDGER_COLUMNS, LINE_COLUMNS
from commitwatch.sources import Sources

KEY_PARTS = {"student": "student_id", "member": "member_uuid"}


def committed_current_lines(src: Sources, config: AuditConfig) -> tuple[DataFrame, DataFrame]:
    """Current-system lines now in the committed state, and the decisions' reasons.

    Returned apart so the caller can join the (possibly pre-aggregated) state
    history to the lines first and the decisions after.
    """
    lines = (src["student_term_lines"]
             .where(F.col("current_state_name") == F.lit(config.line_committed_state))
             .select(F.col("id").alias("line_id"), "term_code",
                     F.col("partner_student_id").alias("student_id"), "member_uuid",
                     F.col("current_payment_decision_id").alias("decision_id"), "created_at"))
    decisions = src["payment_decisions"].select(F.col("id").alias("decision_id"), "payment_reason")
    return lines, decisions


def committed_states(src: Sources, config: AuditConfig) -> DataFrame:
    """State rows named exactly as the committed state: ``line_id, commit_date``."""
    return (src["line_states"]
            .where(F.col("name") == F.lit(config.line_committed_state))
            .select(F.col("student_term_line_item_id").alias("line_id"),
                    F.col("set_on").alias("commit_date")))


def invoice_elements(src: Sources) -> DataFrame:
    """Term elements of invoice-system lines whose school exists."""
    partners = src["partners"].select(F.col("id").alias("academic_partner_id"))
    lines = src["student_lines"].join(partners, "academic_partner_id", "left_semi")
    return lines.select("invoice_id", F.col("student_external_id").alias("student_id"),
                        "member_uuid", "created_at", F.explode("term_lines").alias("tl"))


def committed_invoices(src: Sources, config: AuditConfig) -> DataFrame:
    """Invoice rows in the committed state: ``invoice_id, commit_date``; copies kept."""
    return (src["invoices"]
            .where(F.col("state") == F.lit(config.invoice_committed_state))
            .select(F.col("id").alias("invoice_id"), F.col("updated_at").alias("commit_date")))


def legacy_rows(src: Sources, config: AuditConfig) -> DataFrame:
    """Every legacy row as a ledger row, committed and created when its benefit was locked."""
    legacy = src["legacy_lines"]
    return legacy.select(
        F.lit("legacy").alias("source"), "term_code",
        F.col("partner_student_id").alias("student_id"), "member_uuid",
        F.col("benefit_locked_on").alias("commit_date"),
        payment_label(F.col("net_ta_cents"), F.col("employer_payment_obligation"), config)
        .alias("payment_reason"),
        F.col("benefit_locked_on").alias("created_at"))


def invoice_rows(elements: DataFrame, invoices: DataFrame, config: AuditConfig,
                 extra: list[str]) -> DataFrame:
    """Ledger rows of invoice term elements, one per matching committed invoice row."""
    joined = elements.join(invoices, "invoice_id")
    return joined.select(
        F.lit("invoice").alias("source"), F.col("tl.term_code").alias("term_code"),
        "student_id", "member_uuid", "commit_date",
        payment_label(F.col("tl.cost_cents"), F.col("tl.funded_cents"), config).alias("payment_reason"),
        "created_at", *extra)


def committed_ledger_rows(src: Sources, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """The full ledger: one row per contributing source row, repeats kept."""
    lines, decisions = committed_current_lines(src, config)
    # lines meet their decisions first, so the state history, the largest table, is shuffled once
    current = (lines.join(decisions, "decision_id").join(committed_states(src, config), "line_id")
               .select(F.lit("current").alias("source"), *LEDGER_COLUMNS[1:]))
    invoice = invoice_rows(invoice_elements(src), committed_invoices(src, config), config, [])
    return current.unionByName(invoice).unionByName(legacy_rows(src, config))


def compact_ledger(src: Sources, config: AuditConfig = DEFAULT_CONFIG,
                   count_ties: bool = False) -> DataFrame:
    """The ledger reduced to each source entity's newest commit.

    One row per current line (newest ``Committed`` state), per invoice term
    element (invoice copies folded) and per legacy row.  ``n_rows`` is the number
    of full-ledger rows the row stands for.  With ``count_ties``, ``n_best``
    counts how many of them carry the newest commit; this costs a second
    aggregation over the state history, so it is only computed when asked for.

    Ranking over this table gives the same winner as ranking over the full
    ledger, because all rows of one entity share key, reason and creation time.
    """
    lines, decisions = committed_current_lines(src, config)
    states = committed_states(src, config)
    if count_ties:
        per_time = states.groupBy("line_id", "commit_date").agg(F.count(F.lit(1)).alias("n"))
        per_line = per_time.groupBy("line_id").agg(
            F.max("commit_date").alias("commit_date"),
            F.max_by("n", "commit_date").alias("n_best"),
            F.sum("n").alias("n_rows"))
        extra = ["n_rows", "n_best"]
    else:
        per_line = states.groupBy("line_id").agg(
            F.max("commit_date").alias("commit_date"), F.count(F.lit(1)).alias("n_rows"))
        extra = ["n_rows"]
    current = (per_line.join(lines, "line_id").join(decisions, "decision_id")
               .select(F.lit("current").alias("source"), *LEDGER_COLUMNS[1:], *extra))

    invoices = (committed_invoices(src, config).groupBy("invoice_id")
                .agg(F.max("commit_date").alias("commit_date"), F.count(F.lit(1)).alias("n_rows")))
    if count_ties:
        invoices = invoices.withColumn("n_best", F.col("n_rows"))
    invoice = invoice_rows(invoice_elements(src), invoices, config, extra)

    legacy = legacy_rows(src, config).withColumn("n_rows", F.lit(1).cast("long"))
    if count_ties:
        legacy = legacy.withColumn("n_best", F.lit(1).cast("long"))
    return current.unionByName(invoice).unionByName(legacy)


def keyed(ledger: DataFrame, kind: str, *extra: str) -> DataFrame:
    """Ledger rows with the ``kind`` key (term + student ID, or term + member UUID);
    rows whose key is NULL are dropped."""
    key = composite_key(F.col("term_code"), F.col(KEY_PARTS[kind])).alias("key")
    return (ledger.select(key, "commit_date", "payment_reason", "created_at", *extra)
            .where(F.col("key").isNotNull()))


# Ranking of ledger rows within a key: newest commit, then newest creation, then
# smallest reason, NULLs last at each step.
def line_order() -> list:
    """Ranking of ledger rows within a key (the first row is the latest line)."""
    return [F.col("commit_date").desc_nulls_last(), F.col("created_at").desc_nulls_last(),
            F.col("payment_reason").asc_nulls_last()]


def latest_lines(ledger: DataFrame, kind: str) -> DataFrame:
    """Latest committed line per key of ``kind``: ``key, commit_date, payment_reason, created_at``."""
    return first_per_key(keyed(ledger, kind), "key", line_order()).select(*LINE_COLUMNS)


def branch_counts(ledger: DataFrame) -> DataFrame:
    """Rows per ledger branch and how many lose their student or member key to NULLs.

    Always three rows: one global aggregate, unpivoted with ``stack``, so an empty
    branch still reports zeros.
    """
    null_student = F.col("term_code").isNull() | F.col("student_id").isNull()
    null_member = F.col("term_code").isNull() | F.col("member_uuid").isNull()
    sums = []
    for source in ("current", "invoice", "legacy"):
        mine = F.col("source") == F.lit(source)
        for name, cond in (("n_rows", mine), ("n_null_student_key", mine & null_student),
                           ("n_null_member_key", mine & null_member)):
            sums.append(F.coalesce(F.sum(F.when(cond, F.col("n_rows"))), F.lit(0))
                        .cast("long").alias(f"{source}__{name}"))
    totals = ledger.agg(*sums)
    stacked = ", ".join(
        f"'{s}', {s}__n_rows, {s}__n_null_student_key, {s}__n_null_member_key"
        for s in ("current", "invoice", "legacy"))
    return totals.selectExpr(
        f"stack(3, {stacked}) AS (source, n_rows, n_null_student_key, n_null_member_key)")


def tied_commits(ledger_with_ties: DataFrame) -> DataFrame:
    """Keys whose newest non-NULL commit instant is held by two or more ledger rows."""
    parts = []
    for kind in ("student", "member"):
        rows = keyed(ledger_with_ties, kind, "n_best").where(F.col("commit_date").isNotNull())
        per_instant = rows.groupBy("key", "commit_date").agg(
            F.sum("n_best").alias("n_tied"), F.count_distinct("payment_reason").alias("n_reasons"))
        newest = per_instant.groupBy("key").agg(
            F.max("commit_date").alias("commit_date"),
            F.max_by("n_tied", "commit_date").alias("n_tied"),
            F.max_by("n_reasons", "commit_date").alias("n_reasons"))
        parts.append(newest.where(F.col("n_tied") >= 2).select(
            F.lit(kind).alias("key_kind"), "key", "commit_date",
            F.col("n_tied").cast("long").alias("n_tied"),
            F.col("n_reasons").cast("long").alias("n_reasons")))
    return parts[0].unionByName(parts[1])


def colliding_keys(ledger: DataFrame) -> DataFrame:
    """Student keys produced by two or more distinct (term, student ID) pairs."""
    pairs = (ledger.where(F.col("term_code").isNotNull() & F.col("student_id").isNotNull())
             .select("term_code", "student_id").distinct())
    return (pairs.groupBy(composite_key(F.col("term_code"), F.col("student_id")).alias("key"))
            .agg(F.count(F.lit(1)).alias("n_pairs"))
            .where(F.col("n_pairs") >= 2))


# ---- queries over a folder of source tables -------------------------------------------

def committed_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Bag union of committed payment lines from the current, invoice and legacy systems."""
    return committed_ledger_rows(Sources(spark, root))


def latest_line_by_student(spark: SparkSession, root: str) -> DataFrame:
    """Latest committed line per term + student ID: what the override audit judges against."""
    return latest_lines(compact_ledger(Sources(spark, root)), "student")


def latest_line_by_member(spark: SparkSession, root: str) -> DataFrame:
    """Latest committed line per term + member UUID: what the flag audit judges against."""
    return latest_lines(compact_ledger(Sources(spark, root)), "member")


def ledger_branch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Size of each ledger branch and its rows with a NULL student or member key part."""
    return branch_counts(compact_ledger(Sources(spark, root)))


def tied_latest_commits(spark: SparkSession, root: str) -> DataFrame:
    """Keys where the tie-break, not the commit time, decides the reported line."""
    return tied_commits(compact_ledger(Sources(spark, root), count_ties=True))


def colliding_line_keys(spark: SparkSession, root: str) -> DataFrame:
    """Student keys that several different (term, student ID) pairs concatenate to."""
    return colliding_keys(compact_ledger(Sources(spark, root)))


# ---- expected-result SQL (DuckDB) over the source tables, used to test the queries ----

COMMITTED_LEDGER_CTE = """
committed_ledger AS (
    SELECT 'current' AS source, l.term_code, l.partner_student_id AS student_id, l.member_uuid,
           s.set_on AS commit_date, d.payment_reason, l.created_at
    FROM line_states s
    JOIN student_term_lines l ON l.id = s.student_term_line_item_id
    JOIN payment_decisions d ON d.id = l.current_payment_decision_id
    WHERE s.name = 'Committed' AND l.current_state_name = 'Committed'
    UNION ALL
    SELECT 'invoice', e.tl.term_code, e.student_external_id, e.member_uuid, i.updated_at,
           CASE WHEN e.tl.cost_cents = e.tl.funded_cents THEN 'Full Payment Facilitated'
                WHEN e.tl.funded_cents > 0 THEN 'Hit funding cap'
                ELSE 'Other Payment Status' END,
           e.created_at
    FROM (SELECT sl.invoice_id, sl.student_external_id, sl.member_uuid, sl.created_at,
                 unnest(sl.term_lines) AS tl
          FROM student_lines sl
          WHERE EXISTS (SELECT 1 FROM partners p WHERE p.id = sl.academic_partner_id)) e
    JOIN invoices i ON i.id = e.invoice_id
    WHERE i.state = 'COMMITTED'
    UNION ALL
    SELECT 'legacy', term_code, partner_student_id, member_uuid, benefit_locked_on,
           CASE WHEN net_ta_cents = employer_payment_obligation THEN 'Full Payment Facilitated'
                WHEN employer_payment_obligation > 0 THEN 'Hit funding cap'
                ELSE 'Other Payment Status' END,
           benefit_locked_on
    FROM legacy_lines
)"""


def _latest_cte(name: str, part: str) -> str:
    return f"""
{name} AS (
    SELECT key, commit_date, payment_reason, created_at FROM (
        SELECT term_code || '_' || {part} AS key, commit_date, payment_reason, created_at,
               row_number() OVER (PARTITION BY term_code || '_' || {part}
                                  ORDER BY commit_date DESC NULLS LAST, created_at DESC NULLS LAST,
                                           payment_reason ASC NULLS LAST) AS rn
        FROM committed_ledger
        WHERE term_code IS NOT NULL AND {part} IS NOT NULL) ranked
    WHERE rn = 1
)"""


LATEST_BY_STUDENT_CTE = _latest_cte("latest_line_by_student", "student_id")
LATEST_BY_MEMBER_CTE = _latest_cte("latest_line_by_member", "member_uuid")
LEDGER_CTES = ",".join([COMMITTED_LEDGER_CTE, LATEST_BY_STUDENT_CTE, LATEST_BY_MEMBER_CTE])

COMMITTED_LEDGER_SQL = f"WITH {COMMITTED_LEDGER_CTE} SELECT * FROM committed_ledger"
LATEST_LINE_BY_STUDENT_SQL = f"WITH {LEDGER_CTES} SELECT * FROM latest_line_by_student"
LATEST_LINE_BY_MEMBER_SQL = f"WITH {LEDGER_CTES} SELECT * FROM latest_line_by_member"

LEDGER_BRANCH_COUNTS_SQL = f"""
WITH {COMMITTED_LEDGER_CTE}
SELECT b.source,
       count(c.source) AS n_rows,
       count(CASE WHEN c.term_code IS NULL OR c.student_id IS NULL THEN 1 END) AS n_null_student_key,
       count(CASE WHEN c.term_code IS NULL OR c.member_uuid IS NULL THEN 1 END) AS n_null_member_key
FROM (VALUES ('current'), ('invoice'), ('legacy')) b(source)
LEFT JOIN committed_ledger c ON c.source = b.source
GROUP BY b.source
"""

TIED_LATEST_COMMITS_SQL = f"""
WITH {COMMITTED_LEDGER_CTE},
keyed AS (
    SELECT 'student' AS key_kind, term_code || '_' || student_id AS key, commit_date, payment_reason
    FROM committed_ledger
    UNION ALL
    SELECT 'member', term_code || '_' || member_uuid, commit_date, payment_reason
    FROM committed_ledger
),
newest AS (
    SELECT key_kind, key, max(commit_date) AS commit_date
    FROM keyed WHERE key IS NOT NULL AND commit_date IS NOT NULL
    GROUP BY key_kind, key
)
SELECT n.key_kind, n.key, n.commit_date, count(*) AS n_tied, count(DISTINCT k.payment_reason) AS n_reasons
FROM newest n JOIN keyed k
  ON k.key_kind = n.key_kind AND k.key = n.key AND k.commit_date = n.commit_date
GROUP BY n.key_kind, n.key, n.commit_date
HAVING count(*) >= 2
"""

COLLIDING_LINE_KEYS_SQL = f"""
WITH {COMMITTED_LEDGER_CTE}
SELECT term_code || '_' || student_id AS key, count(*) AS n_pairs
FROM (SELECT DISTINCT term_code, student_id FROM committed_ledger
      WHERE term_code IS NOT NULL AND student_id IS NOT NULL) p
GROUP BY 1
HAVING count(*) >= 2
"""

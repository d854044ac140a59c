"""The dated history of each payment, for whoever checks a reported adjustment.

The audits compare an adjustment with the latest commit only.  The history lists what
happened to a payment in order: its states and invoices, the overrides and flags logged
for it, and the commit that stood before each of these.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commitwatch.config import AuditConfig, DEFAULT_CONFIG
from commitwatch.sources import Sources

PAYMENT = ["term_code", "student_id", "member_uuid"]
EVENT = ["event", "at", "detail", "id"]
SECONDS_A_DAY = 86400


def _event(name: str, at: str, detail: Column, ident: Column) -> list[Column]:
    return [F.lit(name).alias("event"), F.col(at).alias("at"), detail.cast("string").alias("detail"),
            ident.cast("long").alias("id")]


def payment_events(src: Sources) -> DataFrame:
    """Every payment with its events: ``term_code, student_id, member_uuid, event, at, detail, id``.

    A payment is what the three systems hold for one term, student ID and member UUID, in
    any state.  Overrides belong to the payments of their term and student ID, flags to
    those of their term and member UUID; NULL matches nothing there.  Repeated source rows
    repeat their events; :func:`with_last_commit` keeps one of each.
    """
    student = F.col("partner_student_id").alias("student_id")
    lines = src["student_term_lines"].select("id", "term_code", student, "member_uuid")
    elements = src["student_lines"].select("invoice_id", F.col("student_external_id").alias("student_id"), "member_uuid",
                                           F.inline("term_lines"))
    legacy = src["legacy_lines"].select("term_code", student, "member_uuid", "benefit_locked_on")
    payments = reduce(DataFrame.union, [part.select(*PAYMENT) for part in (lines, elements, legacy)]).distinct()

    states = src["line_states"].select(F.col("student_term_line_item_id").alias("id"), "name", "set_on")
    invoices = src["invoices"].select(F.col("id").alias("invoice_id"), "state", "updated_at").distinct()
    overrides = src["eligibility_overrides"].select(
        "term_code", F.col("student_external_id").alias("student_id"),
        *_event("override", "updated_at", F.col("tuition_eligible"), F.col("id")))
    flags = src["funding_flags"].select("id", "term_code", "member_uuid", "description", "created_at", "deleted_at")
    logged = [_event("flag", "created_at", F.col("description"), F.col("id")),
              _event("flag_deleted", "deleted_at", F.col("description"), F.col("id"))]
    flag_events = (flags.select("term_code", "member_uuid", *logged[0])
                   .union(flags.where("deleted_at IS NOT NULL").select("term_code", "member_uuid", *logged[1])))
    parts = [
        lines.join(states, "id").select(*PAYMENT, *_event("state", "set_on", F.col("name"), F.col("id"))),
        elements.select("invoice_id", *PAYMENT).join(invoices, "invoice_id")
        .select(*PAYMENT, *_event("invoice", "updated_at", F.col("state"), F.col("invoice_id"))),
        legacy.select(*PAYMENT, *_event("legacy", "benefit_locked_on", F.lit(None), F.lit(None))),
        payments.join(overrides, ["term_code", "student_id"]).select(*PAYMENT, *EVENT),
        payments.join(flag_events, ["term_code", "member_uuid"]).select(*PAYMENT, *EVENT),
    ]
    return reduce(DataFrame.union, parts)


def with_last_commit(events: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each event once, with ``last_commit``, the payment's latest commit strictly before it.

    Commits are looked up within the event's day and among the newest commits of earlier
    days.  So a payment with very many events is spread over tasks by day, and only one row
    per day is put in order as a whole.  Whole events are shuffled once, by payment and day;
    removing repeats, the search within the day and the join with earlier days all use that.
    """
    event, detail = F.col("event"), F.col("detail")
    commit = F.when((event == "legacy") | ((event == "state") & (detail == config.line_committed_state))
                    | ((event == "invoice") & (detail == config.invoice_committed_state)), F.col("at"))
    # events without a time have no commit before them and are none; any day will do, so they are spread
    day = F.coalesce(F.floor(F.unix_seconds("at") / SECONDS_A_DAY), F.hash("event", "detail", "id").cast("long"))
    placed = (events.select(F.struct(*PAYMENT).alias("payment"), day.alias("day"), *EVENT)
              .repartition("payment", "day").distinct())
    whole_day = Window.partitionBy("payment", "day")
    in_order = whole_day.orderBy(F.unix_micros("at"))
    dated = placed.withColumn("commit", commit).withColumns({
        "within": F.max("commit").over(in_order.rangeBetween(Window.unboundedPreceding, -1)),
        "newest": F.max("commit").over(whole_day), "number": F.row_number().over(in_order)})
    earlier = Window.partitionBy("payment").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (dated.where("number = 1").select("payment", "day", F.max("newest").over(earlier).alias("before"))
            .where("before IS NOT NULL"))
    last = F.when(F.col("at").isNotNull(), F.coalesce("within", "before")).alias("last_commit")
    return dated.join(days, ["payment", "day"], "left").select("payment.*", *EVENT, last)


def payment_history(spark: SparkSession, root: str) -> DataFrame:
    """States, commits, overrides and flags of every payment, each with the commit that stood before it."""
    return with_last_commit(payment_events(Sources(spark, root)))


PAYMENT_HISTORY_SQL = """
WITH elements AS (
    SELECT invoice_id, student_external_id AS student_id, member_uuid, unnest(term_lines).term_code AS term_code
    FROM student_lines
), payments AS (
    SELECT term_code, partner_student_id AS student_id, member_uuid FROM student_term_lines
    UNION SELECT term_code, student_id, member_uuid FROM elements
    UNION SELECT term_code, partner_student_id, member_uuid FROM legacy_lines
), events AS (
    SELECT l.term_code, l.partner_student_id AS student_id, l.member_uuid, 'state' AS event, s.set_on AS at,
           s.name AS detail, l.id, s.name = 'Committed' AS is_commit
    FROM student_term_lines l JOIN line_states s ON s.student_term_line_item_id = l.id
    UNION SELECT e.term_code, e.student_id, e.member_uuid, 'invoice', i.updated_at, i.state, i.id, i.state = 'COMMITTED'
    FROM elements e JOIN invoices i ON i.id = e.invoice_id
    UNION SELECT term_code, partner_student_id, member_uuid, 'legacy', benefit_locked_on, NULL, NULL, true FROM legacy_lines
    UNION SELECT p.*, 'override', o.updated_at, CAST(o.tuition_eligible AS VARCHAR), o.id, false
    FROM payments p JOIN eligibility_overrides o ON o.term_code = p.term_code AND o.student_external_id = p.student_id
    UNION SELECT p.*, 'flag', f.created_at, f.description, f.id, false
    FROM payments p JOIN funding_flags f ON f.term_code = p.term_code AND f.member_uuid = p.member_uuid
    UNION SELECT p.*, 'flag_deleted', f.deleted_at, f.description, f.id, false
    FROM payments p JOIN funding_flags f ON f.term_code = p.term_code AND f.member_uuid = p.member_uuid
    WHERE f.deleted_at IS NOT NULL
)
SELECT e.term_code, e.student_id, e.member_uuid, e.event, e.at, e.detail, e.id, max(c.at) AS last_commit
FROM events e LEFT JOIN events c
  ON c.is_commit AND c.at < e.at AND c.term_code IS NOT DISTINCT FROM e.term_code
 AND c.student_id IS NOT DISTINCT FROM e.student_id AND c.member_uuid IS NOT DISTINCT FROM e.member_uuid
GROUP BY ALL
"""

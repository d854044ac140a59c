"""Declared schemas of the source tables and of the reports.

Sources are always read with these schemas, never inferred.  Term codes and
student IDs are opaque text, so they stay strings.  Times are UTC instants.
"""

from __future__ import annotations

# Source tables, as Spark DDL.
SOURCE_SCHEMAS: dict[str, str] = {
    "partners": "id BIGINT, name STRING",
    "employers": "uuid STRING, name STRING",
    "staff": "id BIGINT, last_name STRING",
    "student_term_lines": (
        "id BIGINT, term_code STRING, partner_student_id STRING, member_uuid STRING, "
        "academic_partner_id BIGINT, current_payment_decision_id BIGINT, "
        "invoicing_cycle_id BIGINT, current_state_name STRING, created_at TIMESTAMP"
    ),
    "line_states": "student_term_line_item_id BIGINT, name STRING, set_on TIMESTAMP",
    "payment_decisions": "id BIGINT, payment_reason STRING, supporting_information STRING",
    "student_lines": (
        "id BIGINT, invoice_id BIGINT, academic_partner_id BIGINT, student_external_id STRING, "
        "member_uuid STRING, created_at TIMESTAMP, "
        "term_lines ARRAY<STRUCT<term_code: STRING, cost_cents: BIGINT, funded_cents: BIGINT>>"
    ),
    "invoices": "id BIGINT, state STRING, updated_at TIMESTAMP",
    "legacy_lines": (
        "term_code STRING, partner_student_id STRING, member_uuid STRING, "
        "benefit_locked_on TIMESTAMP, net_ta_cents BIGINT, employer_payment_obligation BIGINT"
    ),
    "eligibility_overrides": (
        "id BIGINT, term_code STRING, student_external_id STRING, academic_partner_id BIGINT, "
        "actor_id BIGINT, reason STRING, tuition_eligible BOOLEAN, comment STRING, "
        "created_at TIMESTAMP, updated_at TIMESTAMP"
    ),
    "funding_flags": (
        "id BIGINT, term_code STRING, member_uuid STRING, academic_partner_id BIGINT, "
        "approved_amount BIGINT, description STRING, created_at TIMESTAMP, deleted_at TIMESTAMP"
    ),
    "allowlist": "key STRING, remark STRING",
}

# Report columns, in report order, with the header label each one is written under.
FLAG_COLUMNS = ["key", "created_at", "ap_name", "approved_amount", "description", "link"]
FLAG_HEADER = ["TERM-CODE_MEMBER-UUID", "CREATED_AT", "AP_NAME", "APPROVED_AMOUNT", "DESCRIPTION", "LINK"]
FLAG_SCHEMA = (
    "key STRING, created_at TIMESTAMP, ap_name STRING, approved_amount DECIMAL(21,2), "
    "description STRING, link STRING"
)

OVERRIDE_COLUMNS = [
    "key", "updated_at", "override_logged_by", "ap_name", "reason", "tuition_eligible",
    "student_external_id", "term_code", "comment", "mp_search_url", "ep_name",
]
OVERRIDE_HEADER = [
    "KEY", "UPDATED_AT", "OVERRIDE_LOGGED_BY", "AP_NAME", "REASON", "TUITION_ELIGIBLE",
    "STUDENT_EXTERNAL_ID", "TERM_CODE", "COMMENT", "MP SEARCH URL", "EP_NAME",
]
OVERRIDE_SCHEMA = (
    "key STRING, updated_at TIMESTAMP, override_logged_by STRING, ap_name STRING, reason STRING, "
    "tuition_eligible BOOLEAN, student_external_id STRING, term_code STRING, comment STRING, "
    "mp_search_url STRING, ep_name STRING"
)

LINE_COLUMNS = ["key", "commit_date", "payment_reason", "created_at"]
LINE_SCHEMA = "key STRING, commit_date TIMESTAMP, payment_reason STRING, created_at TIMESTAMP"

LEDGER_COLUMNS = [
    "source", "term_code", "student_id", "member_uuid", "commit_date", "payment_reason", "created_at",
]

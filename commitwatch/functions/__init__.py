"""Column builders used by the audit's plans."""

from commitwatch.functions.expressions import (
    cents_to_units,
    composite_key,
    evidence_id,
    evidence_is_valid,
    is_late_override,
    is_no_op,
    member_link,
    parse_evidence,
    payment_label,
    python_bool_text,
    strictly_after,
    student_search_link,
    without_quotes,
)

__all__ = [
    "cents_to_units", "composite_key", "evidence_id", "evidence_is_valid", "is_late_override", "is_no_op",
    "member_link", "parse_evidence", "payment_label", "python_bool_text", "strictly_after",
    "student_search_link", "without_quotes",
]

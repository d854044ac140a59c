"""Column expressions of the audit.  All are built-in Spark expressions, so they
stay inside whole-stage code generation; none needs a Python UDF."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from commitwatch.config import AuditConfig, DEFAULT_CONFIG


def composite_key(term: Column, ident: Column) -> Column:
    """``term || '_' || ident``; NULL when either part is NULL.

    Keys are compared as built: no trimming or case folding.  Terms may hold
    ``_`` themselves, so a key cannot be split back into its parts.
    """
    return F.concat(term, F.lit("_"), ident)


def member_link(member_uuid: Column, config: AuditConfig = DEFAULT_CONFIG) -> Column:
    """Member payment page: ``{base}/{member_uuid}``, not URL-encoded."""
    return F.concat(F.lit(config.link_base + "/"), member_uuid)


def student_search_link(student_id: Column, config: AuditConfig = DEFAULT_CONFIG) -> Column:
    """Payment search by student ID: ``{base}?searchTerm={id}&page=0&attribute=studentId``."""
    return F.concat(F.lit(config.link_base + "?searchTerm="), student_id,
                    F.lit("&page=0&attribute=studentId"))


def cents_to_units(cents: Column) -> Column:
    """Exact cents-to-units conversion as DECIMAL(21,2); a float factor would round."""
    return (cents.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast("decimal(21,2)")


def payment_label(cost: Column, funded: Column, config: AuditConfig = DEFAULT_CONFIG) -> Column:
    """Classify a (cost, funded) pair.

    Equal and both non-NULL is a full payment; otherwise a positive funded amount
    hit the funding cap; anything else is "other".  Branch order matters: 0 = 0 is
    a full payment and funded above cost is a cap.
    """
    return (F.when(cost == funded, F.lit(config.full_label))
            .when(funded > 0, F.lit(config.cap_label))
            .otherwise(F.lit(config.other_label)))


def strictly_after(later: Column, earlier: Column) -> Column:
    """``later > earlier``; equal times and comparisons with NULL are false."""
    return F.coalesce(later > earlier, F.lit(False))


def is_late_override(updated_at: Column, commit_date: Column, line_created_at: Column,
                     reason: Column, config: AuditConfig = DEFAULT_CONFIG) -> Column:
    """An override is late if it was updated after the line's commit, or, for the
    early reason (compared exactly), after the line was created."""
    return (strictly_after(updated_at, commit_date)
            | (strictly_after(updated_at, line_created_at)
               & F.coalesce(reason == F.lit(config.early_reason), F.lit(False))))


def is_no_op(eligible: Column, payment_reason: Column, config: AuditConfig = DEFAULT_CONFIG) -> Column:
    """The override agrees with the line's payment reason, so it changed nothing.

    NULL eligibility or a NULL reason is never a no-op.  A bare ``NOT (a AND b)``
    would turn NULL into a dropped row, hence the ``coalesce``.
    """
    paid = (eligible == F.lit(True)) & payment_reason.isin(*config.paid_labels)
    denied = (eligible == F.lit(False)) & payment_reason.isin(*config.denied_labels)
    return F.coalesce(paid | denied, F.lit(False))


# Shape of the decision evidence that the audit reads; other fields are skipped.
EVIDENCE_SCHEMA = "document STRUCT<user: STRUCT<employeeId: STRING, employerId: STRING>>, whole BOOLEAN"


def parse_evidence(evidence: Column) -> Column:
    """Parse the decision's JSON evidence once, for :func:`evidence_id` and :func:`evidence_is_valid`.

    The text is parsed as a field of a larger document.  The field after it, ``whole``,
    is reached only if the text is one complete JSON document with nothing behind it.
    """
    wrapped = F.concat(F.lit('{"document":'), evidence, F.lit(',"whole":true}'))
    return F.from_json(wrapped, EVIDENCE_SCHEMA, {"allowSingleQuotes": "false"})


def evidence_is_valid(parsed: Column) -> Column:
    """True when the parsed evidence is one well-formed JSON document."""
    return F.coalesce(parsed["whole"], F.lit(False))


def evidence_id(parsed: Column, name: str) -> Column:
    """``user.{name}`` of parsed evidence without double quotes.

    NULL for a NULL or invalid document, a missing path or a JSON null.  Field names
    are matched case-sensitively; a value that is no string comes back as its JSON text.
    """
    return F.when(evidence_is_valid(parsed), without_quotes(parsed["document"]["user"][name]))


def without_quotes(text: Column) -> Column:
    """The text with every double-quote character removed."""
    return F.replace(text, F.lit('"'), F.lit(""))


def python_bool_text(flag: Column) -> Column:
    """Booleans as ``True``/``False`` (the report dialect), NULL stays NULL."""
    return F.when(flag, F.lit("True")).when(~flag, F.lit("False"))

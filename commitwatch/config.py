"""Business constants of the audit, kept together so callers can change them."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class AuditConfig:
    """Literals that decide which rows the audit reports.

    The label sets are compared exactly (case and spaces matter).  The payment
    classification emits ``cap_label`` while the no-op rule looks for
    ``"Hit Annual TA Cap"``; the two are deliberately different, so an eligible
    override on a capped invoice or legacy line is still reported.
    """

    # Base of the member payment links; links are not URL-encoded.
    link_base: str = "https://example.com/payments"
    # Override reason that is judged against the line's creation time too.
    early_reason: str = "mp3override"
    # Line payment reasons that an eligible override cannot change.
    paid_labels: tuple[str, ...] = ("Full Payment Facilitated", "Hit Annual TA Cap")
    # Line payment reasons that an ineligible override cannot change.
    denied_labels: tuple[str, ...] = ("Ineligible", "Did Not Meet Corporate Requirement(s)")
    # Labels of the payment classification of invoice and legacy lines.
    full_label: str = "Full Payment Facilitated"
    cap_label: str = "Hit funding cap"
    other_label: str = "Other Payment Status"
    # State literals of committed current-system lines and of committed invoices.
    line_committed_state: str = "Committed"
    invoice_committed_state: str = "COMMITTED"


DEFAULT_CONFIG = AuditConfig()

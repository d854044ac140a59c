"""Which decision evidence counts as one valid document, in both queries that read it (documents are made up)."""

import pytest

from commitwatch.plans.overrides import decision_employers
from tests.builders import make_sources

GOOD = '{"user": {"employeeId": "E1", "employerId": "e-1"}}'
CASES = [
    (GOOD, None),
    ('{"user": {"employerId": "e-1"}, "note": 1, "note": 2}', None),
    (None, "missing"),
    ("{'user': {'employerId': 'e-1'}}", "invalid_json"),
    (GOOD + " and more", "invalid_json"),
    (GOOD[:-1], "invalid_json"),
    ("", "invalid_json"),
    ('{"user": {"EmployerId": "e-1"}}', "no_employer_id"),
    ('{"user": {"employerId": null}}', "no_employer_id"),
    ('{"user": {"employerId": "e-9"}}', "unknown_employer"),
]


@pytest.fixture(scope="module")
def sources(spark):
    lines = [(i, "T", "S", "M", 1, i, None, "Committed", None) for i in range(len(CASES))]
    decisions = [(i, "r", text) for i, (text, _) in enumerate(CASES)]
    return make_sources(spark, student_term_lines=lines, payment_decisions=decisions, partners=[(1, "P")],
                        employers=[("e-1", "Employer")])


def test_only_valid_documents_name_an_employer(sources):
    assert {r.decision_id for r in decision_employers(sources).collect()} == {0, 1}

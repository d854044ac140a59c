"""Small hand-built source snapshots for tests (all values are made up)."""

from __future__ import annotations

import datetime

from commitwatch.schemas import SOURCE_SCHEMAS
from commitwatch.sources import Sources

BASE = datetime.datetime(2024, 1, 1)


def day(n):
    """Midnight of day ``n`` after the test epoch; None stays None."""
    return None if n is None else BASE + datetime.timedelta(days=n)


def make_sources(spark, **tables) -> Sources:
    """A snapshot whose named tables hold the given rows and all others are empty."""
    frames = {name: spark.createDataFrame(tables.get(name, []), schema)
              for name, schema in SOURCE_SCHEMAS.items()}
    return Sources(spark, None, frames)


def evidence(employer_id="e-1", employee_id="E1"):
    return '{"user": {"employeeId": "%s", "employerId": "%s"}}' % (employee_id, employer_id)

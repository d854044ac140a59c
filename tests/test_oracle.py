"""Each query against its expected-result SQL, run by DuckDB over the same tables."""

import os

import pytest

from commitwatch.plans import  upsert
from tests.conftest import DATA_DIR
from tests.oracle import assert_matches_sql

ODD_DIR = os.path.join(DATA_DIR, "odd")


def test_upsert_matches_latest_by_member(spark, sf001):
    assert_matches_sql(upsert.latest_commit_upsert(spark, sf001), sf001, upsert.LATEST_COMMIT_UPSERT_SQL)

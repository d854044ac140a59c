"""Incremental maintenance of the latest-commit-per-member table.

Instead of rebuilding the table from the whole ledger, ledger rows are merged
batch by batch -- one batch per UTC calendar month of the commit, oldest first,
rows without a commit time last.  Merging keeps, per key, the row ranked first
under the latest-line order, so a merge is idempotent and order-insensitive:
re-merging a batch changes nothing, and after the last batch the table equals
the latest line by member.

A batch is merged by adding its best row per key as a small version folder
``batch-{number}-{month}-{fingerprint}``; at the end of a run the additions are
folded into the table, a version folder ``table-{number}`` (see
:mod:`commitwatch.sources.versioned`).  The fingerprint tells which rows a batch
held.  A run skips a batch only if one with the same rows was merged before, so a
stopped run goes on where it ended, and new rows of any month are always merged.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitwatch.config import AuditConfig, DEFAULT_CONFIG
from commitwatch.operators import first_per_key
from commitwatch.plans.ledger import LATEST_LINE_BY_MEMBER_SQL, committed_ledger_rows, keyed, line_order
from commitwatch.schemas import LINE_COLUMNS, LINE_SCHEMA
from commitwatch.session import new_run_dir
from commitwatch.sources import Sources
from commitwatch.sources.versioned import complete_versions, new_version

log = logging.getLogger(__name__)

BATCH = "batch"
TABLE = "table"
NULL_BATCH = "none"


def merge_latest(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Merge keyed line rows into a table unique on ``key``, keeping the first-ranked row."""
    return first_per_key(table.unionByName(rows.select(*LINE_COLUMNS)), "key", line_order())


def utc_month(ts) -> F.Column:
    """``yyyy-MM`` of an instant in UTC, whatever the session time zone."""
    return F.date_format(F.convert_timezone(None, F.lit("UTC"), ts.cast("timestamp_ntz")), "yyyy-MM")


def batch_label(month: str | None) -> str:
    """Name of a monthly batch in version folder names; rows without a commit time form 'none'."""
    return month if month is not None else NULL_BATCH


def _number(version: str) -> int:
    """Place of a version folder in the order written."""
    return int(version.rsplit("/", 1)[-1].split("-")[1])


def batch_fingerprints(rows: DataFrame) -> dict[str | None, str]:
    """Per month, a name for exactly the rows it holds; there is one entry per calendar month."""
    content = F.xxhash64(*LINE_COLUMNS, *[F.col(c).isNull() for c in LINE_COLUMNS]).cast("decimal(38,0)")
    found = rows.groupBy("batch").agg(F.count("*").alias("n"), F.sum(content).alias("total")).collect()
    return {r.batch: f"{r.n:x}.{int(r.total) % (1 << 64):016x}" for r in found}


def merge_in_batches(spark: SparkSession, rows: DataFrame, state_dir: str) -> DataFrame:
    """Merge keyed ledger ``rows`` (with a ``batch`` column) into the table under ``state_dir``.

    All given rows count, whatever earlier runs merged.  Returns the table after the
    last batch.
    """
    prints = batch_fingerprints(rows)
    order = sorted(m for m in prints if m is not None) + ([None] if None in prints else [])
    tables, batches = (complete_versions(spark, state_dir, label) for label in (TABLE, BATCH))
    merged = {path.rsplit("/", 1)[-1].split("-", 2)[2].rsplit("-", 2)[0] for path in batches}
    number = max(map(_number, tables + batches), default=0)
    for month in order:
        name = f"{batch_label(month)}-{prints[month]}"
        if name in merged:
            continue
        number += 1
        path = new_version(state_dir, f"{BATCH}-{number:08d}-{name}")
        batch = rows.where(F.col("batch").isNull() if month is None else F.col("batch") == F.lit(month))
        merge_latest(spark.createDataFrame([], LINE_SCHEMA), batch).write.mode("errorifexists").parquet(path)
        batches.append(path)
        log.info("merged batch %s as %s", batch_label(month), path)
    folded = _number(tables[-1]) if tables else 0
    added = [path for path in batches if _number(path) > folded]
    if added:
        parts = spark.read.schema(LINE_SCHEMA).parquet(*tables[-1:], *added)
        tables.append(new_version(state_dir, f"{TABLE}-{number + 1:08d}"))
        first_per_key(parts, "key", line_order()).write.mode("errorifexists").parquet(tables[-1])
    if not tables:
        return spark.createDataFrame([], LINE_SCHEMA)
    return spark.read.schema(LINE_SCHEMA).parquet(tables[-1])


def batched_member_rows(src: Sources, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Committed ledger rows with the member key and their monthly batch label."""
    return keyed(committed_ledger_rows(src, config), "member").withColumn(
        "batch", utc_month(F.col("commit_date")))


def latest_commit_upsert(spark: SparkSession, root: str, state_dir: str | None = None,
                         config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keep the latest-commit-per-member table current by monthly merges of ledger rows.

    The batched rows are first written once, partitioned by batch, so each merge
    reads only its own month.
    """
    state_dir = state_dir or new_run_dir(spark, "latest-commit-upsert")
    staged = new_run_dir(spark, "upsert-batches")
    batched = batched_member_rows(Sources(spark, root), config)
    batched.hint("rebalance", "batch").write.partitionBy("batch").parquet(staged)
    rows = spark.read.schema(LINE_SCHEMA + ", batch STRING").parquet(staged)
    return merge_in_batches(spark, rows, state_dir)


# Expected-result SQL (DuckDB): after the last batch the table equals the latest line by member.

LATEST_COMMIT_UPSERT_SQL = LATEST_LINE_BY_MEMBER_SQL

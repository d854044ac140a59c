"""The latest commit per member key, maintained while line states stream in.

State rows may arrive months late; none is dropped, because there is no
watermark -- a late commit simply competes with what the key holds.  The
per-key state is a keyed table: each micro-batch is reduced to its best row per
key and merged into the table's newest version (see
:mod:`commitwatch.plans.upsert`).  Merging is idempotent, so when a restarted
query replays its last uncommitted micro-batch the table does not change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from commitwatch.config import AuditConfig, DEFAULT_CONFIG
from commitwatch.operators import first_per_key
from commitwatch.plans.ledger import (
    committed_current_lines,
    committed_invoices,
    invoice_elements,
    invoice_rows,
    keyed,
    latest_lines,
    legacy_rows,
    line_order,
)
from commitwatch.plans.upsert import merge_latest
from commitwatch.schemas import LEDGER_COLUMNS, LINE_SCHEMA
from commitwatch.sources import Sources
from commitwatch.sources.versioned import latest_version, new_version
from commitwatch.streaming.sinks import checkpointed


def current_member_rows(src: Sources, states: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ledger rows (member key) of the current system for streaming state rows."""
    lines, decisions = committed_current_lines(src, config)
    lines = checkpointed(lines.join(decisions, "decision_id"))
    committed = (states.where(F.col("name") == F.lit(config.line_committed_state))
                 .select(F.col("student_term_line_item_id").alias("line_id"),
                         F.col("set_on").alias("commit_date")))
    rows = committed.join(lines, "line_id").select(F.lit("current").alias("source"), *LEDGER_COLUMNS[1:])
    return keyed(rows, "member")


def seed_rows(src: Sources, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Invoice and legacy ledger rows, which count from the start of the stream."""
    invoice = invoice_rows(invoice_elements(src), committed_invoices(src, config), config, [])
    return invoice.unionByName(legacy_rows(src, config))


def maintain_latest_commits(spark: SparkSession, src: Sources, states: DataFrame, table_dir: str,
                            checkpoint_dir: str, config: AuditConfig = DEFAULT_CONFIG,
                            available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps ``table_dir`` equal to the latest line per member key.

    The table is seeded with the invoice and legacy rows before the first
    micro-batch (unless it already has a version, i.e. on restart).
    """
    if latest_version(spark, table_dir) is None:
        latest_lines(seed_rows(src, config), "member").write.parquet(new_version(table_dir))

    def merge(batch: DataFrame, batch_id: int) -> None:
        """Fold one micro-batch into a new version of the keyed table."""
        best = first_per_key(batch, "key", line_order())
        table = batch.sparkSession.read.schema(LINE_SCHEMA).parquet(latest_version(spark, table_dir))
        merge_latest(table, best).write.parquet(new_version(table_dir))

    writer = (current_member_rows(src, states, config).writeStream
              .foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
              .queryName("latest_commits_by_member"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_latest_commits(spark: SparkSession, table_dir: str) -> DataFrame:
    """The maintained table's newest complete version."""
    return spark.read.schema(LINE_SCHEMA).parquet(latest_version(spark, table_dir))

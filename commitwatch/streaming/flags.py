"""Late and unmatched funding flags, judged as flags arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from commitwatch.config import AuditConfig, DEFAULT_CONFIG
from commitwatch.plans.flags import active_flags, judge_flags
from commitwatch.plans.ledger import compact_ledger, latest_lines
from commitwatch.schemas import FLAG_COLUMNS
from commitwatch.sources import Sources
from commitwatch.streaming.sinks import append_to_parquet, checkpointed


def flag_outcome_stream(src: Sources, flags: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Streaming flags judged against the (static) latest line per member key.

    Rows are the reported flags with ``outcome`` 'late' or 'unmatched'; on-time
    flags are not emitted.  Each arriving flag is judged on its own, so no state
    is kept between micro-batches.
    """
    latest = checkpointed(latest_lines(compact_ledger(src, config), "member"))
    verdicts = judge_flags(active_flags(src.with_table("funding_flags", flags), config), latest)
    return (verdicts.where(F.col("verdict").isin("late", "unmatched"))
            .select(*FLAG_COLUMNS, F.col("verdict").alias("outcome")))


def run_flag_outcome_stream(src: Sources, flags: DataFrame, output_dir: str, checkpoint_dir: str,
                            config: AuditConfig = DEFAULT_CONFIG, available_now: bool = True) -> StreamingQuery:
    """Start the flag stream, appending reported flags to ``output_dir``."""
    return append_to_parquet(flag_outcome_stream(src, flags, config), output_dir, checkpoint_dir,
                             available_now, "late_funding_flags")

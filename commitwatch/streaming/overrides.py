"""Late overrides, reported as overrides arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from commitwatch.config import AuditConfig, DEFAULT_CONFIG
from commitwatch.operators import expand_copies
from commitwatch.plans.ledger import compact_ledger, latest_lines
from commitwatch.plans.overrides import (
    accepted_keys,
    employer_names_by_student,
    judge_overrides,
    key_lookup,
    logged_overrides,
    member_employers,
    with_employers,
)
from commitwatch.schemas import OVERRIDE_COLUMNS
from commitwatch.sources import Sources
from commitwatch.streaming.sinks import append_to_parquet, checkpointed


def late_override_stream(src: Sources, overrides: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Streaming overrides, enriched and judged exactly as the batch audit does.

    The employer lookup and the lookup by key (accepted keys, latest lines) are
    static and checkpointed once; every micro-batch only joins to them.
    """
    names = checkpointed(employer_names_by_student(member_employers(src, config)))
    lookup = checkpointed(key_lookup(accepted_keys(src), latest_lines(compact_ledger(src, config), "student")))
    rows = logged_overrides(src.with_table("eligibility_overrides", overrides), config)
    judged = with_employers(judge_overrides(rows, lookup, config), names)
    late = judged.where(F.col("verdict") == "late").select(*OVERRIDE_COLUMNS, "n_copies")
    return expand_copies(late, "n_copies", spread=True)


def run_late_override_stream(src: Sources, overrides: DataFrame, output_dir: str, checkpoint_dir: str,
                             config: AuditConfig = DEFAULT_CONFIG, available_now: bool = True) -> StreamingQuery:
    """Start the override stream, appending reported rows to ``output_dir``."""
    return append_to_parquet(late_override_stream(src, overrides, config), output_dir, checkpoint_dir,
                             available_now, "late_overrides")

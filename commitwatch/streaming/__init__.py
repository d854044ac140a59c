"""Structured Streaming versions of the audits.

An arriving table (overrides, flags or line states) is read as a stream; every
other table is static.  Static sides are computed once and checkpointed, then
joined to each micro-batch (stream-static joins).  Outputs go to exactly-once
sinks: Parquet file sinks for the reports, and a versioned keyed table for the
maintained latest commits.  A query restarted from its checkpoint resumes
without losing or repeating rows.
"""

from commitwatch.streaming.flags import flag_outcome_stream, run_flag_outcome_stream
from commitwatch.streaming.latest import maintain_latest_commits
from commitwatch.streaming.overrides import late_override_stream, run_late_override_stream

__all__ = [
    "flag_outcome_stream", "late_override_stream", "maintain_latest_commits",
    "run_flag_outcome_stream", "run_late_override_stream",
]

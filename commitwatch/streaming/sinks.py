"""Shared helpers for the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from commitwatch.session import scratch_root


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise a static side once, so micro-batches do not recompute its plan."""
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)


def append_to_parquet(stream: DataFrame, output_dir: str, checkpoint_dir: str,
                      available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder with exactly-once file-sink semantics.

    With ``available_now`` the query processes everything that has arrived, in
    as many micro-batches as the source allows, and then stops.
    """
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", output_dir))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()

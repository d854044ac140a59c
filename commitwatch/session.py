"""Session settings the audit relies on, and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that keep the plans skew-tolerant and the report formats stable.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "commitwatch",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the audit's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def cluster_conf(input_bytes: int, partition_bytes: int = 256 << 20, cores: int = 0,
                 max_partitions: int = 65536) -> dict[str, str]:
    """Shuffle and scan settings sized for ``input_bytes`` of source data.

    The initial shuffle partition count gives about ``partition_bytes`` of input
    per partition (at least two per core), capped at ``max_partitions``: the
    shuffle block count grows with map tasks times reduce partitions, and after
    column pruning, filters and partial aggregation the shuffled volume is far
    below the input size.  AQE then coalesces partitions that turn out small and
    splits skewed ones.
    """
    partitions = min(max(-(-input_bytes // partition_bytes), 2 * cores, 8), max(max_partitions, 2 * cores))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(min(partition_bytes, 512 << 20)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(min(partition_bytes, 256 << 20)),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
    }


def scratch_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and intermediate tables.

    This is the session's checkpoint directory (``spark.checkpoint.dir``).  On a
    cluster it must be set to a folder every executor can reach.  In local mode,
    where the machine's own disk is the shared folder, a fresh temporary folder is
    set when none is configured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="commitwatch-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder under the scratch root for one run."""
    return f"{scratch_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"

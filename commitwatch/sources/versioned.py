"""Publishing outputs as immutable versions.

Every write goes into a new version folder ``{base}/v-{UTC time}-{random}``.
Spark's commit protocol writes ``_SUCCESS`` into the folder only after every task
has committed, so a version without it is incomplete and readers skip it.
Readers take the newest complete version; publishing a new one therefore
replaces the previous output atomically, and nothing is ever overwritten or
deleted.  Older versions stay until the owner of ``base`` removes them.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import SparkSession

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def new_version(base: str, label: str = "v") -> str:
    """Path of a fresh version folder under ``base``; names sort by creation time."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base.rstrip('/')}/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def is_complete(spark: SparkSession, version: str) -> bool:
    """True once the version's write has committed (its ``_SUCCESS`` marker exists)."""
    fs, path = _fs(spark, version)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, SUCCESS)
    return bool(fs.exists(marker))


def complete_versions(spark: SparkSession, base: str, label: str = "v") -> list[str]:
    """Complete version folders under ``base``, oldest first."""
    fs, path = _fs(spark, base)
    if not fs.exists(path):
        return []
    names = sorted(status.getPath().getName() for status in fs.listStatus(path)
                   if status.isDirectory() and status.getPath().getName().startswith(label + "-"))
    versions = [f"{base.rstrip('/')}/{name}" for name in names]
    return [v for v in versions if is_complete(spark, v)]


def latest_version(spark: SparkSession, base: str, label: str = "v") -> str | None:
    """The newest complete version under ``base``, or None."""
    versions = complete_versions(spark, base, label)
    return versions[-1] if versions else None

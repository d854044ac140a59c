"""Command line and session sizing."""

import json

from commitwatch.cli import parser, run
from commitwatch.session import cluster_conf


def test_audit_command(spark, sf001, scratch, capsys):
    args = parser().parse_args(["audit", "--root", sf001, "--out", scratch])
    result = run(args, spark)
    assert set(result["reports"]) == {"late_funding_flags", "unmatched_funding_flags", "late_overrides"}
    json.dumps(result)


def test_cluster_conf_scales_partitions():
    small = cluster_conf(1 << 30)
    medium = cluster_conf(1 << 40, cores=800)
    large = cluster_conf(100 << 40, cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 8
    assert int(medium["spark.sql.shuffle.partitions"]) == (1 << 40) // (256 << 20)
    assert int(large["spark.sql.shuffle.partitions"]) == 65536

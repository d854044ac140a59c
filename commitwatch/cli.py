"""Command line: run the audit jobs against a folder of source tables.

    python -m commitwatch audit --root /data/payments --out /reports/2025-01-31
    python -m commitwatch late-overrides --root /data/payments --allowlist /data/allowlist.csv --out /reports/x
    python -m commitwatch refresh-ledger --root /data/payments --out /tables
    python -m commitwatch upsert --root /data/payments --state /tables/latest_by_member

Each command prints one JSON line describing what it wrote.  The session comes
from ``spark-submit`` (or ``--master`` for a local run); on a cluster set
``spark.checkpoint.dir`` to a shared folder.
"""

from __future__ import annotations

import argparse
import json
import sys

from commitwatch.session import build_session


def parser() -> argparse.ArgumentParser:
    """The command-line grammar: one subcommand per job."""
    p = argparse.ArgumentParser(prog="commitwatch", description=__doc__.split("\n\n")[0])
    p.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from spark-submit")
    sub = p.add_subparsers(dest="command", required=True)
    audit = sub.add_parser("audit", help="both audits: three CSV reports and their sizes")
    audit.add_argument("--root", required=True)
    audit.add_argument("--out", required=True)
    late = sub.add_parser("late-overrides", help="late override report with the allowlist read from CSV")
    late.add_argument("--root", required=True)
    late.add_argument("--allowlist", required=True)
    late.add_argument("--out", required=True)
    late.add_argument("--single-file", action="store_true", help="write the report as one file")
    refresh = sub.add_parser("refresh-ledger", help="publish the latest line per student and member key")
    refresh.add_argument("--root", required=True)
    refresh.add_argument("--out", required=True)
    upsert = sub.add_parser("upsert", help="merge ledger rows month by month into the latest-by-member table")
    upsert.add_argument("--root", required=True)
    upsert.add_argument("--state", required=True)
    return p


def run(args: argparse.Namespace, spark) -> dict:
    """Run the chosen job on ``spark``; returns a JSON-ready summary of what it wrote."""
    from commitwatch.plans import jobs, upsert

    if args.command == "audit":
        rows = jobs.audit_run(spark, args.root, out_dir=args.out).collect()
        return {"reports": {r.report: r.n_rows for r in rows}, "out": args.out}
    if args.command == "late-overrides":
        _, path, n = jobs.late_override_audit_job(spark, args.root, args.allowlist, args.out,
                                                  single_file=args.single_file)
        return {"late_overrides": n, "path": path}
    if args.command == "refresh-ledger":
        df = jobs.ledger_refresh(spark, args.root, out_dir=args.out)
        return {"tables": {r.key_kind: r["count"] for r in df.groupBy("key_kind").count().collect()},
                "out": args.out}
    df = upsert.latest_commit_upsert(spark, args.root, state_dir=args.state)
    return {"keys": df.count(), "state": args.state}


def main(argv: list[str] | None = None) -> int:
    """Parse ``argv``, run the job in a new session and print its summary."""
    args = parser().parse_args(argv)
    spark = build_session(args.master)
    try:
        print(json.dumps(run(args, spark)))
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())

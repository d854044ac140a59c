"""End-to-end audit jobs: read the sources once, judge, write the CSV reports.

Outputs go to a caller-given folder (``out_dir``) or, when none is given, to a
fresh folder under the session's checkpoint directory.  Each report or table is
published as a new version (:mod:`commitwatch.sources.versioned`), so a rerun
replaces what readers see without overwriting or deleting anything.

Intermediates that feed several outputs (the compact ledger, the judged rows)
are cut from their lineage with a reliable ``checkpoint()`` in the shared
checkpoint folder: they are computed once, and a lost executor does not force
the whole plan to be recomputed.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from commitwatch.config import AuditConfig, DEFAULT_CONFIG
from commitwatch.operators import expand_copies, explode_chunks, split_copies
from commitwatch.plans.flags import (
    ACTIVE_FLAGS_CTE,
    FLAG_CTES,
    FLAG_VERDICTS_CTE,
    LATE_FUNDING_FLAGS_SQL,
    active_flags,
    flag_verdicts_of,
    flags_with_verdict,
    judge_flags,
)
from commitwatch.plans.ledger import LEDGER_CTES, compact_ledger, latest_lines
from commitwatch.plans.overrides import (
    ENRICHED_CTE,
    LATE_OVERRIDES_SQL,
    MEMBER_EMPLOYERS_CTE,
    VERDICTS_CTE,
    accepted_keys,
    employer_names_by_student,
    judge_overrides,
    key_lookup,
    logged_overrides,
    member_employers,
    with_employers,
)
from commitwatch.schemas import (
    FLAG_COLUMNS,
    FLAG_HEADER,
    FLAG_SCHEMA,
    LINE_COLUMNS,
    LINE_SCHEMA,
    OVERRIDE_COLUMNS,
    OVERRIDE_HEADER,
    OVERRIDE_SCHEMA,
)
from commitwatch.session import new_run_dir, scratch_root
from commitwatch.sources import Sources
from commitwatch.sources.csv import read_allowlist_csv, read_report_csv, write_report_csv
from commitwatch.sources.versioned import latest_version, new_version

log = logging.getLogger(__name__)

# Copies of a row that are sorted as one; small, so that the tasks of a sorted report get
# about equally many report rows.
_SORTED_CHUNK = 32


def _out(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    return out_dir.rstrip("/") if out_dir else new_run_dir(spark, purpose)


def _cut(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there."""
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_counted(df: DataFrame, base: str, header: list[str], name: str,
                  single_file: bool = False) -> tuple[str, int]:
    """Publish ``df`` as a new CSV report version under ``base``; return its path and row count.

    The count is observed while the report is written, so it costs no second pass.
    """
    observation = Observation(name)
    path = new_version(base)
    write_report_csv(df.observe(observation, F.count(F.lit(1)).alias("n")), path, header, single_file)
    return path, int(observation.get["n"])


def sorted_flag_report(verdicts: DataFrame, verdict: str) -> DataFrame:
    """Flags of one verdict in a fixed order, so a rerun writes byte-equal files."""
    return flags_with_verdict(verdicts, verdict).orderBy(*[F.col(c).asc_nulls_last() for c in FLAG_COLUMNS])


def late_override_rows(src: Sources, keys: DataFrame, ledger: DataFrame, config: AuditConfig) -> DataFrame:
    """Late overrides with employer names, computed once; ``n_copies`` report rows each."""
    lookup = _cut(key_lookup(keys, latest_lines(ledger, "student")))
    late = judge_overrides(logged_overrides(src, config), lookup, config).where("verdict = 'late'")
    return _cut(with_employers(late, employer_names_by_student(member_employers(src, config))))


def sorted_override_report(late: DataFrame, file_rows: int = 1 << 20) -> DataFrame:
    """Report of late override rows, newest override first (NULL creation times last).

    Copies stay folded during the sort, in chunks of up to ``_SORTED_CHUNK``, and the
    chunk index is the last sort key, so the copies of a heavily repeated row spread
    over tasks.  The number of tasks follows from the number of report rows, about
    ``file_rows`` each; Spark would size them by the folded rows.
    """
    total = late.agg(F.sum("n_copies")).first()[0] or 0
    order = [F.col("override_created_at").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in OVERRIDE_COLUMNS],
             F.col("_chunk")]
    chunks = split_copies(late.select(*OVERRIDE_COLUMNS, "override_created_at", "n_copies"), "n_copies", _SORTED_CHUNK)
    ordered = chunks.repartitionByRange(max(1, -(-total // file_rows)), *order).sortWithinPartitions(*order)
    return explode_chunks(ordered).select(*OVERRIDE_COLUMNS)


def run_audits(src: Sources, out_dir: str, config: AuditConfig = DEFAULT_CONFIG,
               keys: DataFrame | None = None) -> dict[str, tuple[str, int]]:
    """Run both audits over one snapshot ``src`` and write the three reports.

    The compact ledger is built once and shared by both audits.  Returns, per
    report, the published version path and its row count.
    """
    ledger = _cut(compact_ledger(src, config))
    flags = _cut(judge_flags(active_flags(src, config), _cut(latest_lines(ledger, "member"))))
    late = late_override_rows(src, keys if keys is not None else accepted_keys(src), ledger, config)
    out = {
        "late_funding_flags": write_counted(sorted_flag_report(flags, "late"),
                                            f"{out_dir}/late_funding_flags", FLAG_HEADER, "late_flags"),
        "unmatched_funding_flags": write_counted(sorted_flag_report(flags, "unmatched"),
                                                 f"{out_dir}/unmatched_funding_flags", FLAG_HEADER,
                                                 "unmatched_flags"),
        "late_overrides": write_counted(sorted_override_report(late), f"{out_dir}/late_overrides",
                                        OVERRIDE_HEADER, "late_overrides"),
    }
    for report, (path, n) in out.items():
        log.info("%s: %d rows written to %s", report, n, path)
    return out


def audit_run(spark: SparkSession, root: str, out_dir: str | None = None,
              config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Entry point: both audits over one read of every source; returns each report's size."""
    written = run_audits(Sources(spark, root), _out(spark, out_dir, "audit-run"), config)
    rows = [(report, n) for report, (_, n) in written.items()]
    return spark.createDataFrame(rows, "report STRING, n_rows BIGINT")


def late_override_audit_job(spark: SparkSession, root: str, allowlist_path: str,
                            out_dir: str | None = None, config: AuditConfig = DEFAULT_CONFIG,
                            single_file: bool = False) -> tuple[DataFrame, str, int]:
    """Flagship job: find reportable late overrides and write them as a sorted CSV report.

    The allowlist is read from its CSV file.  Returns the report rows (read from a
    checkpoint, so they are not recomputed), the report path and the row count.
    """
    src = Sources(spark, root)
    late = late_override_rows(src, read_allowlist_csv(spark, allowlist_path), compact_ledger(src, config), config)
    path, n = write_counted(sorted_override_report(late), f"{_out(spark, out_dir, 'late-overrides')}/late_overrides",
                            OVERRIDE_HEADER, "late_overrides", single_file)
    log.info("late overrides: %d rows written to %s", n, path)
    return expand_copies(late.select(*OVERRIDE_COLUMNS, "n_copies"), "n_copies", spread=True), path, n


def funding_flag_audit(spark: SparkSession, root: str, out_dir: str | None = None,
                       config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Split active flags into late and unmatched, write both reports, count the late ones.

    Returns the reported rows with ``outcome`` 'late' or 'unmatched'.
    """
    src = Sources(spark, root)
    base = _out(spark, out_dir, "flag-audit")
    verdicts = _cut(flag_verdicts_of(src, config))
    _, n_late = write_counted(sorted_flag_report(verdicts, "late"), f"{base}/late_funding_flags",
                              FLAG_HEADER, "late_flags")
    write_counted(sorted_flag_report(verdicts, "unmatched"), f"{base}/unmatched_funding_flags",
                  FLAG_HEADER, "unmatched_flags")
    log.info("late funding flags: %d", n_late)
    return (verdicts.where(F.col("verdict").isin("late", "unmatched"))
            .select(*FLAG_COLUMNS, F.col("verdict").alias("outcome")))


def ledger_refresh(spark: SparkSession, root: str, out_dir: str | None = None,
                   config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rebuild the ledger and publish the latest line per student key and per member key.

    Each table is written as a new Parquet version and becomes visible only when
    its write has committed.  Returns the published rows with ``key_kind``.
    """
    base = _out(spark, out_dir, "ledger-refresh")
    ledger = _cut(compact_ledger(Sources(spark, root), config))
    parts = []
    for kind in ("student", "member"):
        table = f"{base}/latest_line_by_{kind}"
        latest_lines(ledger, kind).write.mode("errorifexists").parquet(new_version(table))
        published = spark.read.schema(LINE_SCHEMA).parquet(latest_version(spark, table))
        parts.append(published.select(F.lit(kind).alias("key_kind"), *LINE_COLUMNS))
    return parts[0].unionByName(parts[1])


def flag_report_csv_roundtrip(spark: SparkSession, root: str, out_dir: str | None = None,
                              config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write the late funding flag report as CSV and read it back with the report schema."""
    src = Sources(spark, root)
    path, _ = write_counted(sorted_flag_report(flag_verdicts_of(src, config), "late"),
                            f"{_out(spark, out_dir, 'flag-report')}/late_funding_flags", FLAG_HEADER, "late_flags")
    return read_report_csv(spark, path, FLAG_SCHEMA)


def override_report_csv_roundtrip(spark: SparkSession, root: str, out_dir: str | None = None,
                                  config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write the late override report as CSV and read it back with the report schema."""
    src = Sources(spark, root)
    late = late_override_rows(src, accepted_keys(src), compact_ledger(src, config), config)
    path, _ = write_counted(sorted_override_report(late),
                            f"{_out(spark, out_dir, 'override-report')}/late_overrides", OVERRIDE_HEADER,
                            "late_overrides")
    return read_report_csv(spark, path, OVERRIDE_SCHEMA)


# ---- expected-result SQL (DuckDB) -------------------------------------------------------------

_ALL_CTES = ",".join([LEDGER_CTES, ACTIVE_FLAGS_CTE, FLAG_VERDICTS_CTE, MEMBER_EMPLOYERS_CTE,
                      ENRICHED_CTE, VERDICTS_CTE])

AUDIT_RUN_SQL = f"""
WITH {_ALL_CTES}
SELECT 'late_funding_flags' AS report, count(*) AS n_rows FROM funding_flag_verdicts WHERE verdict = 'late'
UNION ALL
SELECT 'unmatched_funding_flags', count(*) FROM funding_flag_verdicts WHERE verdict = 'unmatched'
UNION ALL
SELECT 'late_overrides', count(*) FROM judged WHERE verdict = 'late'
"""

FUNDING_FLAG_AUDIT_SQL = (
    f"WITH {FLAG_CTES} SELECT key, created_at, ap_name, approved_amount, description, link, "
    "verdict AS outcome FROM funding_flag_verdicts WHERE verdict IN ('late', 'unmatched')")

LEDGER_REFRESH_SQL = f"""
WITH {LEDGER_CTES}
SELECT 'student' AS key_kind, * FROM latest_line_by_student
UNION ALL
SELECT 'member', * FROM latest_line_by_member
"""

FLAG_REPORT_CSV_ROUNDTRIP_SQL = f"""
SELECT nullif(key, '') AS key, created_at, nullif(ap_name, '') AS ap_name, approved_amount,
       nullif(description, '') AS description, nullif(link, '') AS link
FROM ({LATE_FUNDING_FLAGS_SQL}) r
"""

OVERRIDE_REPORT_CSV_ROUNDTRIP_SQL = f"""
SELECT nullif(key, '') AS key, updated_at, nullif(override_logged_by, '') AS override_logged_by,
       nullif(ap_name, '') AS ap_name, nullif(reason, '') AS reason, tuition_eligible,
       nullif(student_external_id, '') AS student_external_id, nullif(term_code, '') AS term_code,
       nullif(comment, '') AS comment, nullif(mp_search_url, '') AS mp_search_url,
       nullif(ep_name, '') AS ep_name
FROM ({LATE_OVERRIDES_SQL}) r
"""

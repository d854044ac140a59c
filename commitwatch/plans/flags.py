"""The funding-flag audit.

An active flag is judged against the latest committed line of its term and
member key: created strictly after that commit means late; no committed line
means unmatched; otherwise it is on time.  Only the latest commit counts, so a
flag between two commits of its key is on time.  Neither the allowlist nor the
no-op rule applies to flags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitwatch.config import AuditConfig, DEFAULT_CONFIG
from commitwatch.functions import cents_to_units, composite_key, member_link, strictly_after
from commitwatch.plans.ledger import LEDGER_CTES, compact_ledger, latest_lines
from commitwatch.schemas import FLAG_COLUMNS
from commitwatch.sources import Sources


def active_flags(src: Sources, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Undeleted flags of known schools, with key, school name, amount in units and link.

    Also carries the flag's ``id`` and its school's ``ap_id``, for breakdowns and follow-ups.
    """
    flags = src["funding_flags"].where(F.col("deleted_at").isNull())
    partners = src["partners"].select(F.col("id").alias("academic_partner_id"),
                                      F.col("name").alias("ap_name"))
    return flags.join(partners, "academic_partner_id").select(
        composite_key(F.col("term_code"), F.col("member_uuid")).alias("key"),
        "created_at", "ap_name",
        cents_to_units(F.col("approved_amount")).alias("approved_amount"),
        "description",
        member_link(F.col("member_uuid"), config).alias("link"),
        F.col("academic_partner_id").alias("ap_id"), "id")


def judge_flags(flags: DataFrame, latest_by_member: DataFrame) -> DataFrame:
    """Every flag with ``verdict`` (late, on_time, unmatched) and the commit it was judged against.

    One left join on the key serves all three outcomes, so the late and unmatched
    reports come from a single probe of the latest-line table.  The flags' own
    columns are passed through.
    """
    latest = latest_by_member.select("key", F.col("commit_date"), F.lit(True).alias("_matched"))
    joined = flags.join(latest, "key", "left")
    verdict = (F.when(F.col("_matched").isNull(), F.lit("unmatched"))
               .when(strictly_after(F.col("created_at"), F.col("commit_date")), F.lit("late"))
               .otherwise(F.lit("on_time")))
    return joined.select(*flags.columns, verdict.alias("verdict"), "commit_date")


def flag_verdicts_of(src: Sources, config: AuditConfig = DEFAULT_CONFIG,
                     ledger: DataFrame | None = None) -> DataFrame:
    """Judged active flags of a snapshot; ``ledger`` lets jobs share one compact ledger.

    The latest lines are rebalanced, which puts a plain shuffle on both sides of the
    join, so that Spark can split a hot key; it does not split a join that reads a window.
    """
    if ledger is None:
        ledger = compact_ledger(src, config)
    return judge_flags(active_flags(src, config), latest_lines(ledger, "member").hint("rebalance"))


def flags_with_verdict(verdicts: DataFrame, verdict: str) -> DataFrame:
    """Report rows (flag columns only) of one verdict."""
    return verdicts.where(F.col("verdict") == F.lit(verdict)).select(*FLAG_COLUMNS)


# ---- queries over a folder of source tables -------------------------------------------

def active_funding_flags(spark: SparkSession, root: str) -> DataFrame:
    """Undeleted funding flags with school name, amount in currency units and member link."""
    return active_flags(Sources(spark, root)).select(*FLAG_COLUMNS)


def funding_flag_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every active funding flag with its verdict and the commit it was judged against."""
    return flag_verdicts_of(Sources(spark, root)).select(*FLAG_COLUMNS, "verdict", "commit_date")


def late_funding_flags(spark: SparkSession, root: str) -> DataFrame:
    """Active flags created after the latest commit of their term and member key."""
    return flags_with_verdict(flag_verdicts_of(Sources(spark, root)), "late")


def unmatched_funding_flags(spark: SparkSession, root: str) -> DataFrame:
    """Active flags whose term and member key has no committed line in any system."""
    return flags_with_verdict(flag_verdicts_of(Sources(spark, root)), "unmatched")


# ---- expected-result SQL (DuckDB) -------------------------------------------------------------

_FLAG_SELECT = "key, created_at, ap_name, approved_amount, description, link"

ACTIVE_FLAGS_CTE = """
active_funding_flags AS (
    SELECT f.term_code || '_' || f.member_uuid AS key, f.created_at, p.name AS ap_name,
           CAST(f.approved_amount * 0.01 AS DECIMAL(21,2)) AS approved_amount, f.description,
           'https://example.com/payments/' || f.member_uuid AS link,
           f.academic_partner_id AS ap_id, f.id
    FROM funding_flags f JOIN partners p ON p.id = f.academic_partner_id
    WHERE f.deleted_at IS NULL
)"""

FLAG_VERDICTS_CTE = """
funding_flag_verdicts AS (
    SELECT a.key, a.created_at, a.ap_name, a.approved_amount, a.description, a.link,
           CASE WHEN m.key IS NULL THEN 'unmatched'
                WHEN a.created_at > m.commit_date THEN 'late'
                ELSE 'on_time' END AS verdict,
           m.commit_date, a.ap_id, a.id
    FROM active_funding_flags a LEFT JOIN latest_line_by_member m ON m.key = a.key
)"""

FLAG_CTES = ",".join([LEDGER_CTES, ACTIVE_FLAGS_CTE, FLAG_VERDICTS_CTE])

ACTIVE_FUNDING_FLAGS_SQL = f"WITH {ACTIVE_FLAGS_CTE} SELECT {_FLAG_SELECT} FROM active_funding_flags"
FUNDING_FLAG_VERDICTS_SQL = (f"WITH {FLAG_CTES} SELECT {_FLAG_SELECT}, verdict, commit_date "
                             "FROM funding_flag_verdicts")
LATE_FUNDING_FLAGS_SQL = (f"WITH {FLAG_CTES} SELECT {_FLAG_SELECT} FROM funding_flag_verdicts "
                          "WHERE verdict = 'late'")
UNMATCHED_FUNDING_FLAGS_SQL = (f"WITH {FLAG_CTES} SELECT {_FLAG_SELECT} FROM funding_flag_verdicts "
                               "WHERE verdict = 'unmatched'")

"""Sizes of the two late reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitwatch.config import AuditConfig, DEFAULT_CONFIG
from commitwatch.plans.flags import ACTIVE_FLAGS_CTE, FLAG_VERDICTS_CTE, flag_verdicts_of
from commitwatch.plans.ledger import LEDGER_CTES, compact_ledger
from commitwatch.plans.overrides import ENRICHED_CTE, MEMBER_EMPLOYERS_CTE, VERDICTS_CTE, judged_of
from commitwatch.sources import Sources


def late_counts(flag_verdicts: DataFrame, override_judged: DataFrame) -> DataFrame:
    """Two rows: the number of late flags and of late override rows, repeats counted.

    Override rows are counted from the compact form (summing copy counts), so the
    fan-out is never materialised just to be counted.
    """
    flags = flag_verdicts.where("verdict = 'late'").agg(F.count(F.lit(1)).alias("n_rows"))
    overrides = override_judged.where("verdict = 'late'").agg(
        F.coalesce(F.sum("n_copies"), F.lit(0)).cast("long").alias("n_rows"))
    return (flags.select(F.lit("late_funding_flags").alias("report"), "n_rows")
            .unionByName(overrides.select(F.lit("late_overrides").alias("report"), "n_rows")))


def audit_summary(spark: SparkSession, root: str, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Row counts of the late funding flag report and the late override report."""
    src = Sources(spark, root)
    ledger = compact_ledger(src, config)
    return late_counts(flag_verdicts_of(src, config, ledger), judged_of(src, config, ledger))


AUDIT_SUMMARY_SQL = f"""
WITH {",".join([LEDGER_CTES, ACTIVE_FLAGS_CTE, FLAG_VERDICTS_CTE, MEMBER_EMPLOYERS_CTE, ENRICHED_CTE, VERDICTS_CTE])}
SELECT 'late_funding_flags' AS report, count(*) AS n_rows FROM funding_flag_verdicts WHERE verdict = 'late'
UNION ALL
SELECT 'late_overrides', count(*) FROM judged WHERE verdict = 'late'
"""

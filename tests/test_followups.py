"""Follow-up queries, on small made-up snapshots worked out by hand."""

from pyspark.sql import functions as F

from commitwatch.plans.followups import around, exact_medians, lags, late_changes
from commitwatch.plans.overrides import override_verdicts
from tests.builders import BASE, day, make_sources


def test_late_adjustments_that_are_new_or_cleared(spark):
    # T1_A was late and got a newer commit since; T1_B turned late; T1_C is late both times
    lines = [(i, "T1", s, f"u-{s}", 1, i, None, "Committed", day(1)) for i, s in enumerate("ABC", 1)]
    states = [(1, "Committed", day(10)), (1, "Committed", day(60)), (2, "Committed", day(10)), (3, "Committed", day(10))]
    logged = {"A": 20, "B": 55, "C": 20}
    src = make_sources(
        spark, student_term_lines=lines, line_states=states, payment_decisions=[(i, "Ineligible", None) for i in (1, 2, 3)],
        partners=[(1, "School A")], staff=[(1, "Lee")],
        eligibility_overrides=[(i, "T1", s, 1, 1, "other", True, "n", day(2), day(n))
                               for i, (s, n) in enumerate(logged.items(), 1)] * 2)
    rows = {(r.kind, r.id, r.change, r.key, r.logged_at) for r in late_changes(src, F.lit(day(50))).collect()}
    assert rows == {("override", 1, "cleared", "T1_A", day(20)), ("override", 2, "new", "T1_B", day(55))}


def test_neighbouring_commits(spark):
    at = [0, 0.25, 0.5, 3, 3, 9]
    commits = spark.createDataFrame([("k", day(x)) for x in at] + [("k", None), ("other", day(4))],
                                    "key STRING, commit_date TIMESTAMP")
    points = [-1, 0, 0.25, 0.3, 1, 3, 3.5, 9, 10]
    found = around(spark.createDataFrame([("k", day(x)) for x in points], "key STRING, at TIMESTAMP"), commits)
    got = {(r.at - BASE).total_seconds() / 86400: (r.commit_before, r.commit_after) for r in found.collect()}
    assert got == {x: (day(max((c for c in at if c < x), default=None)),
                       day(min((c for c in at if c >= x), default=None))) for x in points}


def test_exact_medians(spark):
    groups = {"one": [4.5], "even": [1.0, 1.5, 7.0, 9.0], "close": [2.1, 2.2, 2.3, 2.4], "odd": [1.0, 1.0, 5.5, 6.0, 6.0]}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g STRING, v DOUBLE")
    got = {r.g: r.median for r in exact_medians(rows, ["g"], "v").collect()}
    assert got == {"one": 4.5, "even": 4.25, "close": 2.25, "odd": 5.5}


def test_a_hot_key_is_split_in_the_verdict_join(spark, scratch):
    low = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
           "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.files.maxPartitionBytes": "64k",
           "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k"}
    before = {k: spark.conf.get(k, None) for k in low}
    src = make_sources(
        spark, partners=[(1, "School A")], staff=[(1, "Lee")], payment_decisions=[(1, "Ineligible", None)],
        student_term_lines=[(i, "T1", f"S{i}", f"u-{i}", 1, 1, None, "Committed", day(1)) for i in range(200)],
        line_states=[(i, "Committed", day(10)) for i in range(200)])
    src = src.with_table("eligibility_overrides", spark.range(0, 40000, 1, 8).selectExpr(
        "id", "'T1' AS term_code", "IF(id % 10 < 8, 'S1', concat('S', id % 200)) AS student_external_id",
        "1L AS academic_partner_id", "1L AS actor_id", "'other' AS reason", "true AS tuition_eligible",
        "md5(string(id)) AS comment", "TIMESTAMP'2024-02-01' AS created_at", "TIMESTAMP'2024-02-01' AS updated_at"))
    for name in ("partners", "employers", "staff", "student_term_lines", "line_states", "payment_decisions",
                 "student_lines", "invoices", "legacy_lines", "eligibility_overrides", "funding_flags", "allowlist"):
        src[name].write.parquet(f"{scratch}/{name}.parquet")
    try:
        for k, v in low.items():
            spark.conf.set(k, v)
        judged = override_verdicts(spark, scratch)
        assert len(judged.collect()) == 40000
        assert "skew=true" in judged._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_months_of_the_lag_report_are_utc_in_every_session(spark):
    # logged on 31 January in New York, but on 1 February in UTC
    late = spark.sql("""SELECT 'flag' AS kind, 1L AS ap_id, 'School A' AS ap_name, id, timestamp_micros(logged) AS logged_at,
                               timestamp_micros(logged - 43200000000) AS commit_date
                        FROM VALUES (1, 1706756400000000), (2, 1706842800000000) AS t(id, logged)""")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", name)
            row, = lags(late).collect()
            assert (str(row.month), row.n_late, row.median_days) == ("2024-02-01", 2, 0.5)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)

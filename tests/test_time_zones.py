"""Results that render or bucket instants are in UTC whatever the session time zone is."""

from vitreo.plans import cohort_reports as cr
from vitreo.plans import intake_jobs as ij
from vitreo.plans import stream_jobs as stj


def test_results_do_not_depend_on_session_time_zone(spark, sf0001):
    queries = [cr.exam_profile, cr.late_arrivals_by_month, stj.exam_daily_arrivals, stj.submission_daily_stats,
               ij.submission_intake]
    old = spark.conf.get("spark.sql.session.timeZone")
    results = {}
    try:
        for tz in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results[tz] = [sorted(map(str, map(tuple, q(spark, sf0001).collect()))) for q in queries]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert results["UTC"] == results["America/New_York"] == results["Asia/Kolkata"]

import pytest

from tests.compare import assert_same_rows
from wattline.plans import anomaly_jobs as jobs

CASES = [
    ("hourly_baseline", jobs.hourly_baseline, jobs.HOURLY_BASELINE_SQL),
    ("reading_zscores", jobs.reading_zscores, jobs.READING_ZSCORES_SQL),
    ("energy_anomalies", lambda s, d: jobs.energy_anomalies(s, d, write=False),
     jobs.ENERGY_ANOMALIES_SQL),
    ("anomaly_counts", jobs.anomaly_counts, jobs.ANOMALY_COUNTS_SQL),
    ("anomaly_report", jobs.anomaly_report, jobs.ANOMALY_REPORT_SQL),
    ("severity_breakdown", jobs.severity_breakdown, jobs.SEVERITY_BREAKDOWN_SQL),
    ("critical_anomalies", jobs.critical_anomalies, jobs.CRITICAL_ANOMALIES_SQL),
    ("daily_anomaly_timeline", jobs.daily_anomaly_timeline, jobs.DAILY_ANOMALY_TIMELINE_SQL),
    ("household_anomaly_summary", jobs.household_anomaly_summary,
     jobs.HOUSEHOLD_ANOMALY_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_anomaly_query_matches_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001, drop=("detected_at",))


@pytest.mark.parametrize("name,job,sql", CASES[:3], ids=[c[0] for c in CASES[:3]])
def test_anomaly_query_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir, drop=("detected_at",))

import pytest

from tests.compare import assert_same_rows
from wattline.plans import quality_jobs as jobs

CASES = [
    ("ingest_lag", jobs.ingest_lag, jobs.INGEST_LAG_SQL),
    ("duplicate_readings", jobs.duplicate_readings, jobs.DUPLICATE_READINGS_SQL),
    ("household_month_ranking", jobs.household_month_ranking, jobs.HOUSEHOLD_MONTH_RANKING_SQL),
    ("anomaly_rate_by_tier", jobs.anomaly_rate_by_tier, jobs.ANOMALY_RATE_BY_TIER_SQL),
    ("forecast_backtest", jobs.forecast_backtest, jobs.FORECAST_BACKTEST_SQL),
    ("peak_demand_households", jobs.peak_demand_households, jobs.PEAK_DEMAND_HOUSEHOLDS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_quality_query_matches_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_quality_query_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)

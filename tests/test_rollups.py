import pytest

from tests.compare import assert_same_rows
from wattline.plans import household_jobs
from wattline.plans import rollup_jobs as jobs

CASES = [
    ("hourly_rollup", lambda s, d: jobs.hourly_rollup(s, d, write=False), jobs.HOURLY_ROLLUP_SQL),
    ("hourly_rollup_unrounded", jobs.hourly_rollup_unrounded, jobs.HOURLY_ROLLUP_UNROUNDED_SQL),
    ("daily_peak_hour", jobs.daily_peak_hour, jobs.DAILY_PEAK_HOUR_SQL),
    ("daily_rollup", lambda s, d: jobs.daily_rollup(s, d, write=False), jobs.DAILY_ROLLUP_SQL),
    ("daily_rollup_unrounded", jobs.daily_rollup_unrounded, jobs.DAILY_ROLLUP_UNROUNDED_SQL),
    ("monthly_rollup", lambda s, d: jobs.monthly_rollup(s, d, write=False), jobs.MONTHLY_ROLLUP_SQL),
    ("monthly_rollup_unrounded", jobs.monthly_rollup_unrounded, jobs.MONTHLY_ROLLUP_UNROUNDED_SQL),
    ("household_day_usage", jobs.household_day_usage, jobs.HOUSEHOLD_DAY_USAGE_SQL),
    ("household_monthly_usage", jobs.household_monthly_usage, jobs.HOUSEHOLD_MONTHLY_USAGE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_rollup_matches_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_rollup_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("job", [jobs.hourly_rollup, jobs.daily_rollup,
                                 jobs.monthly_rollup, household_jobs.household_summary])
def test_storing_jobs_return_the_rows_of_their_run(spark, tmp_path, job):
    # Made-up readings of two households, a year apart.
    def tables(name, household, date):
        path = str(tmp_path / name)
        spark.sql(f"SELECT '{household}' lcl_id, timestamp_ntz'{date} 10:00:00' reading_datetime, 1.5D kwh, "
                  f"timestamp_ntz'{date} 11:00:00' ingested_at").write.parquet(f"{path}/meter_readings.parquet")
        return path

    warehouse = str(tmp_path / "warehouse")
    first = job(spark, tables("a", "A", "2021-01-05"), warehouse)
    assert first.count() == 1
    second = job(spark, tables("b", "B", "2022-02-06"), warehouse)
    assert [r[0] for r in second.collect()] == [r[0] for r in job(spark, str(tmp_path / "b"), write=False).collect()]

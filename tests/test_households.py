import pytest

from tests.compare import assert_same_rows
from wattline.plans import household_jobs as jobs

CASES = [
    ("household_summary", lambda s, d: jobs.household_summary(s, d, write=False),
     jobs.HOUSEHOLD_SUMMARY_SQL),
    ("household_ranking", jobs.household_ranking, jobs.HOUSEHOLD_RANKING_SQL),
    ("top_consumers", jobs.top_consumers, jobs.TOP_CONSUMERS_SQL),
    ("household_hourly_profile", jobs.household_hourly_profile, jobs.HOUSEHOLD_HOURLY_PROFILE_SQL),
    ("tier_cutpoints", jobs.tier_cutpoints, jobs.TIER_CUTPOINTS_SQL),
    ("household_tiers_quantile", jobs.household_tiers_quantile, jobs.HOUSEHOLD_TIERS_QUANTILE_SQL),
    ("tier_distribution", jobs.tier_distribution, jobs.TIER_DISTRIBUTION_SQL),
    ("quantile_tier_distribution", jobs.quantile_tier_distribution,
     jobs.QUANTILE_TIER_DISTRIBUTION_SQL),
    ("tier_crosstab", jobs.tier_crosstab, jobs.TIER_CROSSTAB_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_household_query_matches_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,job,sql", CASES[:2] + CASES[4:6], ids=[c[0] for c in CASES[:2] + CASES[4:6]])
def test_household_query_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_ranking_order(spark, sf001):
    rows = jobs.household_ranking(spark, sf001).collect()
    keys = [(-r.total_kwh, r.lcl_id) for r in rows]
    assert keys == sorted(keys)
    top = jobs.top_consumers(spark, sf001).orderBy("rank").collect()
    assert [r.lcl_id for r in top] == [r.lcl_id for r in rows[:10]]
    assert [r.rank for r in top] == list(range(1, len(top) + 1))


def test_approx_daily_household_count_is_close(spark, sf001):
    from tests.compare import duck
    got = {r.reading_date: (r.reading_count, r.household_count_approx)
           for r in jobs.approx_daily_household_count(spark, sf001).collect()}
    exact = duck(sf001).execute(
        "SELECT CAST(reading_datetime AS DATE), count(*), count(DISTINCT lcl_id) "
        "FROM meter_readings WHERE isfinite(kwh) GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    for d, n, k in exact:
        rc, approx = got[d]
        assert rc == n
        assert approx == k if k <= 10 else abs(approx - k) <= 0.05 * k


def test_approx_tier_cutpoints_within_rank_bound(spark, sf001):
    from tests.compare import duck
    row = jobs.approx_tier_cutpoints(spark, sf001).first()
    q = duck(sf001).execute(jobs._HOUSEHOLD_CTE + """
        , dm AS (SELECT CAST(su AS DOUBLE) / days / 10000.0 AS d FROM t)
        SELECT quantile_cont(d, 0.32), quantile_cont(d, 0.34), quantile_cont(d, 0.65),
               quantile_cont(d, 0.67), count(*) FROM dm""").fetchone()
    assert q[0] <= row.q33 <= q[1]
    assert q[2] <= row.q66 <= q[3]
    assert row.households == q[4]

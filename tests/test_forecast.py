import pytest

from tests.compare import assert_same_rows
from wattline.plans import forecast_jobs as jobs

CASES = [
    ("daily_demand_series", jobs.daily_demand_series, jobs.DAILY_DEMAND_SERIES_SQL),
    ("forecast_eligibility", jobs.forecast_eligibility, jobs.FORECAST_ELIGIBILITY_SQL),
    ("trend_params", jobs.trend_params, jobs.TREND_PARAMS_SQL),
    ("weekday_factors", jobs.weekday_factors, jobs.WEEKDAY_FACTORS_SQL),
    ("fitted_history", jobs.fitted_history, jobs.FITTED_HISTORY_SQL),
    ("history_bands", jobs.history_bands, jobs.HISTORY_BANDS_SQL),
    ("future_forecast", jobs.future_forecast, jobs.FUTURE_FORECAST_SQL),
    ("demand_forecast", lambda s, d: jobs.demand_forecast(s, d, write=False),
     jobs.DEMAND_FORECAST_SQL),
    ("forecast_counts", jobs.forecast_counts, jobs.FORECAST_COUNTS_SQL),
    ("household_demand_forecast", jobs.household_demand_forecast,
     jobs.HOUSEHOLD_DEMAND_FORECAST_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_forecast_query_matches_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001, drop=("generated_at",), rel=1e-7)

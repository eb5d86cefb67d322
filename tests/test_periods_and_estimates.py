"""Period figures, estimated half hours, usage shifts and forecast accuracy."""

import datetime as dt

import pytest

from tests.compare import assert_same_rows
from wattline import schemas
from wattline.operators import forecast, gap_filling, usage_shifts
from wattline.operators.usage import household_day
from wattline.plans import forecast_jobs, insight_jobs


def readings(spark, rows):
    return spark.createDataFrame([(i, dt.datetime.fromisoformat(t), k) for i, t, k in rows], schemas.READING)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (insight_jobs.gap_filled_demand, insight_jobs.GAP_FILLED_DEMAND_SQL),
    (insight_jobs.usage_shift_detection, insight_jobs.USAGE_SHIFT_DETECTION_SQL),
    (forecast_jobs.forecast_accuracy_by_horizon, forecast_jobs.FORECAST_ACCURACY_BY_HORIZON_SQL)])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_same_rows(job(spark, tables), sql, tables, rel=1e-7)


def test_missing_half_hours_take_the_usual_use(spark):
    r = readings(spark, [("a", "2023-01-01 00:05", 1.0), ("a", "2023-01-01 00:30", 4.0), ("a", "2023-01-02 00:00", 3.0)])
    days = gap_filling.days_with_estimates(r)
    second = days.where("reading_date = '2023-01-02'").first().estimates
    assert [tuple(e) for e in second[:2]] == [(1, 4.0), (2, pytest.approx(8 / 3))]
    done = {x.reading_date.day: x for x in gap_filling.completed_days(days).collect()}
    assert (done[1].measured_kwh, done[1].missing_count) == (5.0, 46)
    assert done[1].completed_kwh == pytest.approx(5 + 46 * 8 / 3)


def test_a_halved_meter_is_found_on_its_date(spark):
    start = dt.datetime(2023, 1, 1, 12)
    rows = [(home, str(start + dt.timedelta(days=n)), 1.0 if home == "faulty" and n >= 12 else 2.0)
            for home in ("faulty", "b", "c", "d") for n in range(30)]
    rows += [("new", str(start + dt.timedelta(days=n)), 2.0) for n in range(13)] + [("unused", str(start), 0.0)]
    found = {x.lcl_id: x for x in usage_shifts.usage_shifts(
        usage_shifts.usage_levels(household_day(readings(spark, rows)))).collect()}
    assert found["faulty"].shift_date == dt.date(2023, 1, 13)
    assert found["faulty"].level_before > 1.5 * found["faulty"].level_after
    assert "new" not in found and "unused" not in found


def test_later_readings_do_not_change_earlier_forecasts(spark):
    start = dt.datetime(2023, 1, 1, 12)
    rows = [("a", str(start + dt.timedelta(days=n)), 5.0 + n % 7) for n in range(12)]
    both = forecast.forecasts_by_origin(forecast.daily_series(readings(spark, rows)))
    origin = dt.date(2023, 1, 8)
    then = forecast.future_forecast(forecast.daily_series(readings(spark, rows[:8])))
    expected = [tuple(x) for x in then.where("horizon <= 4").orderBy("horizon").collect()]
    got = both.where(both.origin == origin).select(then.columns).orderBy("horizon")
    assert [tuple(x) for x in got.collect()] == [pytest.approx(e) for e in expected]
    short = forecast.daily_series(readings(spark, rows[:7]))
    assert forecast.accuracy_by_horizon(forecast.forecasts_by_origin(short)).isEmpty()
    assert forecast.forecasts_by_origin(short.limit(0)).isEmpty()

"""Missing readings, demand at usual weather and load-shape clusters."""

import datetime as dt

import pytest

from tests.compare import assert_same_rows
from wattline import schemas
from wattline.operators import gaps, load_shapes, weather
from wattline.plans import insight_jobs as jobs


def readings(spark, rows):
    return spark.createDataFrame([(i, dt.datetime.fromisoformat(t), k) for i, t, k in rows],
                                 schemas.READING)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (jobs.missing_reading_gaps, jobs.MISSING_READING_GAPS_SQL),
    (jobs.weather_normalised_demand, jobs.WEATHER_NORMALISED_DEMAND_SQL)])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_same_rows(job(spark, tables), sql, tables, rel=1e-7)


def test_gaps_within_a_day_and_over_midnight(spark):
    r = readings(spark, [("a", "2023-01-01 10:00", 1.0), ("a", "2023-01-01 10:10", 1.0),
                         ("a", "2023-01-01 11:30", 1.0), ("a", "2023-01-01 11:00", float("nan")),
                         ("a", "2023-01-03 00:00", 1.0), ("b", "2023-01-01 23:30", 1.0),
                         ("b", "2023-01-02 00:00", 1.0)])
    found = sorted(tuple(x) for x in gaps.missing_reading_gaps(r).collect())
    assert found == [
        ("a", dt.datetime(2023, 1, 1, 10, 30), dt.datetime(2023, 1, 1, 11, 0), 2),
        ("a", dt.datetime(2023, 1, 1, 12, 0), dt.datetime(2023, 1, 2, 23, 30), 72)]


def test_demand_is_moved_to_usual_weather(spark):
    r = readings(spark, [("a", "2023-01-01 10:00", 3.0), ("a", "2023-01-02 10:00", 5.0),
                         ("b", "2023-01-02 10:00", 7.0)])
    sites = spark.createDataFrame([("a", "North"), ("b", None)], schemas.HOUSEHOLD_SITES)
    days = spark.createDataFrame([("North", dt.date(2023, 1, 1), 10.5),
                                  ("North", dt.date(2023, 1, 2), 5.5)], schemas.WEATHER)
    got = {(x.region, x.reading_date.day): x
           for x in weather.normalise(weather.region_day(r, sites), days).collect()}
    # Heating degrees 5 and 10, mean 7.5; two more kWh over five degrees.
    assert got["North", 1].heating_slope == pytest.approx(0.4)
    assert got["North", 1].normalised_kwh == pytest.approx(4.0)
    assert got["North", 2].normalised_kwh == pytest.approx(4.0)
    assert got["Unassigned", 2].total_kwh == 7.0
    assert got["Unassigned", 2].normalised_kwh is None


def test_clusters_follow_the_time_of_use(spark):
    rows = [(f"{part}{n}", f"2023-01-01 {hour:02d}:00", float(n + 1))
            for part, hour in (("morning", 7), ("noon", 12), ("night", 23)) for n in range(4)]
    rows.append(("unused", "2023-01-01 07:00", 0.0))
    assigned = load_shapes.assign_clusters(load_shapes.load_profiles(readings(spark, rows)))
    found = load_shapes.distances(assigned, load_shapes.cluster_profiles(assigned)).collect()
    groups = {}
    for x in found:
        groups.setdefault(x.cluster, set()).add(x.lcl_id.rstrip("0123"))
        assert x.distance == pytest.approx(0)
    assert sorted(map(sorted, groups.values())) == [["morning"], ["night"], ["noon"]]
    assert len(found) == 12


def test_clusters_of_stored_readings(spark, sf0001, tmp_path):
    found = jobs.household_load_clusters(spark, sf0001, warehouse=str(tmp_path)).collect()
    assert {x.cluster for x in found} == {1, 2, 3}
    assert len({x.lcl_id for x in found}) == len(found)


def test_no_readings_give_no_rows(spark, tmp_path):
    none = readings(spark, [])
    assert gaps.missing_reading_gaps(none).isEmpty()
    assert load_shapes.assign_clusters(load_shapes.load_profiles(none)).isEmpty()

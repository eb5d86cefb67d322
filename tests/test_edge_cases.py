"""Hand-derived answers for small, made-up readings."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from wattline.operators import anomalies, forecast, households, rollups
from wattline.schemas import READING


def readings(spark, rows):
    data = [(i, dt.datetime.fromisoformat(t), k) for i, t, k in rows]
    return spark.createDataFrame(data, READING)


def test_calendar_parts_of_a_sunday(spark):
    r = readings(spark, [("A", "2012-10-14 08:30:00", 1.0)])
    d = rollups.daily_rollup(r).first()
    assert (d.day_of_week, d.day_name, d.is_weekend) == (7, "Sunday", 1)
    m = rollups.monthly_rollup(r).first()
    assert (m.month_name, m.season) == ("October", "Autumn")
    h = rollups.hourly_rollup(r).first()
    assert (h.hour, h.day_of_week, h.is_weekend) == (8, 7, 1)


def test_peak_hour_uses_sums_and_earliest_tie(spark):
    r = readings(spark, [("A", "2012-10-15 08:00:00", 0.6), ("B", "2012-10-15 08:30:00", 0.6),
                         ("A", "2012-10-15 18:00:00", 1.0),
                         ("A", "2012-10-16 08:00:00", 1.0), ("A", "2012-10-16 18:00:00", 1.0)])
    peaks = {r.reading_date.day: r.peak_hour for r in rollups.daily_peak_hour(r).collect()}
    assert peaks == {15: 8, 16: 8}


def test_monthly_mean_over_days_with_data(spark):
    r = readings(spark, [("A", "2012-10-01 00:00:00", 10.0), ("A", "2012-10-01 00:30:00", 10.0),
                         ("B", "2012-10-20 00:00:00", 10.0)])
    m = rollups.monthly_rollup(r).first()
    assert (m.total_kwh, m.avg_daily_kwh, m.household_count, m.reading_count) == (30.0, 15.0, 2, 3)


def test_hourly_household_count_is_exact(spark):
    r = readings(spark, [("A", "2012-10-01 00:00:00", 1.0), ("A", "2012-10-01 00:30:00", 1.0),
                         ("B", "2012-10-01 00:30:00", 1.0), ("A ", "2012-10-01 01:00:00", 1.0),
                         ("A", "2012-10-01 01:30:00", float("nan"))])
    got = {r.hour: (r.household_count, r.reading_count)
           for r in rollups.hourly_rollup(r).collect()}
    assert got == {0: (2, 3), 1: (1, 1)}


def test_fixed_tier_thresholds(spark):
    rows = [(f"H{i}", "2012-10-01 00:00:00", v) for i, v in
            enumerate([4.9999, 5.0, 15.0, 15.0001])]
    got = {r.lcl_id: r.consumer_tier
           for r in households.household_summary(readings(spark, rows)).collect()}
    assert got == {"H0": "Low Consumer", "H1": "Medium Consumer", "H2": "Medium Consumer",
                   "H3": "High Consumer"}


def test_quantile_cut_points_and_tiers(spark):
    rows = [(f"H{i}", "2012-10-01 00:00:00", v) for i, v in enumerate([1.0, 2.0, 5.0, 5.0])]
    r = readings(spark, rows)
    cut = households.tier_cutpoints(r).first()
    assert math.isclose(cut.q33, 1.99) and math.isclose(cut.q66, 4.94) and cut.households == 4
    got = {x.lcl_id: x.consumer_tier for x in households.household_tiers_quantile(r).collect()}
    assert got == {"H0": "Low", "H1": "Medium", "H2": "High", "H3": "High"}
    one = households.household_tiers_quantile(readings(spark, rows[:1])).first()
    assert one.consumer_tier == "High"


def test_exact_quantiles_on_many_values(spark):
    import random
    rnd = random.Random(7)
    # Many ties and a long tail, more values than the sketch keeps exactly.
    values = [float(rnd.choice([0, 0, 0, 1, 2]) if i % 3 else rnd.expovariate(1.0))
              for i in range(30000)]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got, n = households.exact_quantiles(df, "d", [0.33, 0.66, 0.999])
    s = sorted(values)
    for p, q in zip([0.33, 0.66, 0.999], got):
        h = p * (n - 1)
        k = math.floor(h)
        exp = s[k] + (h - k) * (s[min(k + 1, n - 1)] - s[k])
        assert math.isclose(q, exp, rel_tol=1e-12, abs_tol=1e-12)


@pytest.mark.parametrize("n,spike,expected", [
    (9, 10.0, None), (11, 10.0, "Warning"), (13, 10.0, "Warning"), (14, 10.0, "High"),
    (25, 10.0, "High"), (27, 10.0, "Critical"), (27, 0.5, None), (27, 0.0, None)])
def test_spike_severity(spark, n, spike, expected):
    rows = [("A", f"2012-10-{d + 1:02d} 08:00:00", 0.0) for d in range(n - 1)]
    rows.append(("A", "2012-11-01 08:30:00", spike))
    r = readings(spark, rows)
    found = anomalies.detect_anomalies(r).collect()
    if expected is None:
        assert found == []
    else:
        assert len(found) == 1 and found[0].severity == expected
        assert math.isclose(found[0].z_score, round(math.sqrt(n - 1), 2))
    if spike == 0.0:
        assert anomalies.hourly_baseline(r).count() == 0


FORECAST_EXAMPLE = {
    "2013-01-07": (10, 6.86, 0.71, 13.01), "2013-01-08": (12, 9.88, 4.64, 15.13),
    "2013-01-09": (11, 10.57, 6.26, 14.88), "2013-01-10": (13, 14.27, 10.34, 18.21),
    "2013-01-11": (14, 17.29, 12.74, 21.85), "2013-01-12": (20, 27.45, 20.18, 34.72),
    "2013-01-13": (22, 33.22, 22.52, 43.91), "2013-01-14": (None, 17.84, 6.89, 28.80),
    "2013-01-15": (None, 23.06, 11.85, 34.27), "2013-02-12": (None, 69.18, 52.27, 86.08),
}


def _daily(spark, values, start="2013-01-07", key=None):
    base = dt.date.fromisoformat(start)
    rows = [(key or "A", f"{base + dt.timedelta(days=i)} 12:00:00", float(v))
            for i, v in enumerate(values)]
    return readings(spark, rows)


def test_forecast_worked_example(spark):
    r = _daily(spark, [10, 12, 11, 13, 14, 20, 22])
    series = forecast.daily_series(r)
    p = forecast.trend_params(series).first()
    assert (p.level, p.trend, p.history_days) == (10.0, 2.0, 7)
    out = forecast.demand_forecast(series)
    rows = {str(x.forecast_date): x for x in out.collect()}
    assert len(rows) == 37
    for day, (actual, fc, lo, hi) in FORECAST_EXAMPLE.items():
        x = rows[day]
        assert (x.actual_kwh, x.forecast_kwh, x.lower_bound, x.upper_bound) == \
            (actual, fc, lo, hi), day
    assert all(x.lower_bound <= x.forecast_kwh <= x.upper_bound for x in rows.values())
    assert forecast.demand_forecast(forecast.daily_series(
        _daily(spark, [10, 12, 11, 13, 14, 20]))).count() == 0


def test_forecast_per_household_equals_single_series(spark):
    a = _daily(spark, [10, 12, 11, 13, 14, 20, 22], key="A")
    b = _daily(spark, [5, 4, 3, 2, 1, 0, 0, 0], key="B")
    short = _daily(spark, [1, 2, 3], key="C")
    both = a.unionByName(b).unionByName(short)
    per = forecast.demand_forecast(forecast.daily_series(both, by=["lcl_id"]), by=["lcl_id"])
    assert per.filter("lcl_id = 'C'").count() == 0
    for key, r in (("A", a), ("B", b)):
        single = forecast.demand_forecast(forecast.daily_series(r)).drop("generated_at")
        mine = per.filter(F.col("lcl_id") == key).drop("lcl_id", "generated_at")
        assert single.exceptAll(mine).count() == 0 and mine.exceptAll(single).count() == 0


def test_forecast_edge_series(spark):
    zeros = forecast.daily_series(_daily(spark, [0] * 7))
    assert {x.factor for x in forecast.weekday_factors(zeros).collect()} == {1.0}
    gappy = _daily(spark, [10, 10, 10, 10, 10, 10, 10], start="2013-01-07").filter(
        F.dayofweek("reading_datetime") != 4)
    f = {x.weekday: (x.day_count, x.factor)
         for x in forecast.weekday_factors(forecast.daily_series(gappy)).collect()}
    assert f[2] == (0, 1.0)
    falling = forecast.demand_forecast(forecast.daily_series(
        _daily(spark, [30, 25, 20, 15, 10, 5, 1])))
    fut = falling.filter("actual_kwh IS NULL").collect()
    assert len(fut) == 30 and all(x.forecast_kwh == 0.0 and x.lower_bound == 0.0 for x in fut)


def test_forecast_steps_on_no_readings(spark):
    empty = readings(spark, [("A", "2012-10-01 00:00:00", float("nan"))])
    series = forecast.daily_series(empty)
    assert series.count() == 0
    e = forecast.forecast_eligibility(series).collect()
    assert len(e) == 1 and e[0].history_days == 0 and e[0].eligible is False
    assert e[0].first_date is None
    assert forecast.trend_params(series).count() == 0
    assert forecast.weekday_factors(series).count() == 0
    assert forecast.fitted_history(series).count() == 0
    assert forecast.demand_forecast(series).count() == 0
    c = forecast.forecast_counts(forecast.demand_forecast(series)).first()
    assert (c.total_rows, c.future_rows) == (0, 0)


def test_with_calendar_parts(spark):
    from wattline.functions.calendar import with_calendar
    r = readings(spark, [("A", "2013-03-31 01:30:00", 1.0), ("A", "2012-12-03 23:00:00", 1.0)])
    rows = {x.month: x for x in with_calendar(r).collect()}
    mar, dec = rows[3], rows[12]
    assert (mar.hour, mar.day_of_week, mar.day_name, mar.is_weekend, mar.season) == \
        (1, 7, "Sunday", 1, "Spring")
    assert (dec.month_name, dec.season, dec.day_of_week, dec.is_weekend) == \
        ("December", "Winter", 1, 0)


@pytest.mark.parametrize("n", [1, 2, 43, 1000, 120_000])
def test_quantiles_at_any_size(spark, n):
    import numpy as np
    # Made-up daily means: a skewed spread with repeated values.
    values = np.round(np.random.default_rng(n).lognormal(1.5, 0.8, n), 3)
    df = spark.range(n).select(F.get(F.lit(values.tolist()), F.col("id").cast("int")).alias("d")) \
        if n <= 1000 else spark.createDataFrame([(float(v),) for v in values], "d double")
    exact, count = households.exact_quantiles(df, "d", [0.33, 0.66])
    near, _ = households.approx_quantiles(df, "d", [0.33, 0.66])
    assert count == n
    for p, e, a in zip([0.33, 0.66], exact, near):
        assert math.isclose(e, np.quantile(values, p), rel_tol=1e-12)
        assert np.quantile(values, p - 0.01) - 1e-12 <= a <= np.quantile(values, p + 0.01) + 1e-12


def test_small_household_counts_are_exact(spark):
    # Made-up ids: 3,000 dates with ten households each.
    r = (spark.range(30_000).select(
        F.concat(F.lit("H"), F.col("id")).alias("lcl_id"), F.lit(1.0).alias("kwh"),
        F.expr("timestamp_ntz'2000-01-01 00:00:00' + make_interval(0, 0, 0, cast(id div 10 as int))")
        .alias("reading_datetime")))
    found = households.approx_daily_household_count(r).select("household_count_approx").distinct().collect()
    assert [x[0] for x in found] == [10]


"""Laws the jobs must keep, checked on the test tables."""

from pyspark.sql import functions as F

from wattline.operators import households, rollups
from wattline.sources.tables import read_readings


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    r = read_readings(spark, sf001)
    one = r.coalesce(1)
    many = r.repartition(13)
    for job in (rollups.hourly_rollup, rollups.daily_rollup, rollups.monthly_rollup,
                households.household_summary):
        assert same(job(one), job(many)), job.__name__


def test_times_stay_put_in_a_zone_with_daylight_saving(spark, sf001):
    r = read_readings(spark, sf001)
    utc = rollups.hourly_rollup(r).collect()
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        london = rollups.hourly_rollup(read_readings(spark, sf001)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(map(tuple, utc)) == sorted(map(tuple, london))


def test_totals_reconcile_across_grains(spark, sf001):
    r = read_readings(spark, sf001)
    hourly = rollups.hourly_rollup(r)
    daily = rollups.daily_rollup(r)
    monthly = rollups.monthly_rollup(r)
    units = F.sum(F.round(F.col("total_kwh") * 10000).cast("long"))
    h = hourly.agg(units.alias("u"), F.sum("reading_count").alias("n")).first()
    d = daily.agg(units.alias("u"), F.sum("reading_count").alias("n")).first()
    m = monthly.agg(units.alias("u"), F.sum("reading_count").alias("n")).first()
    usable = r.filter(~F.isnan("kwh"))
    raw = usable.agg(F.sum(F.round(F.col("kwh") * 10000).cast("long")).alias("u"),
                     F.count(F.lit(1)).alias("n")).first()
    assert (h.u, h.n) == (d.u, d.n) == (m.u, m.n) == (raw.u, raw.n)
    by_date = (hourly.groupBy(F.col("reading_hour").cast("date").alias("reading_date"))
                     .agg(units.alias("u"), F.sum("reading_count").alias("n")))
    per_day = daily.select("reading_date",
                           F.round(F.col("total_kwh") * 10000).cast("long").alias("u"),
                           F.col("reading_count").alias("n"))
    assert same(by_date, per_day)


def test_household_days_sum_to_daily(spark, sf001):
    from wattline.operators.usage import household_day_usage
    r = read_readings(spark, sf001)
    hd = household_day_usage(r)
    per_date = hd.groupBy("reading_date").agg(
        F.sum(F.round(F.col("total_kwh") * 10000).cast("long")).alias("u"),
        F.sum("reading_count").alias("n"))
    daily = rollups.daily_rollup(r).select(
        "reading_date", F.round(F.col("total_kwh") * 10000).cast("long").alias("u"),
        F.col("reading_count").alias("n"))
    assert same(per_date, daily)

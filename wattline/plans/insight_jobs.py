"""Jobs for planners: missing readings and their estimates, demand at usual weather,
households with a like course of the day and lasting changes of use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.operators import gap_filling, gaps, load_shapes, usage_shifts, weather
from wattline.operators.usage import household_day
from wattline.plans.common import shared, table_dir
from wattline.sources.tables import read_readings, read_source, write_table


def missing_reading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of half hours for which a household sent no reading."""
    return gaps.missing_reading_gaps(read_readings(spark, tables_dir))


def weather_normalised_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily demand per region, adjusted to the month's usual temperature."""
    days = weather.region_day(read_readings(spark, tables_dir),
                              read_source(spark, tables_dir, "household_sites"))
    return weather.normalise(shared(days), read_source(spark, tables_dir, "weather"))


def household_load_clusters(spark: SparkSession, tables_dir: str,
                            warehouse: str | None = None) -> DataFrame:
    """Cluster of each household and its distance from the cluster's centre.
    Stores each cluster's 24-hour profile and number of households."""
    profiles = shared(load_shapes.load_profiles(read_readings(spark, tables_dir)))
    assigned = shared(load_shapes.assign_clusters(profiles))
    path = write_table(load_shapes.cluster_profiles(assigned),
                       table_dir(spark, "household_load_clusters", warehouse, tables_dir),
                       sort_by=["cluster"], layout="small")
    return load_shapes.distances(assigned, spark.read.parquet(path))


def gap_filled_demand(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Each household's days with their missing half hours estimated.  The estimates are
    stored in a table of their own, apart from the readings."""
    path = write_table(gap_filling.days_with_estimates(read_readings(spark, tables_dir)),
                       table_dir(spark, "estimated_half_hours", warehouse, tables_dir),
                       sort_by=["lcl_id", "reading_date"], layout="local")
    return gap_filling.completed_days(spark.read.parquet(path))


def usage_shift_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date from which each household's level of use differs most from before."""
    days = shared(household_day(read_readings(spark, tables_dir)))
    return usage_shifts.usage_shifts(usage_shifts.usage_levels(days))


MISSING_READING_GAPS_SQL = """
WITH s AS (
    SELECT DISTINCT lcl_id, time_bucket(INTERVAL 30 MINUTE, reading_datetime) AS t
    FROM meter_readings WHERE isfinite(kwh)
),
g AS (SELECT lcl_id, t, lag(t) OVER (PARTITION BY lcl_id ORDER BY t) AS p FROM s)
SELECT lcl_id, p + INTERVAL 30 MINUTE AS gap_start, t - INTERVAL 30 MINUTE AS gap_end,
       CAST((epoch(t) - epoch(p)) / 1800 - 1 AS BIGINT) AS missing_count
FROM g WHERE t > p + INTERVAL 30 MINUTE
"""

WEATHER_NORMALISED_DEMAND_SQL = """
WITH d AS (
    SELECT coalesce(region, 'Unassigned') AS region, CAST(reading_datetime AS DATE) AS reading_date,
           sum(CAST(round(kwh * 10000) AS BIGINT)) / 10000.0 AS total_kwh,
           CAST(count(*) AS BIGINT) AS reading_count
    FROM (SELECT * FROM meter_readings WHERE isfinite(kwh)) r
    LEFT JOIN household_sites s ON r.lcl_id = s.lcl_id GROUP BY 1, 2
),
w AS (
    SELECT region, weather_date, mean_temp_c, greatest(0, 15.5 - mean_temp_c) AS h
    FROM weather WHERE isfinite(mean_temp_c)
),
n AS (SELECT region, month(weather_date) AS m, avg(h) AS normal_degrees FROM w GROUP BY 1, 2),
j AS (
    SELECT d.*, mean_temp_c, h, normal_degrees FROM d
    LEFT JOIN w ON d.region = w.region AND reading_date = weather_date
    LEFT JOIN n ON w.region = n.region AND month(weather_date) = m
),
b AS (
    SELECT region, CASE WHEN count(DISTINCT h) > 1
                        THEN regr_slope(total_kwh / reading_count, h) END AS heating_slope
    FROM j WHERE h IS NOT NULL GROUP BY 1
)
SELECT j.region, reading_date, total_kwh, reading_count, mean_temp_c, h AS heating_degrees,
       normal_degrees, heating_slope,
       total_kwh - heating_slope * reading_count * (h - normal_degrees) AS normalised_kwh
FROM j LEFT JOIN b ON j.region = b.region
"""

GAP_FILLED_DEMAND_SQL = """
WITH r AS (
    SELECT lcl_id, CAST(reading_datetime AS DATE) AS d, kwh,
           hour(reading_datetime) * 2 + minute(reading_datetime) // 30 AS slot
    FROM meter_readings WHERE isfinite(kwh)
),
days AS (SELECT lcl_id, d, sum(kwh) AS measured FROM r GROUP BY 1, 2),
slots AS (SELECT lcl_id, slot, avg(kwh) AS usual FROM r GROUP BY 1, 2),
overall AS (SELECT lcl_id, avg(kwh) AS usual FROM r GROUP BY 1),
missing AS (SELECT lcl_id, d, range AS slot FROM days, range(48) EXCEPT SELECT lcl_id, d, slot FROM r),
estimates AS (
    SELECT lcl_id, d, count(*) AS n, sum(coalesce(slots.usual, overall.usual)) AS estimated
    FROM missing LEFT JOIN slots USING (lcl_id, slot) JOIN overall USING (lcl_id) GROUP BY 1, 2
)
SELECT lcl_id, d AS reading_date, measured AS measured_kwh, coalesce(n, 0) AS missing_count,
       coalesce(estimated, 0.0) AS estimated_kwh, measured + coalesce(estimated, 0.0) AS completed_kwh
FROM days LEFT JOIN estimates USING (lcl_id, d)
"""

USAGE_SHIFT_DETECTION_SQL = """
WITH r AS (SELECT lcl_id, CAST(reading_datetime AS DATE) AS d, kwh FROM meter_readings WHERE isfinite(kwh)),
own AS (SELECT lcl_id, avg(kwh) AS usual FROM r GROUP BY 1 HAVING sum(kwh) <> 0),
rel AS (SELECT lcl_id, d, avg(kwh) / any_value(usual) AS x FROM r JOIN own USING (lcl_id) GROUP BY 1, 2),
lev AS (
    SELECT lcl_id, d, x / m AS level FROM rel
    JOIN (SELECT d, avg(x) AS m FROM rel GROUP BY 1 HAVING avg(x) <> 0) USING (d)
),
parts AS (
    SELECT a.lcl_id, a.d, avg(b.level) FILTER (WHERE b.d < a.d) AS m1, avg(b.level) FILTER (WHERE b.d >= a.d) AS m2,
           count(*) FILTER (WHERE b.d < a.d) AS n1, count(*) FILTER (WHERE b.d >= a.d) AS n2,
           var_pop(b.level) FILTER (WHERE b.d < a.d) * n1 + var_pop(b.level) FILTER (WHERE b.d >= a.d) * n2 AS within,
           var_pop(b.level) * count(*) AS total, max(b.level) - min(b.level) AS spread
    FROM lev a JOIN lev b ON a.lcl_id = b.lcl_id GROUP BY 1, 2
),
s AS (SELECT *, 1 - within / total AS share FROM parts WHERE n1 >= 7 AND n2 >= 7 AND spread > 1e-9)
SELECT lcl_id, d AS shift_date, m1 AS level_before, m2 AS level_after, share AS explained_share
FROM (SELECT *, max(share) OVER (PARTITION BY lcl_id) AS best FROM s) WHERE share >= best - 1e-9
QUALIFY row_number() OVER (PARTITION BY lcl_id ORDER BY d) = 1
"""

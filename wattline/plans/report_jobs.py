"""Dashboard reports and measures computed from the raw readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.operators import anomalies as an
from wattline.operators import households as hh
from wattline.operators import measures, reports, rollups
from wattline.operators.usage import household_day, household_monthly_usage
from wattline.plans.anomaly_jobs import _ANOMALY_CTE
from wattline.plans.common import shared
from wattline.plans.household_jobs import HOUSEHOLD_SUMMARY_SQL
from wattline.plans.rollup_jobs import (DAILY_ROLLUP_SQL, HOURLY_ROLLUP_SQL, MONTHLY_ROLLUP_SQL,
                                        _READINGS_CTE, readings_from)
from wattline.sources.tables import read_readings

# Slicer values of the sliced daily rollup page.
SLICER_YEARS = (2023,)
SLICER_MONTHS = (1, 2, 3, 12)
SLICER_TIERS = ("High Consumer",)


def executive_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.executive_summary(read_readings(spark, tables_dir))


def kpi_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = read_readings(spark, tables_dir)
    return reports.kpi_overview(r, an.detect_anomalies(r))


def _daily(spark, tables_dir):
    return rollups.daily_rollup(read_readings(spark, tables_dir))


def daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_trend(_daily(spark, tables_dir))


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_profile(rollups.hourly_rollup(read_readings(spark, tables_dir)))


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_trend(rollups.monthly_rollup(read_readings(spark, tables_dir)))


def latest_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.latest_days(_daily(spark, tables_dir))


def seasonal_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.seasonal_totals(rollups.monthly_rollup(read_readings(spark, tables_dir)))


def peak_hour_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.peak_hour_matrix(_daily(spark, tables_dir))


def sliced_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of the chosen years, months and tier, rolled up by day; tiers
    come from the profile over all readings."""
    r = read_readings(spark, tables_dir)
    return reports.sliced_daily_rollup(r, hh.household_summary(r), years=SLICER_YEARS,
                                       months=SLICER_MONTHS, tiers=SLICER_TIERS)


def consumption_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = read_readings(spark, tables_dir)
    hd = shared(household_day(r))
    return measures.consumption_measures(rollups.daily_rollup(r, hd=hd),
                                         hh.household_summary(r, hd=hd))


def consumption_measures_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = read_readings(spark, tables_dir)
    hd = shared(household_day(r))
    return measures.consumption_measures_by_month(rollups.daily_rollup(r, hd=hd),
                                                  household_monthly_usage(r, hd))


EXECUTIVE_SUMMARY_SQL = _READINGS_CTE + """
SELECT CAST(count(*) AS BIGINT) AS total_readings,
       CAST(count(DISTINCT lcl_id) AS BIGINT) AS total_households,
       round_even(CAST(sum(u) AS DOUBLE) / 100.0, 0) / 100.0 AS total_consumption_kwh,
       round_even(CAST(sum(u) AS DOUBLE) / count(*), 0) / 10000.0 AS avg_kwh_per_reading,
       round_even(min(kwh), 4) AS min_kwh, round_even(max(kwh), 4) AS max_kwh,
       min(reading_datetime) AS dataset_start, max(reading_datetime) AS dataset_end
FROM r
"""

KPI_OVERVIEW_SQL = _ANOMALY_CTE + """
SELECT CAST(count(*) AS BIGINT) AS total_readings,
       CAST(count(DISTINCT lcl_id) AS BIGINT) AS total_households,
       CAST(sum(u) AS DOUBLE) / 10000.0 AS total_consumption_kwh,
       CAST(sum(u) AS DOUBLE) / count(*) / 10000.0 AS avg_consumption_kwh,
       min(reading_datetime) AS min_reading_date, max(reading_datetime) AS max_reading_date,
       (SELECT CAST(count(*) AS BIGINT) FROM a) AS total_anomalies
FROM r
"""

DAILY_TREND_SQL = f"""
SELECT reading_date, year, month, day, day_name, is_weekend, total_kwh, avg_kwh,
       reading_count, household_count, peak_hour
FROM ({DAILY_ROLLUP_SQL}) dr ORDER BY reading_date
"""

HOURLY_PROFILE_SQL = f"""
SELECT hour, is_weekend,
       round_even(sum(round(avg_kwh * 10000)) / count(*), 0) / 10000.0 AS avg_hourly_kwh,
       round_even(sum(round(total_kwh * 10000)) / 100.0, 0) / 100.0 AS total_kwh,
       CAST(sum(reading_count) AS BIGINT) AS total_readings
FROM ({HOURLY_ROLLUP_SQL}) hr GROUP BY 1, 2 ORDER BY 1, 2
"""

MONTHLY_TREND_SQL = f"""
SELECT year, month, month_name, season, total_kwh, avg_daily_kwh, avg_kwh, household_count
FROM ({MONTHLY_ROLLUP_SQL}) mr ORDER BY year, month
"""

LATEST_DAYS_SQL = f"""
SELECT reading_date, total_kwh, avg_kwh, reading_count, household_count, peak_hour
FROM ({DAILY_ROLLUP_SQL}) dr ORDER BY reading_date DESC LIMIT 10
"""

SEASONAL_TOTALS_SQL = f"""
SELECT season, month_name, sum(round(total_kwh * 10000)) / 10000.0 AS total_kwh,
       CAST(count(*) AS BIGINT) AS months_count, CAST(sum(reading_count) AS BIGINT) AS reading_count
FROM ({MONTHLY_ROLLUP_SQL}) mr GROUP BY 1, 2
"""

PEAK_HOUR_MATRIX_SQL = f"""
SELECT peak_hour, day_of_week, CAST(count(*) AS BIGINT) AS day_count
FROM ({DAILY_ROLLUP_SQL}) dr GROUP BY 1, 2
"""

SLICED_DAILY_ROLLUP_SQL = readings_from(DAILY_ROLLUP_SQL, f"""(
    SELECT * FROM meter_readings
    WHERE year(reading_datetime) IN (2023) AND month(reading_datetime) IN (1, 2, 3, 12)
      AND lcl_id IN (SELECT lcl_id FROM ({HOUSEHOLD_SUMMARY_SQL}) hs
                     WHERE consumer_tier IN ('High Consumer'))) sliced""")

_MEASURES = """
       sum(round(total_kwh * 10000)) / 10000.0 AS total_consumption,
       sum(round(total_kwh * 10000)) / count(total_kwh) / 10000.0 AS avg_daily_consumption,
       max(total_kwh) AS peak_daily_consumption,
       CAST(coalesce(sum(reading_count), 0) AS BIGINT) AS total_readings,"""

_WEEK_PARTS = """
       sum(CASE WHEN is_weekend = 1 THEN round(total_kwh * 10000) END) / 10000.0
           AS weekend_consumption,
       sum(CASE WHEN is_weekend = 0 THEN round(total_kwh * 10000) END) / 10000.0
           AS weekday_consumption"""

CONSUMPTION_MEASURES_SQL = f"""
SELECT {_MEASURES}
       (SELECT CAST(count(*) AS BIGINT) FROM ({HOUSEHOLD_SUMMARY_SQL}) hs) AS total_households,
       {_WEEK_PARTS}
FROM ({DAILY_ROLLUP_SQL}) dr
"""

CONSUMPTION_MEASURES_BY_MONTH_SQL = f"""
WITH hm AS (
    SELECT CAST(year(reading_datetime) AS INTEGER) AS year,
           CAST(month(reading_datetime) AS INTEGER) AS month,
           CAST(count(DISTINCT lcl_id) AS BIGINT) AS total_households
    FROM meter_readings WHERE isfinite(kwh) GROUP BY 1, 2
),
m AS (
    SELECT year, month, {_MEASURES} {_WEEK_PARTS}
    FROM ({DAILY_ROLLUP_SQL}) dr GROUP BY year, month
)
SELECT m.year, m.month, total_consumption, avg_daily_consumption, peak_daily_consumption,
       total_readings, coalesce(hm.total_households, 0) AS total_households,
       weekend_consumption, weekday_consumption
FROM m LEFT JOIN hm ON m.year = hm.year AND m.month = hm.month
"""

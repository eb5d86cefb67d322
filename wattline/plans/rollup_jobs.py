"""Scheduled and standalone calendar rollups over the raw readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.operators import rollups, usage
from wattline.plans.common import has_readings, store
from wattline.sources.tables import read_readings


def hourly_rollup(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                  write: bool = True) -> DataFrame:
    """Hourly statistics of all households; stored partitioned by month,
    replacing rows of the same hour.  Nothing is written without readings."""
    r = read_readings(spark, tables_dir)
    result = rollups.hourly_rollup(r)
    if write and has_readings(r):
        return store(spark, "hourly_energy_consumption", result, warehouse, tables_dir=tables_dir)
    return result


def hourly_rollup_unrounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.hourly_rollup(read_readings(spark, tables_dir), scale=None)


def daily_peak_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.daily_peak_hour(read_readings(spark, tables_dir))


def daily_rollup(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                 write: bool = True) -> DataFrame:
    """Daily statistics with peak hour; stored partitioned by month,
    replacing rows of the same date."""
    r = read_readings(spark, tables_dir)
    result = rollups.daily_rollup(r)
    if write and has_readings(r):
        return store(spark, "daily_energy_consumption", result, warehouse, tables_dir=tables_dir)
    return result


def daily_rollup_unrounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.daily_rollup(read_readings(spark, tables_dir), scale=None)


def monthly_rollup(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                   write: bool = True) -> DataFrame:
    """Monthly statistics; stored replacing rows of the same (year, month)."""
    r = read_readings(spark, tables_dir)
    result = rollups.monthly_rollup(r)
    if write and has_readings(r):
        return store(spark, "monthly_energy_consumption", result, warehouse, tables_dir=tables_dir)
    return result


def monthly_rollup_unrounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.monthly_rollup(read_readings(spark, tables_dir), scale=None)


def household_day_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.household_day_usage(read_readings(spark, tables_dir))


def household_monthly_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.household_monthly_usage(read_readings(spark, tables_dir))


# Usable readings with whole 0.0001 kWh units, shared by the SQL below.
_READINGS_CTE = """
WITH r AS (
    SELECT lcl_id, reading_datetime, kwh,
           TRY_CAST(round(kwh * 10000) AS BIGINT) AS u,
           CAST(reading_datetime AS DATE) AS d,
           CAST(hour(reading_datetime) AS INTEGER) AS h
    FROM meter_readings
    WHERE isfinite(kwh)
)"""

HOURLY_ROLLUP_SQL = _READINGS_CTE + """
SELECT date_trunc('hour', reading_datetime) AS reading_hour,
       CAST(year(min(reading_datetime)) AS INTEGER) AS year,
       CAST(month(min(reading_datetime)) AS INTEGER) AS month,
       CAST(day(min(reading_datetime)) AS INTEGER) AS day,
       CAST(hour(min(reading_datetime)) AS INTEGER) AS hour,
       CAST(isodow(min(reading_datetime)) AS INTEGER) AS day_of_week,
       CASE WHEN isodow(min(reading_datetime)) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CAST(sum(u) AS DOUBLE) / 10000.0 AS total_kwh,
       round_even(CAST(sum(u) AS DOUBLE) / count(*), 0) / 10000.0 AS avg_kwh,
       min(kwh) AS min_kwh, max(kwh) AS max_kwh,
       CAST(count(*) AS BIGINT) AS reading_count,
       CAST(count(DISTINCT lcl_id) AS BIGINT) AS household_count
FROM r GROUP BY 1
"""

HOURLY_ROLLUP_UNROUNDED_SQL = HOURLY_ROLLUP_SQL.replace(
    "round_even(CAST(sum(u) AS DOUBLE) / count(*), 0) / 10000.0",
    "CAST(sum(u) AS DOUBLE) / count(*) / 10000.0")

DAILY_PEAK_HOUR_SQL = _READINGS_CTE + """,
t AS (SELECT d, h, sum(u) AS s FROM r GROUP BY d, h)
SELECT d AS reading_date, CAST(arg_max(h, s * 100 - h) AS INTEGER) AS peak_hour
FROM t GROUP BY d
"""

def readings_from(sql: str, source: str) -> str:
    """The same SQL over another readings relation (a table or subquery)."""
    return sql.replace("FROM meter_readings", f"FROM {source}", 1)


DAILY_ROLLUP_SQL = _READINGS_CTE + """,
t AS (SELECT d, h, sum(u) AS s FROM r GROUP BY d, h),
p AS (SELECT d, arg_max(h, s * 100 - h) AS peak_hour FROM t GROUP BY d)
SELECT r.d AS reading_date,
       CAST(year(r.d) AS INTEGER) AS year, CAST(month(r.d) AS INTEGER) AS month,
       CAST(day(r.d) AS INTEGER) AS day, CAST(isodow(r.d) AS INTEGER) AS day_of_week,
       dayname(r.d) AS day_name,
       CASE WHEN isodow(r.d) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CAST(sum(u) AS DOUBLE) / 10000.0 AS total_kwh,
       round_even(CAST(sum(u) AS DOUBLE) / count(*), 0) / 10000.0 AS avg_kwh,
       min(kwh) AS min_kwh, max(kwh) AS max_kwh,
       CAST(count(*) AS BIGINT) AS reading_count,
       CAST(count(DISTINCT lcl_id) AS BIGINT) AS household_count,
       CAST(any_value(p.peak_hour) AS INTEGER) AS peak_hour
FROM r JOIN p ON r.d = p.d
GROUP BY r.d
"""

DAILY_ROLLUP_UNROUNDED_SQL = DAILY_ROLLUP_SQL.replace(
    "round_even(CAST(sum(u) AS DOUBLE) / count(*), 0) / 10000.0",
    "CAST(sum(u) AS DOUBLE) / count(*) / 10000.0")

MONTHLY_ROLLUP_SQL = _READINGS_CTE + """
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       monthname(min(d)) AS month_name,
       CASE WHEN month(min(d)) IN (12, 1, 2) THEN 'Winter'
            WHEN month(min(d)) IN (3, 4, 5) THEN 'Spring'
            WHEN month(min(d)) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season,
       CAST(sum(u) AS DOUBLE) / 10000.0 AS total_kwh,
       round_even(CAST(sum(u) AS DOUBLE) / count(DISTINCT d), 0) / 10000.0 AS avg_daily_kwh,
       round_even(CAST(sum(u) AS DOUBLE) / count(*), 0) / 10000.0 AS avg_kwh,
       min(kwh) AS min_kwh, max(kwh) AS max_kwh,
       CAST(count(*) AS BIGINT) AS reading_count,
       CAST(count(DISTINCT lcl_id) AS BIGINT) AS household_count
FROM r GROUP BY 1, 2
"""

MONTHLY_ROLLUP_UNROUNDED_SQL = (MONTHLY_ROLLUP_SQL
    .replace("round_even(CAST(sum(u) AS DOUBLE) / count(DISTINCT d), 0) / 10000.0",
             "CAST(sum(u) AS DOUBLE) / count(DISTINCT d) / 10000.0")
    .replace("round_even(CAST(sum(u) AS DOUBLE) / count(*), 0) / 10000.0",
             "CAST(sum(u) AS DOUBLE) / count(*) / 10000.0"))

HOUSEHOLD_DAY_USAGE_SQL = _READINGS_CTE + """
SELECT lcl_id, d AS reading_date, CAST(sum(u) AS DOUBLE) / 10000.0 AS total_kwh,
       CAST(count(*) AS BIGINT) AS reading_count, max(kwh) AS max_kwh
FROM r GROUP BY 1, 2
"""

HOUSEHOLD_MONTHLY_USAGE_SQL = _READINGS_CTE + """
SELECT lcl_id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(sum(u) AS DOUBLE) / 10000.0 AS total_kwh,
       CAST(count(DISTINCT d) AS BIGINT) AS days_with_data,
       round_even(CAST(sum(u) AS DOUBLE) / count(DISTINCT d), 0) / 10000.0 AS avg_daily_kwh,
       CAST(count(*) AS BIGINT) AS reading_count
FROM r GROUP BY 1, 2, 3
"""

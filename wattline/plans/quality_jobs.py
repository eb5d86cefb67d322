"""Data-quality and follow-up reports: late and repeated readings, monthly
household rankings, anomaly rates by tier and forecast accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.operators import anomalies, households, measures, quality, reports
from wattline.operators.usage import household_day, household_monthly_usage
from wattline.plans.anomaly_jobs import _ANOMALY_CTE
from wattline.plans.common import shared
from wattline.plans.rollup_jobs import HOUSEHOLD_MONTHLY_USAGE_SQL, _READINGS_CTE
from wattline.sources.tables import read_readings, read_source


def ingest_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.ingest_lag(read_readings(spark, tables_dir))


def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_readings(read_readings(spark, tables_dir))


def household_month_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten households by consumption in every month."""
    months = household_monthly_usage(read_readings(spark, tables_dir))
    return reports.household_month_ranking(months)


def anomaly_rate_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether spikes concentrate in heavy users: anomaly rates per tier."""
    r = read_readings(spark, tables_dir)
    hd = shared(household_day(r))
    return reports.anomaly_rate_by_tier(households.household_summary(r, hd=hd),
                                        anomalies.detect_anomalies(r, hd=hd))


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of each stored forecast run against its actual values."""
    return measures.forecast_backtest(read_source(spark, tables_dir, "forecast_store"))


def peak_demand_households(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three households using the most in each date's peak hour."""
    return reports.peak_demand_households(read_readings(spark, tables_dir))


PEAK_DEMAND_HOUSEHOLDS_SQL = _READINGS_CTE + """,
dh AS (SELECT d, h, sum(u) AS s FROM r GROUP BY d, h),
p AS (SELECT d, arg_max(h, s * 100 - h) AS ph FROM dh GROUP BY d),
per AS (
    SELECT r.d, r.h, r.lcl_id, sum(r.u) AS units
    FROM r JOIN p ON r.d = p.d AND r.h = p.ph GROUP BY 1, 2, 3
),
tot AS (SELECT d, sum(units) AS pu FROM per GROUP BY d),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY d ORDER BY units DESC, lcl_id) AS INTEGER)
           AS rank
    FROM per
)
SELECT ranked.d AS reading_date, CAST(h AS INTEGER) AS peak_hour, rank, lcl_id,
       CAST(units AS DOUBLE) / 10000.0 AS peak_hour_kwh, CAST(units AS DOUBLE) / pu AS share_of_peak
FROM ranked JOIN tot ON ranked.d = tot.d WHERE rank <= 3
"""

HOUSEHOLD_MONTH_RANKING_SQL = f"""
SELECT year, month, rank, lcl_id, total_kwh, days_with_data FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY year, month
                                      ORDER BY total_kwh DESC, lcl_id) AS INTEGER) AS rank
    FROM ({HOUSEHOLD_MONTHLY_USAGE_SQL}) hm) WHERE rank <= 10
"""

ANOMALY_RATE_BY_TIER_SQL = _ANOMALY_CTE + """,
pa AS (SELECT lcl_id, count(*) AS n FROM a GROUP BY lcl_id)
SELECT consumer_tier, CAST(count(*) AS BIGINT) AS households,
       CAST(sum(reading_count) AS BIGINT) AS readings,
       CAST(coalesce(sum(pa.n), 0) AS BIGINT) AS anomalies,
       coalesce(sum(pa.n), 0) * 1000.0 / sum(reading_count) AS anomalies_per_1000_readings
FROM hs LEFT JOIN pa ON hs.lcl_id = pa.lcl_id GROUP BY consumer_tier
"""

FORECAST_BACKTEST_SQL = """
WITH h AS (SELECT DISTINCT * FROM forecast_store WHERE actual_kwh IS NOT NULL)
SELECT model_name, generated_at, CAST(count(*) AS BIGINT) AS days,
       sum(abs(round((forecast_kwh - actual_kwh) * 100))) / count(*) / 100.0 AS mean_abs_error,
       sum(round((forecast_kwh - actual_kwh) * 100)) / count(*) / 100.0 AS mean_error,
       count(*) FILTER (WHERE actual_kwh BETWEEN lower_bound AND upper_bound) / count(*)
           AS band_coverage
FROM h GROUP BY 1, 2
"""

INGEST_LAG_SQL = """
WITH l AS (
    SELECT CAST(reading_datetime AS DATE) AS reading_date,
           epoch(ingested_at) - epoch(reading_datetime) AS lag
    FROM meter_readings
)
SELECT reading_date, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE lag > 86400) AS BIGINT) AS late_rows,
       CAST(max(lag) AS BIGINT) AS max_lag_seconds, avg(lag) AS avg_lag_seconds
FROM l GROUP BY 1
"""

DUPLICATE_READINGS_SQL = """
SELECT CAST(reading_datetime AS DATE) AS reading_date, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT (lcl_id, reading_datetime, kwh)) AS BIGINT) AS distinct_readings,
       CAST(count(*) - count(DISTINCT (lcl_id, reading_datetime, kwh)) AS BIGINT) AS extra_copies
FROM meter_readings WHERE isfinite(kwh) GROUP BY 1
"""

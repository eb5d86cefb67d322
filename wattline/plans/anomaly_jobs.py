"""The anomaly job and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.operators import anomalies as an
from wattline.operators import households as hh
from wattline.operators import reports
from wattline.operators.usage import household_day
from wattline.plans.common import shared, store
from wattline.plans.household_jobs import _HOUSEHOLD_CTE
from wattline.sources.tables import read_readings


def hourly_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.hourly_baseline(read_readings(spark, tables_dir)).drop("mean_units")


def reading_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.score_readings(read_readings(spark, tables_dir))


def _anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.detect_anomalies(read_readings(spark, tables_dir))


def energy_anomalies(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                     write: bool = True) -> DataFrame:
    """Flag spikes and replace the whole (month-partitioned) anomalies table
    with this run's rows; report the counts."""
    result = _anomalies(spark, tables_dir)
    if not write:
        return result
    stored = store(spark, "energy_anomalies", result,
                   warehouse, mode="replace", tables_dir=tables_dir)
    counts = an.anomaly_counts(stored).first()
    print(f"anomalies: {counts['total_anomalies']} total, {counts['critical_count']} critical, "
          f"{counts['high_count']} high")
    return stored


def anomaly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.anomaly_counts(_anomalies(spark, tables_dir))


def anomaly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.anomaly_report(_anomalies(spark, tables_dir))


def severity_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.severity_breakdown(_anomalies(spark, tables_dir))


def critical_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.critical_anomalies(_anomalies(spark, tables_dir))


def daily_anomaly_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_anomaly_timeline(_anomalies(spark, tables_dir))


def household_anomaly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = read_readings(spark, tables_dir)
    hd = shared(household_day(r))
    return reports.household_anomaly_summary(an.detect_anomalies(r, hd=hd),
                                             hh.household_summary(r, hd=hd))


# Baselines, scores and flagged spikes, shared by the SQL below.
_ANOMALY_CTE = _HOUSEHOLD_CTE + """,
b AS (
    SELECT lcl_id, h, CAST(sum(u) AS DOUBLE) / count(*) AS mu,
           CAST(sum(u) AS DOUBLE) / count(*) / 10000.0 AS m, stddev_pop(kwh) AS sd,
           count(*) AS n
    FROM r GROUP BY lcl_id, h HAVING stddev_pop(kwh) > 0.01
),
z AS (
    SELECT r.lcl_id, r.reading_datetime, r.kwh, b.m, b.mu, b.sd, (r.kwh - b.m) / b.sd AS z
    FROM r JOIN b ON r.lcl_id = b.lcl_id AND r.h = b.h
),
a AS (
    SELECT lcl_id, reading_datetime, kwh, round_even(mu, 0) / 10000.0 AS expected_kwh,
           round_even(sd, 4) AS baseline_std, round_even(z, 2) AS z_score,
           'Z-Score (Household-Hour Baseline)' AS anomaly_method,
           CASE WHEN z >= 5 THEN 'Critical' WHEN z >= 3.5 THEN 'High' ELSE 'Warning' END
               AS severity,
           CAST(now() AS TIMESTAMP) AS detected_at
    FROM z WHERE z >= 3 AND kwh > m + 0.5
)"""

HOURLY_BASELINE_SQL = _ANOMALY_CTE + """
SELECT lcl_id, h AS hour, m AS baseline_mean, sd AS baseline_std,
       CAST(n AS BIGINT) AS reading_count FROM b
"""

READING_ZSCORES_SQL = _ANOMALY_CTE + """
SELECT lcl_id, reading_datetime, kwh, round_even(mu, 0) / 10000.0 AS expected_kwh,
       round_even(sd, 4) AS baseline_std, round_even(z, 2) AS z_score FROM z
"""

ENERGY_ANOMALIES_SQL = _ANOMALY_CTE + "\nSELECT * FROM a\n"

ANOMALY_COUNTS_SQL = _ANOMALY_CTE + """
SELECT CAST(count(*) AS BIGINT) AS total_anomalies,
       CAST(count(*) FILTER (WHERE severity = 'Critical') AS BIGINT) AS critical_count,
       CAST(count(*) FILTER (WHERE severity = 'High') AS BIGINT) AS high_count
FROM a
"""

ANOMALY_REPORT_SQL = _ANOMALY_CTE + """
SELECT * FROM a ORDER BY z_score DESC, lcl_id, reading_datetime
"""

SEVERITY_BREAKDOWN_SQL = _ANOMALY_CTE + """
SELECT severity, CAST(count(*) AS BIGINT) AS anomaly_count FROM a GROUP BY 1
"""

CRITICAL_ANOMALIES_SQL = _ANOMALY_CTE + """
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY z_score DESC, lcl_id, reading_datetime, kwh)
                AS INTEGER) AS rank,
           lcl_id, reading_datetime, kwh, expected_kwh, z_score
    FROM a WHERE severity = 'Critical') WHERE rank <= 10
"""

DAILY_ANOMALY_TIMELINE_SQL = _ANOMALY_CTE + """
SELECT CAST(reading_datetime AS DATE) AS reading_date, severity,
       CAST(count(*) AS BIGINT) AS anomaly_count, max(z_score) AS max_z_score
FROM a GROUP BY 1, 2
"""

HOUSEHOLD_ANOMALY_SUMMARY_SQL = _ANOMALY_CTE + """
SELECT a.lcl_id, CAST(count(*) AS BIGINT) AS anomaly_count,
       CAST(count(*) FILTER (WHERE severity = 'Critical') AS BIGINT) AS critical_count,
       CAST(count(*) FILTER (WHERE severity = 'High') AS BIGINT) AS high_count,
       CAST(count(*) FILTER (WHERE severity = 'Warning') AS BIGINT) AS warning_count,
       max(z_score) AS max_z_score, any_value(hs.consumer_tier) AS consumer_tier
FROM a JOIN hs ON a.lcl_id = hs.lcl_id GROUP BY a.lcl_id
"""

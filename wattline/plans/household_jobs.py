"""Household profiles, rankings and consumer tiers over the raw readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.operators import households as hh
from wattline.operators import reports
from wattline.operators.usage import household_day
from wattline.plans.common import has_readings, shared, store
from wattline.plans.rollup_jobs import _READINGS_CTE
from wattline.sources.tables import read_readings


def household_summary(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                      write: bool = True) -> DataFrame:
    """The scheduled household profile with fixed-threshold tiers; stored
    replacing rows of the same household."""
    r = read_readings(spark, tables_dir)
    result = hh.household_summary(r)
    if write and has_readings(r):
        return store(spark, "household_energy_summary", result, warehouse, tables_dir=tables_dir)
    return result


def household_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.household_ranking(hh.household_summary(read_readings(spark, tables_dir)))


def top_consumers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_consumers(hh.household_summary(read_readings(spark, tables_dir)))


def household_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hh.household_hourly_profile(read_readings(spark, tables_dir))


def approx_daily_household_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hh.approx_daily_household_count(read_readings(spark, tables_dir))


def tier_cutpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hh.tier_cutpoints(read_readings(spark, tables_dir))


def approx_tier_cutpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hh.tier_cutpoints(read_readings(spark, tables_dir), exact=False)


def household_tiers_quantile(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = read_readings(spark, tables_dir)
    return hh.household_tiers_quantile(r, hd=shared(household_day(r)))


def tier_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.tier_distribution(hh.household_summary(read_readings(spark, tables_dir)))


def quantile_tier_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = read_readings(spark, tables_dir)
    return reports.tier_distribution(hh.household_tiers_quantile(r, hd=shared(household_day(r))))


def tier_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = read_readings(spark, tables_dir)
    hd = shared(household_day(r))
    return reports.tier_crosstab(hh.household_summary(r, hd=hd),
                                 hh.household_tiers_quantile(r, hd=hd))


# Per-household statistics in whole units, shared by the SQL below.
_HOUSEHOLD_CTE = _READINGS_CTE + """,
t AS (
    SELECT lcl_id, min(reading_datetime) AS first_reading, max(reading_datetime) AS last_reading,
           count(DISTINCT d) AS days, sum(u) AS su, count(*) AS n,
           min(kwh) AS min_kwh, max(kwh) AS max_kwh
    FROM r GROUP BY lcl_id
),
hs AS (
    SELECT lcl_id, first_reading, last_reading, CAST(days AS BIGINT) AS days_active,
           CAST(su AS DOUBLE) / 10000.0 AS total_kwh,
           round_even(CAST(su AS DOUBLE) / n, 0) / 10000.0 AS avg_kwh_per_reading,
           round_even(CAST(su AS DOUBLE) / greatest(days, 1), 0) / 10000.0 AS avg_daily_kwh,
           min_kwh, max_kwh, CAST(n AS BIGINT) AS reading_count,
           CASE WHEN su > 150000 * days THEN 'High Consumer'
                WHEN su >= 50000 * days THEN 'Medium Consumer'
                ELSE 'Low Consumer' END AS consumer_tier
    FROM t
),
q AS (
    SELECT quantile_cont(CAST(su AS DOUBLE) / days / 10000.0, 0.33) AS q33,
           quantile_cont(CAST(su AS DOUBLE) / days / 10000.0, 0.66) AS q66,
           CAST(count(*) AS BIGINT) AS households
    FROM t
),
hq AS (
    SELECT lcl_id, first_reading, last_reading, CAST(days AS BIGINT) AS days_active,
           CAST(su AS DOUBLE) / 10000.0 AS total_kwh,
           CAST(su AS DOUBLE) / n / 10000.0 AS avg_kwh_per_reading,
           CAST(su AS DOUBLE) / days / 10000.0 AS avg_daily_kwh,
           min_kwh, max_kwh, CAST(n AS BIGINT) AS reading_count,
           CASE WHEN CAST(su AS DOUBLE) / days / 10000.0 < q33 THEN 'Low'
                WHEN CAST(su AS DOUBLE) / days / 10000.0 < q66 THEN 'Medium'
                ELSE 'High' END AS consumer_tier
    FROM t CROSS JOIN q
)"""

HOUSEHOLD_SUMMARY_SQL = _HOUSEHOLD_CTE + "\nSELECT * FROM hs\n"

HOUSEHOLD_RANKING_SQL = _HOUSEHOLD_CTE + """
SELECT lcl_id, first_reading, last_reading, days_active, total_kwh, avg_daily_kwh,
       reading_count, consumer_tier
FROM hs ORDER BY total_kwh DESC, lcl_id
"""

TOP_CONSUMERS_SQL = _HOUSEHOLD_CTE + """
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY total_kwh DESC, lcl_id) AS INTEGER) AS rank,
           lcl_id, total_kwh, avg_daily_kwh, consumer_tier
    FROM hs) WHERE rank <= 10
"""

HOUSEHOLD_HOURLY_PROFILE_SQL = _READINGS_CTE + """
SELECT lcl_id, h AS hour, CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       round_even(CAST(sum(u) AS DOUBLE) / count(*), 0) / 10000.0 AS avg_kwh,
       CAST(count(*) AS BIGINT) AS reading_count
FROM r GROUP BY 1, 2, 3
"""

TIER_CUTPOINTS_SQL = _HOUSEHOLD_CTE + "\nSELECT q33, q66, households FROM q\n"

HOUSEHOLD_TIERS_QUANTILE_SQL = _HOUSEHOLD_CTE + "\nSELECT * FROM hq\n"

TIER_DISTRIBUTION_SQL = _HOUSEHOLD_CTE + """
SELECT consumer_tier, CAST(count(*) AS BIGINT) AS household_count FROM hs GROUP BY 1
"""

QUANTILE_TIER_DISTRIBUTION_SQL = _HOUSEHOLD_CTE + """
SELECT consumer_tier, CAST(count(*) AS BIGINT) AS household_count FROM hq GROUP BY 1
"""

TIER_CROSSTAB_SQL = _HOUSEHOLD_CTE + """
SELECT hs.consumer_tier AS fixed_tier, hq.consumer_tier AS quantile_tier,
       CAST(count(*) AS BIGINT) AS household_count
FROM hs JOIN hq USING (lcl_id) GROUP BY 1, 2
"""

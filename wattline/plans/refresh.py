"""The daily refresh: gate on ingestion, rebuild every analytics table from
the full raw history, report table counts.

The shared aggregates (household-day, per-clock-hour statistics and the
date series) are computed once and persisted, so the raw readings are scanned and
shuffled once per grain rather than once per table; a lost executor's
blocks are recomputed from lineage.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.numeric import kwh_units
from wattline.operators import anomalies as an
from wattline.operators import forecast as fc
from wattline.operators import households as hh
from wattline.operators import rollups
from wattline.operators.usage import household_day, hour_stats, totals_from_hour_stats
from wattline.plans.common import read_analytics, shared, store
from wattline.sources.tables import read_readings

TABLE_NAMES = ["raw_smart_meter_events", "hourly_energy_consumption", "daily_energy_consumption",
               "monthly_energy_consumption", "household_energy_summary", "energy_anomalies",
               "energy_forecast"]


def ingestion_summary(r: DataFrame) -> DataFrame:
    """One row: rows, time range, mean kWh (NaN left out) and households."""
    kwh = F.col("kwh")
    usable = kwh.isNotNull() & ~F.isnan(kwh)
    units = F.when(usable, kwh_units(kwh))
    return r.agg(F.count(F.lit(1)).alias("total_rows"),
                 F.min("reading_datetime").alias("first_reading"),
                 F.max("reading_datetime").alias("last_reading"),
                 (F.sum(units) / F.count(units) / F.lit(10000.0)).alias("avg_kwh"),
                 F.count_distinct("lcl_id").alias("households"))


def verify_ingestion(spark: SparkSession, tables_dir: str,
                     readings: DataFrame | None = None) -> DataFrame:
    """Fail when the raw readings table (or ``readings``) is empty; else report
    its figures."""
    summary = ingestion_summary(read_readings(spark, tables_dir) if readings is None else readings)
    row = summary.first()
    if not row or row["total_rows"] == 0:
        raise RuntimeError("the raw readings table is empty; nothing to refresh")
    return spark.createDataFrame([row], summary.schema)


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias("row_count")) \
             .select(F.lit(name).alias("table_name"), "row_count")


def _counts(frames: dict) -> DataFrame:
    out = None
    for name in TABLE_NAMES:
        part = _count(frames[name], name)
        out = part if out is None else out.unionByName(part)
    return out


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts the seven analytics tables would have after a refresh."""
    r = read_readings(spark, tables_dir)
    hd = shared(household_day(r))
    hs = shared(hour_stats(r))
    series = shared(fc.daily_series(r, hd=hd))
    return _counts({
        "raw_smart_meter_events": r,
        "hourly_energy_consumption": rollups.hourly_rollup(r, hd=hd, hs=hs),
        "daily_energy_consumption": rollups.daily_rollup(r, hd=hd, totals=totals_from_hour_stats(hs)),
        "monthly_energy_consumption": rollups.monthly_rollup(r, hd=hd),
        "household_energy_summary": hh.household_summary(r, hd=hd),
        "energy_anomalies": an.detect_anomalies(r, hd=hd),
        "energy_forecast": fc.demand_forecast(series),
    })


def refresh_analytics(spark: SparkSession, tables_dir: str,
                      warehouse: str | None = None, readings: DataFrame | None = None) -> DataFrame:
    """Rebuild all analytics tables from the raw readings; return their
    counts.  Running it twice on the same input leaves the same tables.

    Pass ``readings`` to include what was appended since, as the daily run does."""
    r = read_readings(spark, tables_dir) if readings is None else readings
    checked = verify_ingestion(spark, tables_dir, r).first()
    level = StorageLevel.MEMORY_AND_DISK
    hd = household_day(r).persist(level)
    hs = hour_stats(r).persist(level)
    totals = totals_from_hour_stats(hs)
    series = fc.daily_series(r, hd=hd).persist(level)
    try:
        # The run recomputes the whole history, so each table is replaced as
        # a whole: no key appears twice and no stale key survives.
        def put(name, df, mode="replace"):
            store(spark, name, df, warehouse, mode=mode, tables_dir=tables_dir)

        put("hourly_energy_consumption", rollups.hourly_rollup(r, hd=hd, hs=hs))
        put("daily_energy_consumption", rollups.daily_rollup(r, hd=hd, totals=totals))
        put("monthly_energy_consumption", rollups.monthly_rollup(r, hd=hd))
        put("household_energy_summary", hh.household_summary(r, hd=hd))
        put("energy_anomalies", an.detect_anomalies(r, hd=hd))
        if series.count() >= fc.MIN_HISTORY_DAYS:
            put("energy_forecast", fc.demand_forecast(series))
    finally:
        for df in (hd, hs, series):
            df.unpersist()
    counts = [("raw_smart_meter_events", int(checked["total_rows"]))]
    for name in TABLE_NAMES[1:]:
        counts.append((name, read_analytics(spark, name, warehouse, tables_dir).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


VERIFY_INGESTION_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_rows, min(reading_datetime) AS first_reading,
       max(reading_datetime) AS last_reading,
       sum(CASE WHEN isfinite(kwh) THEN TRY_CAST(round(kwh * 10000) AS BIGINT) END)
           / count(CASE WHEN isfinite(kwh) THEN 1 END) / 10000.0 AS avg_kwh,
       CAST(count(DISTINCT lcl_id) AS BIGINT) AS households
FROM meter_readings
"""


def _table_counts_sql() -> str:
    from wattline.plans.anomaly_jobs import ENERGY_ANOMALIES_SQL
    from wattline.plans.forecast_jobs import DEMAND_FORECAST_SQL
    from wattline.plans.household_jobs import HOUSEHOLD_SUMMARY_SQL
    from wattline.plans.rollup_jobs import DAILY_ROLLUP_SQL, HOURLY_ROLLUP_SQL, MONTHLY_ROLLUP_SQL
    parts = [("raw_smart_meter_events", "SELECT * FROM meter_readings"),
             ("hourly_energy_consumption", HOURLY_ROLLUP_SQL),
             ("daily_energy_consumption", DAILY_ROLLUP_SQL),
             ("monthly_energy_consumption", MONTHLY_ROLLUP_SQL),
             ("household_energy_summary", HOUSEHOLD_SUMMARY_SQL),
             ("energy_anomalies", ENERGY_ANOMALIES_SQL),
             ("energy_forecast", DEMAND_FORECAST_SQL)]
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql}) t"
        for name, sql in parts)


TABLE_COUNTS_SQL = _table_counts_sql()

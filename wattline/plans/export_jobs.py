"""Exports of reports for external tools, and the stored raw readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wattline import schemas
from wattline.functions.calendar import month_key
from wattline.operators import households, reports, rollups
from wattline.plans.common import analytics_root, table_dir
from wattline.plans.household_jobs import HOUSEHOLD_SUMMARY_SQL
from wattline.plans.report_jobs import DAILY_TREND_SQL
from wattline.session import new_run_id
from wattline.sources.exports import (export_json_lines, export_tsv, read_json_lines,
                                      read_tsv)
from wattline.sources.tables import read_readings, write_table


def _export_dir(spark, tables_dir, warehouse, name):
    return f"{analytics_root(spark, warehouse, tables_dir)}/_exports/{name}-{new_run_id()}"


def daily_trend_tsv_export(spark: SparkSession, tables_dir: str,
                           warehouse: str | None = None) -> DataFrame:
    """Write the daily trend as headerless TSV files; returns them read back."""
    trend = reports.daily_trend(rollups.daily_rollup(read_readings(spark, tables_dir)))
    path = _export_dir(spark, tables_dir, warehouse, "daily_trend")
    export_tsv(trend, path)
    return read_tsv(spark, path, trend.schema)


def household_summary_json_export(spark: SparkSession, tables_dir: str,
                                  warehouse: str | None = None) -> DataFrame:
    """Write the household profiles as JSON lines; returns them read back."""
    profile = households.household_summary(read_readings(spark, tables_dir))
    path = _export_dir(spark, tables_dir, warehouse, "household_summary")
    export_json_lines(profile, path)
    return read_json_lines(spark, path, schemas.HOUSEHOLD)


RAW_WITH_MONTH = T.StructType(schemas.RAW_READINGS.fields +
                              [T.StructField("month_key", T.IntegerType(), True)])


def readings_table_write(spark: SparkSession, tables_dir: str,
                         warehouse: str | None = None) -> DataFrame:
    """Store the raw readings, all rows as they are, with the declared
    schema, partitioned by month_key and sorted by household and time within
    each partition; returns the stored table read back."""
    r = schemas.conform(read_readings(spark, tables_dir), schemas.RAW_READINGS)
    path = write_table(r.withColumn("month_key", month_key("reading_datetime")),
                       table_dir(spark, "raw_smart_meter_events", warehouse, tables_dir),
                       partition_by=["month_key"], sort_by=["lcl_id", "reading_datetime"])
    return spark.read.schema(RAW_WITH_MONTH).parquet(path).select(
        *[f.name for f in RAW_WITH_MONTH.fields])


DAILY_TREND_TSV_EXPORT_SQL = DAILY_TREND_SQL

HOUSEHOLD_SUMMARY_JSON_EXPORT_SQL = HOUSEHOLD_SUMMARY_SQL

READINGS_TABLE_WRITE_SQL = """
SELECT lcl_id, reading_datetime, kwh, ingested_at,
       CAST(year(reading_datetime) * 100 + month(reading_datetime) AS INTEGER) AS month_key
FROM meter_readings
"""

"""Daily refresh without a full rebuild.

Readings arrive in loads, one per date of arrival.  For each load two small tables
are kept: its hourly sums per date, and the households that it was the first to
report on a date.  They can be added up, so a refresh reads the new readings and the
sums of the dates that these touch, and no older readings.  Any number of loads is
taken in one run.

A load counts as processed once it is in the log, which is written last.  A run that
broke off is repeated from the start and replaces what it had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.functions.calendar import month_key
from wattline.functions.numeric import kwh_units, units_to_kwh
from wattline.operators.rollups import daily_columns
from wattline.plans.common import analytics_root, shared, store
from wattline.sources.tables import _fs, read_readings

HOURS = [f"hour{h}" for h in range(24)]
SUMS = ("load_date date, reading_date date, reading_count bigint, min_kwh double, max_kwh double, "
        + ", ".join(f"{h} bigint" for h in HOURS))
SEEN = "load_date date, month_key int, reading_date date, lcl_id string"
LOG = ("load_date date, reading_date date, added_count bigint, previous_total_kwh double, "
       "total_kwh double, reading_count bigint, household_count bigint, peak_hour int")


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    fs, folder = _fs(spark, path)
    return spark.read.schema(schema).parquet(path) if fs.exists(folder) else spark.createDataFrame([], schema)


def _write(rows: DataFrame, path: str, *partitions: str) -> None:
    (rows.repartition(*partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))


def load_sums(r: DataFrame) -> DataFrame:
    """Per load and date: kWh units of each hour (null without readings), number of
    readings and extremes."""
    hour = F.hour("reading_datetime")
    return (r.groupBy("load_date", "reading_date")
            .agg(F.count("*").alias("reading_count"), F.min("kwh").alias("min_kwh"), F.max("kwh").alias("max_kwh"),
                 *(F.sum(F.when(hour == h, kwh_units())).alias(name) for h, name in enumerate(HOURS))))


def running_days(sums: DataFrame, households: DataFrame) -> DataFrame:
    """Statistics of each date right after every load that has readings of it.

    ``households`` holds how many households each load was first to report."""
    upto = Window.partitionBy("reading_date").orderBy("load_date")
    hours = [F.sum(h).over(upto).alias(h) for h in HOURS]
    peak = F.array_max(F.array(*(F.when(F.col(h).isNotNull(), F.struct(F.col(h).alias("units"), F.lit(-i).alias("hour")))
                                 for i, h in enumerate(HOURS))))
    units = F.expr(" + ".join(f"coalesce({h}, 0)" for h in HOURS))
    return (sums.join(households, ["load_date", "reading_date"], "left")
            .select("load_date", "reading_date", F.col("reading_count").alias("added_count"),
                    F.sum("reading_count").over(upto).alias("reading_count"),
                    F.coalesce(F.sum("households").over(upto), F.lit(0)).alias("household_count"),
                    F.min("min_kwh").over(upto).alias("min_kwh"), F.max("max_kwh").over(upto).alias("max_kwh"), *hours)
            .withColumn("units", units).withColumn("peak_hour", -peak["hour"])
            .withColumn("previous_units", F.lag("units").over(upto))
            .withColumn("newest", F.lead("load_date").over(upto).isNull()))


def refresh_touched_days(readings: DataFrame, root: str) -> DataFrame:
    """Process the loads among ``readings`` that are not in the log under ``root`` and
    return the log: per load and date touched, the date's figures before and after.

    A load is every row with one date of ``ingested_at``; pass it when it is complete.
    The stored daily table then equals a rollup of all loads so far.  Rows without a
    kWh value are left out, and repeated rows count."""
    spark = readings.sparkSession
    log = _read(spark, f"{root}/changed_days", LOG)
    done = shared(log.select("load_date").distinct())
    new = (readings.where("kwh is not null and not isnan(kwh)")
           .select("lcl_id", "reading_datetime", "kwh", F.to_date("ingested_at").alias("load_date"),
                   F.to_date("reading_datetime").alias("reading_date"))
           .join(done, "load_date", "left_anti"))
    sums = shared(load_sums(new))
    if sums.isEmpty():
        return log
    days = sums.select("reading_date").distinct()
    months = [r.month for r in days.select(month_key("reading_date").alias("month")).distinct().collect()]
    before = (_read(spark, f"{root}/households_seen", SEEN).where(F.col("month_key").isin(months))
              .join(done, "load_date", "left_semi"))
    seen = shared(new.groupBy("reading_date", "lcl_id").agg(F.min("load_date").alias("load_date"))
                  .join(before.select("reading_date", "lcl_id"), ["reading_date", "lcl_id"], "left_anti")
                  .withColumn("month_key", month_key("reading_date")))
    earlier = (_read(spark, f"{root}/load_sums", SUMS).join(done, "load_date", "left_semi")
               .join(days, "reading_date", "left_semi"))
    households = (before.join(days, "reading_date", "left_semi").select("load_date", "reading_date")
                  .unionByName(seen.select("load_date", "reading_date"))
                  .groupBy("load_date", "reading_date").agg(F.count("*").alias("households")))
    running = shared(running_days(earlier.unionByName(sums), households))
    _write(sums, f"{root}/load_sums", "load_date")
    _write(seen, f"{root}/households_seen", "month_key", "load_date")
    store(spark, "daily_energy_consumption", daily_columns(running.where("newest")), root)
    changed = running.join(done, "load_date", "left_anti").select(
        "load_date", "reading_date", "added_count", units_to_kwh("previous_units").alias("previous_total_kwh"),
        units_to_kwh("units").alias("total_kwh"), "reading_count", "household_count", "peak_hour")
    changed.coalesce(1).write.mode("append").parquet(f"{root}/changed_days")
    return _read(spark, f"{root}/changed_days", LOG)


def incremental_daily_refresh(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Bring the stored daily table up to date with the loads that arrived since the
    last run; returns the log of all changed dates."""
    root = warehouse or f"{analytics_root(spark, None, tables_dir)}/_incremental"
    return refresh_touched_days(read_readings(spark, tables_dir), root)


INCREMENTAL_DAILY_REFRESH_SQL = """
WITH r AS (
    SELECT lcl_id, CAST(reading_datetime AS DATE) AS reading_date, hour(reading_datetime) AS h,
           TRY_CAST(round(kwh * 10000) AS BIGINT) AS u, CAST(ingested_at AS DATE) AS load_date
    FROM meter_readings WHERE isfinite(kwh)
),
d AS (SELECT load_date, reading_date, count(*) AS n, sum(u) AS u FROM r GROUP BY 1, 2),
s AS (SELECT reading_date, load_date, count(*) AS c FROM (
          SELECT reading_date, lcl_id, min(load_date) AS load_date FROM r GROUP BY 1, 2) GROUP BY 1, 2),
hours AS (SELECT load_date, reading_date, h, sum(u) AS u FROM r GROUP BY 1, 2, 3),
p AS (
    SELECT load_date, reading_date, arg_max(h, u * 100 - h) AS peak_hour FROM (
        SELECT d.load_date, d.reading_date, h, sum(hours.u) AS u
        FROM d JOIN hours ON hours.reading_date = d.reading_date AND hours.load_date <= d.load_date
        GROUP BY 1, 2, 3) GROUP BY 1, 2
)
SELECT d.load_date, d.reading_date, n AS added_count,
       (sum(u) OVER upto - u) / 10000.0 * CASE WHEN row_number() OVER upto > 1 THEN 1 END
           AS previous_total_kwh,
       sum(u) OVER upto / 10000.0 AS total_kwh, CAST(sum(n) OVER upto AS BIGINT) AS reading_count,
       CAST(sum(coalesce(c, 0)) OVER upto AS BIGINT) AS household_count,
       CAST(peak_hour AS INTEGER) AS peak_hour
FROM d LEFT JOIN s USING (load_date, reading_date) JOIN p USING (load_date, reading_date)
WINDOW upto AS (PARTITION BY d.reading_date ORDER BY d.load_date)
"""

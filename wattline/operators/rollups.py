"""Calendar rollups of all households together: hourly, daily and monthly.

Each rollup exists in a scheduled form (means rounded half to even to 4
places) and a standalone form (``scale=None``, unrounded).  Totals are exact
sums of 0.0001 kWh units.  Distinct household counts are exact: they come
from the household-day aggregate (one row per household and date, about a
48th of the readings), so a hot id never lands in one task with its raw
readings and no grain needs an (hour, household) shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions import calendar as cal
from wattline.functions.numeric import mean_units, units_to_kwh
from wattline.operators.usage import (date_hour_totals, hour_stats, household_day,
                                      household_hour_sets, households_per_hour)


def hourly_rollup(r: DataFrame, scale: int | None = 4,
                  hd: DataFrame | None = None, hs: DataFrame | None = None) -> DataFrame:
    """Statistics per clock hour with calendar parts.

    Totals and extremes are combined map-side by hour; distinct households
    come from the household-day aggregate's hour sets.  Both sides have one
    row per hour when they meet.
    """
    hd = household_hour_sets(r) if hd is None else hd
    hs = hour_stats(r) if hs is None else hs
    agg = hs.join(households_per_hour(hd), "reading_hour")
    h = F.col("reading_hour")
    return agg.select(
        "reading_hour",
        F.year(h).cast("int").alias("year"),
        F.month(h).cast("int").alias("month"),
        F.dayofmonth(h).cast("int").alias("day"),
        F.hour(h).cast("int").alias("hour"),
        cal.day_of_week(h.cast("date")).alias("day_of_week"),
        cal.is_weekend(h.cast("date")).alias("is_weekend"),
        units_to_kwh("units").alias("total_kwh"),
        mean_units("units", "reading_count", scale).alias("avg_kwh"),
        "min_kwh", "max_kwh",
        F.col("reading_count").cast("long").alias("reading_count"),
        F.col("household_count").cast("long").alias("household_count"))


def daily_peak_hour(r: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Per date, the hour of day with the largest summed kWh; ties go to the
    earliest hour.  Compared on exact unit totals."""
    totals = date_hour_totals(r) if totals is None else totals
    return (totals.groupBy("reading_date")
                  .agg(F.max_by("hour", F.struct(F.col("units"), -F.col("hour")))
                        .alias("peak_hour")))


def _daily_stats(hd: DataFrame) -> DataFrame:
    return (hd.groupBy("reading_date")
              .agg(F.sum("units").alias("units"),
                   F.sum("reading_count").alias("reading_count"),
                   F.min("min_kwh").alias("min_kwh"),
                   F.max("max_kwh").alias("max_kwh"),
                   F.count(F.lit(1)).alias("household_count")))


def daily_rollup(r: DataFrame, scale: int | None = 4, hd: DataFrame | None = None,
                 totals: DataFrame | None = None) -> DataFrame:
    """Statistics per date with calendar parts, day name and peak hour.

    Both sides of the join are already aggregated to one row per date, so
    the join is between two small tables.
    """
    hd = household_day(r) if hd is None else hd
    stats = _daily_stats(hd)
    peak = daily_peak_hour(r, totals)
    return daily_columns(stats.join(peak, "reading_date", "left"), scale)


def daily_columns(stats: DataFrame, scale: int | None = 4) -> DataFrame:
    """The daily rollup's columns from one row of statistics per date."""
    d = F.col("reading_date")
    return stats.select("reading_date",
                        F.year(d).cast("int").alias("year"),
                        F.month(d).cast("int").alias("month"),
                        F.dayofmonth(d).cast("int").alias("day"),
                        cal.day_of_week(d).alias("day_of_week"),
                        cal.day_name(d).alias("day_name"),
                        cal.is_weekend(d).alias("is_weekend"),
                        units_to_kwh("units").alias("total_kwh"),
                        mean_units("units", "reading_count", scale).alias("avg_kwh"),
                        "min_kwh", "max_kwh",
                        F.col("reading_count").cast("long").alias("reading_count"),
                        F.col("household_count").cast("long").alias("household_count"),
                        F.col("peak_hour").cast("int").alias("peak_hour"))


def monthly_rollup(r: DataFrame, scale: int | None = 4,
                   hd: DataFrame | None = None) -> DataFrame:
    """Statistics per (year, month), with month name, season and the mean
    per date that has data.

    The two distinct counts (households and dates) come from two groupings
    of the household-day aggregate, not from one aggregate with two
    DISTINCT columns, which Spark would expand row by row.
    """
    hd = household_day(r) if hd is None else hd
    ym = [F.year("reading_date").cast("int").alias("year"),
          F.month("reading_date").cast("int").alias("month")]
    per_household = (hd.groupBy("lcl_id", *ym)
                       .agg(F.sum("units").alias("units"),
                            F.sum("reading_count").alias("reading_count"),
                            F.min("min_kwh").alias("min_kwh"),
                            F.max("max_kwh").alias("max_kwh")))
    stats = (per_household.groupBy("year", "month")
                          .agg(F.sum("units").alias("units"),
                               F.sum("reading_count").alias("reading_count"),
                               F.min("min_kwh").alias("min_kwh"),
                               F.max("max_kwh").alias("max_kwh"),
                               F.count(F.lit(1)).alias("household_count")))
    days = (hd.select("reading_date").distinct()
              .groupBy(*ym).agg(F.count(F.lit(1)).alias("days")))
    return (stats.join(days, ["year", "month"])
                 .select("year", "month",
                         cal.month_name("month").alias("month_name"),
                         cal.season("month").alias("season"),
                         units_to_kwh("units").alias("total_kwh"),
                         mean_units("units", "days", scale).alias("avg_daily_kwh"),
                         mean_units("units", "reading_count", scale).alias("avg_kwh"),
                         "min_kwh", "max_kwh",
                         F.col("reading_count").cast("long").alias("reading_count"),
                         F.col("household_count").cast("long").alias("household_count")))

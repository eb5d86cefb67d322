"""Usable readings and the per-household aggregates the rollups share.

Rows with a NaN (or NULL) kWh carry no reading and are left out; repeated
rows count, as the raw table keeps them.  The household-day aggregate is the
shared base of the daily, monthly, household and forecast work: it shrinks the
readings about 48-fold with a map-side partial aggregate before its shuffle,
and it turns any hot household id into one row per date, so nothing
downstream of it is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.calendar import hour_start
from wattline.functions.numeric import kwh_units, units_to_kwh, mean_units


def usable_readings(r: DataFrame, keep=()) -> DataFrame:
    """Readings with a kWh value, with their unit count, date and hour, and the columns
    named in ``keep``."""
    kwh = F.col("kwh")
    return (r.filter(kwh.isNotNull() & ~F.isnan(kwh))
             .select("lcl_id", "reading_datetime", "kwh",
                     kwh_units().alias("units"),
                     F.col("reading_datetime").cast("date").alias("reading_date"),
                     F.hour("reading_datetime").cast("int").alias("hour"), *keep))


def household_day(r: DataFrame) -> DataFrame:
    """Per (lcl_id, reading_date): unit total, reading count, extremes, the
    first and last reading time of the day, and ``hours_mask``, a 24-bit set
    of the hours of day with a reading (bit h for hour h)."""
    return (usable_readings(r)
            .groupBy("lcl_id", "reading_date")
            .agg(F.sum("units").alias("units"),
                 F.count(F.lit(1)).alias("reading_count"),
                 F.min("kwh").alias("min_kwh"),
                 F.max("kwh").alias("max_kwh"),
                 F.min("reading_datetime").alias("first_reading"),
                 F.max("reading_datetime").alias("last_reading"),
                 F.bit_or(F.expr("shiftleft(1, hour)")).alias("hours_mask")))


def household_hour_sets(r: DataFrame) -> DataFrame:
    """Per (lcl_id, reading_date): only the 24-bit set of hours with a
    reading; the slim form of the household-day aggregate when nothing else
    of it is needed."""
    return (usable_readings(r)
            .groupBy("lcl_id", "reading_date")
            .agg(F.bit_or(F.expr("shiftleft(1, hour)")).alias("hours_mask")))


def hour_stats(r: DataFrame) -> DataFrame:
    """Per clock hour: unit total, reading count and extremes of all
    households.  Combined map-side, so the shuffle carries one row per hour
    per task."""
    return (usable_readings(r)
            .groupBy(hour_start("reading_datetime").alias("reading_hour"))
            .agg(F.sum("units").alias("units"),
                 F.count(F.lit(1)).alias("reading_count"),
                 F.min("kwh").alias("min_kwh"),
                 F.max("kwh").alias("max_kwh")))


def totals_from_hour_stats(hs: DataFrame) -> DataFrame:
    """(reading_date, hour, units) from the per-clock-hour statistics."""
    h = F.col("reading_hour")
    return hs.select(h.cast("date").alias("reading_date"), F.hour(h).cast("int").alias("hour"),
                     "units")


def households_per_hour(hd: DataFrame) -> DataFrame:
    """Exact distinct households per clock hour, from the household-day
    hour sets: each household-day row names the hours it has, so the count
    needs no (hour, household) shuffle, only the household-day one."""
    hours = F.expr("filter(sequence(0, 23), h -> (hours_mask & shiftleft(1, h)) != 0)")
    present = hd.select("reading_date", F.explode(hours).alias("hour"))
    counted = present.groupBy("reading_date", "hour").agg(
        F.count(F.lit(1)).alias("household_count"))
    d = F.col("reading_date")
    return counted.select(
        F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), F.col("hour"),
                             F.lit(0), F.lit(0)).alias("reading_hour"),
        "household_count")


def date_hour_totals(r: DataFrame) -> DataFrame:
    """Per (reading_date, hour of day): the unit total of all households."""
    return (usable_readings(r)
            .groupBy("reading_date", "hour")
            .agg(F.sum("units").alias("units")))


def household_day_usage(r: DataFrame) -> DataFrame:
    """Consumption per household per date: exact total, readings, peak reading."""
    hd = household_day(r)
    return hd.select("lcl_id", "reading_date",
                     units_to_kwh("units").alias("total_kwh"),
                     "reading_count", "max_kwh")


def household_monthly_usage(r: DataFrame, hd: DataFrame | None = None) -> DataFrame:
    """Consumption per household per calendar month, with days that have data
    and the mean per such day (rounded half to even to 4 places)."""
    hd = household_day(r) if hd is None else hd
    hm = (hd.groupBy("lcl_id",
                     F.year("reading_date").cast("int").alias("year"),
                     F.month("reading_date").cast("int").alias("month"))
            .agg(F.sum("units").alias("units"),
                 F.count(F.lit(1)).alias("days_with_data"),
                 F.sum("reading_count").alias("reading_count")))
    return hm.select("lcl_id", "year", "month",
                     units_to_kwh("units").alias("total_kwh"),
                     "days_with_data",
                     mean_units("units", "days_with_data", 4).alias("avg_daily_kwh"),
                     "reading_count")

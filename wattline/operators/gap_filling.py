"""Estimates of the half hours that are missing from a household's days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.numeric import UNITS_PER_KWH, units_to_kwh
from wattline.operators.gaps import SLOTS_PER_DAY
from wattline.operators.usage import usable_readings

_SLOT = "hour * 2 + CAST(minute(reading_datetime) >= 30 AS INT)"


def days_with_estimates(r: DataFrame) -> DataFrame:
    """Per (lcl_id, reading_date): the measured kWh, and ``estimates``, its missing half
    hours (0 to 47) with the kWh that the household usually uses then.

    The usual use is the mean of all readings in that half hour of the day, or of all
    readings if there are none.  Dates without readings are not filled."""
    slots = (usable_readings(r).where("reading_date IS NOT NULL").withColumn("slot", F.expr(_SLOT))
             .groupBy("lcl_id", "reading_date", "slot").agg(F.sum("units").alias("units"), F.count("*").alias("n")))
    days = slots.groupBy("lcl_id", "reading_date").agg(
        F.sum("units").alias("units"), F.bit_or(F.expr("shiftleft(1L, slot)")).alias("present"))
    mean = F.sum("units") / F.sum("n") / F.lit(float(UNITS_PER_KWH))
    usual = (slots.groupBy("lcl_id", "slot").agg(F.sum("units").alias("units"), F.sum("n").alias("n"))
             .groupBy("lcl_id").agg(mean.alias("overall"), F.map_from_entries(F.collect_list(
                 F.struct("slot", F.col("units") / F.col("n") / F.lit(float(UNITS_PER_KWH))))).alias("by_slot")))
    missing = F.expr(f"filter(sequence(0, {SLOTS_PER_DAY - 1}), s -> (present & shiftleft(1L, s)) = 0)")
    estimates = F.transform(missing, lambda s: F.struct(
        s.alias("half_hour"), F.coalesce(F.try_element_at("by_slot", s), "overall").alias("estimated_kwh")))
    return days.join(usual, "lcl_id").select("lcl_id", "reading_date", units_to_kwh("units").alias("measured_kwh"),
                                             estimates.alias("estimates"))


def completed_days(days: DataFrame) -> DataFrame:
    """Measured, estimated and completed kWh of each day of ``days_with_estimates``."""
    estimated = F.aggregate("estimates", F.lit(0.0), lambda total, e: total + e["estimated_kwh"])
    return (days.withColumn("estimated_kwh", estimated)
            .select("lcl_id", "reading_date", "measured_kwh", F.size("estimates").cast("long").alias("missing_count"),
                    "estimated_kwh", (F.col("measured_kwh") + F.col("estimated_kwh")).alias("completed_kwh")))

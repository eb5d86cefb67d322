"""Regional demand adjusted for temperature.

Readings are reduced to one row per household and date before households meet
their regions, so the join and the regional sums do not depend on how many
readings a household sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.numeric import units_to_kwh
from wattline.operators.usage import household_day

# Outdoor temperature below which homes are heated, in °C.
HEATING_BASE_C = 15.5
UNASSIGNED = "Unassigned"


def region_day(r: DataFrame, sites: DataFrame) -> DataFrame:
    """Exact consumption and readings per region and date.  Households without
    a known region count under ``Unassigned``."""
    return (household_day(r).join(sites.select("lcl_id", "region"), "lcl_id", "left")
            .groupBy(F.coalesce("region", F.lit(UNASSIGNED)).alias("region"), "reading_date")
            .agg(F.sum("units").alias("units"), F.sum("reading_count").alias("reading_count"))
            .select("region", "reading_date", units_to_kwh("units").alias("total_kwh"),
                    "reading_count"))


def normalise(demand: DataFrame, weather: DataFrame) -> DataFrame:
    """Demand per region and date as it would be at that month's usual weather.
    ``demand`` comes from ``region_day`` and is read twice.

    Each region's demand per reading is fitted as a line over heating degrees
    (how far the day's mean lies below ``HEATING_BASE_C``).  The line's slope
    moves each day from its own degrees to the month's mean degrees.  Days
    without a temperature keep their totals and have no adjusted value.
    """
    temp = F.when(~F.isnan("mean_temp_c"), F.col("mean_temp_c"))
    days = (weather.select("region", F.col("weather_date").alias("reading_date"),
                           temp.alias("mean_temp_c"))
            .filter("mean_temp_c IS NOT NULL")
            .withColumn("heating_degrees",
                        F.greatest(F.lit(0.0), F.lit(HEATING_BASE_C) - F.col("mean_temp_c"))))
    month = F.month("reading_date").alias("month")
    usual = days.groupBy("region", month).agg(F.avg("heating_degrees").alias("normal_degrees"))
    days = days.withColumn("month", month).join(usual, ["region", "month"]).drop("month")
    demand = demand.join(days, ["region", "reading_date"], "left")
    h = F.col("heating_degrees")
    slopes = (demand.filter(h.isNotNull()).groupBy("region")
              .agg(F.when(F.min(h) < F.max(h),
                          F.regr_slope(F.col("total_kwh") / F.col("reading_count"), h))
                    .alias("heating_slope")))
    return (demand.join(slopes, "region", "left")
            .select("region", "reading_date", "total_kwh", "reading_count", "mean_temp_c",
                    "heating_degrees", "normal_degrees", "heating_slope",
                    (F.col("total_kwh") - F.col("heating_slope") * F.col("reading_count")
                     * (h - F.col("normal_degrees"))).alias("normalised_kwh")))

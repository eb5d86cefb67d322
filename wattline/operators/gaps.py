"""Stretches of half hours for which a household sent no reading.

A day's half hours are a 48-bit set per household, built with a map-side
partial aggregate.  Windows and joins only see one row per household and date,
however many readings a household sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.operators.usage import usable_readings

SLOTS_PER_DAY = 48


def half_hour_sets(r: DataFrame) -> DataFrame:
    """Per (lcl_id, reading_date): the half hours with a reading, numbered from
    1970-01-01 00:00, in order."""
    slot = F.expr("hour * 2 + CAST(minute(reading_datetime) >= 30 AS INT)")
    sets = (usable_readings(r).filter("reading_date IS NOT NULL")
            .select("lcl_id", "reading_date", slot.alias("slot"))
            .groupBy("lcl_id", "reading_date")
            .agg(F.bit_or(F.expr("shiftleft(1L, slot)")).alias("slots")))
    present = F.expr(f"filter(sequence(0, {SLOTS_PER_DAY - 1}), s -> (slots & shiftleft(1L, s)) != 0)")
    midnight = F.unix_date("reading_date").cast("long") * SLOTS_PER_DAY
    return sets.select("lcl_id", "reading_date",
                       F.transform(present, lambda s: midnight + s).alias("half_hours"))


def missing_reading_gaps(r: DataFrame) -> DataFrame:
    """One row per unbroken run of missing half hours between two readings of a
    household: its first and last missing half hour and their number."""
    by_date = Window.partitionBy("lcl_id").orderBy("reading_date")
    days = half_hour_sets(r).withColumn(
        "earlier", F.lag(F.element_at("half_hours", -1)).over(by_date))

    def step(x, i):
        before = F.when(i == 0, F.col("earlier")).otherwise(F.get("half_hours", i - 1))
        return F.struct(before.alias("before"), x.alias("after"))

    gaps = F.filter(F.transform("half_hours", step), lambda g: g["after"] - g["before"] > 1)

    def start_of(half_hour: str) -> F.Column:
        # Days and minutes apart: minutes alone overflow for dates far off.
        return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval("
                      f"CAST(({half_hour}) DIV {SLOTS_PER_DAY} AS INT), 0, "
                      f"CAST(30 * (({half_hour}) % {SLOTS_PER_DAY}) AS INT))")

    return (days.select("lcl_id", F.inline(gaps))
            .select("lcl_id", start_of("before + 1").alias("gap_start"),
                    start_of("after - 1").alias("gap_end"),
                    (F.col("after") - F.col("before") - 1).alias("missing_count")))

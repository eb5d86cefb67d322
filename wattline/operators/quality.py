"""Data-quality views of the raw readings table: late arrivals and repeats.

The raw table is append-only and keeps every delivered row, so late and
repeated readings are expected; these views measure them per reading date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _lag_seconds() -> F.Column:
    # Zoneless difference: no daylight-saving shift enters it.
    return F.expr("timestampdiff(SECOND, reading_datetime, ingested_at)")


def ingest_lag(r: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Per reading date: rows, rows ingested more than ``late_after_days``
    after their reading time, and the largest and mean lag in seconds."""
    lag = _lag_seconds()
    per = (r.withColumn("lag", lag)
            .groupBy(F.col("reading_datetime").cast("date").alias("reading_date"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_if(F.col("lag") > F.lit(late_after_days * SECONDS_PER_DAY))
                  .alias("late_rows"),
                 F.max("lag").alias("max_lag_seconds"),
                 F.avg("lag").alias("avg_lag_seconds")))
    return per.select("reading_date", F.col("row_count").cast("long"),
                      F.col("late_rows").cast("long"), F.col("max_lag_seconds").cast("long"),
                      "avg_lag_seconds")


def duplicate_readings(r: DataFrame) -> DataFrame:
    """Per reading date: rows, distinct (household, time, kWh) readings, and
    the rows beyond the first copy of each (stored again or repeated).

    Copies are counted per reading with a map-side combined aggregate, so a
    reading stored very many times is one group, not one task's burden."""
    kwh = F.col("kwh")
    copies = (r.filter(kwh.isNotNull() & ~F.isnan(kwh))
               .groupBy("lcl_id", "reading_datetime", "kwh")
               .agg(F.count(F.lit(1)).alias("copies")))
    per = (copies.groupBy(F.col("reading_datetime").cast("date").alias("reading_date"))
                 .agg(F.sum("copies").alias("row_count"),
                      F.count(F.lit(1)).alias("distinct_readings")))
    return per.select("reading_date", F.col("row_count").cast("long"),
                      F.col("distinct_readings").cast("long"),
                      (F.col("row_count") - F.col("distinct_readings")).cast("long")
                      .alias("extra_copies"))

"""Household profiles and consumer tiers.

Profiles are aggregated from the household-day table, so each household is
one small group however many readings it has.  Two tier definitions exist:
fixed kWh-per-day thresholds (the scheduled profile) and data-driven cut
points at the 0.33 and 0.66 quantiles of household daily means.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.numeric import UNITS_PER_KWH, mean_units, units_to_kwh
from wattline.operators.usage import household_day, usable_readings
from wattline.session import checkpoint_dir
from wattline.functions.calendar import is_weekend

# Tier labels of the fixed-threshold and the quantile definitions.
FIXED_TIERS = ("Low Consumer", "Medium Consumer", "High Consumer")
QUANTILE_TIERS = ("Low", "Medium", "High")


def _household_totals(hd: DataFrame) -> DataFrame:
    return (hd.groupBy("lcl_id")
              .agg(F.min("first_reading").alias("first_reading"),
                   F.max("last_reading").alias("last_reading"),
                   F.count(F.lit(1)).alias("days_active"),
                   F.sum("units").alias("units"),
                   F.sum("reading_count").alias("reading_count"),
                   F.min("min_kwh").alias("min_kwh"),
                   F.max("max_kwh").alias("max_kwh")))


def fixed_tier(units="units", days="days_active", low: float = 5.0,
               high: float = 15.0):
    """Tier on the unrounded daily mean, compared exactly in whole units:
    above ``high`` kWh/day High, at least ``low`` Medium, else Low."""
    u = F.col(units) if isinstance(units, str) else units
    d = F.greatest(F.col(days) if isinstance(days, str) else days, F.lit(1))
    return (F.when(u > d * F.lit(high * UNITS_PER_KWH), FIXED_TIERS[2])
             .when(u >= d * F.lit(low * UNITS_PER_KWH), FIXED_TIERS[1])
             .otherwise(FIXED_TIERS[0]))


def household_summary(r: DataFrame, scale: int | None = 4, low: float = 5.0,
                      high: float = 15.0, hd: DataFrame | None = None) -> DataFrame:
    """Per household: activity span, days with readings, exact total, mean
    per reading and per active day, extremes, count and fixed tier."""
    hd = household_day(r) if hd is None else hd
    t = _household_totals(hd)
    return t.select(
        "lcl_id", "first_reading", "last_reading",
        F.col("days_active").cast("long").alias("days_active"),
        units_to_kwh("units").alias("total_kwh"),
        mean_units("units", "reading_count", scale).alias("avg_kwh_per_reading"),
        mean_units("units", F.greatest(F.col("days_active"), F.lit(1)), scale)
        .alias("avg_daily_kwh"),
        "min_kwh", "max_kwh",
        F.col("reading_count").cast("long").alias("reading_count"),
        fixed_tier(low=low, high=high).alias("consumer_tier"))


def household_daily_means(r: DataFrame, hd: DataFrame | None = None) -> DataFrame:
    """(lcl_id, d): total kWh over distinct dates with readings, unrounded."""
    hd = household_day(r) if hd is None else hd
    t = _household_totals(hd)
    return t.select("lcl_id", mean_units("units", "days_active", None).alias("d"))


# --- quantiles ---------------------------------------------------------------

def _ranks(probs: list[float], n: int) -> list[tuple[float, int, int]]:
    """Position ``p(n-1)`` of each quantile and the 0-based ranks beside it."""
    return [(p * (n - 1), math.floor(p * (n - 1)), min(math.floor(p * (n - 1)) + 1, n - 1))
            for p in probs]


def exact_quantiles(df: DataFrame, column: str, probs: list[float]
                    ) -> tuple[list[float | None], int]:
    """Exact linearly interpolated quantiles (``v[k] + (h-k)(v[k+1]-v[k])``,
    ``h = p(n-1)``) of a column, and the count n.

    The values are never gathered into one task: equal ones are counted, the
    counts are dealt out by value range, and only the ranges that hold a wanted
    rank are ranked, each by itself.
    """
    spark = df.sparkSession
    counted = (df.select(F.col(column).alias("v")).filter(F.col("v").isNotNull())
                 .groupBy("v").agg(F.count(F.lit(1)).alias("c"))
                 .repartitionByRange("v").withColumn("part", F.spark_partition_id()))
    checkpoint_dir(spark)
    counted = counted.checkpoint()
    # One row per range, in the order of the values.
    sizes = counted.groupBy("part").agg(F.sum("c").alias("c")).orderBy("part").collect()
    n = sum(r["c"] for r in sizes)
    if n == 0:
        return [None] * len(probs), 0
    ranks = _ranks(probs, n)
    wanted = sorted({k for _, *pair in ranks for k in pair})
    places, below = [], 0
    for r in sizes:
        places += [(r["part"], k - below, k) for k in wanted if below <= k < below + r["c"]]
        below += r["c"]
    inside = Window.partitionBy("part").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (counted.filter(F.col("part").isin(sorted({part for part, _, _ in places})))
                     .withColumn("end", F.sum("c").over(inside)))
    # The first value whose running count passes a rank holds that rank.
    row = ranked.agg(*[F.min(F.when((F.col("part") == part) & (F.col("end") > local), F.col("v")))
                       .alias(f"r{k}") for part, local, k in places]).first()
    return [row[f"r{k}"] + (h - k) * (row[f"r{k1}"] - row[f"r{k}"]) for h, k, k1 in ranks], n


def approx_quantiles(df: DataFrame, column: str, probs: list[float],
                     accuracy: int = 10000) -> tuple[list[float | None], int]:
    """Quantiles from a sketch whose rank error is one part in ``accuracy``.

    The sketch is asked for the middle of the two ranks beside each quantile,
    and the values are interpolated as the exact ones are."""
    values = df.select(F.col(column).alias("v")).filter(F.col("v").isNotNull())
    n = values.count()
    if n == 0:
        return [None] * len(probs), 0
    ranks = _ranks(probs, n)
    asked = [min(1.0, (k + half) / n) for _, k, _ in ranks for half in (0.5, 1.5)]
    found = values.agg(F.percentile_approx("v", asked, accuracy)).first()[0]
    return [low + (h - k) * (high - low)
            for (h, k, _), low, high in zip(ranks, found[::2], found[1::2])], n


def tier_cutpoints(r: DataFrame, probs=(0.33, 0.66), hd: DataFrame | None = None,
                   exact: bool = True) -> DataFrame:
    """One row: q33, q66 of household daily means and the household count."""
    means = household_daily_means(r, hd)
    (q1, q2), n = (exact_quantiles if exact else approx_quantiles)(means, "d", list(probs))
    spark = r.sparkSession
    return spark.createDataFrame([(q1, q2, n)], "q33 double, q66 double, households bigint")


def household_tiers_quantile(r: DataFrame, probs=(0.33, 0.66),
                             hd: DataFrame | None = None) -> DataFrame:
    """Unrounded household profile with the quantile tier: below q33 Low,
    below q66 Medium, else High (a value on a cut point goes up)."""
    hd = household_day(r) if hd is None else hd
    (q1, q2), _ = exact_quantiles(household_daily_means(r, hd), "d", list(probs))
    profile = household_summary(r, scale=None, hd=hd).drop("consumer_tier")
    d = F.col("avg_daily_kwh")
    tier = (F.when(d < F.lit(q1), QUANTILE_TIERS[0])
             .when(d < F.lit(q2), QUANTILE_TIERS[1])
             .otherwise(QUANTILE_TIERS[2]))
    return profile.withColumn("consumer_tier", tier)


def household_hourly_profile(r: DataFrame) -> DataFrame:
    """Mean kWh per household, hour of day and weekday/weekend."""
    u = usable_readings(r)
    return (u.groupBy("lcl_id", "hour", is_weekend("reading_date").alias("is_weekend"))
             .agg(F.sum("units").alias("units"), F.count(F.lit(1)).alias("reading_count"))
             .select("lcl_id", "hour", F.col("is_weekend").cast("int").alias("is_weekend"),
                     mean_units("units", "reading_count", 4).alias("avg_kwh"),
                     F.col("reading_count").cast("long").alias("reading_count")))


def approx_daily_household_count(r: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Readings per date (exact) and distinct households per date from a theta
    sketch, combined map-side with no (date, household) shuffle.  Counts up to
    ``2 ** lg_entries`` are exact, larger ones within about one percent."""
    u = usable_readings(r)
    return (u.groupBy("reading_date")
             .agg(F.count(F.lit(1)).alias("reading_count"),
                  F.theta_sketch_estimate(F.theta_sketch_agg("lcl_id", F.lit(lg_entries)))
                  .alias("household_count_approx"))
             .select("reading_date", F.col("reading_count").cast("long"),
                     F.col("household_count_approx").cast("long")))

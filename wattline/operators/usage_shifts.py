"""Lasting changes of a household's level of use.

A household's use on a date is taken relative to its own mean and to that of all
households, so seasons and cold days cancel out.  Its dates are then split in two
where the two means explain most of the variation.  Windows hold one row per date of
a household.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_DAYS = 7
TIE = 1e-9


def usage_levels(hd: DataFrame) -> DataFrame:
    """``level`` per (lcl_id, reading_date): 1 is a household's usual share of the
    demand.  Households and dates without any use are left out."""
    own = Window.partitionBy("lcl_id")
    relative = (F.col("units") / F.col("reading_count")) / F.nullif(
        F.sum("units").over(own) / F.sum("reading_count").over(own), F.lit(0.0))
    days = hd.select("lcl_id", "reading_date", relative.alias("relative")).where("relative IS NOT NULL")
    usual = days.groupBy("reading_date").agg(F.avg("relative").alias("usual")).where("usual <> 0")
    return days.join(usual, "reading_date").select("lcl_id", "reading_date",
                                                   (F.col("relative") / F.col("usual")).alias("level"))


def usage_shifts(levels: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """The best split of each household with ``min_days`` or more dates on both sides
    and a level that is not constant; the earliest of equally good ones."""
    own = Window.partitionBy("lcl_id")
    before = own.orderBy("reading_date").rowsBetween(Window.unboundedPreceding, -1)
    # Sums are taken around the household's mean, which keeps them exact enough for ties.
    days = (levels.withColumn("mean", F.avg("level").over(own)).withColumn("x", F.col("level") - F.col("mean"))
            .select("lcl_id", "reading_date", "mean", F.count("*").over(own).alias("n"),
                    F.sum(F.col("x") * F.col("x")).over(own).alias("variation"), F.sum("x").over(own).alias("sum"),
                    (F.max("level").over(own) - F.min("level").over(own)).alias("spread"),
                    F.count("*").over(before).alias("n1"), F.sum("x").over(before).alias("sum1")))
    n2, sum2 = F.col("n") - F.col("n1"), F.col("sum") - F.col("sum1")
    explained = (F.col("sum1") * F.col("sum1") / F.col("n1") + sum2 * sum2 / n2) / F.col("variation")
    splits = (days.where((F.col("n1") >= min_days) & (n2 >= min_days) & (F.col("spread") > TIE))
              .select("lcl_id", F.col("reading_date").alias("shift_date"),
                      (F.col("mean") + F.col("sum1") / F.col("n1")).alias("level_before"),
                      (F.col("mean") + sum2 / n2).alias("level_after"), explained.alias("explained_share")))
    best = splits.withColumn("best", F.max("explained_share").over(own)).where(F.col("explained_share") >= F.col("best") - TIE)
    first = F.min_by(F.struct("shift_date", "level_before", "level_after", "explained_share"), "shift_date")
    return best.groupBy("lcl_id").agg(first.alias("first")).select("lcl_id", "first.*")

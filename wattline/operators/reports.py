"""Dashboard report queries over readings and the stored analytics tables.

Sorted reports use a total order (ties broken by key columns) so that any
limit is deterministic; a top-k is planned as a per-task top-k plus a final
merge (TakeOrderedAndProject), never a full sort into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.numeric import kwh_units, mean_units, round_units, units_to_kwh
from wattline.operators import rollups
from wattline.operators.usage import usable_readings


def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank`` column."""
    top = df.orderBy(*order).limit(k)
    # At most k rows remain, so one window partition is bounded by k.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def executive_summary(r: DataFrame) -> DataFrame:
    """Headline figures: readings, households, total (2 places), mean, min and
    max (4 places), first and last reading time."""
    u = usable_readings(r)
    return u.agg(
        F.count(F.lit(1)).alias("total_readings"),
        F.count_distinct("lcl_id").alias("total_households"),
        round_units(F.sum("units"), 2).alias("total_consumption_kwh"),
        mean_units(F.sum("units"), F.count(F.lit(1)), 4).alias("avg_kwh_per_reading"),
        F.bround(F.min("kwh"), 4).alias("min_kwh"),
        F.bround(F.max("kwh"), 4).alias("max_kwh"),
        F.min("reading_datetime").alias("dataset_start"),
        F.max("reading_datetime").alias("dataset_end"))


def kpi_overview(r: DataFrame, anomalies: DataFrame) -> DataFrame:
    """The one-row KPI view, unrounded, with the anomaly count."""
    u = usable_readings(r)
    stats = u.agg(
        F.count(F.lit(1)).alias("total_readings"),
        F.count_distinct("lcl_id").alias("total_households"),
        units_to_kwh(F.sum("units")).alias("total_consumption_kwh"),
        mean_units(F.sum("units"), F.count(F.lit(1)), None).alias("avg_consumption_kwh"),
        F.min("reading_datetime").alias("min_reading_date"),
        F.max("reading_datetime").alias("max_reading_date"))
    count = anomalies.agg(F.count(F.lit(1))).scalar()
    return stats.withColumn("total_anomalies", count)


def daily_trend(daily: DataFrame) -> DataFrame:
    return (daily.select("reading_date", "year", "month", "day", "day_name", "is_weekend",
                         "total_kwh", "avg_kwh", "reading_count", "household_count",
                         "peak_hour")
                 .orderBy("reading_date"))


def hourly_profile(hourly: DataFrame) -> DataFrame:
    """Per (hour, is_weekend): unweighted mean of hourly means (4 places),
    total (2 places) and readings, over the hourly rollup."""
    return (hourly.groupBy("hour", "is_weekend")
                  .agg(F.sum(kwh_units("avg_kwh")).alias("mean_units"),
                       F.count(F.lit(1)).alias("hours"),
                       F.sum(kwh_units("total_kwh")).alias("units"),
                       F.sum("reading_count").alias("total_readings"))
                  .select("hour", "is_weekend",
                          mean_units("mean_units", "hours", 4).alias("avg_hourly_kwh"),
                          round_units("units", 2).alias("total_kwh"),
                          F.col("total_readings").cast("long").alias("total_readings"))
                  .orderBy("hour", "is_weekend"))


def monthly_trend(monthly: DataFrame) -> DataFrame:
    return (monthly.select("year", "month", "month_name", "season", "total_kwh",
                           "avg_daily_kwh", "avg_kwh", "household_count")
                   .orderBy("year", "month"))


def latest_days(daily: DataFrame, k: int = 10) -> DataFrame:
    return (daily.select("reading_date", "total_kwh", "avg_kwh", "reading_count",
                         "household_count", "peak_hour")
                 .orderBy(F.col("reading_date").desc()).limit(k))


def seasonal_totals(monthly: DataFrame) -> DataFrame:
    """Total per (season, month name) across years, exact in units."""
    return (monthly.groupBy("season", "month_name")
                   .agg(F.sum(kwh_units("total_kwh")).alias("units"),
                        F.count(F.lit(1)).alias("months_count"),
                        F.sum("reading_count").alias("reading_count"))
                   .select("season", "month_name", units_to_kwh("units").alias("total_kwh"),
                           F.col("months_count").cast("long"),
                           F.col("reading_count").cast("long")))


def peak_hour_matrix(daily: DataFrame) -> DataFrame:
    """Number of dates per (peak hour, day of week)."""
    return (daily.groupBy("peak_hour", "day_of_week")
                 .agg(F.count(F.lit(1)).alias("day_count")))


def peak_hour_pivot(daily: DataFrame) -> DataFrame:
    """The peak-hour matrix as a heat-map grid: one row per peak hour, one
    column per day of week (1 Monday ... 7 Sunday), cells counting dates.
    The pivot values are given, so no extra pass discovers them."""
    return (daily.groupBy("peak_hour")
                 .pivot("day_of_week", list(range(1, 8)))
                 .agg(F.count(F.lit(1)))
                 .na.fill(0)
                 .orderBy("peak_hour"))


def apply_slicers(r: DataFrame, households: DataFrame | None = None, years=None,
                  months=None, dates=None, tiers=None, ids=None) -> DataFrame:
    """Restrict readings by year, month, date range, household tier and id.

    Period filters are plain predicates on the reading time, so they reach
    the scan (and prune month partitions of a stored raw table).  The tier
    slicer is a semi join with the household table, computed from all
    readings, which AQE broadcasts when it is small.
    """
    ts = F.col("reading_datetime")
    if years:
        # Time ranges reach the Parquet scan (row-group skipping); the exact
        # year and month tests below keep the meaning.
        months_of = sorted(months) if months else [None]
        r = r.filter(_period_ranges(ts, sorted(years), months_of))
        r = r.filter(F.year(ts).isin(list(years)))
    if months:
        r = r.filter(F.month(ts).isin(list(months)))
    if dates:
        start, end = dates
        r = r.filter((ts.cast("date") >= F.lit(start)) & (ts.cast("date") <= F.lit(end)))
    if ids:
        r = r.filter(F.col("lcl_id").isin(list(ids)))
    if tiers:
        chosen = households.filter(F.col("consumer_tier").isin(list(tiers))).select("lcl_id")
        r = r.join(chosen, "lcl_id", "left_semi")
    return r


def _ntz(y: int, m: int):
    return F.lit(f"{y:04d}-{m:02d}-01 00:00:00").cast("timestamp_ntz")


def _period_ranges(ts, years, months):
    """OR of [start, end) time ranges for each chosen year (and month)."""
    cond = None
    for y in years:
        for m in months:
            lo, hi = (_ntz(y, 1), _ntz(y + 1, 1)) if m is None else \
                (_ntz(y, m), _ntz(y + (m == 12), 1 if m == 12 else m + 1))
            part = (ts >= lo) & (ts < hi)
            cond = part if cond is None else (cond | part)
    return cond


def sliced_daily_rollup(r: DataFrame, households: DataFrame, years=None, months=None,
                        dates=None, tiers=None, ids=None) -> DataFrame:
    """The daily rollup over the readings that pass the slicers."""
    kept = apply_slicers(r, households, years, months, dates, tiers, ids)
    return rollups.daily_rollup(kept)


def household_ranking(households: DataFrame) -> DataFrame:
    return (households.select("lcl_id", "first_reading", "last_reading", "days_active",
                              "total_kwh", "avg_daily_kwh", "reading_count", "consumer_tier")
                      .orderBy(F.col("total_kwh").desc(), F.col("lcl_id")))


def top_consumers(households: DataFrame, k: int = 10) -> DataFrame:
    ranked = _ranked(households, [F.col("total_kwh").desc(), F.col("lcl_id")], k)
    return ranked.select("rank", "lcl_id", "total_kwh", "avg_daily_kwh", "consumer_tier")


def household_month_ranking(household_months: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` households with the largest total in each (year, month),
    ties by id; a ranking filter that Spark limits per task before the
    shuffle, so no month gathers all its households in one task."""
    w = Window.partitionBy("year", "month").orderBy(F.col("total_kwh").desc(), F.col("lcl_id"))
    ranked = household_months.withColumn("rank", F.row_number().over(w).cast("int"))
    return (ranked.filter(F.col("rank") <= F.lit(k))
                  .select("year", "month", "rank", "lcl_id", "total_kwh", "days_with_data"))


def peak_demand_households(r: DataFrame, k: int = 3) -> DataFrame:
    """Per date, the ``k`` households that used the most in that date's peak
    hour, with their share of the peak-hour total (ties by id).

    Readings are matched to the peak (date, hour) table, which has one row
    per date; the per-household sums are combined map-side and the ranking
    is limited per task before its shuffle."""
    u = usable_readings(r)
    peaks = rollups.daily_peak_hour(r).withColumnRenamed("peak_hour", "hour")
    at_peak = u.join(peaks, ["reading_date", "hour"])
    per = (at_peak.groupBy("reading_date", "hour", "lcl_id")
                  .agg(F.sum("units").alias("units")))
    totals = per.groupBy("reading_date").agg(F.sum("units").alias("peak_units"))
    w = Window.partitionBy("reading_date").orderBy(F.col("units").desc(), F.col("lcl_id"))
    top = (per.withColumn("rank", F.row_number().over(w).cast("int"))
              .filter(F.col("rank") <= F.lit(k)))
    return (top.join(totals, "reading_date")
               .select("reading_date", F.col("hour").alias("peak_hour"), "rank", "lcl_id",
                       units_to_kwh("units").alias("peak_hour_kwh"),
                       (F.col("units") / F.col("peak_units")).alias("share_of_peak")))


def anomaly_rate_by_tier(households: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Per fixed consumer tier: households, readings, anomalies and anomalies
    per thousand readings."""
    per_household = anomalies.groupBy("lcl_id").agg(F.count(F.lit(1)).alias("anomalies"))
    joined = households.select("lcl_id", "consumer_tier", "reading_count").join(
        per_household, "lcl_id", "left")
    agg = (joined.groupBy("consumer_tier")
                 .agg(F.count(F.lit(1)).alias("households"),
                      F.sum("reading_count").alias("readings"),
                      F.coalesce(F.sum("anomalies"), F.lit(0)).alias("anomalies")))
    return agg.select("consumer_tier", F.col("households").cast("long"),
                      F.col("readings").cast("long"), F.col("anomalies").cast("long"),
                      (F.col("anomalies") * F.lit(1000.0) / F.col("readings"))
                      .alias("anomalies_per_1000_readings"))


def tier_distribution(households: DataFrame) -> DataFrame:
    return (households.groupBy("consumer_tier")
                      .agg(F.count(F.lit(1)).alias("household_count")))


def tier_crosstab(fixed: DataFrame, quantile: DataFrame) -> DataFrame:
    """Households per (fixed tier, quantile tier)."""
    pairs = (fixed.select("lcl_id", F.col("consumer_tier").alias("fixed_tier"))
                  .join(quantile.select("lcl_id", F.col("consumer_tier").alias("quantile_tier")),
                        "lcl_id"))
    return (pairs.groupBy("fixed_tier", "quantile_tier")
                 .agg(F.count(F.lit(1)).alias("household_count")))


# --- anomaly reports ---------------------------------------------------------

def _anomaly_order():
    return [F.col("z_score").desc(), F.col("lcl_id"), F.col("reading_datetime")]


def anomaly_report(anomalies: DataFrame) -> DataFrame:
    """All anomalies, strongest first."""
    return anomalies.orderBy(*_anomaly_order(), F.col("kwh"))


def severity_breakdown(anomalies: DataFrame) -> DataFrame:
    return anomalies.groupBy("severity").agg(F.count(F.lit(1)).alias("anomaly_count"))


def critical_anomalies(anomalies: DataFrame, k: int = 10) -> DataFrame:
    critical = anomalies.filter(F.col("severity") == "Critical")
    ranked = _ranked(critical, _anomaly_order() + [F.col("kwh")], k)
    return ranked.select("rank", "lcl_id", "reading_datetime", "kwh", "expected_kwh", "z_score")


def daily_anomaly_timeline(anomalies: DataFrame) -> DataFrame:
    return (anomalies.groupBy(F.col("reading_datetime").cast("date").alias("reading_date"),
                              "severity")
                     .agg(F.count(F.lit(1)).alias("anomaly_count"),
                          F.max("z_score").alias("max_z_score")))


def household_anomaly_summary(anomalies: DataFrame, households: DataFrame) -> DataFrame:
    """Per household with anomalies: counts by severity, worst z and tier."""
    sev = F.col("severity")
    per = (anomalies.groupBy("lcl_id")
                    .agg(F.count(F.lit(1)).alias("anomaly_count"),
                         F.count_if(sev == "Critical").alias("critical_count"),
                         F.count_if(sev == "High").alias("high_count"),
                         F.count_if(sev == "Warning").alias("warning_count"),
                         F.max("z_score").alias("max_z_score")))
    return per.join(households.select("lcl_id", "consumer_tier"), "lcl_id", "left")


# --- stored forecast reports -------------------------------------------------

def actual_vs_forecast(forecast: DataFrame) -> DataFrame:
    return (forecast.select("forecast_date", "actual_kwh", "forecast_kwh", "lower_bound",
                            "upper_bound", "model_name")
                    .orderBy("forecast_date", "model_name"))


def upcoming_forecast(forecast: DataFrame, k: int | None = None) -> DataFrame:
    future = (forecast.filter(F.col("actual_kwh").isNull())
                      .select("forecast_date", "forecast_kwh", "lower_bound", "upper_bound",
                              "model_name")
                      .orderBy("forecast_date", "model_name"))
    return future.limit(k) if k else future


def forecast_tail(forecast: DataFrame, k: int = 15) -> DataFrame:
    return (forecast.select("forecast_date", "actual_kwh", "forecast_kwh", "lower_bound",
                            "upper_bound", "model_name")
                    .orderBy(F.col("forecast_date").desc(), F.col("model_name")).limit(k))

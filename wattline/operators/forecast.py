"""Daily demand forecast: a linear trend times day-of-week factors.

The model is fitted with aggregates and windows, so the same plan fits one
series (``by=()``, all households together) or one series per key
(``by=("lcl_id",)``).  Let ``y[0..n-1]`` be the daily totals in date order,
rounded to 2 places, with no gaps filled:

* level = y[0]; trend = (y[n-1] - y[0]) / max(n-1, 1) (a line through the
  end points, not a regression; gaps compress it);
* f[w] = mean of y on weekday w / mean of y (1.0 when w is unseen or the
  mean is not positive);
* fit[i] = max(0, (level + trend * i) * f[w]), residual = y[i] - fit[i];
* band: running RMS residual s[i] over rows 0..i, fit -/+ 1.96 s (lower
  bound at least 0);
* future day k (1..30) after the last date: max(0, (level + trend (n+k)) f[w])
  with half-width 1.96 s[n-1] sqrt(1 + 0.05 k).

No exponential smoothing is done, whatever the stored model label says.
Every window is partitioned by the series key and holds one row per date
of that series, so its size is bounded by the calendar, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.calendar import weekday0
from wattline.functions.numeric import round_units
from wattline.operators.usage import household_day

MODEL_NAME = "Holt-Winters Multiplicative"
Z_BAND = 1.96
HORIZON = 30
MIN_HISTORY_DAYS = 7


def _join(left: DataFrame, right: DataFrame, by) -> DataFrame:
    """Attach per-series values to the rows of each series.  Without a
    series key the right side is one aggregate row (or none), attached as a
    scalar subquery; its columns are NULL when it has no row."""
    if by:
        return left.join(right, list(by))
    one = right.select(F.struct(*right.columns).alias("_one")).scalar()
    return left.withColumn("_one", one).select(
        *left.columns, *[F.col(f"_one.{c}").alias(c) for c in right.columns])


def _window(by):
    w = Window.partitionBy(*by) if by else Window
    return w.orderBy("reading_date")


def daily_series(r: DataFrame, by=(), hd: DataFrame | None = None) -> DataFrame:
    """Per series and date with readings: total kWh rounded half to even to
    2 places, distinct households, and the 0-based ``day_index``."""
    hd = household_day(r) if hd is None else hd
    by = list(by)
    s = (hd.groupBy(*by, "reading_date")
           .agg(F.sum("units").alias("units"),
                F.count(F.lit(1)).alias("household_count")))
    return s.select(*by, "reading_date",
                    (F.row_number().over(_window(by)) - 1).cast("int").alias("day_index"),
                    round_units("units", 2).alias("total_kwh"),
                    F.col("household_count").cast("long").alias("household_count"))


def forecast_eligibility(series: DataFrame, by=(), min_days: int = MIN_HISTORY_DAYS) -> DataFrame:
    """History length, first and last date, and whether n >= ``min_days``."""
    agg = series.groupBy(*by).agg(F.count(F.lit(1)).alias("history_days"),
                                  F.min("reading_date").alias("first_date"),
                                  F.max("reading_date").alias("last_date"))
    return agg.select(*by, F.col("history_days").cast("long"),
                      (F.col("history_days") >= min_days).alias("eligible"),
                      "first_date", "last_date")


def trend_params(series: DataFrame, by=()) -> DataFrame:
    """Per series: n, level, trend and overall mean."""
    agg = series.groupBy(*by).agg(
        F.count(F.lit(1)).alias("history_days"),
        F.min_by("total_kwh", "day_index").alias("level"),
        F.max_by("total_kwh", "day_index").alias("last_value"),
        F.avg("total_kwh").alias("overall_mean"))
    trend = ((F.col("last_value") - F.col("level")) /
             F.greatest(F.col("history_days") - 1, F.lit(1)))
    # A global aggregate over no dates still yields a row; a series with no
    # dates has no parameters.
    return agg.filter(F.col("history_days") >= 1).select(
        *by, F.col("history_days").cast("long"), "level", trend.alias("trend"), "overall_mean")


def weekday_factors(series: DataFrame, by=(), params: DataFrame | None = None) -> DataFrame:
    """Seven rows per series: weekday (Monday 0), day count and factor."""
    params = trend_params(series, by) if params is None else params
    by = list(by)
    per_day = (series.groupBy(*by, weekday0("reading_date").alias("weekday"))
                     .agg(F.avg("total_kwh").alias("weekday_mean"),
                          F.count(F.lit(1)).alias("day_count")))
    grid = params.select(*by, "overall_mean",
                         F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday"))
    joined = grid.join(per_day, by + ["weekday"], "left")
    mean = F.col("overall_mean")
    factor = (F.when(F.col("day_count").isNull() | (mean <= 0), F.lit(1.0))
               .otherwise(F.col("weekday_mean") / mean))
    return joined.select(*by, F.col("weekday").cast("int"),
                         F.coalesce(F.col("day_count"), F.lit(0)).cast("long")
                          .alias("day_count"),
                         factor.alias("factor"))


def fitted_history(series: DataFrame, by=(), params: DataFrame | None = None,
                   factors: DataFrame | None = None) -> DataFrame:
    """In-sample fit, residual and running RMS residual per series date."""
    by = list(by)
    params = trend_params(series, by) if params is None else params
    factors = weekday_factors(series, by, params) if factors is None else factors
    s = series.withColumn("weekday", weekday0("reading_date"))
    s = _join(s, params.select(*by, "level", "trend"), by)
    s = s.join(factors.select(*by, "weekday", "factor"), by + ["weekday"])
    fit = F.greatest(F.lit(0.0),
                     (F.col("level") + F.col("trend") * F.col("day_index")) * F.col("factor"))
    s = s.withColumn("fitted_kwh", fit)
    s = s.withColumn("residual", F.col("total_kwh") - F.col("fitted_kwh"))
    running = _window(by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rmse = F.sqrt(F.avg(F.col("residual") * F.col("residual")).over(running))
    return s.select(*by, F.col("reading_date").alias("forecast_date"), "day_index",
                    F.col("total_kwh").alias("actual_kwh"), "fitted_kwh", "residual",
                    rmse.alias("running_rmse"))


def _band_columns(z: float):
    half = F.lit(z) * F.col("running_rmse")
    return [F.col("fitted_kwh").alias("forecast_kwh"),
            F.greatest(F.lit(0.0), F.col("fitted_kwh") - half).alias("lower_bound"),
            (F.col("fitted_kwh") + half).alias("upper_bound")]


def history_bands(fitted: DataFrame, by=(), z: float = Z_BAND) -> DataFrame:
    """Band around each fitted value from the running RMS residual."""
    return fitted.select(*by, "forecast_date", *_band_columns(z))


def future_forecast(series: DataFrame, by=(), horizon: int = HORIZON,
                    min_days: int = MIN_HISTORY_DAYS, z: float = Z_BAND,
                    params: DataFrame | None = None, factors: DataFrame | None = None,
                    fitted: DataFrame | None = None) -> DataFrame:
    """``horizon`` days after each eligible series' last date."""
    by = list(by)
    params = trend_params(series, by) if params is None else params
    factors = weekday_factors(series, by, params) if factors is None else factors
    fitted = fitted_history(series, by, params, factors) if fitted is None else fitted
    last = fitted.groupBy(*by).agg(F.max("forecast_date").alias("last_date"),
                                   F.max_by("running_rmse", "day_index").alias("s"))
    base = _join(params.filter(F.col("history_days") >= min_days), last, by)
    days = base.select(*by, "history_days", "level", "trend", "last_date", "s",
                       F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    days = days.withColumn("forecast_date", F.date_add("last_date", F.col("horizon")))
    days = days.withColumn("weekday", weekday0("forecast_date"))
    days = days.join(factors.select(*by, "weekday", "factor"), by + ["weekday"])
    steps = F.col("history_days") + F.col("horizon")
    fc = F.greatest(F.lit(0.0), (F.col("level") + F.col("trend") * steps) * F.col("factor"))
    half = F.lit(z) * F.col("s") * F.sqrt(F.lit(1.0) + F.lit(0.05) * F.col("horizon"))
    days = days.withColumn("forecast_kwh", fc).withColumn("half", half)
    return days.select(*by, "forecast_date", F.col("horizon").cast("int"), "forecast_kwh",
                       F.greatest(F.lit(0.0), F.col("forecast_kwh") - F.col("half"))
                        .alias("lower_bound"),
                       (F.col("forecast_kwh") + F.col("half")).alias("upper_bound"))


def demand_forecast(series: DataFrame, by=(), horizon: int = HORIZON,
                    min_days: int = MIN_HISTORY_DAYS, run_ts=None) -> DataFrame:
    """History rows (with actuals) plus future rows (NULL actual), rounded
    half to even to 2 places (on the binary value: a result within an ulp of
    a tie may round either way), for every series with at least
    ``min_days`` dates."""
    by = list(by)
    params = trend_params(series, by)
    factors = weekday_factors(series, by, params)
    fitted = fitted_history(series, by, params, factors)
    eligible = (params.filter(F.col("history_days") >= min_days)
                      .select(*by, F.lit(1).alias("_eligible")))
    hist = fitted.select(*by, "forecast_date", "actual_kwh", *_band_columns(Z_BAND))
    hist = (_join(hist, eligible, by).filter(F.col("_eligible").isNotNull())
                                       .drop("_eligible"))
    fut = future_forecast(series, by, horizon, min_days, params=params, factors=factors,
                          fitted=fitted).withColumn("actual_kwh", F.lit(None).cast("double"))
    cols = ["forecast_date", "actual_kwh", "forecast_kwh", "lower_bound", "upper_bound"]
    both = hist.select(*by, *cols).unionByName(fut.select(*by, *cols))
    generated = F.localtimestamp() if run_ts is None else F.lit(run_ts).cast("timestamp_ntz")
    return both.select(*by, "forecast_date",
                       *[(F.rint(F.col(c) * F.lit(100.0)) / F.lit(100.0)).alias(c)
                         for c in cols[1:]],
                       F.lit(MODEL_NAME).alias("model_name"),
                       generated.alias("generated_at"))


def forecast_counts(forecast: DataFrame) -> DataFrame:
    """Total and future (NULL actual) forecast rows."""
    return forecast.agg(F.count(F.lit(1)).alias("total_rows"),
                        F.count_if(F.col("actual_kwh").isNull()).alias("future_rows"))


def forecasts_by_origin(series: DataFrame, min_days: int = MIN_HISTORY_DAYS) -> DataFrame:
    """The forecasts that each date of a series would have given with only the dates up
    to it, beside the actual demand: ``origin`` and the columns of
    ``future_forecast`` with ``total_kwh``, for forecast dates in the series.

    Each origin is a series of its own in one plan; the rows grow with the square of
    the dates, not with the readings."""
    dates = series.agg(F.array_sort(F.collect_list("reading_date"))).scalar()
    origins = F.slice("dates", min_days, F.greatest(F.size("dates") - min_days, F.lit(0)))
    histories = (series.withColumn("dates", dates)
                 .withColumn("origin", F.explode(F.filter(origins, lambda day: day >= F.col("reading_date")))))
    actual = series.select(F.col("reading_date").alias("forecast_date"), "total_kwh")
    return future_forecast(histories, ["origin"], min_days=min_days).join(actual, "forecast_date")


def accuracy_by_horizon(forecasts: DataFrame) -> DataFrame:
    """Per number of days ahead: forecasts, mean absolute and mean signed error, and the
    share of actual values inside the band."""
    error = F.col("forecast_kwh") - F.col("total_kwh")
    inside = F.col("total_kwh").between(F.col("lower_bound"), F.col("upper_bound"))
    return forecasts.groupBy("horizon").agg(
        F.count("*").alias("forecast_count"), F.avg(F.abs(error)).alias("mean_abs_error"),
        F.avg(error).alias("mean_error"), F.avg(inside.cast("double")).alias("band_share"))

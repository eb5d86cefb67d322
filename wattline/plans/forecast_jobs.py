"""The forecast job and its steps, globally and per household."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from wattline.operators import forecast as fc
from wattline.plans.common import shared, store, table_dir
from wattline.plans.rollup_jobs import _READINGS_CTE
from wattline.sources.tables import read_readings, write_table


def _series(spark: SparkSession, tables_dir: str, by=()) -> DataFrame:
    return fc.daily_series(read_readings(spark, tables_dir), by)


def daily_demand_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _series(spark, tables_dir).select("reading_date", "day_index", "total_kwh",
                                             "household_count")


def forecast_eligibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.forecast_eligibility(_series(spark, tables_dir))


def trend_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.trend_params(_series(spark, tables_dir))


def weekday_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.weekday_factors(_series(spark, tables_dir))


def fitted_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.fitted_history(_series(spark, tables_dir))


def history_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.history_bands(fc.fitted_history(_series(spark, tables_dir)))


def future_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.future_forecast(_series(spark, tables_dir))


def demand_forecast(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                    write: bool = True) -> DataFrame:
    """Fit the model and replace the stored forecast with this run's rows.

    With fewer than seven dates nothing is written and the stored forecast
    is left as it was; the result is then empty.
    """
    series = _series(spark, tables_dir)
    if not write:
        return fc.demand_forecast(series)
    # The series has one row per date; kept, it serves the length check and
    # the fit without aggregating the readings twice.
    series = series.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if series.count() < fc.MIN_HISTORY_DAYS:
            return fc.demand_forecast(series)
        stored = store(spark, "energy_forecast", fc.demand_forecast(series),
                       warehouse, mode="replace", tables_dir=tables_dir)
    finally:
        series.unpersist()
    counts = fc.forecast_counts(stored).first()
    print(f"forecast: {counts['total_rows']} rows, {counts['future_rows']} future")
    return stored


def household_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecast fitted per household.  The household series feeds the
    trend, the factors, the fit and the future rows; it is checkpointed to
    the shared checkpoint folder so those branches read it instead of
    aggregating the readings again, and a lost executor costs no rescan."""
    series = shared(_series(spark, tables_dir, by=("lcl_id",)))
    return fc.demand_forecast(series, by=("lcl_id",))


def forecast_accuracy_by_horizon(spark: SparkSession, tables_dir: str,
                                 warehouse: str | None = None) -> DataFrame:
    """How far off the forecast was, one to thirty days ahead, over all past dates.
    Stores each date's forecasts beside the actual demand."""
    forecasts = fc.forecasts_by_origin(shared(_series(spark, tables_dir)))
    path = write_table(forecasts, table_dir(spark, "forecasts_by_origin", warehouse, tables_dir),
                       sort_by=["origin", "horizon"], layout="small")
    return fc.accuracy_by_horizon(spark.read.parquet(path))


def forecast_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.forecast_counts(fc.demand_forecast(_series(spark, tables_dir)))


def _forecast_cte(key: str | None) -> str:
    """The forecast model in SQL, for one series or one per ``key``."""
    by = f"{key}, " if key else ""
    part = f"PARTITION BY {key} " if key else ""
    on = (lambda a, b: f"{a}.{key} = {b}.{key} AND ") if key else (lambda a, b: "")
    cross = (lambda a, b: f"JOIN {b} ON {a}.{key} = {b}.{key}") if key else \
        (lambda a, b: f"CROSS JOIN {b}")
    return _READINGS_CTE + f""",
hd AS (SELECT lcl_id, d, sum(u) AS u FROM r GROUP BY lcl_id, d),
s AS (
    SELECT {by}d AS reading_date, round_even(CAST(sum(u) AS DOUBLE) / 100.0, 0) / 100.0 AS y,
           count(*) AS hc
    FROM hd GROUP BY {by}d
),
si AS (
    SELECT *, CAST(row_number() OVER ({part}ORDER BY reading_date) - 1 AS INTEGER) AS i,
           CAST(isodow(reading_date) - 1 AS INTEGER) AS w
    FROM s
),
p AS (
    SELECT {by}count(*) AS n, arg_min(y, i) AS level,
           (arg_max(y, i) - arg_min(y, i)) / greatest(count(*) - 1, 1) AS trend,
           avg(y) AS m, max(reading_date) AS last_date
    FROM si GROUP BY ALL
),
f AS (SELECT {by}w, avg(y) AS mw, count(*) AS c FROM si GROUP BY ALL),
g AS (
    SELECT {"p." + key + ", " if key else ""}x.w, coalesce(f.c, 0) AS c,
           CASE WHEN f.c IS NULL OR p.m <= 0 THEN 1.0 ELSE f.mw / p.m END AS factor
    FROM (SELECT CAST(range AS INTEGER) AS w FROM range(7)) x CROSS JOIN p
    LEFT JOIN f ON {on("f", "p")}f.w = x.w
),
fit AS (
    SELECT si.*, greatest(0.0, (p.level + p.trend * si.i) * g.factor) AS fitted
    FROM si {cross("si", "p")} JOIN g ON {on("g", "si")}g.w = si.w
),
res AS (
    SELECT *, y - fitted AS residual,
           sqrt(avg((y - fitted) * (y - fitted)) OVER (
               {part}ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS rmse
    FROM fit
),
lastres AS (SELECT {by}arg_max(rmse, i) AS s FROM res GROUP BY ALL),
fut AS (
    SELECT {"p." + key + ", " if key else ""}CAST(k.k AS INTEGER) AS horizon,
           CAST(p.last_date + CAST(k.k AS INTEGER) AS DATE) AS forecast_date,
           p.n, p.level, p.trend, lr.s
    FROM p {cross("p", "lastres lr").replace("lastres lr." + (key or ""), "lr." + (key or ""))}
    CROSS JOIN (SELECT range AS k FROM range(1, 31)) k
    WHERE p.n >= 7
),
futv AS (
    SELECT fut.*, greatest(0.0, (fut.level + fut.trend * (fut.n + fut.horizon)) * g.factor)
               AS fv,
           1.96 * fut.s * sqrt(1.0 + 0.05 * fut.horizon) AS half
    FROM fut JOIN g ON {on("g", "fut")}g.w = CAST(isodow(fut.forecast_date) - 1 AS INTEGER)
),
df AS (
    SELECT {"res." + key + ", " if key else ""}reading_date AS forecast_date, y AS actual_kwh,
           fitted AS forecast_kwh, greatest(0.0, fitted - 1.96 * rmse) AS lower_bound,
           fitted + 1.96 * rmse AS upper_bound
    FROM res {cross("res", "p")} WHERE p.n >= 7
    UNION ALL
    SELECT {by}forecast_date, CAST(NULL AS DOUBLE), fv, greatest(0.0, fv - half), fv + half
    FROM futv
)"""


_FORECAST_CTE = _forecast_cte(None)

DAILY_DEMAND_SERIES_SQL = _FORECAST_CTE + """
SELECT reading_date, i AS day_index, y AS total_kwh, CAST(hc AS BIGINT) AS household_count
FROM si
"""

FORECAST_ELIGIBILITY_SQL = _FORECAST_CTE + """
SELECT CAST(count(*) AS BIGINT) AS history_days, count(*) >= 7 AS eligible,
       min(reading_date) AS first_date, max(reading_date) AS last_date
FROM si
"""

TREND_PARAMS_SQL = _FORECAST_CTE + """
SELECT CAST(n AS BIGINT) AS history_days, level, trend, m AS overall_mean FROM p
"""

WEEKDAY_FACTORS_SQL = _FORECAST_CTE + """
SELECT w AS weekday, CAST(c AS BIGINT) AS day_count, factor FROM g
"""

FITTED_HISTORY_SQL = _FORECAST_CTE + """
SELECT reading_date AS forecast_date, i AS day_index, y AS actual_kwh, fitted AS fitted_kwh,
       residual, rmse AS running_rmse
FROM res
"""

HISTORY_BANDS_SQL = _FORECAST_CTE + """
SELECT reading_date AS forecast_date, fitted AS forecast_kwh,
       greatest(0.0, fitted - 1.96 * rmse) AS lower_bound, fitted + 1.96 * rmse AS upper_bound
FROM res
"""

FUTURE_FORECAST_SQL = _FORECAST_CTE + """
SELECT forecast_date, horizon, fv AS forecast_kwh, greatest(0.0, fv - half) AS lower_bound,
       fv + half AS upper_bound
FROM futv
"""

DEMAND_FORECAST_SQL = _FORECAST_CTE + """
SELECT forecast_date, round_even(actual_kwh, 2) AS actual_kwh,
       round_even(forecast_kwh, 2) AS forecast_kwh, round_even(lower_bound, 2) AS lower_bound,
       round_even(upper_bound, 2) AS upper_bound, 'Holt-Winters Multiplicative' AS model_name,
       CAST(now() AS TIMESTAMP) AS generated_at
FROM df
"""

FORECAST_COUNTS_SQL = _FORECAST_CTE + """
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE actual_kwh IS NULL) AS BIGINT) AS future_rows
FROM df
"""

HOUSEHOLD_DEMAND_FORECAST_SQL = _forecast_cte("lcl_id") + """
SELECT lcl_id, forecast_date, round_even(actual_kwh, 2) AS actual_kwh,
       round_even(forecast_kwh, 2) AS forecast_kwh, round_even(lower_bound, 2) AS lower_bound,
       round_even(upper_bound, 2) AS upper_bound, 'Holt-Winters Multiplicative' AS model_name,
       CAST(now() AS TIMESTAMP) AS generated_at
FROM df
"""

# Every date's history as a series of its own.
FORECAST_ACCURACY_BY_HORIZON_SQL = _forecast_cte("origin").replace(
    "hd AS (SELECT lcl_id, d, sum(u) AS u FROM r GROUP BY lcl_id, d)",
    """days AS (SELECT d, sum(u) AS u FROM r GROUP BY d),
hd AS (SELECT o.d AS origin, days.d, days.u FROM days JOIN days o ON days.d <= o.d)""") + """
SELECT horizon, CAST(count(*) AS BIGINT) AS forecast_count, avg(abs(fv - total)) AS mean_abs_error,
       avg(fv - total) AS mean_error,
       avg(CASE WHEN total BETWEEN greatest(0.0, fv - half) AND fv + half THEN 1.0 ELSE 0.0 END) AS band_share
FROM futv JOIN (SELECT d, round_even(CAST(u AS DOUBLE) / 100.0, 0) / 100.0 AS total FROM days) actual
     ON forecast_date = actual.d
GROUP BY 1
"""

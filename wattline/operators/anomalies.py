"""Z-score spike detection against a household-hour baseline.

The baseline is one row per (household, hour of day) with the mean and the
population standard deviation over all history.  Scoring joins every reading
to its baseline.  No window over a household is used: the baseline is an
aggregate (combined map-side, so a hot id is no hot task) and the scoring is
an equi-join that AQE broadcasts when the baseline is small and splits when a
key is skewed.  Only spikes are flagged, never drops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.operators.usage import usable_readings

METHOD = "Z-Score (Household-Hour Baseline)"


def hourly_baseline(r: DataFrame, min_std: float = 0.01) -> DataFrame:
    """Mean and population std of kWh per (lcl_id, hour); groups with a
    std of at most ``min_std`` have no baseline.  ``mean_units`` is the mean
    in 0.0001 kWh units (exact sum over count), from which the expected kWh
    is rounded exactly."""
    u = usable_readings(r)
    agg = (u.groupBy("lcl_id", "hour")
            .agg(F.sum("units").alias("_units"),
                 F.stddev_pop("kwh").alias("baseline_std"),
                 F.count(F.lit(1)).alias("reading_count"))
            .filter(F.col("baseline_std") > F.lit(min_std)))
    mean_units = F.col("_units") / F.col("reading_count")
    return agg.select("lcl_id", "hour",
                      (mean_units / F.lit(10000.0)).alias("baseline_mean"),
                      "baseline_std", "reading_count", mean_units.alias("mean_units"))


def _round_to(c, places: int) -> F.Column:
    """Half-to-even rounding of a computed double, without BigDecimal."""
    scale = float(10 ** places)
    return F.rint(F.col(c) * F.lit(scale)) / F.lit(scale)


def score_columns():
    """Expected kWh (exactly rounded from the unit mean), std and z."""
    return [(F.rint(F.col("mean_units")) / F.lit(10000.0)).alias("expected_kwh"),
            _round_to("baseline_std", 4).alias("baseline_std"),
            _round_to("z", 2).alias("z_score")]


def _scored(r: DataFrame, baseline: DataFrame) -> DataFrame:
    u = (r if "hour" in r.columns else usable_readings(r)) \
        .select("lcl_id", "reading_datetime", "kwh", "hour")
    b = baseline.select("lcl_id", "hour", "baseline_mean", "baseline_std", "mean_units")
    joined = u.join(b, ["lcl_id", "hour"])
    return joined.withColumn(
        "z", (F.col("kwh") - F.col("baseline_mean")) / F.col("baseline_std"))


def spike_candidates(r: DataFrame, margin: float = 0.5,
                     hd: DataFrame | None = None) -> DataFrame:
    """The readings that can be spikes: a spike exceeds its group mean by
    more than ``margin``, and no mean is below the smallest reading, so only
    readings above (smallest reading + margin) can qualify.  Filtering them
    before the baseline join keeps the other readings out of its shuffle.
    The smallest reading comes from the household-day aggregate when one is
    given, saving a scan."""
    u = usable_readings(r)
    floor = (u.agg(F.min("kwh")) if hd is None else hd.agg(F.min("min_kwh"))).scalar()
    return u.filter(F.col("kwh") > floor + F.lit(margin))


def score_readings(r: DataFrame, baseline: DataFrame | None = None) -> DataFrame:
    """Every reading with a baseline, with expected kWh and std (4 places)
    and its z-score (2 places)."""
    baseline = hourly_baseline(r) if baseline is None else baseline
    s = _scored(r, baseline)
    return s.select("lcl_id", "reading_datetime", "kwh", *score_columns())


def severity(z) -> F.Column:
    """Critical from z 5, High from 3.5, else Warning (on the unrounded z)."""
    z = F.col(z) if isinstance(z, str) else z
    return (F.when(z >= 5.0, "Critical").when(z >= 3.5, "High").otherwise("Warning"))


def flag_spikes(scored: DataFrame, z: float = 3.0, margin: float = 0.5) -> DataFrame:
    """Keep scored rows with z >= ``z`` and kWh above mean + ``margin``."""
    return scored.filter((F.col("z") >= F.lit(z)) &
                         (F.col("kwh") > F.col("baseline_mean") + F.lit(margin)))


def detect_anomalies(r: DataFrame, baseline: DataFrame | None = None, z: float = 3.0,
                     margin: float = 0.5, run_ts=None, hd: DataFrame | None = None) -> DataFrame:
    """Flagged spikes in the anomalies table layout; ``detected_at`` is the
    run time (``run_ts`` or the query's local time)."""
    baseline = hourly_baseline(r) if baseline is None else baseline
    spikes = flag_spikes(_scored(spike_candidates(r, margin, hd), baseline), z, margin)
    detected = F.localtimestamp() if run_ts is None else F.lit(run_ts).cast("timestamp_ntz")
    return spikes.select("lcl_id", "reading_datetime", "kwh", *score_columns(),
                         F.lit(METHOD).alias("anomaly_method"),
                         severity("z").alias("severity"),
                         detected.alias("detected_at"))


def anomaly_counts(anomalies: DataFrame) -> DataFrame:
    """Total, critical and high anomaly counts (0 when there are none)."""
    sev = F.col("severity")
    return anomalies.agg(F.count(F.lit(1)).alias("total_anomalies"),
                         F.count_if(sev == "Critical").alias("critical_count"),
                         F.count_if(sev == "High").alias("high_count"))

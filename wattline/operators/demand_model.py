"""Hourly demand of each household, learnt by boosted trees from its history."""

from __future__ import annotations

from itertools import chain

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.calendar import hour_start
from wattline.operators.usage import usable_readings

TEST_SHARE = 0.1
MAX_TRAINING_ROWS = 500_000
FEATURES = ["hour", "weekday", "own_hour_mean", "own_mean", "hour_mean"]


def hourly_usage(r: DataFrame) -> DataFrame:
    """Mean kWh and number of readings per household and clock hour."""
    return (usable_readings(r).groupBy("lcl_id", hour_start("reading_datetime").alias("reading_hour"))
            .agg(F.avg("kwh").alias("actual_kwh"), F.count(F.lit(1)).alias("reading_count")))


def first_test_date(hourly: DataFrame, share: float = TEST_SHARE):
    """The first of the fewest latest dates that hold ``share`` of the readings;
    None without readings.  The window sees one row per date."""
    dates = (hourly.groupBy(F.to_date("reading_hour").alias("date"))
             .agg(F.sum("reading_count").alias("n")))
    since = F.sum("n").over(Window.orderBy(F.desc("date")))
    total = F.sum("n").over(Window.partitionBy())
    return (dates.select("date", (since >= F.lit(share) * total).alias("enough"))
            .filter("enough").agg(F.max("date")).first()[0])


def history(training: DataFrame) -> tuple[DataFrame, dict[int, float]]:
    """Each household's mean and its means by hour of day, and the means of all
    households by hour of day."""
    hour = F.hour("reading_hour").alias("hour")
    own = training.groupBy("lcl_id", hour).agg(F.avg("actual_kwh").alias("mean"))
    households = own.groupBy("lcl_id").agg(
        F.avg("mean").alias("own_mean"),
        F.map_from_entries(F.collect_list(F.struct("hour", "mean"))).alias("own_hours"))
    by_hour = training.groupBy(hour).agg(F.avg("actual_kwh").alias("mean")).collect()
    return households, {row.hour: row["mean"] for row in by_hour}


def with_features(hours: DataFrame, households: DataFrame, by_hour: dict[int, float]) -> DataFrame:
    """Add the model's inputs to rows of ``lcl_id`` and ``reading_hour``.  Where a
    household has no history, the means of all households stand in."""
    overall = sum(by_hour.values()) / len(by_hour)
    means = F.create_map(*[F.lit(x) for x in chain.from_iterable(sorted(by_hour.items()))])
    return (hours.join(households, "lcl_id", "left")
            .withColumn("hour", F.hour("reading_hour"))
            .withColumn("weekday", F.weekday("reading_hour"))
            .withColumn("hour_mean", F.coalesce(F.try_element_at(means, F.col("hour")), F.lit(overall)))
            .withColumn("own_hour_mean", F.coalesce(
                F.try_element_at("own_hours", F.col("hour")), "own_mean", "hour_mean"))
            .withColumn("own_mean", F.coalesce("own_mean", F.lit(overall)))
            .drop("own_hours"))


def fit(training: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> PipelineModel:
    """Fit the trees on a sample of about ``max_rows`` rows with features, chosen
    by a hash of household and hour."""
    share = min(1.0, max_rows / max(training.count(), 1))
    draw = F.pmod(F.xxhash64("lcl_id", "reading_hour"), F.lit(1_000_000))
    sample = training.filter(draw < F.lit(share * 1_000_000))
    trees = GBTRegressor(labelCol="actual_kwh", maxIter=20, maxDepth=4, seed=1)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), trees]).fit(sample)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted_kwh``, which is never negative."""
    return model.transform(rows).withColumn("predicted_kwh", F.greatest("prediction", F.lit(0.0)))


def coming_hours(hourly: DataFrame, days: int = 30) -> DataFrame:
    """Every household with each hour of the ``days`` after the last date."""
    last = hourly.agg(F.max(F.to_date("reading_hour"))).first()[0]
    start = F.lit(last).cast("timestamp_ntz")
    hours = F.sequence(start + F.expr("INTERVAL 1 DAY"),
                       start + F.expr(f"INTERVAL '{days} 23' DAY TO HOUR"), F.expr("INTERVAL 1 HOUR"))
    return hourly.select("lcl_id").distinct().select("lcl_id", F.explode(hours).alias("reading_hour"))

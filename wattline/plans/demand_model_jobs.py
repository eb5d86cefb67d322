"""Retraining of the household demand model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import demand_model as dm
from wattline.plans.common import analytics_root, shared
from wattline.session import new_run_id
from wattline.sources.tables import read_readings, write_table


def household_demand_model(spark: SparkSession, tables_dir: str,
                           warehouse: str | None = None) -> DataFrame:
    """Train on all but the latest dates and return the predictions for those.

    Stores the model and hourly forecasts of every household for the 30 days
    after the last date, and prints the mean absolute error.  Without readings to
    train on there is no model and no row.
    """
    hourly = shared(dm.hourly_usage(read_readings(spark, tables_dir)))
    cut = dm.first_test_date(hourly)
    is_test = F.to_date("reading_hour") >= F.lit(cut).cast("date")
    training, test = hourly.filter(~is_test), hourly.filter(is_test)
    result = ["lcl_id", "reading_hour", "actual_kwh", "predicted_kwh"]
    if training.isEmpty():
        return test.withColumn("predicted_kwh", F.lit(None).cast("double")).select(result).limit(0)
    households, by_hour = dm.history(training)
    households = shared(households)
    model = dm.fit(dm.with_features(training, households, by_hour))
    root = f"{analytics_root(spark, warehouse, tables_dir)}/household_demand_model"
    model.save(f"{root}/models/{new_run_id()}")
    coming = dm.with_features(dm.coming_hours(hourly), households, by_hour)
    write_table(dm.predict(model, coming).select("lcl_id", "reading_hour", "predicted_kwh"),
                f"{root}/forecast", sort_by=["lcl_id", "reading_hour"], layout="local")
    predicted = shared(dm.predict(model, dm.with_features(test, households, by_hour)).select(result))
    error = predicted.agg(F.avg(F.abs(F.col("predicted_kwh") - F.col("actual_kwh")))).first()[0]
    print(f"household demand model: mean absolute error {error:.4f} kWh from {cut} on")
    return predicted

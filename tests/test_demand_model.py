"""The household demand model: held-out accuracy, its split and what it stores."""

import datetime as dt

from pyspark.sql import functions as F

from wattline import schemas
from wattline.operators import demand_model as dm
from wattline.plans.demand_model_jobs import household_demand_model
from wattline.sources.tables import current_version_path, read_readings


def test_predictions_beat_the_training_mean(spark, sf0001, tmp_path):
    found = household_demand_model(spark, sf0001, str(tmp_path))
    hourly = dm.hourly_usage(read_readings(spark, sf0001))
    cut = dm.first_test_date(hourly)
    test = hourly.filter(F.to_date("reading_hour") >= F.lit(cut))
    assert found.count() == test.count()
    assert found.filter("predicted_kwh IS NULL OR isnan(predicted_kwh) OR predicted_kwh < 0").isEmpty()
    mean = (read_readings(spark, sf0001).filter(~F.isnan("kwh") & (F.to_date("reading_datetime") < F.lit(cut)))
            .agg(F.avg("kwh")).first()[0])
    errors = found.agg(F.avg(F.abs(F.col("predicted_kwh") - F.col("actual_kwh"))).alias("model"),
                       F.avg(F.abs(F.lit(mean) - F.col("actual_kwh"))).alias("mean")).first()
    assert errors["model"] < errors["mean"]
    forecast = spark.read.parquet(current_version_path(
        spark, str(tmp_path / "household_demand_model" / "forecast")))
    assert {row["count"] for row in forecast.groupBy("lcl_id").count().collect()} == {720}


def test_test_dates_are_the_fewest_that_hold_a_tenth(spark):
    rows = [("a", dt.datetime(2023, 1, day, hour), 1.0) for day in (1, 2) for hour in range(9)]
    rows += [("a", dt.datetime(2023, 1, day, 5), 1.0) for day in (3, 4)]
    hourly = dm.hourly_usage(spark.createDataFrame(rows, schemas.READING))
    assert dm.first_test_date(hourly) == dt.date(2023, 1, 3)


def test_no_training_readings_give_no_rows(spark, tmp_path):
    one_day = spark.createDataFrame([("a", dt.datetime(2023, 1, 1), 1.0, None)], schemas.RAW_READINGS)
    for name, rows in (("day", one_day), ("empty", one_day.limit(0))):
        rows.write.parquet(str(tmp_path / name / "meter_readings.parquet"))
        assert household_demand_model(spark, str(tmp_path / name), str(tmp_path / "w")).isEmpty()

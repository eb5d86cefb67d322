"""The daily refresh by loads, against a full rebuild."""

import os

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from wattline.operators.rollups import daily_rollup
from wattline.plans.common import read_analytics
from wattline.plans.incremental_refresh import INCREMENTAL_DAILY_REFRESH_SQL, refresh_touched_days
from wattline.sources.tables import read_readings


def test_refresh_by_loads_equals_a_rebuild(spark, sf0001, tmp_path):
    readings, root = read_readings(spark, sf0001), str(tmp_path / "wh")
    for end in ("2022-06-01", "2023-05-05", "2023-05-06", "2999-01-01"):
        so_far = readings.where(F.col("ingested_at") < F.lit(end).cast("timestamp_ntz"))
        log = refresh_touched_days(so_far, root)
        stored = read_analytics(spark, "daily_energy_consumption", root)
        full = daily_rollup(so_far)
        assert stored.exceptAll(full).isEmpty() and full.exceptAll(stored).isEmpty()
    assert_same_rows(log, INCREMENTAL_DAILY_REFRESH_SQL, sf0001)
    assert refresh_touched_days(readings, root).count() == log.count()


def test_untouched_months_keep_their_files(spark, tmp_path):
    """One reading arrives late; only its month is written again."""
    root, columns = str(tmp_path / "wh"), "lcl_id string, t string, kwh double, at string"

    def load(*rows):
        refresh_touched_days(spark.createDataFrame(rows, columns).select(
            "lcl_id", F.col("t").cast("timestamp_ntz").alias("reading_datetime"), "kwh",
            F.col("at").cast("timestamp_ntz").alias("ingested_at")), root)

    def months():
        table = f"{root}/daily_energy_consumption"
        return [sorted(m for m in os.listdir(f"{table}/{v}") if m.startswith("month"))
                for v in sorted(os.listdir(table))]

    load(("a", "2023-01-05 10:00:00", 1.0, "2023-02-02"), ("a", "2023-02-01 10:00:00", 1.0, "2023-02-02"))
    load(("b", "2023-01-05 11:00:00", 2.0, "2023-02-03"))
    assert months() == [["month_key=202301", "month_key=202302"], ["month_key=202301"]]
    rows = read_analytics(spark, "daily_energy_consumption", root).orderBy("reading_date").collect()
    assert [(r.total_kwh, r.household_count, r.peak_hour) for r in rows] == [(3.0, 2, 11), (1.0, 1, 10)]

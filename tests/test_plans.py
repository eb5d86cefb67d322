"""Physical plans stay in the JVM and push work into the scan."""

import pytest

from wattline.operators import forecast, households, reports, rollups
from wattline.sources.tables import read_readings

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")


def plan_text(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_readings_scan_reads_three_columns(spark, sf0001, capsys):
    text = plan_text(rollups.daily_rollup(read_readings(spark, sf0001)), capsys)
    assert "ReadSchema: struct<lcl_id:string,reading_datetime:timestamp_ntz,kwh:double>" in text
    assert "ingested_at" not in text.split("ReadSchema")[1].split("\n")[0]


def test_per_household_windows_are_partitioned(spark, sf0001, capsys):
    r = read_readings(spark, sf0001)
    df = forecast.demand_forecast(forecast.daily_series(r, by=["lcl_id"]), by=["lcl_id"])
    text = plan_text(df, capsys)
    windows = [line for line in text.splitlines() if line.strip().startswith("Arguments:")
               and "windowspecdefinition" in line]
    assert windows and all("lcl_id" in line for line in windows)


def test_slicer_periods_reach_the_scan(spark, sf0001, capsys):
    r = read_readings(spark, sf0001)
    text = plan_text(reports.apply_slicers(r, years=[2023], months=[1, 2]), capsys)
    assert "GreaterThanOrEqual(reading_datetime" in text


def test_single_series_forecast_has_no_cross_join(spark, sf0001, capsys):
    r = read_readings(spark, sf0001)
    text = plan_text(forecast.demand_forecast(forecast.daily_series(r)), capsys)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text

import pytest

from tests.compare import assert_same_rows
from wattline.plans import refresh
from wattline.plans.common import read_analytics


def test_verify_ingestion_matches_sql(spark, sf001):
    assert_same_rows(refresh.verify_ingestion(spark, sf001), refresh.VERIFY_INGESTION_SQL, sf001)


def test_verify_ingestion_fails_on_empty_table(spark, tmp_path):
    empty = spark.createDataFrame([], "lcl_id string, reading_datetime timestamp_ntz, "
                                      "kwh double, ingested_at timestamp_ntz")
    empty.write.parquet(str(tmp_path / "meter_readings.parquet"))
    with pytest.raises(RuntimeError):
        refresh.verify_ingestion(spark, str(tmp_path))


def test_table_counts_match_sql(spark, sf001):
    assert_same_rows(refresh.table_counts(spark, sf001), refresh.TABLE_COUNTS_SQL, sf001)


def test_refresh_is_repeatable(spark, sf0001, tmp_path):
    warehouse = str(tmp_path / "wh")
    first = {r.table_name: r.row_count
             for r in refresh.refresh_analytics(spark, sf0001, warehouse).collect()}
    daily1 = read_analytics(spark, "daily_energy_consumption", warehouse)
    second = {r.table_name: r.row_count
              for r in refresh.refresh_analytics(spark, sf0001, warehouse).collect()}
    daily2 = read_analytics(spark, "daily_energy_consumption", warehouse)
    assert first == second
    assert daily1.exceptAll(daily2).count() == 0 and daily2.exceptAll(daily1).count() == 0
    expected = {r.table_name: r.row_count for r in refresh.table_counts(spark, sf0001).collect()}
    assert first == expected
    assert len(first) == 7

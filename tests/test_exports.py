import pytest

from tests.compare import assert_same_rows
from wattline.plans import export_jobs as jobs

CASES = [
    ("daily_trend_tsv_export", jobs.daily_trend_tsv_export, jobs.DAILY_TREND_TSV_EXPORT_SQL),
    ("household_summary_json_export", jobs.household_summary_json_export,
     jobs.HOUSEHOLD_SUMMARY_JSON_EXPORT_SQL),
    ("readings_table_write", jobs.readings_table_write, jobs.READINGS_TABLE_WRITE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_export_round_trip_matches_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_export_round_trip_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_tsv_has_no_exponents_or_header(spark, sf001, tmp_path):
    from wattline.sources.exports import export_tsv
    df = spark.createDataFrame([(0.0001, 12.5, 3.0)], "a double, b double, c double")
    export_tsv(df, str(tmp_path / "t"))
    text = "".join(p.read_text() for p in (tmp_path / "t").glob("part-*"))
    assert text.strip() == "0.0001\t12.5\t3"


def test_rewriting_the_raw_table_changes_nothing(spark, sf0001, tmp_path):
    first = jobs.readings_table_write(spark, sf0001, warehouse=str(tmp_path / "a"))
    import os
    src = tmp_path / "src"
    os.makedirs(src)
    first.drop("month_key").write.parquet(str(src / "meter_readings.parquet"))
    second = jobs.readings_table_write(spark, str(src), warehouse=str(tmp_path / "b"))
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0

import pytest


def test_peak_hour_pivot_counts_every_date(spark, sf001):
    from wattline.operators import reports, rollups
    from wattline.sources.tables import read_readings
    daily = rollups.daily_rollup(read_readings(spark, sf001))
    grid = reports.peak_hour_pivot(daily).collect()
    assert sum(sum(r[str(d)] for d in range(1, 8)) for r in grid) == daily.count()

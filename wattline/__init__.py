"""wattline: Spark-native analytics for half-hourly household electricity readings.

The package turns raw meter readings (from exported CSV files, from a message
stream, or from the raw readings table) into calendar rollups, household
profiles and consumer tiers, z-score anomalies, a daily demand forecast with
uncertainty bands, and dashboard reports.  Every step is a DataFrame
transformation, so Catalyst plans it and the work spreads over the cluster.

Layout:

* ``functions``  column expressions (exact kWh units, calendar parts, parsers)
* ``sources``    table, CSV-line and message readers and writers
* ``operators``  DataFrame -> DataFrame analytics
* ``plans``      jobs over a folder of tables, as a data team schedules them
* ``streaming``  Structured Streaming ingest and live views
"""

__version__ = "0.1.0"

"""Jobs over a folder of tables.

Each job takes ``(spark, tables_dir)``: ``tables_dir`` holds the source
tables as ``<name>.parquet`` (``meter_readings``, ``csv_lines``,
``meter_messages``, ``forecast_store``, ``daily_store``).  A job returns its
result as a DataFrame; jobs that store tables write them under the session's
warehouse folder (``spark.sql.warehouse.dir``) unless given another one.

Where a job's result can be stated in SQL, the module carries that SQL as a
constant (DuckDB dialect, over views named as the source tables); the tests
compare the job with it.
"""

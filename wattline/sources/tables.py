"""Source tables and stored analytics tables.

Source tables are Parquet files named ``<name>.parquet`` in a folder; they are
read with their declared schema, so Catalyst prunes columns and pushes
filters into the scan.

Stored analytics tables are versioned folders: each write goes to a new
``version=<n>`` folder under the table and readers take the newest complete
one.  A table is therefore never overwritten while a job reads it, a failed
write leaves the previous version in place, and re-running a job replaces
the whole table at once.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wattline.schemas import SOURCE_TABLES, conform


def source_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one source table (``meter_readings``, ``csv_lines``, ...)."""
    schema = SOURCE_TABLES[name]
    return spark.read.schema(schema).parquet(source_path(tables_dir, name))


def read_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw readings table, the input of all analytics."""
    return read_source(spark, tables_dir, "meter_readings")


# --- versioned stored tables -------------------------------------------------

# Ends the name of a version that replaces only the months it has.
SOME_MONTHS = "-months"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def read_small_text(spark: SparkSession, path: str) -> str:
    """The text of one small file (a metadata file), read on the driver
    through the cluster's file system, without a Spark job."""
    fs, hpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _versions(spark: SparkSession, table_dir: str) -> list[str]:
    fs, hpath = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                names.append(name)
    return sorted(names)


def current_version_path(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the newest complete version of a whole stored table, if any."""
    versions = [v for v in _versions(spark, table_dir) if not v.endswith(SOME_MONTHS)]
    return f"{table_dir.rstrip('/')}/{versions[-1]}" if versions else None


def month_paths(spark: SparkSession, table_dir: str) -> dict[str, str]:
    """The current folder of each month of a month-partitioned table: the newest
    whole version's, or that of a later version of some months."""
    whole = current_version_path(spark, table_dir)
    if whole is None:
        return {}
    first, found = whole.rsplit("/", 1)[-1], {}
    for version in _versions(spark, table_dir):
        if version >= first:
            fs, path = _fs(spark, f"{table_dir.rstrip('/')}/{version}")
            for status in fs.listStatus(path):
                if (name := status.getPath().getName()).startswith("month_key="):
                    found[name.removeprefix("month_key=")] = status.getPath().toString()
    return found


def read_table(spark: SparkSession, table_dir: str, schema: T.StructType,
               months: list[int] | None = None) -> DataFrame:
    """Read the current version of a stored table, or only some months of it (empty
    if never written)."""
    paths = month_paths(spark, table_dir)
    if months is not None:
        chosen = [path for month, path in paths.items() if month in set(map(str, months))]
    else:
        chosen = list(paths.values()) or [p for p in [current_version_path(spark, table_dir)] if p]
    if not chosen:
        return spark.createDataFrame([], schema)
    return conform(spark.read.schema(schema).parquet(*chosen), schema)


def new_version() -> str:
    """Folder name of a table version written now."""
    return f"version={int(time.time() * 1000):015d}"


def write_table(df: DataFrame, table_dir: str, schema: T.StructType | None = None,
                partition_by: list[str] | None = None, sort_by: list[str] | None = None,
                layout: str = "range", version: str | None = None) -> str:
    """Write ``df`` as a new version of the table and return its folder.

    With ``partition_by`` the table is split into folders by those columns
    (so readers prune them); ``sort_by`` orders rows within each file, which
    keeps Parquet min/max statistics tight for data skipping.  ``layout``:

    * ``"range"`` (large tables): range-partition by the partition and sort
      columns, so even one large month spreads over many tasks, each writing
      a sorted run;
    * ``"small"`` (tables with one row per hour, day, month or forecast
      date, whose size does not grow with the readings): one task per
      partition folder, or a single file;
    * ``"local"``: sort each task's rows, no shuffle.
    """
    if schema is not None:
        df = conform(df, schema)
    path = f"{table_dir.rstrip('/')}/{version or new_version()}"
    order = (partition_by or []) + (sort_by or [])
    if layout == "range" and order:
        df = df.repartitionByRange(*order)
    elif layout == "small":
        df = df.repartition(*partition_by) if partition_by else df.coalesce(1)
    if order:
        df = df.sortWithinPartitions(*order)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path

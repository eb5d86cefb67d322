"""Shared plumbing of the jobs: where stored tables live and how they are
written."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline import schemas
from wattline.functions.calendar import month_key
from wattline.operators.upsert import merge_replacing
from wattline.operators.usage import usable_readings
from wattline.session import checkpoint_dir, warehouse_dir
from wattline.sources.tables import (SOME_MONTHS, current_version_path, new_version, read_table,
                                     write_table)

# How each analytics table is keyed, partitioned and sorted when stored.
TABLE_LAYOUT = {
    "raw_smart_meter_events": dict(keys=None, month_of="reading_datetime",
                                   sort_by=["lcl_id", "reading_datetime"], layout="range"),
    "hourly_energy_consumption": dict(keys=["reading_hour"], month_of="reading_hour",
                                      sort_by=["reading_hour"], layout="small"),
    "daily_energy_consumption": dict(keys=["reading_date"], month_of="reading_date",
                                     sort_by=["reading_date"], layout="small"),
    "monthly_energy_consumption": dict(keys=["year", "month"], month_of=None,
                                       sort_by=["year", "month"], layout="small"),
    "household_energy_summary": dict(keys=["lcl_id"], month_of=None, sort_by=["lcl_id"],
                                     layout="local"),
    "energy_anomalies": dict(keys=None, month_of="reading_datetime",
                             sort_by=["lcl_id", "reading_datetime"], layout="range",
                             computed=True),
    "energy_forecast": dict(keys=["forecast_date", "model_name"], month_of=None,
                            sort_by=["forecast_date"], layout="small"),
}


def analytics_root(spark: SparkSession, warehouse: str | None = None,
                   tables_dir: str | None = None) -> str:
    """Folder of the analytics tables built from one source folder.

    Given ``warehouse`` it is used as is; otherwise each source folder gets
    its own namespace under the session warehouse, so tables built from
    different sources never mix.
    """
    if warehouse:
        return warehouse.rstrip("/")
    root = f"{warehouse_dir(spark)}/wattline"
    if tables_dir:
        base = re.sub(r"[^A-Za-z0-9_.-]", "_", tables_dir.rstrip("/").rsplit("/", 1)[-1])
        digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:8]
        root = f"{root}/{base}-{digest}"
    return root


def table_dir(spark: SparkSession, name: str, warehouse: str | None = None,
              tables_dir: str | None = None) -> str:
    return f"{analytics_root(spark, warehouse, tables_dir)}/{name}"


def read_analytics(spark: SparkSession, name: str, warehouse: str | None = None,
                   tables_dir: str | None = None) -> DataFrame:
    return read_table(spark, table_dir(spark, name, warehouse, tables_dir),
                      schemas.ANALYTICS_TABLES[name])


def store(spark: SparkSession, name: str, df: DataFrame, warehouse: str | None = None,
          mode: str = "upsert", tables_dir: str | None = None) -> DataFrame:
    """Store ``df`` as the new version of an analytics table; return the rows
    of ``df`` read back.

    ``mode="upsert"`` keeps stored rows whose key the new rows lack, and the files
    of months that the new rows do not touch;
    ``mode="replace"`` truncates and reloads the table.  Month-partitioned
    tables get a ``month_key`` partition column (year * 100 + month).
    """
    layout = TABLE_LAYOUT[name]
    schema = schemas.ANALYTICS_TABLES[name]
    path = table_dir(spark, name, warehouse, tables_dir)
    df = schemas.conform(df, schema)
    new_keys = version = None
    if mode == "upsert" and layout["keys"] and current_version_path(spark, path):
        # The new rows are read by the merge and for the result; computing them
        # once saves another pass over the readings.
        df = shared(df)
        new_keys = df.select(*layout["keys"])
        months = None
        if layout["month_of"]:
            # Only months that the new rows touch are read and written again.
            touched = df.select(month_key(F.col(layout["month_of"])).alias("month")).distinct()
            months, version = [r.month for r in touched.collect()], f"{new_version()}{SOME_MONTHS}"
        df = merge_replacing(read_table(spark, path, schema, months), df, layout["keys"])
    partition_by = None
    if layout["month_of"]:
        df = df.withColumn("month_key", month_key(F.col(layout["month_of"])))
        partition_by = ["month_key"]
    if layout.get("computed"):
        # Range partitioning samples its input before the write; storing the
        # rows means the plan above runs once, not twice.  Plain copies of a
        # table are read again instead: sampling needs their sort columns only.
        df = shared(df)
    written = write_table(df, path, partition_by=partition_by, sort_by=layout["sort_by"],
                          layout=layout["layout"], version=version)
    stored = schemas.conform(spark.read.parquet(written), schema)
    return stored if new_keys is None else stored.join(new_keys, layout["keys"], "left_semi")


def shared(df: DataFrame) -> DataFrame:
    """Materialise an intermediate that several branches of a job read (the
    household-day aggregate, a per-household series) in the shared
    checkpoint folder, cutting its lineage: the branches read it instead of
    recomputing it from the readings, and a lost executor costs no rescan."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def has_readings(r: DataFrame) -> bool:
    """True when at least one reading has a kWh value (a one-row probe)."""
    return not usable_readings(r).isEmpty()

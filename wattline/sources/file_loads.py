"""Loading exported meter files into the raw readings table, file by file.

The table's ledger remembers each file's content.  A file that is delivered again
unchanged is skipped; a corrected one replaces all rows that came from it before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wattline.session import checkpoint_dir, new_run_id
from wattline.sources import csv_lines as csv
from wattline.sources.csv_records import list_csv_files, read_csv_records
from wattline.sources.raw_table import append_readings, current_sources, read_rows


def file_digests(lines: DataFrame) -> DataFrame:
    """Per file (``source``) a digest of its lines, whatever their order in the
    table, and the number of its data lines."""
    line = F.xxhash64("line_no", "line").cast("decimal(38,0)")
    return (lines.groupBy(F.col("file_name").alias("source"))
            .agg(F.sum(line).cast("string").alias("digest"), F.count_if(F.col("line_no") > 0).alias("scanned")))


def load_files(lines: DataFrame, raw_dir: str, load_id: str | None = None) -> DataFrame:
    """Load files given as ``(file_name, line_no, line)`` and return the changes:
    per file loaded its data lines, and the readings removed and added.

    Fails when a file lacks a required column.  All files of a delivery change at
    once: readers see the old or the new version of each.  A run that breaks off
    changes nothing."""
    spark = lines.sparkSession
    checkpoint_dir(spark)
    known = current_sources(spark, raw_dir).select("source", F.col("digest").alias("known"))
    files = (file_digests(lines).join(known, "source", "left")
             .where(~F.col("digest").eqNullSafe(F.col("known"))).drop("known"))
    held = read_rows(spark, raw_dir).where("source is not null").groupBy("source").count()
    changes = (files.join(held, "source", "left")
               .select("source", "digest", "scanned", F.coalesce("count", F.lit(0)).alias("removed"))
               .checkpoint())
    load_id = load_id or f"files-{new_run_id()}"
    if changes.isEmpty():
        print(f"{load_id}: no new files")
        return changes.select("source", "scanned", "removed", F.lit(0).cast("bigint").alias("added"))
    fresh = lines.join(changes.select(F.col("source").alias("file_name")), "file_name", "left_semi")
    headers = csv.resolve_headers(fresh)
    csv.require_columns(headers)
    seen = Observation(load_id)
    parsed = csv.parse_lines(fresh, headers).observe(
        seen, F.count(F.lit(1)).alias("scanned"), F.count_if("accepted").alias("sent"))
    append_readings(parsed.where("accepted").withColumnRenamed("file_name", "source"), raw_dir, load_id,
                    sources=changes)
    told = seen.get
    print(f"{load_id}: scanned {told['scanned']}, sent {told['sent']}, "
          f"skipped {told['scanned'] - told['sent']}")
    added = (read_rows(spark, raw_dir).where(F.col("load_id") == load_id).groupBy("source")
             .agg(F.count("*").alias("added")))
    return (changes.join(added, "source", "left")
            .select("source", "scanned", "removed", F.coalesce("added", F.lit(0)).alias("added")))


def load_folder(spark: SparkSession, folder: str, raw_dir: str) -> DataFrame | None:
    """Load the CSV files under ``folder`` that were not loaded yet; the changes per
    file, or None without new files.

    Files are known by their path below the folder, and only new ones are read.
    Fails when the folder is missing or has no files."""
    loaded = current_sources(spark, raw_dir).select(F.col("source").alias("file_name"))
    new = list_csv_files(spark, folder).join(loaded, "file_name", "left_anti").select("path").collect()
    if not new:
        print(f"{folder}: no new files")
        return None
    return load_files(read_csv_records(spark, folder, [r.path for r in new]), raw_dir)


def file_readings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The readings in the raw table that came from files, with their file."""
    return (read_rows(spark, raw_dir).where("source is not null")
            .select(F.col("source").alias("file_name"), "lcl_id", "reading_datetime", "kwh"))

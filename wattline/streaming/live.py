"""Live views over the message stream: hourly totals, anomaly alerts and a
console tail for inspection.

Each runs as a streaming query whose micro-batches are written by
``foreachBatch`` to a folder per batch id, overwriting on a re-run, so the
output survives restarts without duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.calendar import hour_start
from wattline.functions.numeric import kwh_units, units_to_kwh
from wattline.operators.anomalies import score_columns, severity
from wattline.sources.messages import inspect_messages, messages_to_readings
from wattline.sources.tables import _fs

HOURLY_TOTALS = "reading_hour timestamp_ntz, total_kwh double, reading_count bigint"


def hourly_totals(stream: DataFrame) -> DataFrame:
    """Running total kWh and reading count per clock hour.

    A stateful aggregate with one state row per hour (bounded by the time
    span, not by the data).  Without a watermark nothing is dropped for
    lateness: a late record updates its hour whenever it arrives.
    """
    readings = messages_to_readings(stream)
    return (readings.groupBy(hour_start("reading_datetime").alias("reading_hour"))
                    .agg(F.sum(kwh_units("kwh")).alias("units"),
                         F.count(F.lit(1)).alias("reading_count"))
                    .select("reading_hour", units_to_kwh("units").alias("total_kwh"),
                            F.col("reading_count").cast("long")))


def start_hourly_totals(stream: DataFrame, table_dir: str, checkpoint: str,
                        trigger: dict | None = None, fold_every: int = 100):
    """Keep a table of hourly totals up to date; each micro-batch writes only the hours
    that it changed.

    Every ``fold_every`` micro-batches the newest row of each hour is written to one
    file.  What this replaced is deleted one fold later, so readers that are still at it
    can finish; folders of an earlier run of the query are left alone."""
    root, written, replaced = table_dir.rstrip("/"), [], []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        written.append(f"{root}/changes/batch_id={batch_id}")
        # A shuffle to one file: merged without one, a single task would update the state of all hours.
        batch.repartition(1).write.mode("overwrite").parquet(written[-1])
        if (batch_id + 1) % fold_every:
            return
        spark, folded = batch.sparkSession, f"{root}/folded/upto={batch_id}"
        read_hourly_totals(spark, root).repartition(1).write.mode("overwrite").parquet(folded)
        for folder in replaced:
            fs, path = _fs(spark, folder)
            fs.delete(path, True)
        replaced[:], written[:] = written, [folded]

    return (hourly_totals(stream).writeStream.outputMode("update")
            .foreachBatch(write_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())


def read_hourly_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest totals of each hour: the last fold and the changes since."""
    root = table_dir.rstrip("/")

    def stored(pattern: str) -> dict[int, str]:
        fs, path = _fs(spark, f"{root}/{pattern}=*/_SUCCESS")
        folders = [status.getPath().getParent() for status in fs.globStatus(path) or []]
        return {int(f.getName().split("=")[1]): f.toString() for f in folders}

    folds = stored("folded/upto")
    upto = max(folds, default=-1)
    paths = [path for batch, path in stored("changes/batch_id").items() if batch > upto]
    rows = spark.createDataFrame([], f"{HOURLY_TOTALS}, batch_id bigint")
    if paths:
        rows = (spark.read.schema(f"{HOURLY_TOTALS}, batch_id bigint").option("basePath", f"{root}/changes")
                .parquet(*paths))
    if folds:
        rows = rows.unionByName(spark.read.schema(HOURLY_TOTALS).parquet(folds[upto])
                                .withColumn("batch_id", F.lit(upto).cast("long")))
    newest = F.max_by(F.struct("total_kwh", "reading_count"), "batch_id").alias("newest")
    return rows.groupBy("reading_hour").agg(newest).select("reading_hour", "newest.*")


def anomaly_alerts(envelopes: DataFrame, baseline: DataFrame, z: float = 3.0,
                   margin: float = 0.5) -> DataFrame:
    """Readings of envelopes scored against a stored household-hour baseline
    (an equi-join); spikes are emitted with a severity.

    Both sides are sorted and merged.  Spark takes readings parsed from JSON for
    far smaller than they are and would otherwise collect all of them on the
    driver to broadcast them."""
    readings = (messages_to_readings(envelopes).withColumn("hour", F.hour("reading_datetime"))
                .hint("merge"))
    b = baseline.select("lcl_id", "hour", "baseline_mean", "baseline_std", "mean_units")
    scored = readings.join(b, ["lcl_id", "hour"]).withColumn(
        "z", (F.col("kwh") - F.col("baseline_mean")) / F.col("baseline_std"))
    spikes = scored.filter((F.col("z") >= F.lit(z)) &
                           (F.col("kwh") > F.col("baseline_mean") + F.lit(margin)))
    return spikes.select("lcl_id", "reading_datetime", "kwh", *score_columns(),
                         severity("z").alias("severity"))


def start_batches_to_folder(df: DataFrame, out_dir: str, checkpoint: str,
                            trigger: dict | None = None, show_rows: int = 0):
    """Write each micro-batch of ``df`` to ``out_dir/batch_id=<n>``
    (overwritten if the batch re-runs), optionally printing its first
    ``show_rows`` rows untruncated to the console."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if show_rows:
            batch.show(show_rows, truncate=False)
        batch.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/batch_id={batch_id}")

    return (df.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"processingTime": "5 seconds"})).start())


def tail_messages(stream: DataFrame, out_dir: str, checkpoint: str,
                  trigger: dict | None = None):
    """Tail the stream: 20 untruncated rows per micro-batch to the console,
    every record kept under ``out_dir``."""
    return start_batches_to_folder(inspect_messages(stream), out_dir, checkpoint, trigger,
                                   show_rows=20)

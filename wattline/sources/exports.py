"""Text exports of result tables for external tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def _plain_decimal(c: str) -> F.Column:
    """A double as decimal text without an exponent or trailing zeros."""
    text = F.col(c).cast("decimal(38,12)").cast("string")
    text = F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(text, r"\.$", "")


def export_tsv(df: DataFrame, path: str) -> None:
    """Tab-separated text files, no header, columns in order, dates as
    yyyy-MM-dd and numbers in decimal notation."""
    cols = [(_plain_decimal(f.name) if isinstance(f.dataType, (T.DoubleType, T.FloatType))
             else F.col(f.name)).alias(f.name) for f in df.schema.fields]
    (df.select(cols).write.mode("errorifexists")
       .option("sep", "\t").option("header", "false").option("dateFormat", "yyyy-MM-dd")
       .option("timestampNTZFormat", TIMESTAMP_TEXT).csv(path))


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema).option("sep", "\t").option("header", "false")
                 .option("dateFormat", "yyyy-MM-dd").option("timestampNTZFormat", TIMESTAMP_TEXT)
                 .csv(path))


def export_json_lines(df: DataFrame, path: str) -> None:
    """JSON lines, one object per row with one member per column; times as
    yyyy-MM-dd HH:mm:ss text."""
    (df.write.mode("errorifexists").option("timestampNTZFormat", TIMESTAMP_TEXT)
       .option("ignoreNullFields", "false").json(path))


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("timestampNTZFormat", TIMESTAMP_TEXT).json(path)

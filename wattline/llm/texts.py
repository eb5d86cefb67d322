"""Running a numpy function over whole texts, slice by slice, on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from wattline.llm.words import SLICE_BYTES, TextSlice, text_slices
from wattline.session import checkpoint_dir, new_run_id


def map_texts(docs: DataFrame, per_slice: Callable[[TextSlice], dict], fields: str,
              key: str = "doc_id", text: str = "text", limit: int = SLICE_BYTES) -> DataFrame:
    """One output row per row of ``docs``: its key and the columns that
    ``per_slice`` computes.

    ``fields`` is a DDL list of those columns.  Only the key and text columns
    are read, so other columns of ``docs`` may have any name.  A null text
    counts as empty.  Nothing is shuffled.
    """
    added = T.StructType.fromDDL(fields)
    schema = T.StructType([T.StructField("doc_id", docs.schema[key].dataType), *added])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0)
            for part in text_slices(batch.column(1), limit):
                found = per_slice(part)
                columns = [keys.slice(part.first, part.last - part.first)]
                columns += [pa.array(found[f.name], type=arrow.field(f.name).type) for f in added]
                yield pa.RecordBatch.from_arrays(columns, names=arrow.names)

    return docs.select(F.col(key), F.col(text)).mapInArrow(run, schema)


def explode_texts(docs: DataFrame, per_slice: Callable[[TextSlice, pa.Array], dict], fields: str,
                  key: str = "doc_id", text: str = "text", limit: int = SLICE_BYTES) -> DataFrame:
    """Any number of output rows per text: ``per_slice`` gets the slice and
    its keys and returns whole columns."""
    schema = T.StructType.fromDDL(fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1), limit):
                keys = batch.column(0).slice(part.first, part.last - part.first)
                found = per_slice(part, keys)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[n], type=arrow.field(n).type) for n in arrow.names],
                    names=arrow.names)

    return docs.select(F.col(key), F.col(text)).mapInArrow(run, schema)


def rewrite_rows(docs: DataFrame, change: Callable[[TextSlice], tuple[pa.Array | None, pa.Array | None]],
                 text: str = "text") -> DataFrame:
    """The rows of ``docs`` with all their columns, in place, without a join.

    For each slice ``change`` returns new texts (or None to leave them) and a
    mask of the rows to keep (or None for all)."""
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(at)):
                rows = batch.slice(part.first, part.last - part.first)
                texts, keep = change(part)
                if texts is not None:
                    rows = rows.set_column(at, batch.schema.field(at), texts.cast(rows.column(at).type))
                yield rows if keep is None else rows.filter(keep)

    return docs.mapInArrow(run, docs.schema)


def bounded_sample(rows: DataFrame, key: str, limit: int, seed: int = 0) -> DataFrame:
    """At most ``limit`` rows, the same ones in every run: those whose hashed
    key is smallest.  For fitting models, never for applying them."""
    return rows.orderBy(F.xxhash64(F.col(key), F.lit(seed)), F.col(key)).limit(limit)


_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def stored(df: DataFrame) -> DataFrame:
    """Write an intermediate table that is read more than once, and read it back.

    It goes to a new folder under the shared checkpoint folder.  Parquet's
    encodings keep long narrow tables much smaller there than ``checkpoint()``
    does, and a lost executor loses none of it."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/table-{new_run_id()}"
    if (made := _made.get()) is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """The result of ``job``, stored; the tables that it stored on the way are
    deleted."""
    made: list[str] = []
    scope = _made.set(made)
    try:
        result = job()
        _made.reset(scope)
        return stored(result)
    finally:
        if _made.get() is made:
            _made.reset(scope)
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

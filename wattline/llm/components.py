"""Connected components of a link table, and streaming over sorted groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from wattline.llm.texts import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every linked id.

    ``links`` has columns ``a`` and ``b``.  Each round points every id's
    neighbours at the smallest of them, first towards larger and then towards
    smaller ids, which keeps the number of links and the longest path falling.
    Rounds end when the links no longer change: then they are stars.
    """
    links = (links.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    links = stored(links)
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = (both.join(least, "a").where(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        links = stored(small.select("a", F.col("least").alias("b"))
                       .unionByName(small.where(F.col("b") != F.col("least"))
                                    .select(F.col("b").alias("a"), F.col("least").alias("b")))
                       .distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)


def map_groups(rows: DataFrame, keys: list[str], per_group: Callable[[pa.Table], dict | None],
               fields: str, order: list[str] | None = None) -> DataFrame:
    """Apply ``per_group`` to the rows of each key combination.

    Groups are dealt to tasks by key and read one after another from sorted
    partitions, which suits very many small groups.  A group is held in memory
    whole, so callers bound its size.
    """
    schema = T.StructType.fromDDL(fields)
    arrow = to_arrow_schema(schema)

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held: list[pa.Table] = []
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if not len(table):
                continue
            change = np.zeros(len(table), bool)
            change[0] = not held or any(
                held[-1][k][-1].as_py() != table[k][0].as_py() for k in keys)
            for k in keys:
                values = table[k].to_numpy()
                change[1:] |= values[1:] != values[:-1]
            cuts = [*np.flatnonzero(change).tolist(), len(table)]
            if cuts[0] > 0:
                held.append(table.slice(0, cuts[0]))
            for a, b in zip(cuts[:-1], cuts[1:]):
                if held:
                    yield held[0] if len(held) == 1 else pa.concat_tables(held)
                held = [table.slice(a, b - a)]
        if held:
            yield pa.concat_tables(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        count = 0
        for group in groups(batches):
            found = per_group(group)
            if found is None:
                continue
            waiting.append(pa.RecordBatch.from_arrays(
                [pa.array(found[n], type=arrow.field(n).type) for n in arrow.names],
                names=arrow.names))
            count += len(waiting[-1])
            if count > 20_000 or len(waiting) > 2_000:
                yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
                waiting, count = [], 0
        if waiting:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()

    return (rows.repartition(*keys).sortWithinPartitions(*keys, *(order or []))
            .mapInArrow(run, schema))

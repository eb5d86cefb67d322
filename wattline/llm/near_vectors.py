"""Near-duplicate embeddings through a pivot-permutation index.

Every vector is described by its nearest reference points (pivots).  Inverted
lists hold the vectors that share a set of three of them, so two vectors meet
exactly if their shared-pivot count reaches three.  Vectors that meet are
compared by their cosine in double precision.  Equal vectors are joined before,
and long lists are compared block by block, so no task holds a whole list.

Vectors of each length have pivots of their own.  The number of pivots grows with
the cube root of the number of vectors: sets of three then grow as fast as the
vectors do, and the lists stay short.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.components import connected_components, map_groups
from wattline.llm.texts import bounded_sample
from wattline.plans.common import shared

PIVOTS = 256
ROWS_PER_CUBED_PIVOT = 1 / 64
SAMPLE_PER_PIVOT = 16
NEAREST = 5
SHARED = 3
BLOCK_ROWS = 1024


def matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision from a column of equal-length lists."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    # Scaling by the largest component first keeps tiny and huge vectors exact.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def choose_pivots(sample: np.ndarray, count: int, most: float = 0.7) -> np.ndarray:
    """The first ``count`` vectors no two of which are closer than ``most``.

    Pivots from within one dense group would be ordered at random by the
    group's members, which would then hardly share any."""
    chosen = np.zeros((0, sample.shape[1]))
    for row in sample:
        if len(chosen) < count and (chosen @ row < most).all():
            chosen = np.vstack([chosen, row])
    return chosen


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that links connect each position with."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            return root


def pivot_count(rows: int) -> int:
    """Pivots for a number of different vectors: ``PIVOTS`` up to a quarter of a million,
    then growing with the cube root."""
    return max(PIVOTS, round((rows / ROWS_PER_CUBED_PIVOT) ** (1 / 3)))


def near_vectors(vectors: DataFrame, least: float = 0.95, pivots: int | None = None,
                 nearest: int = NEAREST) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    Two vectors link if they meet in the index and their cosine is at least
    ``least``.  A vector links with nothing if it is null or zero or has a null
    or non-finite component, and never with one of another length.  The pivots
    (``pivot_count`` of them by default) come from a sample of ``SAMPLE_PER_PIVOT``
    vectors for each; every vector is indexed.  Vectors of a length that is too
    rare for pivots are all compared with each other.
    """
    vectors = vectors.select("vec_id", "embedding")
    sound = (F.col("embedding").isNotNull()
             & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                        & (F.abs(x) < float("inf")))
             & F.exists("embedding", lambda x: x != 0))
    # Equal vectors share one representative from here on.
    unique = shared(vectors.where(F.coalesce(sound, F.lit(False)))
                    .groupBy("embedding").agg(F.min("vec_id").alias("rep"),
                                              F.count("*").alias("copies")))
    pivots = pivot_count(unique.count()) if pivots is None else pivots
    sample = bounded_sample(unique, "rep", SAMPLE_PER_PIVOT * pivots, seed=3).toPandas()["embedding"]
    points = {int(width): choose_pivots(matrix(pa.array(list(rows))), pivots)
              for width, rows in sample.groupby(sample.map(len))}

    def pivots_of(width: int) -> tuple[np.ndarray, int, int]:
        """The pivots of a length, how many describe a vector, and how many must be shared."""
        own = points.get(width, np.zeros((0, width)))
        count = min(nearest, len(own)) if len(own) >= nearest else 0
        return own, count, min(SHARED, count)

    def describe(batches):
        for batch in batches:
            widths = batch.column(0).value_lengths().to_numpy(zero_copy_only=False)
            for width in np.unique(widths).tolist():
                part = batch.filter(pa.array(widths == width))
                own, count, share = pivots_of(width)
                near = np.argsort(-(matrix(part.column(0)) @ own.T), axis=1, kind="stable")
                near = np.sort(near[:, :count], axis=1)
                picks = list(combinations(range(count), share))
                picks = np.array(picks, np.int64).reshape(len(picks), share)
                keys = np.zeros((len(near), len(picks)), np.int64)
                for column in picks.T:
                    keys = keys * len(own) + near[:, column]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(near.astype(np.int32).tolist(), pa.list_(pa.int32())),
                     pa.array(keys.tolist(), pa.list_(pa.int64()))],
                    names=["embedding", "rep", "copies", "near", "keys"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    number = vectors.schema["vec_id"].dataType.simpleString()
    listed = (unique.mapInArrow(describe, f"embedding {kind}, rep {number}, copies bigint, "
                                          "near array<int>, keys array<bigint>")
              .withColumn("width", F.size("embedding")).withColumn("key", F.explode("keys")).drop("keys"))
    sizes = listed.groupBy("width", "key").count().where(F.col("count") > 1)
    blocks = F.ceil(F.col("count") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("rep"), blocks).cast("int")
    dealt = (listed.join(sizes, ["width", "key"]).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
             .drop("other", "count"))

    def compare(group: pa.Table) -> dict | None:
        if len(group) < 2:
            return None
        unit, own = matrix(group["embedding"]), group["own"].to_numpy()
        low, high = group["low"][0].as_py(), group["high"][0].as_py()
        pivots_here, count, share = pivots_of(group["width"][0].as_py())
        near = np.array(group["near"].to_pylist(), np.int64).reshape(len(group), count)
        a, b = np.nonzero(np.triu(unit @ unit.T >= least, 1))
        if low != high:
            across = own[a] != own[b]
            a, b = a[across], b[across]
        if not len(a):
            return None
        # A pair meets in each list of three shared pivots; the list of its
        # three smallest ones counts it.
        key = group["key"][0].as_py()
        both = (near[a][:, :, None] == near[b][:, None, :]).any(axis=2)
        counted = (both & (near[a] <= key % max(len(pivots_here), 1))).sum(axis=1) == share
        copies = group["copies"].to_numpy()
        links = (np.bincount(a[counted], copies[b[counted]], len(own))
                 + np.bincount(b[counted], copies[a[counted]], len(own)))
        root = local_roots(len(own), a, b)
        reps = group["rep"].to_numpy()
        told = np.unique(np.concatenate([a, b]))
        return {"rep": reps[told], "links": links[told].astype(np.int64), "root": reps[root[told]]}

    found = shared(map_groups(dealt, ["width", "key", "low", "high"], compare,
                              f"rep {number}, links bigint, root {number}"))
    parts = connected_components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    several = unique.where("copies > 1").withColumnRenamed("embedding", "_same")
    rep = F.coalesce("rep", "vec_id")
    return (vectors.join(several, F.col("embedding") == F.col("_same"), "left")
            .select("vec_id", rep.alias("rep"), F.coalesce("copies", F.lit(1)).alias("copies"))
            .join(links, "rep", "left").join(parts.withColumnRenamed("id", "rep"), "rep", "left")
            .select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                    F.coalesce("component", "rep").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def near_embeddings(spark, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings of a tables folder."""
    return near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))

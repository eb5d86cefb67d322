"""Near-duplicate documents by a prefix-tree join of their word n-grams.

Two documents link if the Jaccard index of their sets of five-word shingles
reaches 80 percent.  All sets are ordered alike, rare shingles first.  Then two
similar sets share a shingle among the first fifth of each, so only documents that
meet there are compared, with a trie of whole sets.

Shingles are counted over the whole corpus, but only those in a fixed quarter of
the hash range.  The ones that a single document holds come first in the order.  A
document that shares a passage with many others has enough of its own to fill its
first fifth, so it meets none of them, however many there are.

Only components are asked for, so groups of copies are not expanded into pairs.
First every document is compared with the smallest one that it meets.  Then only
documents that still lie in different components are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.components import connected_components, map_groups
from wattline.llm.packing import PACKED, pack, unpack
from wattline.llm.prefix_tree import PrefixTree
from wattline.llm.texts import explode_texts, map_texts, stored, stored_result
from wattline.llm.words import ASCII_LOWER, TextSlice, find_words, mix, window_hashes

WIDTH = 5
PERCENT = 80
#: Shingles whose hash lies below this are counted: a quarter of them.
COUNTED_BELOW = -(1 << 62)
#: Bits of a set's outline: each is the parity of the shingles that fall on it.
OUTLINE_BITS = 512
BLOCK_BYTES = 4 << 20
TREE_SETS = 256


def shingle_sets(part: TextSlice, width: int = WIDTH) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted by hash.  A text with fewer
    words has its whole sequence as its one shingle."""
    words = find_words(part, fold=ASCII_LOWER)
    windows = window_hashes(words.hashes, width)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= width:
            out.append(np.unique(windows[a:b - width + 1].view(np.int64)))
        elif b > a:
            whole = window_hashes(words.hashes[a:b], b - a) + np.uint64(b - a)
            out.append(mix(whole).view(np.int64))
        else:
            out.append(np.zeros(0, np.int64))
    return out


def near_duplicates(docs: DataFrame, percent: int = PERCENT, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    ``doc_id`` is a whole number.  Null, empty and blank texts have no shingles
    and link with nothing.  Documents with equal sets always link.  The sets are
    dealt to blocks of about ``block_bytes``.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return stored_result(docs.sparkSession, lambda: link_documents(docs, percent, block_bytes))


def link_documents(docs: DataFrame, percent: int, block_bytes: int) -> DataFrame:
    """The plan of ``near_duplicates``."""

    def describe(part: TextSlice, ids: pa.Array) -> dict:
        """Size, a 128-bit digest, the outline, and the lowest hashes of each set:
        all that are counted, and enough to fill the first fifth in any case.  Of
        equal sets only the one with the smallest id has the hashes."""
        sets = shingle_sets(part)
        sizes, digests = np.array([len(x) for x in sets], np.int64), np.zeros((2, len(sets)), np.int64)
        outlines = np.zeros((len(sets), OUTLINE_BITS), np.uint8)
        for i, grams in enumerate(sets):
            digests[0, i] = grams.sum()
            digests[1, i] = mix(grams.view(np.uint64)).sum().view(np.int64)
            outlines[i] = np.bincount(grams & (OUTLINE_BITS - 1), minlength=OUTLINE_BITS) & 1
        lowest = [None] * len(sets)
        for i in smallest_of_each(ids.fill_null(np.iinfo(np.int64).max).to_numpy(), sizes, *digests):
            counted = int(np.searchsorted(sets[i], COUNTED_BELOW))
            lowest[i] = sets[i][:max(counted, first_fifth(sizes[i], percent))].tobytes()
        return {"doc_id": ids, "n_shingles": sizes, "sum1": digests[0], "sum2": digests[1],
                "lowest": lowest, "outline": list(np.packbits(outlines, axis=1).view(np.int64))}

    sets = stored(explode_texts(docs, describe, "doc_id bigint, n_shingles bigint, sum1 bigint, sum2 bigint, "
                                                "lowest binary, outline array<bigint>"))
    # Equal sets share one representative from here on.
    alike = ["n_shingles", "sum1", "sum2"]
    unique = stored(sets.where("n_shingles > 0").groupBy(*alike).agg(F.min("doc_id").alias("rep")))
    postings = stored(shared_shingles(sets.drop("outline"), percent, block_bytes))
    postings = stored(ranked(postings, percent))
    first = (postings.groupBy("gram").agg(F.min(F.struct("rep", "n", "rank")).alias("first"))
             .select("gram", *(F.col(f"first.{c}").alias(f"{c}2") for c in ("rep", "n", "rank"))))
    leaders = alike_pairs(postings.join(first, "gram").where("rep > rep2"), percent)
    leaders = stored(leaders.join(outlines(sets, "a"), "a").join(outlines(sets, "b", "2"), "b")
                     .where(outlines_allow(percent)).select("a", "b").distinct())
    links = stored(verify(docs, leaders, percent))
    parts = connected_components(links)
    # What shares a shingle but lies in different components is compared too.
    placed = (postings.join(parts.withColumnRenamed("id", "rep"), "rep", "left")
              .withColumn("component", F.coalesce("component", "rep")))
    mixed = (placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("gram"))
    left = stored(placed.join(mixed, "gram").join(outlines(sets, "rep").drop("n"), "rep"))
    other = left.select("gram", *(F.col(c).alias(f"{c}2") for c in left.columns if c != "gram"))
    open_pairs = alike_pairs(left.join(other, "gram").where("rep > rep2 and component != component2")
                             .where(outlines_allow(percent)), percent).join(leaders, ["a", "b"], "left_anti")
    more = stored(verify(docs, open_pairs, percent))
    if not more.isEmpty():
        parts = connected_components(links.unionByName(more))
    reps = unique.select(*(F.col(c).alias(f"_{c}") for c in alike), "rep")
    return (sets.select("doc_id", *alike)
            .join(reps, [F.col(c) == F.col(f"_{c}") for c in alike], "left")
            .join(parts.withColumnRenamed("id", "rep"), "rep", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component", "rep", "doc_id").alias("component_id")))


def smallest_of_each(ids: np.ndarray, *alike: np.ndarray) -> np.ndarray:
    """Which rows have the smallest id of all that agree in the columns ``alike``."""
    order = np.lexsort((ids, *alike))
    first = np.ones(len(order), bool)
    first[1:] = np.any([x[order[1:]] != x[order[:-1]] for x in alike], axis=0)
    return order[first]


def first_fifth(n, percent: int):
    """How many first shingles of a set of ``n`` one of a similar set is among."""
    return n + (-percent * n) // 100 + 1


def ranked(postings: DataFrame, percent: int) -> DataFrame:
    """``gram``, ``rep``, ``n`` and the ``rank`` of each shared shingle in its
    document's order, as far as the first fifth goes.

    Counted shingles that no other document holds come first, then counted ones,
    rare ones first, then the others by hash."""
    held_by = postings.groupBy("gram").agg(F.count("*").alias("held_by")).where("held_by > 1")
    order = Window.partitionBy("rep").orderBy("place", "held_by", "gram")
    rank = F.when(F.col("place") == 0, F.col("own") + F.row_number().over(order)).otherwise(F.col("place"))
    return (postings.join(held_by, "gram").withColumn("rank", rank)
            .where(F.col("rank") <= F.col("n") - F.ceil(percent * F.col("n") / 100) + 1)
            .select("gram", "rep", "n", "rank"))


def least_overlap(percent: int) -> F.Column:
    """How many shingles similar sets of ``n`` and ``n2`` share at least."""
    return F.ceil(percent * (F.col("n") + F.col("n2")) / (100 + percent))


def outlines(sets: DataFrame, key: str, suffix: str = "") -> DataFrame:
    """The size ``n`` and the outline of each document's set."""
    return sets.select(F.col("doc_id").alias(key), F.col("n_shingles").alias(f"n{suffix}"),
                       *(F.col("outline")[i].alias(f"outline{i}{suffix}") for i in range(OUTLINE_BITS // 64)))


def outlines_allow(percent: int) -> F.Column:
    """Whether two sets can be similar: each bit in which their outlines differ is a
    shingle that only one of them has."""
    differ = reduce(add, (F.bit_count(F.col(f"outline{i}").bitwiseXOR(F.col(f"outline{i}2")))
                          for i in range(OUTLINE_BITS // 64)))
    return differ <= F.col("n") + F.col("n2") - 2 * least_overlap(percent)


def alike_pairs(meetings: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (``a`` < ``b``) that can be similar, from the shingles at
    which two documents meet and the ``rank`` of each shingle in both.

    Sets of ``n`` and ``n2`` shingles are similar if they share at least
    ``overlap``.  Their prefixes then share all but a few of a known number, so
    the rarest shared one has at most a known rank in each."""
    small, large = F.least("n", "n2"), F.greatest("n", "n2")
    spare = F.ceil(percent * large / 100) + 1 - least_overlap(percent)

    def most(size: str):
        return F.col(size) - F.ceil(percent * F.col(size) / 100) + spare

    return (meetings.where((100 * small >= percent * large) & (F.col("rank") <= most("n"))
                           & (F.col("rank2") <= most("n2")))
            .select(F.col("rep2").alias("a"), F.col("rep").alias("b")).distinct())


def short_codes(grams: np.ndarray, buckets: int) -> np.ndarray:
    """Shingles by bucket (the remainder) and 32 more bits of their hash.  Two that
    fall together only make a shingle look shared that is not."""
    grams = grams.view(np.uint64)
    return (grams >> np.uint64(16) & np.uint64(0xFFFFFFFF)) * np.uint64(buckets) + grams % np.uint64(buckets)


def distinct_pairs(codes: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs, sorted by code, and how many blocks the code of each has."""
    order = np.lexsort((blocks, codes))
    codes, blocks = codes[order], blocks[order]
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (blocks[1:] != blocks[:-1])
    codes, blocks = codes[new], blocks[new]
    _, seen = np.unique(codes, return_counts=True)
    return codes, blocks, np.repeat(seen, seen)


def shared_shingles(sets: DataFrame, percent: int, block_bytes: int) -> DataFrame:
    """Shingles among the ``lowest`` of two sets or more: ``gram``, ``rep`` (the
    smallest document with the set) and the size ``n`` of the set, ``own`` (counted
    shingles that only it holds) and ``place`` (0 for a counted shingle, else its rank).

    No set is shuffled shingle by shingle.  Equal sets lie in one block, which sees
    for itself what its sets share.  Short codes of the shingles meet in packed rows,
    from which each block learns which of its own occur in other blocks."""
    sets = sets.where("doc_id is not null and octet_length(lowest) > 0")
    size = sets.agg(F.sum(F.octet_length("lowest"))).first()[0] or 0
    blocks = size // block_bytes + 1
    sets = sets.withColumn("block", F.pmod(F.xxhash64("n_shingles", "sum1", "sum2"), F.lit(blocks)).cast("int"))
    # The number of blocks itself stands for "several blocks".
    kind = np.uint16 if blocks < 1 << 16 else np.uint32

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lowest = batch["lowest"].to_pylist()
            owner = np.repeat(batch["block"].to_numpy(), [len(x) // 8 for x in lowest])
            codes, owner, seen = distinct_pairs(
                short_codes(np.frombuffer(b"".join(lowest), np.int64), blocks), owner)
            # What lies in several blocks of this batch goes straight to them; its
            # bucket hears of it once, however common it is.
            first = np.append(True, codes[1:] != codes[:-1])[:len(codes)]
            told = np.where(seen > 1, blocks, owner)[first].astype(kind)
            sent = pack((codes[first] % np.uint64(blocks)).astype(np.int64),
                        (codes[first] // np.uint64(blocks)).astype(np.uint32), told)
            many = seen > 1
            direct = pack(-1 - owner[many].astype(np.int64), codes[many])
            yield pa.RecordBatch.from_pydict(
                {"key": [*sent[0], *direct[0]], "hashes": [*sent[1], *direct[1]],
                 "blocks": [*sent[2], *[b""] * len(direct[0])]},
                schema=pa.schema([("key", pa.int64()), ("hashes", pa.binary()), ("blocks", pa.binary())]))

    def elsewhere(rows: pa.Table) -> pa.Table:
        key = rows["key"][0].as_py()
        if key < 0:
            found = [[-1 - key], [b"".join(rows["hashes"].to_pylist())]]
        else:
            codes, owner, seen = distinct_pairs(unpack(rows["hashes"], np.uint32), unpack(rows["blocks"], kind))
            several = np.isin(codes, codes[owner == blocks])
            known = (owner < blocks) & ((seen > 1) | several)
            found = pack(owner[known], codes[known].astype(np.uint64) * np.uint64(blocks) + np.uint64(key))
        return pa.table(dict(zip(("block", "codes"), found)),
                        schema=pa.schema([("block", pa.int32()), ("codes", pa.binary())]))

    def postings(rows: pa.Table, known: pa.Table) -> pa.Table:
        rows = rows.take(smallest_of_each(*(rows[c].to_numpy() for c in ("doc_id", "n_shingles", "sum1", "sum2"))))
        grams, n = unpack(rows["lowest"], np.int64), rows["n_shingles"].to_numpy()
        many = np.array([len(x) // 8 for x in rows["lowest"].to_pylist()], np.int64)
        row = np.repeat(np.arange(len(many)), many)
        _, which, held_by = np.unique(grams, return_inverse=True, return_counts=True)
        hit = (held_by[which] > 1) | np.isin(short_codes(grams, blocks), unpack(known["codes"], np.uint64))
        counted = grams < COUNTED_BELOW
        own = np.bincount(row[counted & ~hit], minlength=len(many))
        place = np.where(counted, 0, np.arange(len(grams)) - (np.cumsum(many) - many)[row] + 1)
        # Where a document's own shingles fill its first fifth, none is shared there.
        hit &= np.where(counted, own[row], place - 1) < first_fifth(n, percent)[row]
        row = row[hit]
        return pa.table({"gram": grams[hit], "rep": rows["doc_id"].to_numpy()[row], "n": n[row],
                         "own": own[row], "place": place[hit]})

    met = (sets.select("block", "lowest").mapInArrow(occurrences, PACKED)
           .groupBy("key").applyInArrow(elsewhere, "block int, codes binary"))
    return (sets.groupBy("block").cogroup(met.groupBy("block"))
            .applyInArrow(postings, "gram bigint, rep bigint, n bigint, own bigint, place bigint"))


def verify(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose sets are similar enough.

    Each ``a`` probes a trie of its partners' sets; partners of one ``a`` are
    dealt to several tries if they are many."""
    pairs = stored(pairs)
    sizes = pairs.groupBy("a").agg(F.ceil(F.count("*") / TREE_SETS).cast("int").alias("trees"))
    dealt = stored(pairs.join(sizes, "a")
                   .withColumn("tree", F.pmod(F.xxhash64("b"), F.col("trees")).cast("int")))
    roles = (dealt.select(F.col("b").alias("doc_id"), "a", "tree")
             .unionByName(dealt.select(F.col("a").alias("doc_id"), "a", "tree").distinct()))
    grams = map_texts(docs.join(roles.select("doc_id").distinct(), "doc_id", "left_semi"),
                      lambda part: {"grams": [x.tobytes() for x in shingle_sets(part)]}, "grams binary")

    def probe(group: pa.Table) -> dict | None:
        a = group["a"][0].as_py()
        ids = group["doc_id"].to_numpy()
        sets = [np.frombuffer(x, np.int64) for x in group["grams"].to_pylist()]
        others = np.flatnonzero(ids != a)
        mine = np.flatnonzero(ids == a)
        if not len(others) or not len(mine):
            return None
        found = PrefixTree([sets[i] for i in others]).similar(sets[mine[0]], percent)
        return {"a": [a] * len(found), "b": ids[others[found]]} if found else None

    return map_groups(roles.join(grams, "doc_id"), ["a", "tree"], probe, "a bigint, b bigint")


def document_duplicates(spark, tables_dir: str) -> DataFrame:
    """Shingle counts and components of all documents of a tables folder."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))

"""Removing passages that occur earlier, with repeated-phrase automata.

A passage repeats if its 20 words already start at an earlier place.  Each
20-word window is represented by the five-word phrase in it whose hash is
smallest, so equal windows have the same phrase.

1. Phrases that represent windows in two or more places are confirmed.
2. Documents are dealt to blocks.  Each block compiles an Aho-Corasick automaton
   of the confirmed phrases that it holds, and streams its documents through it
   to locate every occurrence.
3. Only the windows around those are compared across blocks: the first place of
   each stays, and the words that any later one covers are removed.

Hashes and places travel packed, many to a row.  What repeats within one slice
or block is settled there, so a phrase that a third of all documents share
arrives once per slice or block, not once per document.  Rows that are repeated
whole are one document; they are merged per batch and again per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.packing import PACKED, confirm, pack, pack_occurrences, unpack
from wattline.llm.texts import explode_texts
from wattline.llm.words import TextSlice, Words, find_words, text_slices, window_hashes

WINDOW = 20
PHRASE = 5
BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20
NO_ID = -(1 << 63)
#: The digest tells apart documents without an id, or with the same one.
DOCUMENT = np.dtype([("doc_id", np.int64), ("digest", np.int64)])


def documents(texts: pa.Table) -> np.ndarray:
    """Which document each row is; a null id counts as the smallest."""
    found = np.empty(len(texts), DOCUMENT)
    found["doc_id"] = texts["doc_id"].fill_null(NO_ID).to_numpy()
    found["digest"] = texts["digest"].to_numpy()
    return found


def merge_repeats(texts: pa.Table) -> pa.Table:
    """One row per document, with the number of its rows in ``copies``."""
    found = documents(texts)
    order = np.lexsort((found["digest"], found["doc_id"]))
    begins = np.ones(len(order), bool)
    begins[1:] = found[order[1:]] != found[order[:-1]]
    if begins.all():
        return texts
    first = np.flatnonzero(begins)
    copies = np.add.reduceat(texts["copies"].to_numpy()[order], first)
    at = texts.schema.get_field_index("copies")
    return texts.take(pa.array(order[first])).set_column(at, texts.schema.field(at), pa.array(copies))


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` values from each position on."""
    size, out = 1, values
    while size < width:
        step = min(size, width - size)
        out = np.minimum(out[:-step], out[step:]) if len(out) > step else out[:0]
        size += step
    return out


def window_phrases(words: Words, window: int = WINDOW, phrase: int = PHRASE
                   ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrase hashes, the hash that represents each window, and which windows
    lie within one document."""
    phrases = window_hashes(words.hashes, phrase)
    least = sliding_least(phrases, window - phrase + 1)
    ends = np.repeat(words.first[1:], np.diff(words.first))[:len(least)]
    return phrases, least, np.arange(len(least)) + window <= ends


def representatives(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of windows with one representative begins, and its hash.

    A run ends where its phrase leaves the window on the left.  If the same
    phrase follows further on, that is another place, so passages that repeat
    within one window's length are confirmed as well."""
    phrases, least, whole = window_phrases(words)
    begins = whole.copy()
    begins[1:] &= (least[1:] != least[:-1]) | ~whole[:-1] | (phrases[:len(least) - 1] == least[:-1])
    owned = words.first[(words.first > 0) & (words.first < len(least))]
    begins[owned] = whole[owned]
    starts = np.flatnonzero(begins)
    return starts, least[starts]


def phrase_rows(part: TextSlice, blocks: pa.Array, buckets: int) -> dict:
    """The phrases that represent windows, with the blocks that hold them."""
    words = find_words(part)
    starts, hashes = representatives(words)
    owner = np.searchsorted(words.first, starts, "right") - 1
    return pack_occurrences(hashes, blocks.to_numpy()[owner], buckets)


def phrase_automaton(parts: list[tuple[TextSlice, Words]], confirmed: np.ndarray):
    """An automaton of the texts of the confirmed phrases that a block holds."""
    automaton = ahocorasick.Automaton()
    left = np.unique(confirmed)
    for part, words in parts:
        ends = np.repeat(words.first[1:], np.diff(words.first))
        inner = np.flatnonzero(np.arange(len(ends)) + PHRASE <= ends)
        if not len(left) or not len(inner):
            continue
        found, place = np.unique(window_hashes(words.hashes, PHRASE)[inner], return_index=True)
        place = inner[place]
        at = np.minimum(np.searchsorted(left, found), len(left) - 1)
        hit = left[at] == found
        raw = part.data.tobytes()
        for i in place[hit].tolist():
            text = b" ".join(raw[words.starts[i]:words.ends[i + PHRASE - 1]].split())
            text = text.decode("utf-8", "replace")
            automaton.add_word(f" {text} ", len(text))
        left = np.delete(left, at[hit])
    automaton.make_automaton()
    return automaton


def locate_windows(part: TextSlice, words: Words, automaton) -> tuple[np.ndarray, np.ndarray]:
    """Windows represented by a phrase that the automaton locates: the position
    of each in the slice's words, and its representative."""
    phrases, least, whole = window_phrases(words)
    raw = part.data.tobytes()
    located = np.zeros(len(words.hashes) + 1, bool)
    for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
        if b - a < WINDOW or not len(automaton):
            continue
        text = b" ".join(raw[part.offsets[i]:part.offsets[i + 1]].split()).decode("utf-8", "replace")
        begins = np.array([end - size for end, size in automaton.iter(f" {text} ")], np.int64)
        if len(begins):
            codes = np.frombuffer(f" {text}".encode("utf-32-le"), np.uint32)
            located[a + np.searchsorted(np.flatnonzero(codes == 32), begins - 1)] = True
    known = np.unique(phrases[np.flatnonzero(located[:len(phrases)])])
    if not len(known):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.minimum(np.searchsorted(known, least), len(known) - 1)
    starts = np.flatnonzero(whole & (known[at] == least))
    return starts, least[starts]


def later_places(windows: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which windows already start at a smaller document or position."""
    order = np.lexsort((starts, docs["digest"], docs["doc_id"], windows))
    later = np.zeros(len(windows), bool)
    later[order[1:]] = windows[order[1:]] == windows[order[:-1]]
    return later


def runs(docs: np.ndarray, starts: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of successive starts."""
    begins = np.ones(len(docs), bool)
    begins[1:] = (docs[1:] != docs[:-1]) | (starts[1:] != starts[:-1] + 1)
    for x in same:
        begins[1:] |= x[1:] != x[:-1]
    first = np.flatnonzero(begins)
    return first, np.diff(np.append(first, len(docs))).astype(np.int32)


PLACES = ("key", "block", "docs", "starts", "counts", "windows")
NO_PLACES = pa.table({n: pa.array([], t) for n, t in zip(
    PLACES, [pa.int64(), pa.int32(), *[pa.binary()] * 4])})
PLACES_SCHEMA = "key bigint, block int, docs binary, starts binary, counts binary, windows binary"


def block_windows(texts: pa.Table, confirmed: pa.Table, buckets: int) -> pa.Table:
    """Located windows of a block.  Later places within the block are final and
    go to the block (key below zero); first places go to their phrase's bucket."""
    texts = merge_repeats(texts)
    parts = [(part, find_words(part)) for part in text_slices(texts["text"])]
    automaton = phrase_automaton(parts, unpack(confirmed["hashes"], np.uint64))
    ids, found = documents(texts), []
    for part, words in parts:
        at, phrase = locate_windows(part, words, automaton)
        owner = np.searchsorted(words.first, at, "right") - 1
        found.append((window_hashes(words.hashes, WINDOW)[at], ids[part.first + owner],
                      (at - words.first[owner]).astype(np.int32), phrase))
    windows, docs, starts, phrase = map(np.concatenate, zip(*found))
    block = texts["block"][0].as_py()
    later = later_places(windows, docs, starts)
    first, count = runs(docs[later], starts[later])
    final = [docs[later][first].tobytes(), starts[later][first].tobytes(), count.tobytes(), b""]
    windows, docs, starts, phrase = (x[~later] for x in (windows, docs, starts, phrase))
    first, count = runs(docs, starts, phrase)
    bucket = (phrase % np.uint64(buckets)).astype(np.int64)
    keys, docs, starts, count = pack(bucket[first], docs[first], starts[first], count)
    _, windows = pack(bucket, windows)
    rows = [[-1 - block, *keys.tolist()], [block] * (len(keys) + 1),
            *([a, *b] for a, b in zip(final, (docs, starts, count, windows)))]
    return pa.table(rows, names=PLACES).cast(pa.schema(
        [("key", pa.int64()), ("block", pa.int32()), *((n, pa.binary()) for n in PLACES[2:])]))


def settle(rows: pa.Table) -> pa.Table:
    """Runs of later places among the windows of one bucket, packed by block."""
    docs, starts = unpack(rows["docs"], DOCUMENT), unpack(rows["starts"], np.int32)
    counts = unpack(rows["counts"], np.int32)
    blocks = np.repeat(rows["block"].to_numpy(), [len(x) // 4 for x in rows["counts"].to_pylist()])
    if rows["key"][0].as_py() >= 0:
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        docs, blocks = np.repeat(docs, counts), np.repeat(blocks, counts)
        starts = (np.repeat(starts, counts) + within).astype(np.int32)
        later = later_places(unpack(rows["windows"], np.uint64), docs, starts)
        docs, starts, blocks = docs[later], starts[later], blocks[later]
        first, counts = runs(docs, starts)
        docs, starts, blocks = docs[first], starts[first], blocks[first]
    return pa.table(dict(zip(("block", "docs", "starts", "counts"),
                             pack(blocks.astype(np.int32), docs, starts, counts))),
                    schema=pa.schema([("block", pa.int32()), ("docs", pa.binary()),
                                      ("starts", pa.binary()), ("counts", pa.binary())]))


def cut_block(texts: pa.Table, places: pa.Table) -> pa.Table:
    """What is left of a block's texts once repeated windows are removed."""
    texts = merge_repeats(texts)
    docs, starts = unpack(places["docs"], DOCUMENT), unpack(places["starts"], np.int32)
    counts = unpack(places["counts"], np.int32)
    order = np.argsort(docs, kind="stable")
    docs, starts, ends = docs[order], starts[order], (starts + counts)[order] + WINDOW - 1
    ids = documents(texts)
    low, high = np.searchsorted(docs, ids), np.searchsorted(docs, ids, "right")
    n, removed, kept, at = [], [], [], 0
    for part in text_slices(texts["text"]):
        raw = part.data.tobytes()
        for a, b in zip(part.offsets[:-1].tolist(), part.offsets[1:].tolist()):
            words = raw[a:b].split()
            n.append(len(words))
            mine = slice(low[at], high[at])
            at += 1
            if mine.start < mine.stop:
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, starts[mine], 1)
                np.subtract.at(change, ends[mine], 1)
                stays = np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()
                words = [words[k] for k in stays]
            removed.append(n[-1] - len(words))
            kept.append(b" ".join(words).decode("utf-8", "replace"))
    return pa.table([texts["doc_id"].combine_chunks(), pa.array(n, pa.int64()),
                     pa.array(removed, pa.int64()), pa.array(kept, pa.string()),
                     texts["copies"].combine_chunks()],
                    names=["doc_id", "n_words", "n_removed", "kept", "copies"])


def deduplicate_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` text (words joined
    by one space) of every document.

    A window of 20 words counts as a repeat if it starts earlier: in a document
    with a smaller id, or further up in the same one.  ``doc_id`` is a whole
    number; a null one counts as the smallest.  Different texts with one id, or
    without any, are different documents in a fixed order.  Rows with the same
    id and text are one document: they do not count as repeats of each other,
    and each gets its result.  Null and empty texts have no words; texts under
    20 words lose none."""
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, buckets = size // BLOCK_BYTES + 1, size // BUCKET_BYTES + 1
    docs = (docs.withColumn("digest", F.xxhash64("doc_id", "text"))
            .withColumn("block", F.pmod("digest", F.lit(blocks)).cast("int")))
    confirmed = (explode_texts(docs, lambda part, keys: phrase_rows(part, keys, buckets),
                               PACKED, key="block")
                 .groupBy("key").applyInArrow(confirm, "block int, hashes binary"))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from merge_repeats(pa.Table.from_batches([batch])).to_batches()

    docs = docs.withColumn("copies", F.lit(1).cast("bigint"))
    dealt = docs.mapInArrow(merged, docs.schema).groupBy("block")
    places = (dealt.cogroup(confirmed.groupBy("block"))
              .applyInArrow(lambda a, b: block_windows(a, b, buckets) if len(a) else NO_PLACES,
                            PLACES_SCHEMA)
              .groupBy("key").applyInArrow(settle, "block int, docs binary, starts binary, counts binary"))
    return (dealt.cogroup(places.groupBy("block"))
            .applyInArrow(cut_block, "doc_id bigint, n_words bigint, n_removed bigint, kept string, "
                                     "copies bigint")
            .withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
            .drop("copies", "copy"))


def document_passages(spark, tables_dir: str) -> DataFrame:
    """Word counts and digest of what each document keeps."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return deduplicate_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))

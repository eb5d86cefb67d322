"""Records of CSV files, whose quoted fields may run over several lines.

Spark cuts large files into splits at line breaks, and a line break can lie inside
a quoted field.  So each split of a cut file is scanned twice in one pass: as if it
began outside a quoted field, and as if it began inside one.  Putting the splits of
a file in order then tells which was right, where its records are numbered from, and
what the records are that cross from one split to the next.  A second pass reads all
others where they lie.  What the tasks of that pass are told is a few bytes per
split.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.schemas import CSV_LINES
from wattline.session import checkpoint_dir
from wattline.sources.tables import _fs

ROWS_AT_ONCE = 10_000

_BORDERS = ("file_name string, block bigint, inside boolean, records bigint, "
            "head string, closed boolean, tail string")
_STARTS = "file_name string, block bigint, inside boolean, line_no bigint, line string"


def ends_inside(line: str, inside: bool) -> bool:
    """Whether a quoted field is open after a line that began ``inside`` one or at
    the start of a record.  A quote opens a field only as its first character, and a
    doubled one stands for itself."""
    at = 0
    while True:
        if inside:
            at = line.find('"', at)
            if at < 0:
                return True
            if line.startswith('""', at):
                at += 2
                continue
            inside = False
        elif line.startswith('"', at):
            at, inside = at + 1, True
            continue
        at = line.find(",", at) + 1
        if not at:
            return False


class RecordReader:
    """Puts the lines of one split together to records."""

    def __init__(self, inside: bool):
        self.open: list[str] | None = [] if inside else None

    def read(self, line: str) -> str | None:
        """The record that ends with this line, if one does."""
        inside = self.open is not None
        if ends_inside(line, inside) if '"' in line else inside:
            self.open = self.open or []
            self.open.append(line)
            return None
        record, self.open = "\n".join([*(self.open or ()), line]), None
        return record.removesuffix("\r")

    def rest(self) -> str | None:
        """What is left of a record that has not ended."""
        return None if self.open is None else "\n".join(self.open)


def _splits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], str]]:
    """The lines of a task, each with its file and split."""
    for batch in batches:
        names, blocks, lines = (column.to_pylist() for column in batch.columns)
        yield from zip(zip(names, blocks), lines)


def _scan_borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each split would be, begun outside and inside a quoted field."""

    def told(split: tuple[str, int], readers: list, counts: list[int], head: str | None) -> pa.RecordBatch:
        closed = head is not None
        tails = [r.rest() for r in readers]
        if not closed:
            head, tails[1] = tails[1], None
        return pa.RecordBatch.from_pydict({
            "file_name": [split[0]] * 2, "block": [split[1]] * 2, "inside": [False, True],
            "records": [counts[0], counts[1] - closed], "head": pa.array([None, head], pa.string()),
            "closed": [True, closed], "tail": pa.array(tails, pa.string())})

    now, readers, counts, head = None, [], [], None
    for split, line in _splits(batches):
        if split != now:
            if now:
                yield told(now, readers, counts, head)
            now, readers, counts, head = split, [RecordReader(False), RecordReader(True)], [0, 0], None
        for i, reader in enumerate(readers):
            record = reader.read(line)
            if record is not None:
                if i and not counts[1]:
                    head = record
                counts[i] += 1
    if now:
        yield told(now, readers, counts, head)


def _settle(splits: pd.DataFrame) -> pd.DataFrame:
    """How each split of one file begins, and the records that cross splits."""
    name, found = splits["file_name"].iloc[0], []
    inside, number, crossing, first = False, 0, [], 0
    by_state = {(r.block, r.inside): r for r in splits.itertuples()}
    for block in sorted(set(splits["block"])):
        split = by_state[block, inside]
        found.append((name, block, inside, number, None))
        if inside:
            crossing.append(split.head)
            if not split.closed:
                continue
            found.append((name, None, None, first, "\n".join(crossing)))
        number += split.records
        inside = pd.notna(split.tail)
        if inside:
            crossing, first, number = [split.tail], number, number + 1
    if inside:
        found.append((name, None, None, first, "\n".join(crossing)))
    return pd.DataFrame(found, columns=["file_name", "block", "inside", "line_no", "line"]).astype(
        {"block": "Int64", "inside": "boolean"})


def file_name_below(spark: SparkSession, folder: str) -> F.Column:
    """The path of the file that a row was read from, below ``folder``."""
    fs, path = _fs(spark, folder)
    root = fs.makeQualified(path).toUri().getPath().rstrip("/") + "/"
    full = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.substring(full, F.instr(full, root) + len(root), F.length(full)).alias("file_name")


def list_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name`` (below the folder), ``path`` and ``size`` of all files under a
    folder, from the file listing.  Fails when there are none."""
    fs, path = _fs(spark, folder)
    if not fs.exists(path):
        raise FileNotFoundError(f"no folder {folder}")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
             .select(file_name_below(spark, folder), "path", F.col("length").alias("size")))
    if files.isEmpty():
        raise FileNotFoundError(f"no source files under {folder}")
    return files


def read_csv_records(spark: SparkSession, folder: str, paths: list[str] | None = None) -> DataFrame:
    """Records of the files under ``folder``, or of those in ``paths``, as
    ``(file_name, line_no, line)``: record 0 of a file is its header.

    A line break inside a quoted field belongs to the record.  Bad UTF-8 becomes
    U+FFFD.  A quoted field that is never closed reaches to the end of its file."""
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(paths or folder)
    lines = text.select(file_name_below(spark, folder), F.col("_metadata.file_block_start").alias("block"),
                        F.make_valid_utf8("value").alias("line"))
    checkpoint_dir(spark)
    borders = (lines.where("_metadata.file_block_length < _metadata.file_size")
               .mapInArrow(_scan_borders, _BORDERS).groupBy("file_name").applyInPandas(_settle, _STARTS)
               .checkpoint())
    starts = {(r.file_name, r.block): (r.inside, r.line_no)
              for r in borders.where("block is not null").drop("line").collect()}

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, reader, number, crosses, found = None, RecordReader(False), 0, False, []

        def last() -> list[tuple[str, int, str]]:
            left = reader.rest()
            return [] if left is None or now in starts else [(now[0], number, left)]

        def batch() -> pa.RecordBatch:
            names, numbers, texts = zip(*found)
            return pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array(numbers, pa.int64()), pa.array(texts, pa.string())],
                names=["file_name", "line_no", "line"])

        for split, line in _splits(batches):
            if split != now:
                found += last()
                now, (crosses, number) = split, starts.get(split, (False, 0))
                reader = RecordReader(crosses)
            record = reader.read(line)
            if record is None:
                continue
            if crosses:
                crosses = False
                continue
            found.append((split[0], number, record))
            number += 1
            if len(found) >= ROWS_AT_ONCE:
                yield batch()
                found = []
        found += last()
        if found:
            yield batch()

    return (lines.mapInArrow(records, CSV_LINES)
            .unionByName(borders.where("block is null").select("file_name", "line_no", "line")))

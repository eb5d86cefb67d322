import csv as pycsv
import io

import pytest
from wattline.sources.csv_records import read_csv_records


def _lines(spark, files):
    rows = [(name, i, line) for name, text in files.items()
            for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_read_csv_files_numbers_lines(spark, tmp_path):
    a = "LCLid,DateTime,KWH/hh (per half hour)\n" + "\n".join(
        f"H{i},2012-01-01 00:00:00,{i}" for i in range(500))
    (tmp_path / "a.csv").write_text(a + "\n")
    (tmp_path / "b.csv").write_text("x\ny\n")
    lines = read_csv_records(spark, str(tmp_path))
    rows = sorted((r.file_name, r.line_no, r.line) for r in lines.collect())
    exp = sorted([("a.csv", i, l) for i, l in enumerate(a.split("\n"))] +
                 [("b.csv", 0, "x"), ("b.csv", 1, "y")])
    assert rows == exp


def test_read_csv_files_replaces_bad_bytes_and_needs_the_path(spark, tmp_path):
    # A made-up export with one byte that is not UTF-8.
    (tmp_path / "bad.csv").write_bytes(b"LCLid,DateTime,KWH/hh (per half hour)\nH\xff1,2012,1\n")
    lines = read_csv_records(spark, str(tmp_path)).orderBy("line_no").collect()
    assert lines[1].line == "H�1,2012,1"
    with pytest.raises(Exception):
        read_csv_records(spark, str(tmp_path / "missing")).count()

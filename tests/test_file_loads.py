"""Loading exported files, and what the raw table shows when loads are repeated,
corrected or broken off.  All files and readings are made up for the tests."""

import datetime as dt
import random

import pytest
from wattline.sources.csv_records import RecordReader, read_csv_records
from wattline.sources.file_loads import file_readings, load_folder

HEADER = 'remark,LCLid,DateTime,"KWH/hh (per half hour)"'


def month(m):
    return dt.datetime(2023, m, 1, 12)


def test_records_of_split_files(spark, tmp_path):
    """Files cut into many splits, with line breaks in quoted fields."""
    rng, expected = random.Random(1), set()
    for name in ("a.csv", "sub dir/b+c.csv", "d.csv"):
        records = [HEADER]
        for i in range(400):
            text = rng.choice(["plain", "two\nlines", 'a ""quote""\n\n,', "\n" * rng.randrange(60), "", "x" * 300])
            records.append(f'"{text}",H{i},2023-01-01,{i}' if rng.random() < 0.8 else f"5\"pipe,H{i},2023-01-01,{i}")
        if name == "d.csv":
            records.append('"never closed\nH1,2')
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_text("\n".join(records) + ("\n" if name != "d.csv" else ""))
        expected |= {(name, i, r) for i, r in enumerate(records)}
    sizes = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in sizes}
    try:
        for k, v in sizes.items():
            spark.conf.set(k, v)
        rows = [tuple(r) for r in read_csv_records(spark, str(tmp_path)).collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert set(rows) == expected and len(rows) == len(expected)


def test_quotes_inside_a_field_open_nothing():
    reader = RecordReader(False)
    assert [reader.read(x) for x in ('a"b,c', '"a', 'b"",', 'c",d\r', "e")] == ['a"b,c', None, None, '"a\nb"",\nc",d', "e"]


def test_a_folder_is_loaded_once(spark, tmp_path):
    folder, raw = tmp_path / "in", str(tmp_path / "raw")
    with pytest.raises(FileNotFoundError):
        load_folder(spark, str(folder), raw)
    folder.mkdir()
    with pytest.raises(FileNotFoundError):
        load_folder(spark, str(folder), raw)

    def put(name, *lines):
        (folder / name).write_text("\n".join([HEADER, *lines]) + "\n")

    put("a.csv", '"two\nlines",H1,2023-01-01 00:30:00,0.5', '"x",H1,2023-01-01,bad')
    first = load_folder(spark, str(folder), raw).collect()
    assert [tuple(r) for r in first] == [("a.csv", 2, 0, 1)]
    assert load_folder(spark, str(folder), raw) is None
    put("b.csv", "x,H2,2023-01-02,1", "x,H2,2023-01-02,1")
    load_folder(spark, str(folder), raw)
    rows = sorted((r.file_name, r.lcl_id, r.kwh) for r in file_readings(spark, raw).collect())
    assert rows == [("a.csv", "H1", 0.5), ("b.csv", "H2", 1.0), ("b.csv", "H2", 1.0)]
    (folder / "c.csv").write_text("no,such,columns\n1,2,3\n")
    with pytest.raises(ValueError):
        load_folder(spark, str(folder), raw)
    assert file_readings(spark, raw).count() == 3

"""Order-insensitive comparison of a Spark result with a DuckDB query."""

import datetime
import math
import os

import duckdb

SOURCE_TABLES = ["meter_readings", "csv_lines", "meter_messages", "forecast_store",
                 "daily_store", "weather", "household_sites"]


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, float) else f"{v:.6e}")
                 for v in row)


def rows_equal(a, b, rel=1e-9, abs_tol=1e-9):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if math.isnan(x) and math.isnan(y):
                continue
            if not math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol):
                return False
        elif x != y:
            return False
    return True


def assert_same_rows(spark_df, sql, tables_dir, drop=(), rel=1e-9):
    cols = [c for c in spark_df.columns if c not in drop]
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    con = duck(tables_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    exp_all = res.fetchall()
    idx = [names.index(c) for c in cols]
    exp = [tuple(_norm(r[i]) for i in idx) for r in exp_all]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    got.sort(key=_key)
    exp.sort(key=_key)
    bad = [(g, e) for g, e in zip(got, exp) if not rows_equal(g, e, rel=rel)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"

"""Order-free comparison of Spark results with DuckDB statements over the same tables."""

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["parcels", "bg_facts", "tract_facts", "regions", "region_names", "file_uploads", "dataset_metadata"]


def duck(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, digits=9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def multiset(rows, digits=9):
    return Counter(tuple(norm(v, digits) for v in r) for r in rows)


def assert_same(spark_df, base, sql, digits=9):
    cols, rows = duck(base, sql)
    got = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    a, b = multiset(got, digits), multiset(rows, digits)
    missing, extra = b - a, a - b
    assert not missing and not extra, (
        f"{len(missing)} rows missing, {len(extra)} unexpected; e.g. missing {list(missing)[:3]} "
        f"unexpected {list(extra)[:3]}")

"""Compare a Spark result with the same result computed by DuckDB from SQL."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb


def tables_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, root: str):
    con = duckdb.connect()
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def canonical(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    if isinstance(v, bool):
        return bool(v)
    if hasattr(v, "item"):
        return canonical(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(canonical(x) for x in v)
    return v


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, sql: str, root: str) -> int:
    """The Spark DataFrame and the SQL result hold the same multiset of rows.

    Columns are matched by name; returns the row count.
    """
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, root)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    s = Counter(tuple(canonical(v) for v in r) for r in s_rows)
    d = Counter(tuple(canonical(v) for v in r) for r in d_rows)
    if s != d:
        only_s = list((s - d).items())[:5]
        only_d = list((d - s).items())[:5]
        raise AssertionError(f"rows differ: spark-only {only_s} duckdb-only {only_d} "
                             f"(spark {sum(s.values())} rows, duckdb {sum(d.values())} rows)")
    return sum(s.values())

"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_result(data_dir: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff(spark_df, data_dir: str, sql: str, limit: int = 5) -> list[str]:
    """Differences between the Spark DataFrame and the SQL result (empty when equal)."""
    cols, expected = duckdb_result(data_dir, sql)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        problems.append(f"columns differ: {spark_df.columns} vs {cols}")
        return problems
    got = normalise([tuple(r) for r in spark_df.collect()])
    want = normalise(expected)
    if len(got) != len(want):
        problems.append(f"row count {len(got)} vs {len(want)}")
    for g, w in zip(got, want):
        if g != w:
            problems.append(f"spark {g}\n   sql   {w}")
            if len(problems) >= limit:
                break
    return problems

"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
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
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalize(rows) -> list[tuple]:
    out = []
    for r in rows:
        vals = r.asDict(recursive=True).values() if hasattr(r, "asDict") else r
        out.append(tuple(_norm(v) for v in vals))
    return sorted(out, key=_key)


def assert_same(df, base_dir: str, sql: str, ordered: bool = False):
    cols, expected = duckdb_rows(base_dir, sql)
    got = df.collect()
    assert df.columns == cols, (df.columns, cols)
    a = normalize(got)
    b = normalize(expected)
    if a != b:
        extra = [r for r in a if r not in b][:5]
        missing = [r for r in b if r not in a][:5]
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} expected; unexpected {extra}; missing {missing}"
        )

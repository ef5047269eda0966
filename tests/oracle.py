"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

import math
import os

import duckdb


def duck(sql: str, data_dir: str, tables: list[str]):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_same(df, sql: str, data_dir: str, tables: list[str], digits: int = 6):
    cols, expected = duck(sql, data_dir, tables)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = [tuple(_norm(v, digits) for v in r) for r in df.collect()]
    exp = [tuple(_norm(v, digits) for v in r) for r in expected]
    assert len(got) == len(exp), (len(got), len(exp))
    got.sort(key=_key)
    exp.sort(key=_key)
    bad = [(g, e) for g, e in zip(got, exp) if not _close(g, e, digits)]
    assert not bad, bad[:5]


def _close(g, e, digits):
    for a, b in zip(g, e):
        if isinstance(a, float) and isinstance(b, float):
            if abs(a - b) > 10 ** (-digits) * max(1.0, abs(b)):
                return False
        elif a != b:
            return False
    return True

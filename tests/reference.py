"""Run a report both in Spark and as DuckDB reference SQL, and compare."""

import datetime
import decimal
import math

import duckdb

TABLES = ("event_lines", "landed_files", "product_catalog", "job_runs", "run_files")


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(r):
    # Floats are ordered on a coarse rounding so that tiny summation differences
    # do not reorder rows; values are then compared with a tolerance.
    return tuple(
        (x is None, str(type(x)), (round(x, 3) if isinstance(x, float) else x) if x is not None else 0) for x in r
    )


def as_multiset(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=_key)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def compare(spark_df, con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    expected = as_multiset(res.fetchall())
    got = as_multiset(spark_df.collect())
    assert list(spark_df.columns) == cols
    assert len(got) == len(expected)
    bad = [(g, e) for g, e in zip(got, expected) if not _same(g, e)]
    assert not bad, bad[:3]

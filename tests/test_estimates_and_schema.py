"""Queries without reference SQL, checked against exact Python computations."""

import json
import math
import os
from collections import Counter, defaultdict

import duckdb
import pytest

from shoptrail.plans import queries
from shoptrail.plans.reference_sql import CLEAN_COLUMNS_SQL, reference_sql

from tests.reference import as_multiset, duck


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd folder")
    return path


def _strict_object(line):
    if line is None or line.strip(" ") == "":
        return None
    def no_constants(name):
        raise ValueError(name)
    try:
        value = json.loads(line, parse_constant=no_constants)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _kind(v):
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "fractional"
    if isinstance(v, str):
        return "string"
    return "object" if isinstance(v, dict) else "array"


def test_infer_raw_schema_matches_python_json(spark, odd):
    lines = duckdb.sql(f"SELECT line FROM read_parquet('{odd}/event_lines.parquet')").fetchall()
    kinds, present, nulls = defaultdict(set), Counter(), Counter()
    for (line,) in lines:
        obj = _strict_object(line)
        if obj is None:
            continue
        for k, v in obj.items():
            present[k] += 1
            if v is None:
                nulls[k] += 1
            else:
                kinds[k].add(_kind(v))
    want = {k: (sorted(kinds[k]), present[k], nulls[k]) for k in present}
    got = {r.field: (list(r.kinds), r.lines_present, r.lines_null) for r in queries.infer_raw_schema(spark, odd).collect()}
    assert got == want


def _clean(folder):
    con = duck(folder)
    return con, con.execute(reference_sql("clean_events")).fetchall()


def test_preview_rows_are_clean_rows(spark, odd):
    con = duck(odd)
    clean = set(as_multiset(con.execute(f"SELECT {CLEAN_COLUMNS_SQL} FROM ({reference_sql('clean_events')})").fetchall()))
    preview = as_multiset(queries.preview_clean_rows(spark, odd).collect())
    assert len(preview) == 5 and all(r in clean for r in preview)

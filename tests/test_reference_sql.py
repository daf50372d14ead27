"""Every table-based job against its DuckDB reference SQL, on real and odd rows."""

import os

import pytest

from shoptrail.plans import queries
from shoptrail.plans.reference_sql import available, reference_sql

from tests.reference import compare, duck

NAMES = [n for n in available() if hasattr(queries, n)]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, folder, con, name):
    compare(getattr(queries, name)(spark, folder), con, reference_sql(name))

"""Every query with a SQL statement equals that statement run by DuckDB over
the same Parquet tables, on the smallest scale and on the odd-rows copy."""

import os

import pytest

from landledger import queries
from tests.compare import diff, duck

CASES = sorted(queries.result_sql())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", CASES)
def test_query_matches_sql(spark, folder, con, name):
    df = getattr(queries, name)(spark, folder)
    problem = diff(df, con, queries.result_sql()[name])
    assert problem is None, f"{name}: {problem}"

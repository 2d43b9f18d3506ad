"""Spark results equal the DuckDB reference SQL, on regular and odd tables."""

import pytest
from conftest import data_dir

import oracle
from marketlake import jobs
from marketlake.operators import prices_sql, store_sql

CASES = sorted({**prices_sql.QUERIES, **store_sql.QUERIES}.items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, scale, name, sql):
    tables = data_dir(scale)
    result = getattr(jobs, name)(spark, tables)
    cols = result.columns
    got = oracle.rows_of_spark(result, cols)
    want = oracle.rows_of_duck(oracle.duck(tables), sql, cols)
    oracle.assert_same_rows(got, want, 1e-9, name)

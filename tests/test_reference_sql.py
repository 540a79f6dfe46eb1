"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from compare import diff, duckdb_over
from marketstar import jobs
from marketstar.reference_sql import reference_sql

QUERIES = sorted(reference_sql())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, duckdb_over(folder)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, tables, name):
    folder, con = tables
    df = getattr(jobs, name)(spark, folder)
    result = con.execute(reference_sql()[name])
    assert df.columns == [c[0] for c in result.description]
    problems = diff(df.collect(), result.fetchall())
    assert not problems, problems

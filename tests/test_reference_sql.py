"""Each report with reference SQL must return the same rows as that SQL run in DuckDB."""

import pytest

import oracle
from finlake.plans.sql import reference_sql

REFS = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFS))
def test_matches_reference_sql(spark, name, folder):
    root = oracle.data_dir(folder)
    spark_rows = [tuple(r) for r in oracle.find_job(name)(spark, root).collect()]
    sql_rows = oracle.duckdb_rows(root, REFS[name])
    assert oracle.same_rows(spark_rows, sql_rows), oracle.diff_summary(
        oracle.multiset(spark_rows), oracle.multiset(sql_rows))

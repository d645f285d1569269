"""Every query with an SQL statement of its expected result gives the same rows as DuckDB."""

from __future__ import annotations

import pytest

from msgstats.plans import jobs
from tests.oracle import SQL_DIR, assert_same_rows, sql_text

QUERIES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_expected_sql(spark, data_root, name, scale):
    tables = data_root / scale
    assert_same_rows(getattr(jobs, name)(spark, str(tables)), tables, sql_text(name))


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_expected_sql_on_odd_rows(spark, odd_tables, name):
    assert_same_rows(getattr(jobs, name)(spark, str(odd_tables)), odd_tables, sql_text(name))

"""Each query with reference SQL gives the same multiset of rows as DuckDB."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows
from tidemark import queries as Q
from tidemark.reference_sql import all_reference_sql

SQL = all_reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, duck, root, name):
    query = getattr(Q, name)
    assert_same_rows(query(spark, root), duck, SQL[name])

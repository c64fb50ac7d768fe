"""Tests that every query with a reference SQL definition returns the same rows as that SQL."""

import pytest

from athlytics.catalog import QUERIES
from athlytics.definitions import has_sql_definition
from tests.comparing import assert_matches_reference_sql


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql_definition(name)])
def test_query_matches_reference_sql(spark, tables, name):
    assert_matches_reference_sql(QUERIES[name](spark, tables), tables, name)

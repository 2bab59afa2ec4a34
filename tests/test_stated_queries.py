"""Check that every query with reference SQL matches the result of running that SQL in DuckDB."""

import inspect

import pytest

from tagtrail.plans import statements
from tagtrail.plans.index import QUERIES

SQL_QUERY_NAMES = [name for name in QUERIES if name in statements.names()]


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_reference_sql_with_edge_cases_skew_and_dst(
    spark, configure, tiny_chunks, awkward_shop, name
):
    configure({"spark.sql.session.timeZone": "America/St_Johns"})
    assert awkward_shop.stated(name)
    deliveries_param = inspect.signature(QUERIES[name]).parameters.get("deliveries")
    restart_options = (
        {"deliveries": max(deliveries_param.default, 2)} if deliveries_param else {}
    )
    awkward_shop.assert_stated(
        name, QUERIES[name](spark, awkward_shop.path, **restart_options)
    )

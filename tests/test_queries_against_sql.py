import pytest

from billgauge.plans import sql
from billgauge.plans.index import get_query_registry
from tests.comparing import assert_matches_sql


@pytest.mark.parametrize("name", sql.list_sql_queries())
def test_query_matches_reference_sql(spark, tables, name):
    assert_matches_sql(
        get_query_registry()[name](spark, tables), tables, sql.load_statement(name)
    )

"""Compare each query with its equivalent SQL, run in DuckDB, on three datasets."""

import pytest

from shoptrail.catalog import all_queries, equivalent_sql
from tests.support import DATA_SETTINGS, assert_same_table, run_sql

QUERIES = all_queries()

# Sort column for each ordered report.
SORTED_BY = {
    "hourly_revenue": "hour",
    "categories_per_product": "categories",
    "brands_per_product": "brand_rows",
    "product_funnel_top": "total_events",
    "brand_popularity": "events",
}


@pytest.mark.parametrize("data", DATA_SETTINGS)
@pytest.mark.parametrize("name", QUERIES)
def test_query(request, query_results, name, data):
    """Approximate queries and models have no SQL: smoke-test them here, verify them elsewhere."""
    actual = query_results[name, data].result()
    assert actual.num_rows or data == "empty_dir"
    if sql := equivalent_sql(QUERIES[name]):
        expected = run_sql(sql, request.getfixturevalue(data))
        assert_same_table(actual, expected)
        if name in SORTED_BY:
            assert (
                actual[SORTED_BY[name]].to_pylist()
                == expected[SORTED_BY[name]].to_pylist()
            )

"""Check that corpus queries expressible in SQL exactly match their DuckDB reference queries."""

import pytest

from starloom.llm import queries
from tests.support import assert_matches_sql, get_reference_sql


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_classes, queries.benchmark_contamination]
)
def test_query_matches_reference_sql(spark, sample_source, query):
    assert_matches_sql(
        query(spark, sample_source), sample_source, get_reference_sql(query)
    )

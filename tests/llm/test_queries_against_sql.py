"""Compare the predefined queries with reference SQL on the sample tables.

Only columns that can be expressed in SQL are compared.
"""

import pytest

from quayside.llm import queries, queries_sql
from tests.llm.corpus import get_sample_dir
from tests.support import assert_rows, run_sql

SQL_BY_QUERY = {
    queries.near_duplicate_documents: queries_sql.NEAR_DUPLICATE_DOCUMENTS,
    queries.near_duplicate_vectors: queries_sql.NEAR_DUPLICATE_VECTORS,
    queries.quality_verdicts: queries_sql.BASE_MEASUREMENTS,
    queries.url_verdicts: queries_sql.MATCHING_URL_RULES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, query):
    columns, expected = run_sql(get_sample_dir(), SQL_BY_QUERY[query])
    result_df = query(spark, get_sample_dir())
    assert result_df.columns[: len(columns)] == columns
    assert_rows(result_df.select(columns), expected)

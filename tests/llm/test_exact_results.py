"""Test the corpus jobs that can be expressed in SQL against their reference queries."""

import pytest

from gangway.llm import queries, queries_sql
from tests.comparison import assert_matches_sql

SQL_BY_QUERY = {
    queries.score_with_backoff: queries_sql.TRIGRAM_BACKOFF_SCORES,
    queries.search_embeddings: queries_sql.TOP_INNER_PRODUCTS,
}


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
@pytest.mark.parametrize("job", SQL_BY_QUERY, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, request, job, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), SQL_BY_QUERY[job], data_dir)

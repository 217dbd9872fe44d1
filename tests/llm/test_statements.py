"""Check the corpus jobs against their reference SQL queries."""

import pytest

from candlemill.llm import queries
from tests.llm.corpus import run_corpus_sql
from tests.support import assert_same_rows

SQL_BY_QUERY = {
    queries.near_duplicate_documents: queries.NEAR_DUPLICATE_DOCUMENTS_SQL,
    queries.near_duplicate_embeddings: queries.NEAR_DUPLICATE_EMBEDDINGS_SQL,
    queries.deduplicated_lines: queries.DEDUPLICATED_LINES_SQL,
    queries.leading_collocations: queries.LEADING_COLLOCATIONS_SQL,
    queries.nearest_embeddings: queries.NEAREST_EMBEDDINGS_SQL,
}


@pytest.mark.parametrize("job", SQL_BY_QUERY)
def test_job_matches_reference_sql(spark, sample, job):
    result_df = job(spark, sample)
    expected = run_corpus_sql(sample, SQL_BY_QUERY[job])
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)

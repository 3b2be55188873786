"""Test that queries with a SQL equivalent match the result of running that SQL in DuckDB."""

import duckdb
import pytest

from ladderworks.catalog import get_query_sql
from ladderworks.llm import queries
from tests.compare import assert_same_rows

QUERIES_WITH_SQL = [
    queries.deduplicated_lines,
    queries.exact_copies,
    queries.infilling_examples,
    queries.nearest_vectors,
    queries.vector_clusters,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, medium_dir, query):
    with duckdb.connect() as connection:
        for table in "documents", "embeddings":
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{medium_dir}/{table}.parquet'"
            )
        expected = connection.sql(get_query_sql(query))
        result = query(spark, medium_dir)
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())

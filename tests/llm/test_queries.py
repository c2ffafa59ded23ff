import duckdb
import pyarrow as pa
import pytest

from sitelink.llm import queries, queries_sql
from tests.helpers import assert_same_rows, tuples


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.substring_dedup, queries_sql.SUBSTRING_DEDUP),
        (queries.exact_dedup, queries_sql.EXACT_DEDUP),
    ],
    ids=["substrings", "exact"],
)
def test_query_matches_reference_sql(spark, datasets, query, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{datasets}/sf0.001/documents.parquet'"
        )
        expected = pa.table(connection.sql(sql))
    actual = query(spark, str(datasets / "sf0.001")).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, tuples(expected))

"""Helpers for building small test tables and comparing results."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitelink.operators import cohorts, sizing
from sitelink.schemas import TABLES
from sitelink.session import overridden


@contextmanager
def large_table_plans(spark):
    """Force large-table query plans on small inputs by disabling broadcast joins and lowering skew thresholds."""
    with (
        patch.object(sizing, "MIN_HOT_ROWS", 3),
        patch.object(cohorts, "MAX_LISTED", 1),
        overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
    ):
        yield


@contextmanager
def stopped_at(owner, method):
    """Patch a method to raise InterruptedError and assert that the block raises it."""
    with patch.object(owner, method, side_effect=InterruptedError), pytest.raises(
        InterruptedError
    ):
        yield


def make_arrow_table(schema, rows):
    """Build an Arrow table from a DDL schema and tuple or dict rows. Missing fields are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_dataset(folder, **tables):
    """Write the given tables as Parquet and return the dataset path. Unspecified tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    """Run a DuckDB query against a dataset and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def tuples(table):
    """Collect the rows of a DataFrame or Arrow table as a list of tuples."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected):
    """Assert that a DataFrame matches the expected tuples, ignoring row order and rounding floats to nine decimals."""

    def count_rows(rows):
        return Counter(
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    actual_counts = count_rows(tuples(actual))
    expected_counts = count_rows(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def assert_matches_sql(actual, data_dir, sql):
    """Assert that an Arrow table has the same column names, types and rows as the SQL result."""
    expected = run_sql(data_dir, sql)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, tuples(expected))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()

"""Tests for readers and sinks using synthetic files, many of them deliberately corrupted."""

import gzip
import http.client
import io
import random
import urllib.error
import zlib
from datetime import datetime
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameReader, DataFrameWriter

from sitelink import storage
from sitelink.functions.urls import unflattened
from sitelink.operators.scratch import (
    discard,
    materialize,
    scratch_scope,
    shared_folder,
    tidily,
)
from sitelink.queries.builds import serving_database
from sitelink.queries.dataset import create_empty_database
from sitelink.sources.catalog import declare_source, export_csv_source, rebuild_table
from sitelink.sources.folders import list_files, overwrite_parquet, unpack_files
from sitelink.sources.warehouse import Warehouse
from tests.helpers import assert_same_rows, make_df, tuples

ROW_SCHEMA = "key int, value string"


def test_files_with_long_or_hidden_names_can_be_stored_and_listed(spark, tmp_path):
    names = ["segment/" * 37 + "0.gz", "." * 300, "é" * 300, "_a b+%~/~"]
    unpack_files(
        make_df(spark, "file_name string, text string", zip(names, names)),
        "text",
        str(tmp_path / "a b"),
    )
    assert_same_rows(
        list_files(spark, str(tmp_path / "a b")).select(unflattened("file_name")),
        zip(names),
    )


def test_failed_atomic_write_leaves_no_partial_file(tmp_path):
    class FailingStream(io.BytesIO):
        def read(self, _):
            return super().read(2) or 1 / 0

    with pytest.raises(ZeroDivisionError):
        storage.write_atomically(str(tmp_path / "file"), FailingStream(b"half"))
    assert not list(tmp_path.iterdir())


def test_overwrite_rejects_output_directory_containing_input(spark, tmp_path):
    dataset = overwrite_parquet(
        make_df(spark, ROW_SCHEMA, [(1, "a")]), str(tmp_path / "a b" / "table")
    )
    with pytest.raises(ValueError, match="contains the input"):
        overwrite_parquet(dataset.rows, f"file:{tmp_path}/a b/")
    assert (
        overwrite_parquet(dataset.rows, str(tmp_path / "a b" / "tab")).n_rows
        == dataset.rows.count()
        == 1
    )


def test_overwrite_rejects_directory_with_non_dataset_files(spark, tmp_path):
    for value in ("old", "new"):
        dataset = overwrite_parquet(
            make_df(spark, ROW_SCHEMA, [(1, value)]), str(tmp_path), ["value"]
        )
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(ValueError, match="notes.txt"):
        overwrite_parquet(make_df(spark, ROW_SCHEMA, []), str(tmp_path))
    assert tuples(dataset.rows) == [(1, "new")]


def test_scratch_tables_are_removed_from_checkpoint_dir_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    initial_entries = storage.list_names(shared_folder(spark))
    with scratch_scope():
        assert (
            spark.conf.get("spark.checkpoint.dir")
            in materialize(spark.range(3)).inputFiles()[0]
        )
    assert (
        storage.list_names(shared_folder(spark)) == initial_entries
        and outer_df.count() == 3
    )


def test_cleanup_removes_only_unreferenced_scratch_tables(spark, tmp_path):
    input_df = overwrite_parquet(spark.range(3), str(tmp_path)).rows
    initial_entries = set(storage.list_names(shared_folder(spark)))
    result_df = tidily(lambda: materialize(materialize(input_df)))()
    assert (
        result_df.count() == 3
        and len(set(storage.list_names(shared_folder(spark))) - initial_entries) == 1
    )
    discard(result_df, input_df)
    assert (
        set(storage.list_names(shared_folder(spark))) == initial_entries
        and input_df.count() == 3
    )


def test_failed_rebuild_preserves_existing_table(spark):
    table_name = f"{create_empty_database(spark)}.model"
    rebuild_table(spark.range(1), table_name)
    with pytest.raises(Exception, match="midway"):
        rebuild_table(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('midway')) as id"),
            table_name,
        )
    assert tuples(spark.table(table_name)) == [(0,)]
    for df in spark.range(5, 7), make_df(spark, ROW_SCHEMA, [(1, "another shape")]):
        rebuild_table(df, table_name)
        assert_same_rows(spark.table(table_name), tuples(df))


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(8)
    fragments = ['"', ",", "\\", "\n", "\r", "\r\n", "\t", " ", "#", "0", "null", "🌏"]
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(3000)),
    ]
    rows = [(text, datetime(2023, 10, 1, 2, 30, 0, 123456), text) for text in texts] + [
        (None, None, None)
    ]
    input_df = make_df(spark, "first string, at timestamp_ntz, last string", rows)
    assert_same_rows(
        export_csv_source(
            input_df, f"{create_empty_database(spark)}.texts", str(tmp_path)
        ),
        rows,
    )


def test_declare_source_raises_on_missing_path(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        declare_source(
            spark,
            f"{create_empty_database(spark)}.missing",
            str(tmp_path / "missing"),
            ROW_SCHEMA,
        )


def test_declare_source_does_not_drop_managed_table(spark, tmp_path):
    table_name = f"{create_empty_database(spark)}.owned"
    make_df(spark, ROW_SCHEMA, [(1, "a")]).write.saveAsTable(table_name)
    with pytest.raises(ValueError, match="not an external table"):
        declare_source(spark, table_name, str(tmp_path), ROW_SCHEMA)
    assert spark.table(table_name).count() == 1


def test_warehouse_transaction_is_atomic(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    with warehouse.transaction() as txn:
        txn.replace("a", make_df(spark, ROW_SCHEMA, [(1, "old")]))
    with pytest.raises(InterruptedError), warehouse.transaction() as txn:
        txn.replace("a", make_df(spark, ROW_SCHEMA, [(1, "new")]))
        txn.append("b", make_df(spark, ROW_SCHEMA, [(2, "new")]))
        raise InterruptedError
    assert (
        tuples(warehouse.read("a")) == [(1, "old")] and "b" not in warehouse.snapshot()
    )


def test_warehouse_detects_concurrent_writer(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(
        RuntimeError, match="another job"
    ), warehouse.transaction(), warehouse.transaction():
        pass


def test_jdbc_load_deduplicates_task_retries_but_preserves_source_duplicates(
    spark, monkeypatch
):
    original_jdbc = DataFrameWriter.jdbc

    def write_twice(*args):
        original_jdbc(*args)
        original_jdbc(*args)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    database = serving_database(spark)
    rows = [(1, "a"), (1, "a"), (2, None), (None, "it's"), (9, ""), (3, "🌏" * 50_000)]
    database.replace(make_df(spark, ROW_SCHEMA, [(0, "old")]), "t")
    database.replace(make_df(spark, ROW_SCHEMA, rows), "t")
    assert_same_rows(database.read("t", "key"), rows)
    assert_same_rows(database.read("t", "value", ["a", "it's"]), rows)


def test_jdbc_replace_supports_long_text(spark):
    database = serving_database(spark)
    rows = [(1, "🌏" * 50_000)]
    database.replace(make_df(spark, ROW_SCHEMA, rows), "t")
    assert_same_rows(database.read("t"), rows)


@pytest.mark.parametrize("text_type", ["CLOB", "VARCHAR(3)"])
@pytest.mark.parametrize(
    "bounds", [["2", "5"], ["2", "5000"]], ids=["short_bounds", "long_bounds"]
)
def test_jdbc_text_range_predicates_produce_no_sql_warnings(spark, text_type, bounds):
    database = serving_database(spark)
    rows = list(enumerate([None, "", "123", "2", "2 ", "499", "5", "987", "🌏"]))
    database.create("t", '"key" INT', f'"value" {text_type}')
    database.append(make_df(spark, ROW_SCHEMA, rows), "t")
    with patch.object(
        DataFrameReader, "jdbc", autospec=True, side_effect=DataFrameReader.jdbc
    ) as jdbc_spy:
        assert_same_rows(database.read("t", "value", bounds), rows)
    predicates = jdbc_spy.call_args.kwargs["predicates"]
    assert len(predicates) == 3
    with database._connection() as connection:
        for predicate in predicates:
            result_set = connection.createStatement().executeQuery(
                f'SELECT "key" FROM t WHERE {predicate}'
            )
            while result_set.next():
                assert result_set.getWarnings() is None


def test_failed_jdbc_append_leaves_table_unchanged(spark):
    database = serving_database(spark)
    database.execute('CREATE TABLE t ("key" INT PRIMARY KEY, "value" VARCHAR(9))')
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.append(make_df(spark, ROW_SCHEMA, [(1, "a"), (2, "b"), (2, "c")]), "t")
    assert database.read("t").count() == 0

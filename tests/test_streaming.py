"""Tests for streaming state across micro-batches and exactly-once processing after a crash."""

import os
from datetime import datetime

import pytest

from sitelink.schemas import ABR_DATA, REGISTER_ROWS, WEBSITES
from sitelink.sources.warehouse import Warehouse
from sitelink.streaming.checks import check_loads
from sitelink.streaming.crawl import (
    read_latest_websites,
    maintain_websites,
    queue_archives,
)
from sitelink.streaming.inbox import read_parquet_stream
from sitelink.streaming.mapping import read_latest_mapping, maintain_mapping
from sitelink.streaming.register import read_latest_register, maintain_register
from sitelink.streaming.runner import StreamTarget
from tests.helpers import assert_same_rows, make_df


@pytest.fixture
def target(spark, tmp_path):
    return StreamTarget(
        Warehouse(spark, str(tmp_path / "warehouse")), state_partitions=2
    )


def write_stream_input(spark, input_dir, schema, rows):
    make_df(spark, schema, rows).coalesce(1).write.mode("append").parquet(
        str(input_dir)
    )
    return read_parquet_stream(spark, str(input_dir), schema)


def test_unmatched_row_is_replaced_when_matching_company_arrives(
    spark, tmp_path, target
):
    def run_batch(pages, companies):
        streams = write_stream_input(
            spark, tmp_path / "a", WEBSITES, pages
        ), write_stream_input(spark, tmp_path / "b", ABR_DATA, companies)
        maintain_mapping(*streams, target).awaitTermination()
        return read_latest_mapping(target.warehouse)

    assert_same_rows(run_batch([(1, "a", "ACME")], [("12", "ZED")]), [(1, None, 0.8)])
    assert_same_rows(
        run_batch([(2, "z", "ZED")], [("11", "ACME"), ("12", "ZED")]),
        [(1, "11", 1.0), (2, "12", 1.0)],
    )


def test_mapping_joins_across_batches_using_deduplicated_warehouse_state(
    spark, tmp_path, target, at_scale
):
    for pages, companies in (
        (
            [(1, "a", "ACME"), (2, "b", "")],
            [("11", "ACME"), ("11", "ACME"), (None, "ACME"), ("13", "")],
        ),
        (
            [(3, "c", "ACME"), (4, "d", None)],
            [("11", "ACME"), ("12", "ACME"), ("14", None)],
        ),
    ):
        streams = write_stream_input(
            spark, tmp_path / "a", WEBSITES, pages
        ), write_stream_input(spark, tmp_path / "b", ABR_DATA, companies)
        query = maintain_mapping(*streams, target)
        query.awaitTermination()
        assert not query.lastProgress.stateOperators
    assert_same_rows(target.warehouse.read("holders"), [("ACME", "11"), ("ACME", "12")])
    expected_links = [
        (website_id, abn, 1.0) for website_id in (1, 3) for abn in ("11", "12")
    ]
    assert_same_rows(
        read_latest_mapping(target.warehouse),
        [*expected_links, (2, None, 0.8), (4, None, 0.8)],
    )


def test_late_row_with_lower_id_updates_earlier_load_check_result(
    spark, tmp_path, target
):
    def run_batch(website_id, extracted_at):
        rows = [{"website_id": website_id, "url": "a", "extracted_at": extracted_at}]
        check_loads(
            write_stream_input(spark, tmp_path / "inbox", WEBSITES, rows), target
        ).awaitTermination()
        return target.warehouse.read("load_verdicts").select(
            "extracted_at", "n_repeated", "should_error"
        )

    first_load_time = datetime(2023, 1, 1)
    assert_same_rows(run_batch(5, first_load_time), [(first_load_time, 0, False)])
    assert_same_rows(run_batch(4, None), [(first_load_time, 1, True), (None, 0, False)])


def test_register_ignores_stale_updates_and_quarantines_invalid_rows(
    spark, tmp_path, target
):
    for rows in (
        [(1, "11", "NEW", "01/02/2023"), (2, "0", "A", None)],
        [(3, "11", "OLD", "02/01/2023"), (4, None, "B", None)],
    ):
        records = [
            dict(zip(("src_row", "raw_abn", "raw_name", "raw_name_start"), row))
            for row in rows
        ]
        maintain_register(
            write_stream_input(spark, tmp_path / "inbox", REGISTER_ROWS, records),
            target,
        ).awaitTermination()
    assert_same_rows(
        read_latest_register(target.warehouse).select("abn", "company_name"),
        [("11", "NEW")],
    )
    assert target.warehouse.read("register_changes").count() == 1
    assert_same_rows(
        target.warehouse.read("quarantine").select("src_row", "reason"),
        [(2, "placeholder"), (4, "missing")],
    )

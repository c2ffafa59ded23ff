"""Maintain the register from a stream of out-of-order rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct, when
from pyspark.sql.streaming import StreamingQuery

from sitelink.functions.abn import is_present
from sitelink.functions.dates import register_date
from sitelink.operators.rows import union_all
from sitelink.register.cleaning import (
    ATTRIBUTE_COLUMNS,
    select_register_columns,
    deduplicate_by_abn,
    with_defaults,
)
from sitelink.sources.warehouse import Transaction, Warehouse
from sitelink.streaming.runner import StreamTarget, aggregate_state_by_key

REGISTER_SCHEMA = "abn string, company_name string, business_status string, entity_type string, name_start date, src_row bigint"


def maintain_register(rows: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Track each ABN's row with the latest name, for `read_latest_register`. Rows without an ABN go to `quarantine`."""
    has_abn = is_present(col("raw_abn"))
    valid_df = rows.filter(has_abn).withColumn(
        "name_start", register_date("raw_name_start")
    )
    latest = F.max(
        struct("name_start", "src_row", *ATTRIBUTE_COLUMNS, "batch_time")
    ).alias("latest")
    cleaned_df = with_defaults(
        select_register_columns(valid_df, "name_start", "src_row")
    )
    state = aggregate_state_by_key(
        cleaned_df, ["abn"], latest, F.max("batch_time").alias("now")
    )
    changes = state.filter("latest.batch_time = now").select("abn", "latest.*")
    reason = when(col("raw_abn").isNull(), "missing").otherwise("placeholder")

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        txn.append(
            "quarantine",
            batch_df.filter("reason is not null").select(*rows.columns, "reason"),
        )
        latest_records = batch_df.filter("reason is null").select(
            "abn", *ATTRIBUTE_COLUMNS, "name_start", "src_row"
        )
        txn.append("register_changes", latest_records)

    return target.start(
        union_all([changes, rows.filter(~has_abn).withColumn("reason", reason)]),
        process_batch,
    )


def read_latest_register(warehouse: Warehouse) -> DataFrame:
    """Return the register as of the latest batch, with one row per ABN."""
    return deduplicate_by_abn(
        warehouse.read("register_changes", REGISTER_SCHEMA),
        [desc("name_start"), desc("src_row")],
    )

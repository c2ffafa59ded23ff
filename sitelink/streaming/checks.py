"""Streaming data quality checks for website loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, isnotnull, isnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from sitelink.operators.rows import first_per_key, union_all
from sitelink.quality.constraints import is_too_long
from sitelink.schemas import WEBSITE_WIDTHS
from sitelink.sources.warehouse import Transaction
from sitelink.streaming.runner import StreamTarget, aggregate_state_by_key

CHECK_RESULT_SCHEMA = (
    "extracted_at timestamp_ntz, n_rows bigint, n_null_url bigint, n_too_long bigint, n_repeated bigint, "
    "should_error boolean"
)

_VIOLATION_COLUMNS = ("n_null_url", "n_too_long", "n_repeated")


def check_loads(websites: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain `load_verdicts` with per-load counts of rows and of null URL, length and duplicate URL violations.

    The row with the lowest id is canonical for its URL, and all others are duplicates. A late row can supersede
    the canonical row, turning a row from an earlier load into a duplicate. Only then is `url_owners` read to find
    the superseded row.
    """
    canonical = F.min(struct("website_id", "batch_time", "extracted_at")).alias("owner")
    state = aggregate_state_by_key(
        websites.filter("url is not null"),
        ["url"],
        canonical,
        F.max("batch_time").alias("now"),
    )
    new_canonical = state.filter("owner.batch_time = now").select(
        "url", "owner.website_id", "owner.extracted_at", "is_new"
    )
    # Count every row with a URL as a duplicate, then subtract one for each URL's current canonical row.
    row_metrics = websites.select(
        "extracted_at",
        lit(1).alias("n_rows"),
        isnull("url").cast("int").alias("n_null_url"),
        is_too_long(WEBSITE_WIDTHS).cast("int").alias("n_too_long"),
        isnotnull("url").cast("int").alias("n_repeated"),
    )

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        count_dfs = [txn.read("load_verdicts", CHECK_RESULT_SCHEMA), batch_df]
        updated_urls = batch_df.filter("not is_new").select("url")
        if not updated_urls.isEmpty():
            superseded = first_per_key(
                txn.read("url_owners").join(updated_urls, "url"),
                ["url"],
                ["website_id"],
            )
            count_dfs.append(superseded.withColumn("n_repeated", lit(1)))
        totals = (
            union_all(count_dfs)
            .groupBy("extracted_at")
            .agg(*(F.sum(c).alias(c) for c in ("n_rows", *_VIOLATION_COLUMNS)))
        )
        txn.replace(
            "load_verdicts",
            totals.withColumn("should_error", greatest(*_VIOLATION_COLUMNS) > 0),
        )
        txn.append(
            "url_owners",
            batch_df.filter("url is not null").select(
                "url", "website_id", "extracted_at"
            ),
        )

    return target.start(
        union_all([row_metrics, new_canonical.withColumn("n_repeated", lit(-1))]),
        process_batch,
    )

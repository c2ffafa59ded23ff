"""Statistics for monitoring loads and sizing the serving database."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    length,
    lit,
    min_by,
    spark_partition_id,
    when,
    zeroifnull,
)

from sitelink.crawl.pages import URL_MARKER, target_uri, with_page_fields
from sitelink.operators.profile import unpivot_columns
from sitelink.operators.scratch import materialize

_SKETCH_GROUPS = 256


def crawl_stage_counts(records: DataFrame) -> DataFrame:
    """Count the rows remaining after each `stage` of page extraction in a single scan."""
    is_response = col("rec_type") == "response"
    in_scope = is_response & target_uri().contains(URL_MARKER)
    staged = records.select(
        "record_id",
        is_response.alias("is_response"),
        when(in_scope, target_uri()).alias("url"),
        when(in_scope, col("payload")).alias("payload"),
    )
    distinct_records = with_page_fields(staged).groupBy(
        "record_id",
        "is_response",
        expr("url is not null as in_scope"),
        expr("reject_reason is null as is_accepted"),
        expr("if(company_name != '', url, null) as named_url"),
    )
    counts = distinct_records.count().agg(
        zeroifnull(F.sum("count")).alias("records_delivered"),
        count("*").alias("records"),
        count_if("is_response").alias("responses"),
        count_if("in_scope").alias("in_scope"),
        count_if(col("in_scope") & col("is_accepted")).alias("accepted"),
        count("named_url").alias("named"),
        count_distinct("named_url").alias("named_urls"),
    )
    return counts.unpivot([], None, "stage", "n_rows")


def register_stage_counts(raw: DataFrame) -> DataFrame:
    """Count the register rows read, kept after deduplication and filled with defaults, in a single scan."""
    has_nulls = expr("raw_name is null or raw_status is null or raw_type is null")
    per_abn = raw.groupBy("raw_abn").agg(
        count("*").alias("n"), min_by(has_nulls, "src_row").alias("has_gap")
    )
    counts = per_abn.agg(
        zeroifnull(F.sum("n")).alias("register_read"),
        count("*").alias("register_kept"),
        count_if("has_gap").alias("register_filled"),
    )
    return counts.unpivot([], None, "stage", "n_rows")


def length_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    permilles: Sequence[int] = (500, 900, 990, 999),
) -> DataFrame:
    """Compute string length quantiles for each column.

    Lengths have low cardinality, so a histogram is both exact and smaller than a quantile sketch.
    """
    histogram = (
        unpivot_columns(df, columns)
        .filter("value is not null")
        .groupBy("column_name", length("value").alias("n_chars"))
        .count()
    )
    by_column = Window.partitionBy("column_name")
    cumulative = histogram.withColumns(
        {
            "n_values": F.sum("count").over(by_column),
            "n_up_to": F.sum("count").over(by_column.orderBy("n_chars")),
        }
    )
    return (
        cumulative.withColumn("permille", explode(lit(list(permilles))))
        .filter("n_up_to * 1000 >= n_values * permille")
        .groupBy("column_name", "permille", "n_values")
        .agg(F.min("n_chars").alias("n_chars"))
    )


def frequent_values(
    df: DataFrame, column: str, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find all values in at least `min_share` of non-null rows, with no false positives below `min_share - tolerance`.

    Frequent-items sketches are built in one scan, so the column's long tail is never shuffled. They are merged in
    several groups rather than in one task, and sized to keep the error in `n_rows` under half the tolerance.
    """
    top_k = math.ceil(4 / tolerance)
    values = df.select(
        col(column).alias("value"),
        (spark_partition_id() % _SKETCH_GROUPS).alias("group"),
    )
    sketch = expr(f"approx_top_k(value, {top_k}, {4 * top_k}) as top")
    sketches = materialize(
        values.dropna().groupBy("group").agg(sketch, count("*").alias("n_values"))
    )
    n_values = sketches.agg(F.sum("n_values")).scalar()
    return (
        sketches.select(inline("top"))
        .groupBy(lit(column).alias("column_name"), col("item").alias("key_value"))
        .agg(F.sum("count").alias("n_rows"))
        .filter(col("n_rows") >= n_values * (min_share - tolerance / 2))
    )

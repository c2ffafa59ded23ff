"""Profile multiple columns in a single scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from sitelink.operators.rows import union_all


def unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the given columns into (`column_name`, `value`) rows, casting each value to a string."""
    name_value_structs = (
        struct(
            lit(name).alias("column_name"), _column(name).cast("string").alias("value")
        )
        for name in columns
    )
    return df.select(inline(array(*name_value_structs)))


def list_column_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per `column_name`. Union with unpivoted rows to keep an empty table's columns in a report."""
    return df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))).alias("column_name")
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its counts, lengths and most frequent value, even for an empty table.

    Value counts are partially aggregated before the shuffle, so constant columns are the cheapest to profile.
    """
    value, n_rows = col("value"), col("count")
    value_counts = unpivot_columns(df, columns).groupBy("column_name", "value").count()
    n_non_null = when(value.isNotNull(), n_rows).otherwise(0)
    most_frequent = F.min(when(value.isNotNull(), struct(-n_rows, value)))
    return (
        union_all(
            [value_counts, list_column_names(df, columns).withColumn("count", lit(0))]
        )
        .groupBy("column_name")
        .agg(
            F.sum(n_rows).alias("n_rows"),
            F.sum(n_rows - n_non_null).alias("n_null"),
            count(value).alias("n_distinct"),
            F.min(length(value)).alias("min_chars"),
            F.max(length(value)).alias("max_chars"),
            zeroifnull(F.sum(length(value) * n_rows)).alias("n_chars"),
            most_frequent["value"].alias("top_value"),
            F.max(n_non_null).alias("top_count"),
        )
    )


def _column(name: str) -> Column:
    """Reference a column by its exact name, escaping the dots and backticks that file headers may contain."""
    return col("`" + name.replace("`", "``") + "`")

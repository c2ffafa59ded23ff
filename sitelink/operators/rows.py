"""DataFrame helpers for unions, ranking, deduplication and repartitioning."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    inline,
    row_number,
    spark_partition_id,
    struct,
)

from sitelink.session import is_single_machine, shuffle_partitions


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the top `n` rows per key, with a 1-based row number in `rank_column`.

    Even a heavily skewed key shuffles at most `n` rows per input partition. Spark's window group limit handles this
    for small `n`; above its threshold, rows are first ranked within each input partition.
    """

    def take_top_n(input_df: DataFrame, *partition_columns: str) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*partition_columns).orderBy(*order_by)
        )
        return input_df.withColumn(rank_column, rank).filter(col(rank_column) <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_n(
            df.withColumn("_origin", spark_partition_id()), *keys, "_origin"
        ).drop("_origin")
    return take_top_n(df, *keys)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate to the first row per key by `order_by`, reducing before the shuffle. Null keys form one group."""
    return top_per_key(df, keys, order_by, 1, "_position").drop("_position")


def ascending(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last, as in many SQL databases; Spark defaults to nulls first."""
    return [asc_nulls_last(column) for column in columns]


def with_columns_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluated once. With `withColumns`, each downstream filter would recompute them."""
    fields = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(fields)))


def repartition_evenly(df: DataFrame, *partition_columns: Column | str) -> DataFrame:
    """Repartition for full parallelism before a step that is far more expensive than its input size suggests."""
    spark = df.sparkSession
    n_tasks = shuffle_partitions(spark)
    n_cores = spark.sparkContext.defaultParallelism
    return df.repartition(
        (
            min(n_tasks, 2 * n_cores)
            if is_single_machine(spark)
            else max(n_tasks, n_cores)
        ),
        *partition_columns
    )

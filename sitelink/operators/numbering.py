"""Consecutive global row numbers without shuffling all data to a single partition."""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    row_number,
    shiftright,
    spark_partition_id,
    when,
)

from sitelink.operators.scratch import materialize
from sitelink.session import shuffle_partitions

# monotonically_increasing_id stores the per-partition row index in its lower bits and the partition id in the rest.
_ROW_BITS = 33

# Ranges are hash-partitioned, so using several per task balances the load.
_RANGES_PER_TASK = 4


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Prepend a column of consecutive row numbers in the given order, beginning at `start`.

    Rows are range-partitioned, sorted and materialized with their position in the partition, which pins the
    sampled range boundaries. Each partition's offset is then derived from the per-partition row counts. Ties
    are split by input partition, so a long run of equal values can't skew one range.
    """
    monotonic_id = col("_place")
    indexed = materialize(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .select(*df.columns, monotonically_increasing_id().alias("_place"))
    )
    range_id = shiftright(monotonic_id, _ROW_BITS).cast("int")
    # The first partition always writes a file, so the count can be skipped when there is only one file.
    range_sizes = (
        dict(indexed.groupBy(range_id).count().collect())
        if len(indexed.inputFiles()) > 1
        else {}
    )
    offsets = list(
        accumulate(
            (range_sizes.get(i, 0) for i in range(max(range_sizes, default=0))),
            initial=start,
        )
    )
    offset = get(_bigint_array_literal(offsets), range_id)
    return indexed.select(
        (offset + monotonic_id.bitwiseAND((1 << _ROW_BITS) - 1)).alias(output_col),
        *df.columns,
    )


def assign_range_ids(df: DataFrame, key: str) -> Column:
    """Return the range id of an integer `key`, using quantile ranges of roughly equal row count. Nulls go last."""
    n_steps = (_RANGES_PER_TASK * shuffle_partitions(df.sparkSession) - 1).bit_length()
    quantiles = ", ".join(f"{i / 2**n_steps:.17f}D" for i in range(1, 2**n_steps))
    boundaries = _bigint_array_literal(
        df.agg(
            percentile_approx(key, expr(f"array({quantiles})"), 2 << n_steps)
        ).first()[0]
        or []
    )

    def bisect(low: Column, step: Column) -> Column:
        return when(col(key) <= get(boundaries, low + step - 1), low).otherwise(
            low + step
        )

    return aggregate(
        lit([1 << step for step in reversed(range(n_steps))]), lit(0), bisect
    )


def row_number_from_ranges(
    range_id: Column, range_sizes: Mapping[int, int], order_by: Sequence[Column | str]
) -> Column:
    """Return consecutive row numbers starting at 1, using known per-range row counts to avoid materialization."""
    offsets = list(
        accumulate(
            (range_sizes.get(i, 0) for i in range(max(range_sizes, default=0))),
            initial=0,
        )
    )
    return get(_bigint_array_literal(offsets), range_id) + row_number().over(
        Window.partitionBy(range_id).orderBy(*order_by)
    )


def _bigint_array_literal(values: list[int]) -> Column:
    return from_json(lit(json.dumps(values)), "array<bigint>")

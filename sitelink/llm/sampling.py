"""Bounded sampling of labelled rows for training classifiers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from sitelink.operators.scratch import materialize

_HASH_BUCKETS = 1 << 52


def stratified_sample(
    df: DataFrame, label_col: str, per_label: int, sample_key: Column
) -> DataFrame:
    """Sample at most `per_label` distinct rows for each non-null label, numbered from 1 in `draw`.

    Rows are selected by a hash of `sample_key`, so the sample is independent of partitioning. Labels are counted
    first so that the input can be filtered to a small multiple of the sample size before the shuffle.
    """
    label_counts = materialize(
        df.groupBy(label_col).agg(approx_count_distinct(sample_key).alias("_size"))
    )
    hashed = df.withColumn("_lot", pmod(xxhash64(sample_key), lit(_HASH_BUCKETS))).join(
        label_counts, label_col
    )
    sampled = hashed.filter(
        col("_lot") / _HASH_BUCKETS * col("_size") <= 2 * per_label + 20
    ).dropDuplicates([label_col, "_lot"])
    numbered = sampled.withColumn(
        "draw", row_number().over(Window.partitionBy(label_col).orderBy("_lot"))
    )
    return numbered.filter(col("draw") <= per_label).drop("_lot", "_size")

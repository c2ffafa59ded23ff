"""Size estimation and skew detection for choosing between a standard plan and one that splits hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when, xxhash64

from sitelink.operators.scratch import materialize
from sitelink.session import shuffle_partitions

KEY_HASH = "_key_hash"

# Keys with a load below this are never worth splitting, regardless of their share of the total.
MIN_HOT_ROWS = 1000

# Number of top keys by load collected in the first pass. If all are hot, a second pass collects the full set.
FIRST_HOT_KEYS = 256


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is close for a scan but far too high after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate lies within spark.sql.autoBroadcastJoinThreshold."""
    return (
        estimated_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns, used as a fixed-width key for counting."""
    return xxhash64(*keys)


def find_hot_keys(key_loads: DataFrame) -> tuple[list[Row], float]:
    """Return the keys whose load exceeds both MIN_HOT_ROWS and half the average task load, along with that average.

    `key_loads` has one row per key, with its load in `work`. There are at most twice as many hot keys as tasks.
    """
    metrics = Observation()
    observed = key_loads.observe(metrics, F.sum("work").alias("work"))
    top_keys = observed.orderBy(desc("work")).limit(FIRST_HOT_KEYS).collect()
    if not top_keys:
        return [], 0.0
    avg_task_load = metrics.get["work"] / shuffle_partitions(key_loads.sparkSession)
    threshold = max(avg_task_load / 2, MIN_HOT_ROWS)
    hot_keys = [key for key in top_keys if key.work > threshold]
    return (
        key_loads.filter(col("work") > threshold).collect()
        if len(hot_keys) == FIRST_HOT_KEYS
        else hot_keys
    ), avg_task_load


def compute_key_loads(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows per key hash, in the format that `find_hot_keys` expects."""
    return df.groupBy(key_hash(keys).alias(KEY_HASH)).agg(count("*").alias("work"))


def repartition_with_salting(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key`, salting only the hot keys to spread their rows across all partitions."""
    df = materialize(df)
    hot_keys, _ = find_hot_keys(compute_key_loads(df, [key]))
    is_hot = key_hash([key]).isin([row[KEY_HASH] for row in hot_keys])
    return (
        df.withColumn("_salt", when(is_hot, F.hash("*")))
        .hint("rebalance", key, "_salt")
        .drop("_salt")
    )

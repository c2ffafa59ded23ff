"""Skew-resistant equi-joins.

A lookup's output is no larger than its input, so Spark's adaptive skew handling can split it by size. A fan-out join
can expand a few rows into very many, which Spark cannot predict. For those joins, keys are counted first and each hot
key is salted over a grid of tasks: a left record is assigned to one grid row, a right record to one grid column, and
each is replicated along that row or column, so every pair is joined exactly once.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from sitelink.operators.scratch import materialize
from sitelink.operators.sizing import (
    KEY_HASH,
    fits_broadcast,
    find_hot_keys,
    key_hash,
    compute_key_loads,
)
from sitelink.session import shuffle_partitions

# Grid cells are hash-partitioned, so several small cells per task balance better than one large cell.
_CELLS_PER_TASK = 8

# Maximum fan-out per row within a scan task. Rows above this are first repartitioned across all tasks.
_LOCAL_FANOUT = 64

_SaltGrids = dict[int, tuple[int, int]]


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed `rows` to a lookup table that has at most a few rows per key.

    Spark splits a skewed join only if both sides are shuffled for it and no later step relies on its partitioning,
    which rules out joins next to an aggregation or another join on the same key. This join always qualifies.
    `how` is 'left', 'inner', 'left_semi' or 'left_anti'.
    """
    keys = [on] if isinstance(on, str) else list(on)
    # least(key, key) preserves the values but stops Spark from treating the data as partitioned by the key.
    recomputed_keys = {key: least(key, key) for key in keys}
    return rows.join(table.withColumns(recomputed_keys), keys, how).withColumns(
        recomputed_keys
    )


def fanout_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a skew-resistant many-to-many join. `how` is 'inner' or 'left'.

    The join keys of `left` are read twice, so materialize it first if it is expensive to compute.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    keys = [on] if isinstance(on, str) else list(on)
    right = right.filter(_all_not_null(keys))
    if fits_broadcast(right) or fits_broadcast(right := materialize(right)):
        return _repartition_high_fanout(left, right, keys).join(right, keys, how)
    hot_keys, work_per_task = find_hot_keys(_estimate_join_loads(left, right, keys))
    salt_grids = {
        key[KEY_HASH]: _choose_salt_grid(
            key.n_left, key.n_right, key.work / work_per_task
        )
        for key in hot_keys
    }
    return _salted_join(left, right, keys, how, salt_grids)


def with_exists_flag(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in `table`. Null keys never match."""
    keys = [on] if isinstance(on, str) else list(on)
    existing_keys = table.select(*keys).distinct().withColumn(flag_col, lit(True))
    return lookup(rows, existing_keys, keys).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def _all_not_null(keys: Sequence[str]) -> Column:
    condition = lit(True)
    for key in keys:
        condition &= col(key).isNotNull()
    return condition


def _repartition_high_fanout(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Repartition only the left rows that have many matches in a broadcastable right side."""
    hot_key_hashes = [
        key[KEY_HASH]
        for key in compute_key_loads(right.coalesce(1), keys)
        .filter(f"work > {_LOCAL_FANOUT}")
        .collect()
    ]
    if not hot_key_hashes:
        return left
    is_high_fanout = key_hash(keys).isin(hot_key_hashes)
    return left.filter(~is_high_fanout).union(
        left.filter(is_high_fanout).repartition(shuffle_partitions(left.sparkSession))
    )


def _estimate_join_loads(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return per-key row counts for each side and the estimated `work` (input rows plus output pairs)."""
    hashed_key = key_hash(keys).alias(KEY_HASH)
    tagged_keys = left.select(hashed_key, lit(True).alias("is_left")).union(
        right.select(hashed_key, lit(False))
    )
    counts = tagged_keys.groupBy(KEY_HASH).agg(
        count_if("is_left").alias("n_left"), count_if(~col("is_left")).alias("n_right")
    )
    return counts.withColumn(
        "work", expr("n_left + n_right + double(n_left) * n_right")
    )


def _choose_salt_grid(n_left: int, n_right: int, n_tasks: float) -> tuple[int, int]:
    """Return the grid shape (rows, columns) that minimizes replication for a key with `n_tasks` tasks' worth of work."""
    n_cells = math.ceil(n_tasks * _CELLS_PER_TASK)
    n_grid_rows = max(
        1, min(round(math.sqrt(n_cells * n_left / max(n_right, 1))), n_cells, n_left)
    )
    return n_grid_rows, max(1, min(math.ceil(n_cells / n_grid_rows), n_right))


def _salted_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, salt_grids: _SaltGrids
) -> DataFrame:
    if not salt_grids:
        return left.join(right, keys, how)
    spark = left.sparkSession
    n_grid_rows, n_grid_cols = zip(*salt_grids.values())
    grid_shapes = spark.createDataFrame(
        pa.table(
            {KEY_HASH: list(salt_grids), "_lines": n_grid_rows, "_columns": n_grid_cols}
        )
    )
    salted_keys = [*keys, "_line", "_column"]

    def salt_and_replicate(
        side: DataFrame, salt_col: str, replica_col: str
    ) -> DataFrame:
        # The salt is deterministic across task retries. The partition id spreads out duplicate rows.
        salt = xxhash64(
            spark_partition_id(),
            *(name for name, dtype in side.dtypes if "map<" not in dtype),
        )
        return (
            side.withColumns({KEY_HASH: key_hash(keys), salt_col: salt})
            .join(broadcast(grid_shapes), KEY_HASH, "left")
            .fillna(1, ["_lines", "_columns"])
            .withColumn(salt_col, pmod(salt_col, f"{salt_col}s") + 1)
            .withColumn(replica_col, explode(sequence(lit(1), f"{replica_col}s")))
            .repartition(shuffle_partitions(spark), *salted_keys)
            .drop(KEY_HASH, "_lines")
        )

    salted_right = (
        salt_and_replicate(right, "_column", "_line")
        .drop("_columns")
        .withColumn("_matched", lit(True))
    )
    joined = salt_and_replicate(left, "_line", "_column").join(
        salted_right, salted_keys, how
    )
    if how == "left":
        # A key with multiple grid columns always has matches, so drop replicas that landed in an empty column.
        joined = joined.filter(col("_matched") | (col("_columns") == 1))
    return joined.drop("_line", "_column", "_columns", "_matched")

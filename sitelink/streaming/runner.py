"""Write micro-batches to a warehouse with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from sitelink import storage
from sitelink.operators.scratch import scratch_folder, scratch_scope
from sitelink.session import overridden
from sitelink.sources.warehouse import Transaction, Warehouse

BatchStep = Callable[[DataFrame, Transaction], object]

# Arbitrarily late data is accepted, so state never expires. RocksDB keeps it off-heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# A query copies the session config on start, so two queries must not override it concurrently.
_query_start_lock = Lock()


@dataclass(frozen=True)
class StreamTarget:
    """The warehouse sink for one streaming query, which also stores the query's checkpoint.

    Without a trigger `interval`, such as '5 minutes', the query processes all available data and then stops.
    `state_partitions` is fixed by the first run; it defaults to the session's shuffle partitions.
    """

    warehouse: Warehouse
    interval: str | None = None
    state_partitions: int | None = None

    def start(
        self, stream: DataFrame, process_batch: BatchStep, output_mode: str = "update"
    ) -> StreamingQuery:
        """Start a query that calls `process_batch` on each micro-batch, with one transaction per batch."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(output_mode).trigger(**trigger)
        writer = writer.foreachBatch(partial(self._apply_once, process_batch))
        partition_conf = (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        with _query_start_lock, overridden(
            self.warehouse.spark, _STATE_STORE_CONF | partition_conf
        ):
            return writer.start(
                checkpointLocation=storage.join(self.warehouse.folder, "_progress")
            )

    def start_on_new_rows(
        self, stream: DataFrame, process_batch: BatchStep
    ) -> StreamingQuery:
        """Like `start`, but deduplicate rows across all batches, regardless of how late duplicates arrive."""
        return self.start(
            aggregate_state_by_key(stream, stream.columns)
            .filter("is_new")
            .drop("is_new"),
            process_batch,
        )

    @scratch_scope()
    def _apply_once(
        self, process_batch: BatchStep, batch_df: DataFrame, batch_id: int
    ) -> None:
        """Apply a batch idempotently. Its id is committed with the tables, so a replay after a crash is skipped."""
        spark = self.warehouse.spark
        last_batch_id = self.warehouse.snapshot().batch_id
        if last_batch_id is not None and batch_id < last_batch_id:
            raise RuntimeError(
                f"the saved progress in {self.warehouse.folder} is older than its tables"
            )
        # Materialize the batch to update Spark's state exactly once. Replayed batches need this too.
        path = scratch_folder(spark, "batch")
        batch_df.write.parquet(path)
        if batch_id != last_batch_id:
            with self.warehouse.transaction(batch_id) as txn:
                process_batch(spark.read.schema(batch_df.schema).parquet(path), txn)


def aggregate_state_by_key(
    stream: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Compute running aggregates for each key in a batch, with `is_new` marking keys seen for the first time.

    Partial aggregation combines a hot key's rows before the shuffle, which neither `dropDuplicates` nor a stateful
    function does. `agg_exprs` may reference `batch_time`, which identifies the micro-batch.
    """
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(is_new, *agg_exprs)
    )

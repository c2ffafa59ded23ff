"""Exact deduplication with stateful Structured Streaming, without running Python on the executors.

Documents arrive as Parquet files. Spark's RocksDB state store keeps one entry per digest, with no expiry: the id,
file and row of the first document with that digest. A later document with the same digest is a candidate duplicate.
Both texts are then read back from their files and compared in full, so a hash collision never drops a document.
Neither the state nor the shuffles by digest carry text, and a batch reads only the files its candidates refer to.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    current_timestamp,
    isnull,
    lit,
    regexp_replace,
    replace,
    sha2,
    struct,
    unhex,
    url_decode,
)
from pyspark.sql.streaming import DataStreamWriter

from sitelink import storage
from sitelink.llm.prefilter import split_by_presence
from sitelink.operators.scratch import (
    materialize,
    scratch_folder,
    scratch_scope,
    tidily,
)
from sitelink.session import overridden

STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    # Otherwise every partition preallocates megabytes of disk, regardless of its state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_LOCATOR_COLUMNS = ["row", "file"]
_DOCUMENT_SCHEMA = "doc_id long, text string"
_ARRIVAL_SCHEMA = "doc_id long, digest binary, file string, row long"
_DECISION_SCHEMA = (
    f"{_ARRIVAL_SCHEMA}, first_id long, is_copy boolean, colliding_text string"
)


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space. Null is treated as an empty string."""
    return regexp_replace(coalesce(text, lit("")), r"\s{2,}|[\x09-\x0D]", " ")


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the text."""
    return unhex(sha2(text, 256))


class DuplicateLedger:
    """Tracks duplicate documents in `source`, a Parquet file or an append-only folder of Parquet files.

    The files must have a long `doc_id` and a `text` column, and must be immutable. State and decisions are stored in
    `folder`, which all executors must share; a new ledger on the same folder resumes from the last checkpoint.

    Every row counts as a document, even if its id is null or duplicated. Null and empty texts are treated as equal.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        digest: Callable[[Column], Column] = sha256,
    ) -> None:
        self.spark = spark
        self.source = source
        self.folder = folder
        self.digest = digest

    def catch_up(self, files_per_batch: int = 100_000) -> "DuplicateLedger":
        """Process all documents that have arrived since the last call."""
        # The file stream source accepts a single file only as a glob pattern.
        pattern = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.source.rstrip("/")) + "{}"
        docs = (
            self.spark.readStream.schema(_DOCUMENT_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(pattern)
        )
        digest = self.digest(normalise_whitespace(col("text"))).cast("binary")
        hashed = _with_row_locator(docs).select(
            "doc_id", digest.alias("digest"), "file", "row"
        )
        self._drain(
            hashed.writeStream.format("parquet").option("path", self._path("arrivals")),
            "digesting",
        )

        arrivals = self.spark.readStream.schema(_ARRIVAL_SCHEMA).parquet(
            self._path("arrivals")
        )
        # Order by batch timestamp first, so that a digest's state entry never changes once written.
        entry = struct(
            "seen_at", isnull("doc_id").alias("no_id"), "doc_id", "file", "row"
        )
        state = (
            arrivals.withColumn("seen_at", current_timestamp())
            .groupBy("digest")
            .agg(F.min(entry).alias("first"))
        )
        combined = arrivals.unionByName(state, allowMissingColumns=True)
        with overridden(self.spark, STATE_STORE_CONFIG):
            self._drain(
                combined.writeStream.outputMode("update").foreachBatch(self._decide),
                "state",
            )
        # Write an empty batch so that the decisions can be read before any data has arrived.
        self.spark.range(0).toDF("doc_id").write.mode("ignore").parquet(
            self._batch_path(-1)
        )
        return self

    def decisions(self) -> DataFrame:
        """Return the stream's append-only output: one row per document, partitioned by `batch`.

        `first_id` is the first document with the same `digest`, and `is_copy` marks later ones whose full text matches.
        """
        return self.spark.read.schema(f"{_DECISION_SCHEMA}, batch long").parquet(
            self._path("decisions")
        )

    def groups(self) -> DataFrame:
        """Return each processed document with its duplicate group's minimum id (`keep_id`) and size (`group_size`).

        Exactly one row per group is marked `kept`. Null ids sort last, and ties are broken by file and row.
        """
        sort_key = struct(isnull("doc_id").alias("no_id"), "doc_id", "file", "row")
        group_keys = ["digest", "colliding_text"]
        decisions = self.decisions().withColumn(
            "colliding_text", array("colliding_text")
        )
        totals = decisions.groupBy(*group_keys).agg(
            F.min(sort_key).alias("keeper"), count("*").alias("group_size")
        )
        canonical = coalesce("keeper", sort_key)
        return decisions.join(
            materialize(totals.filter("group_size > 1")), group_keys, "left"
        ).select(
            "doc_id",
            canonical.doc_id.alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            (canonical == sort_key).alias("kept"),
            "digest",
            "file",
            "row",
        )

    def _decide(self, batch: DataFrame, batch_id: int) -> None:
        """Verify a micro-batch's candidate duplicates against the first-seen texts. A replay overwrites its output."""
        with scratch_scope(), overridden(
            batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            rows = materialize(batch)
            state = rows.filter("first is not null").select("digest", "first")
            is_hit = (col("file") != col("first.file")) | (
                col("row") != col("first.row")
            )
            arrivals = (
                rows.filter("first is null")
                .drop("first")
                .join(state, "digest")
                .withColumn("is_hit", is_hit)
            )
            arrivals = materialize(arrivals)

            candidates = arrivals.filter("is_hit")
            originals = candidates.select(
                "digest", "first.file", "first.row", lit(False).alias("is_hit")
            ).distinct()
            texts = _texts_at(candidates.select(originals.columns).union(originals))
            original_texts = texts.filter("not is_hit").select(
                "digest", col("text").alias("first_text")
            )
            collisions = (
                texts.filter("is_hit")
                .join(original_texts, "digest")
                .filter("text != first_text")
            )
            decisions = arrivals.join(
                collisions.select("file", "row", "text"), _LOCATOR_COLUMNS, "left"
            ).selectExpr(
                "doc_id",
                "digest",
                "file",
                "row",
                "first.doc_id as first_id",
                "is_hit and text is null as is_copy",
                "text as colliding_text",
            )
            decisions.write.mode("overwrite").parquet(self._batch_path(batch_id))

    def _drain(self, writer: DataStreamWriter, checkpoint: str) -> None:
        query = (
            writer.option("checkpointLocation", self._path(checkpoint))
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _path(self, name: str) -> str:
        return storage.join(self.folder, name)

    def _batch_path(self, batch_id: int) -> str:
        return self._path(f"decisions/batch={batch_id}")


@tidily
def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs` with a `DuplicateLedger`, preserving all columns.

    The rows are first staged in the shared scratch folder, because the stream needs files to read and refer back to.
    """
    spark = docs.sparkSession
    staging_path = scratch_folder(spark, "documents")
    prepared = docs.select(
        col("doc_id").cast("long"),
        "text",
        struct("*").dropFields("text").alias("others"),
    )
    prepared.write.parquet(staging_path)
    groups = (
        DuplicateLedger(spark, staging_path, scratch_folder(spark, "ledger"))
        .catch_up()
        .groups()
    )
    duplicates = materialize(groups.filter("not kept").select("file", "row"))
    staged = _with_row_locator(spark.read.schema(prepared.schema).parquet(staging_path))
    candidates, unmatched = split_by_presence(staged, duplicates, _LOCATOR_COLUMNS)
    deduped = unmatched.unionByName(
        candidates.join(duplicates, _LOCATOR_COLUMNS, "left_anti")
    )
    return deduped.select(
        *(
            (deduped.text if name == "text" else deduped.others[name]).alias(name)
            for name in docs.columns
        )
    )


def _with_row_locator(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"file": col("_metadata.file_path"), "row": col("_metadata.row_index")}
    )


def _texts_at(places: DataFrame) -> DataFrame:
    """Add the normalised text for each (`file`, `row`) locator, reading only the referenced files."""
    places = materialize(places)
    decoded_path = url_decode(replace("file", lit("+"), lit("%2B")))
    patterns = (
        places.select("file")
        .distinct()
        .select(regexp_replace(decoded_path, r"[\\*?\[\]{}]", r"\\$0"))
    )
    files = [file for (file,) in patterns.collect()]
    if not files:
        return places.withColumn("text", lit(""))
    docs = _with_row_locator(
        places.sparkSession.read.schema(_DOCUMENT_SCHEMA).parquet(*files)
    )
    matched = split_by_presence(docs, places, _LOCATOR_COLUMNS)[0].join(
        places, _LOCATOR_COLUMNS
    )
    return materialize(
        matched.select(*places.columns, normalise_whitespace(col("text")).alias("text"))
    )

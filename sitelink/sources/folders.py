"""Helpers for listing folders, writing table rows as files, and overwriting Parquet datasets."""

import io
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit, regexp_replace, substr, when

from sitelink import storage
from sitelink.functions.urls import flat_name, last_segment, join_url
from sitelink.operators.rows import repartition_evenly
from sitelink.operators.scratch import materialize
from sitelink.operators.sizing import fits_broadcast
from sitelink.session import qualify_path
from sitelink.sources.batches import map_rows

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

_SPARK_OUTPUT_PATTERN = re.compile(
    r"\.?(part-|_SUCCESS|_temporary|spark-staging-)|\w+="
)


@dataclass(frozen=True)
class WriteResult:
    """A written table read back from storage, with the row count observed during the write."""

    rows: DataFrame
    n_rows: int


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the non-empty files under a folder as `file_name` (relative path), `location` and `n_bytes`."""
    return to_file_listing(
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(folder),
        folder,
    )


def to_file_listing(binary_files: DataFrame, folder: str) -> DataFrame:
    """Convert a batch or streaming binaryFile DataFrame to the `list_files` schema without opening any file."""
    root = (
        storage.get_path_component(
            qualify_path(binary_files.sparkSession, folder)
        ).rstrip("/")
        + "/"
    )
    # For a glob pattern, the root is the last directory before the first wildcard.
    root = re.match(r"[^*?\[{]*/", root)[0]
    path = regexp_replace("path", "^[^:/]+:(//[^/]*)?", "")
    return binary_files.select(
        when(path.startswith(root), substr(path, lit(len(root) + 1)))
        .otherwise(last_segment(path))
        .alias("file_name"),
        col("path").alias("location"),
        col("length").alias("n_bytes"),
    )


def unpack_files(files: DataFrame, content_col: str, folder: str) -> DataFrame:
    """Write each row's `content_col` to a file in `folder` named after its `file_name`, and list the files."""
    folder = qualify_path(files.sparkSession, folder)
    storage.make_folder(folder)
    return write_files(
        files.withColumn("location", join_url(folder, flat_name("file_name"))),
        content_col,
    )


def write_files(files: DataFrame, content_col: str) -> DataFrame:
    """Write each row's `content_col` to its `location`, and return a listing with the `list_files` schema."""
    contents_df = files.select("file_name", "location", col(content_col).cast("binary"))
    return materialize(
        map_rows(
            contents_df,
            _write_partition_files,
            "file_name string, location string, n_bytes bigint",
        )
    )


def distribute_file_sources(files: DataFrame) -> DataFrame:
    """Distribute files across partitions as `file_name` and a `source` to pass to `open_source`.

    The input may be a listing with a `location` or a table with `file_bytes`. File contents are shuffled
    only if the table is small; a large table already has many partitions.
    """
    if "location" in files.columns:
        return repartition_evenly(files.selectExpr("file_name", "location as source"))
    contents_df = files.selectExpr("file_name", "file_bytes as source")
    return (
        repartition_evenly(contents_df) if fits_broadcast(contents_df) else contents_df
    )


def open_source(source: str | bytes) -> pa.NativeFile:
    """Open a file from a path or from in-memory bytes."""
    return (
        storage.open_file(source)
        if isinstance(source, str)
        else pa.BufferReader(source)
    )


def input_paths(*dfs: DataFrame) -> list[str]:
    """Return the input file paths of the given DataFrames."""
    return [unquote(uri) for df in dfs for uri in df.inputFiles()]


def require_no_overlap(spark: SparkSession, output: str, inputs: Iterable[str]) -> None:
    """Raise ValueError if an input path is inside `output`, where the write could destroy it."""
    folder = storage.canonicalize_path(qualify_path(spark, output))
    for path in inputs:
        if storage.canonicalize_path(qualify_path(spark, path)).startswith(folder):
            raise ValueError(f"the output folder {output} contains the input {path}")


def require_replaceable(folder: str, df: DataFrame) -> None:
    """Raise ValueError if the folder contains an input of `df` or anything other than previous Spark output."""
    require_no_overlap(df.sparkSession, folder, input_paths(df))
    for name in storage.list_names(qualify_path(df.sparkSession, folder)):
        if not _SPARK_OUTPUT_PATTERN.match(name):
            raise ValueError(
                f"the output folder {folder} holds {name}, which is not part of a dataset"
            )


def overwrite_parquet(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> WriteResult:
    """Overwrite a Parquet dataset. Raise ValueError if the folder contains an input or unrelated files."""
    require_replaceable(folder, df)
    observation = Observation()
    observed_df = df.observe(observation, count("*").alias("n_rows"))
    observed_df.write.mode("overwrite").partitionBy(*partition_by).parquet(folder)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(folder)
    return WriteResult(
        stored_df.select(*df.columns) if partition_by else stored_df,
        observation.get["n_rows"],
    )


def _write_partition_files(files: Iterator[tuple]) -> Iterator[tuple]:
    for file_name, location, content in files:
        yield file_name, location, storage.write_atomically(
            location, io.BytesIO(content)
        )

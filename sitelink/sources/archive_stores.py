"""Storage backends for fetching crawl archives."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from sitelink.operators.rows import repartition_evenly
from sitelink.operators.scratch import materialize
from sitelink.session import qualify_path
from sitelink.sources.batches import map_rows
from sitelink.sources.downloads import NOT_FOUND, RetryPolicy, download
from sitelink.sources.folders import input_paths, write_files


class ArchiveStore(Protocol):
    """A store of archives, keyed by their file names in the crawl index."""

    base_url: str

    def copy(self, manifest: DataFrame) -> DataFrame:
        """Copy each unique `file_name` to its `location`, adding `n_bytes` on success or `error` on failure."""

    def input_paths(self) -> list[str]:
        """Return the paths the store reads, which must not be inside any output folder."""


@dataclass(frozen=True)
class RemoteArchives:
    """Archives under an HTTP(S) URL or in a folder on any supported file system."""

    base_url: str
    patience: RetryPolicy = RetryPolicy()

    def copy(self, manifest: DataFrame) -> DataFrame:
        """Download the files in parallel."""
        fetch = partial(
            download,
            qualify_path(manifest.sparkSession, self.base_url),
            patience=self.patience,
        )

        def download_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            return (
                (file_name, location, *fetch(file_name, location))
                for file_name, location in rows
            )

        files = repartition_evenly(manifest.select("file_name", "location"))
        return materialize(
            map_rows(
                files,
                download_partition,
                "file_name string, location string, n_bytes bigint, error string",
            )
        )

    def input_paths(self) -> list[str]:
        """Return the base folder or URL."""
        return [self.base_url]


@dataclass(frozen=True)
class PackedArchives:
    """A mirror of the archives under `base_url`, stored as a table of `file_name` and `file_bytes`."""

    base_url: str
    files: DataFrame

    def copy(self, manifest: DataFrame) -> DataFrame:
        """Write the archives listed in `manifest` to files."""
        manifest = manifest.select("file_name", "location")
        written = write_files(self.files.join(manifest, "file_name"), "file_bytes")
        results = manifest.join(written.drop("location"), "file_name", "left")
        return results.withColumn("error", when(col("n_bytes").isNull(), NOT_FOUND))

    def input_paths(self) -> list[str]:
        """Return the paths of the table's data files."""
        return input_paths(self.files)

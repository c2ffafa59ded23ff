"""Fetch the archives listed in the crawl index into the user's storage and build a manifest."""

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    when,
)
from pyspark.sql.types import StringType

from sitelink import storage
from sitelink.functions.urls import flat_name, last_segment, join_url
from sitelink.operators.joins import lookup
from sitelink.operators.rows import top_per_key, union_all
from sitelink.operators.scratch import materialize
from sitelink.session import qualify_path
from sitelink.sources.archive_stores import ArchiveStore
from sitelink.sources.crawl_index import DOMAIN, domain_entries

Layout = Callable[[DataFrame], DataFrame]

_INVALID_PATH_PATTERN = r"/\.{0,2}(/|\z)|[^/]{256}|\x00"


def archive_path(file_name: Column | str) -> Column:
    """Build an archive's path from its basename, relative to the output folder."""
    return join_url("archives", last_segment(file_name))


def short_paths(files: DataFrame) -> DataFrame:
    """Add a `path` column built from each file's basename, or from its full name if basenames collide.

    Names that are invalid paths or would allow path traversal are encoded as in `lasting_paths`.
    """
    paths = files.withColumn("path", archive_path("file_name"))
    collision_flags = paths.groupBy("path").agg(
        (F.min("file_name") != F.max("file_name")).alias("is_shared")
    )
    path = when(col("is_shared"), join_url("archives", "file_name")).otherwise(
        col("path")
    )
    safe_path = when(~path.rlike(_INVALID_PATH_PATTERN), path).otherwise(
        join_url("archives", flat_name("file_name"))
    )
    return (
        lookup(paths, collision_flags, "path")
        .withColumn("path", safe_path)
        .drop("is_shared")
    )


def lasting_paths(files: DataFrame) -> DataFrame:
    """Add a stable `path` column built from the encoded full name, independent of the other files in a run."""
    return files.withColumn("path", join_url("archives", flat_name("file_name")))


def filter_archived_entries(index_lines: DataFrame, domain: str = DOMAIN) -> DataFrame:
    """Return the domain's index entries that reference an archive file."""
    return domain_entries(index_lines, domain).filter("file_name != ''")


def limit_entries_per_crawl(entries: DataFrame, n: int = 50) -> DataFrame:
    """Return the first `n` entries per crawl in URL order, with their `position`. Intended for trial runs."""
    return top_per_key(
        entries, ["crawl"], ["url", "file_name", "line_id"], n, "position"
    )


def fetch_archives_with_manifest(
    entries: DataFrame,
    store: ArchiveStore,
    output_dir: str,
    local_files: DataFrame | None = None,
    layout: Layout = short_paths,
) -> DataFrame:
    """Copy each referenced archive to `output_dir` once, and return a manifest that also includes `local_files`.

    A failed copy is recorded in the `error` column and doesn't stop the others. An archive that is both indexed
    and local is listed under both origins.
    """
    dfs = [
        entries.groupBy("file_name").agg(
            count("*").alias("n_entries"), lit("index").alias("origin")
        )
    ]
    if local_files is not None:
        dfs.append(
            local_files.withColumns({"origin": lit("local"), "n_entries": lit(0)})
        )
    archives = materialize(layout(union_all(dfs)))
    location = join_url(qualify_path(entries.sparkSession, output_dir), "path").alias(
        "location"
    )
    to_fetch = archives.filter("origin = 'index'").select(
        "file_name", "origin", "path", "n_entries", location
    )
    fetched = to_fetch.join(store.copy(to_fetch).drop("location"), "file_name")
    dfs = [
        fetched.withColumn("url", join_url(store.base_url, "file_name")),
        archives.filter("origin = 'local'"),
    ]
    return union_all(dfs).select(
        "file_name",
        "origin",
        "url",
        "path",
        "n_entries",
        col("error").isNull().alias("available"),
        "n_bytes",
        "location",
        "error",
    )


def get_readable_archives(manifest: DataFrame) -> DataFrame:
    """Return the manifest's available archives, deduplicated.

    A local file duplicates an indexed archive if it has the same name, or the same basename, size and content.
    Only candidate duplicates are read and hashed.
    """
    join_keys = ["segment", "n_bytes"]
    available = manifest.filter("available").withColumn(
        "segment", last_segment("file_name")
    )
    needs_digest = expr(
        "min(origin) != max(origin) and min(file_name) != max(file_name) as in_doubt"
    )
    files = lookup(
        available, available.groupBy(*join_keys).agg(needs_digest), join_keys
    )
    digest = _compute_file_digests(when(col("in_doubt"), col("location")))
    files = materialize(
        files.withColumn("identity", coalesce(concat("segment", digest), "file_name"))
    )
    indexed = files.filter("origin = 'index'")
    local = files.filter("origin = 'local'")
    return indexed.unionByName(local.join(indexed, "identity", "left_anti")).select(
        "file_name", "location", "n_bytes"
    )


@arrow_udf(StringType())
def _compute_file_digests(locations: pa.Array) -> pa.Array:
    def hash_file(location: str) -> str:
        with storage.open_file(location) as file:
            return hashlib.file_digest(file, "sha256").hexdigest()

    return pa.array(
        [location and hash_file(location) for location in locations.to_pylist()],
        pa.string(),
    )

"""Materialize intermediate DataFrames in the cluster's shared folder.

Materializing a result truncates its lineage, lets it survive executor loss, and gives downstream steps accurate
size statistics and column pruning.
"""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial, wraps
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from sitelink import storage
from sitelink.session import run_concurrently, is_single_machine, qualify_path

_made_in_scope: ContextVar[list[storage.UniqueFolder] | None] = ContextVar(
    "made_in_scope", default=None
)
_materialized_folders: WeakKeyDictionary[DataFrame, storage.UniqueFolder] = (
    WeakKeyDictionary()
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a single-machine session may leave it unset."""
    if folder := spark.conf.get("spark.checkpoint.dir", None):
        return qualify_path(spark, folder)
    if folder := spark.sparkContext.getCheckpointDir():
        return folder
    if not is_single_machine(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_process_temp_folder()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a new, unique path under the shared folder."""
    return _new_folder(spark, label).path


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to a scratch folder as Parquet and return a DataFrame that reads it back."""
    folder = _new_folder(rows.sparkSession, "step")
    # Dictionary encoding slows the write and would make Spark greatly underestimate the size of a skewed table.
    rows.write.option("parquet.enable.dictionary", False).parquet(
        folder.path, compression=compression
    )
    materialized = rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    _materialized_folders[materialized] = folder
    return materialized


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(*(partial(materialize, df) for df in dfs))


def discard(*dfs: DataFrame) -> None:
    """Delete the files behind `materialize` results, which must no longer be in use. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _materialized_folders.pop(df, None):
            folder.remove()


def tidily(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to clean up its scratch folders, except those that the returned DataFrame reads."""

    @wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_scope_folders = _made_in_scope.get()
        with scratch_scope():
            result = build(*args, **kwargs)
            input_path_parts = {
                part for path in result.inputFiles() for part in path.split("/")
            }
            scope_folders = _made_in_scope.get()
            if outer_scope_folders is not None:
                outer_scope_folders.extend(
                    folder
                    for folder in scope_folders
                    if folder.name in input_path_parts
                )
            scope_folders[:] = [
                folder
                for folder in scope_folders
                if folder.name not in input_path_parts
            ]
        return result

    return wrapper


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in a block on exit. Results must be written elsewhere before then."""
    scope_folders: list[storage.UniqueFolder] = []
    token = _made_in_scope.set(scope_folders)
    try:
        yield
    finally:
        _made_in_scope.reset(token)
        for folder in scope_folders:
            folder.remove()


def _new_folder(spark: SparkSession, label: str) -> storage.UniqueFolder:
    folder = storage.UniqueFolder(shared_folder(spark), label)
    if (scope_folders := _made_in_scope.get()) is not None:
        scope_folders.append(folder)
    return folder


@cache
def _get_process_temp_folder() -> str:
    """Return a per-process temp folder that is deleted when the process exits."""
    folder = tempfile.mkdtemp(prefix="sitelink-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file:{folder}"

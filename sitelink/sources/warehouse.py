"""Parquet tables with atomic multi-table commits.

Every write goes to a new folder. A versioned commit file, written last, lists each table's folders. Output from a
run that stopped before committing is unreferenced and never read. Nothing is overwritten or deleted, so readers of
older snapshots keep working. Only one writer at a time is supported.
"""

import io
import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from sitelink import storage
from sitelink.session import qualify_path
from sitelink.sources.catalog import declare_source
from sitelink.sources.folders import WriteResult, overwrite_parquet


@dataclass
class _Table:
    schema: str
    parts: list[str]


class Snapshot:
    """The tables of a warehouse as of one commit."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = qualify_path(spark, folder)
        commits = [
            name
            for name in storage.list_names(self._path("_commits"))
            if name.endswith(".json")
        ]
        state = {"version": 0, "batch_id": None, "tables": {}}
        if commits:
            with storage.open_file(self._path("_commits", commits[-1])) as file:
                state = json.loads(file.read())
        self.version: int = state["version"]
        self.batch_id: int | None = state["batch_id"]
        self._tables = {
            name: _Table(**table) for name, table in state["tables"].items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table. If it doesn't exist and `schema` is given, return an empty DataFrame."""
        if schema and name not in self:
            return self._spark.createDataFrame([], schema).limit(0)
        table = self._tables[name]
        return self._spark.read.schema(table.schema).parquet(
            *map(self._path, table.parts)
        )

    def declare(self, name: str, database: str) -> None:
        """Register this version of a table in the catalog as `database.name`. It must be stored in a single folder."""
        table = self._tables[name]
        if len(table.parts) != 1:
            raise ValueError(
                f"{name} is spread over several folders; replace it with its own rows first"
            )
        declare_source(
            self._spark, f"{database}.{name}", self._path(table.parts[0]), table.schema
        )

    def _path(self, *parts: str) -> str:
        return storage.join(self._folder, *parts)


class Transaction(Snapshot):
    """A set of changes written immediately but published only on `commit`. A transaction reads its own writes."""

    def replace(self, name: str, df: DataFrame) -> WriteResult:
        """Replace a table's contents with `df`."""
        part, result = self._write(name, df)
        self._tables[name] = _Table(result.rows.schema.toDDL(), [part])
        return result

    def append(self, name: str, df: DataFrame) -> WriteResult:
        """Append `df` to a table, creating the table if it doesn't exist."""
        if name not in self:
            return self.replace(name, df)
        part, result = self._write(name, df)
        self._tables[name].parts.append(part)
        return result

    def keep_published(self, name: str) -> None:
        """Roll back this transaction's changes to one table."""
        committed_tables = Snapshot(self._spark, self._folder)._tables
        self._tables.pop(name)
        if name in committed_tables:
            self._tables[name] = committed_tables[name]

    def commit(self, batch_id: int | None = None) -> None:
        """Publish all changes atomically. Streaming jobs pass `batch_id` so that replayed batches can be detected."""
        path = self._path("_commits", f"{self.version + 1:012d}.json")
        if storage.file_size(path) is not None:
            raise RuntimeError(
                f"another job has written to {self._folder} since this one began"
            )
        state = {
            "version": self.version + 1,
            "batch_id": self.batch_id if batch_id is None else batch_id,
            "tables": {name: asdict(table) for name, table in self._tables.items()},
        }
        storage.write_atomically(path, io.BytesIO(json.dumps(state, indent=1).encode()))

    def _write(self, name: str, df: DataFrame) -> tuple[str, WriteResult]:
        part = storage.UniqueFolder(name, f"v{self.version + 1}").path
        return part, overwrite_parquet(df, self._path(part))


@dataclass(frozen=True)
class Warehouse:
    """A collection of versioned tables under one root folder."""

    spark: SparkSession
    folder: str

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit, isolated from later commits."""
        return Snapshot(self.spark, self.folder)

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table as of the latest commit. If it doesn't exist and `schema` is given, the result is empty."""
        return self.snapshot().read(name, schema)

    @contextmanager
    def transaction(self, batch_id: int | None = None) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits without an exception."""
        transaction = Transaction(self.spark, self.folder)
        yield transaction
        transaction.commit(batch_id)

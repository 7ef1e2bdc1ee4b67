"""Versioned tables stored as immutable Parquet folders.

Overwriting a Parquet folder deletes the old rows before the new ones exist, so a failed job would
lose the table. Instead, every write goes to a new folder and is committed by a small version file
listing the table's folders. Updates are copy-on-write at table or partition level, so a read is
always a plain scan. Each table supports only one writer at a time.
"""

from __future__ import annotations

import operator
import posixpath
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timbreline import schemas
from timbreline.sources import files
from timbreline.sources.lists import create_small_dataframe
from timbreline.sources.parquet import WriteResult, read_parquet, write_parquet
from timbreline.sources.scratch import make_scratch_folder
from timbreline.sources.snapshot import Snapshot

# Only a stream's latest micro-batch is ever replayed, so a table only needs to retain a few labels.
_MAX_RETAINED_LABELS = 16

_PARTITION = "partition"

WriteAudit = Callable[[WriteResult], None]


class KeyViolationError(ValueError):
    """Raised when a write would store a null or duplicate key."""


@dataclass(frozen=True)
class TablePart:
    """One data folder of a table. Only ``swap`` writes to named partitions."""

    folder: str
    count: int | None = None
    partition: str | None = None


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    generation: int = 0
    parts: list[TablePart] = field(default_factory=list)
    labels: list[str] = field(default_factory=list)


class StoredTable:
    """A versioned table under a store's root folder.

    A write's optional ``label`` is an idempotency key. Repeating a write with the same label is a no-op
    that returns None, so streaming micro-batches can be replayed safely.

    Unless ``keep_superseded`` is set, a write deletes the folders it supersedes if this process created
    them. Folders from previous runs are never deleted, but ``unused_folders`` lists them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        table: schemas.Table,
        keep_superseded: bool = False,
    ) -> None:
        self.spark = spark
        self.table = table
        self.keep_superseded = keep_superseded
        self.folder = posixpath.join(root, table.name)
        self._versions = f"{self.folder}/_versions"

    def version(self) -> int:
        """Return the number of committed writes, or 0 if the table does not exist."""
        version_files = files.names(self.spark, self._versions, "*.json")
        return int(version_files[-1].removesuffix(".json")) if version_files else 0

    def generation(self) -> int:
        """Return the number of times the table has been truncated or fully overwritten."""
        return self._current().generation

    def parts(self) -> list[TablePart]:
        """Return the data folders in the current version, oldest first."""
        return self._current().parts

    def unused_folders(self) -> list[str]:
        """List data folders not referenced by the current version. May include those of an in-progress write."""
        referenced, candidates = {part.folder for part in self.parts()}, []
        referenced_parents = set(map(posixpath.dirname, referenced))
        for name in files.names(self.spark, self.folder, "[0-9a-f]*"):
            candidates += (
                [part.folder for part in self._partitions_in(name)]
                if name in referenced_parents
                else [name]
            )
        return [self._path(folder) for folder in candidates if folder not in referenced]

    def read(
        self,
        partitions: Collection[str | None] | None = None,
        partition_as: str | None = None,
    ) -> DataFrame:
        """Read the current version, optionally pruned to ``partitions``. A None entry selects unpartitioned rows.

        ``partition_as`` adds a column with the name of each row's partition.
        """
        current = self._current()
        if not current.number:
            raise FileNotFoundError(f"table {self.folder} has not been created")
        selected_parts = [
            part
            for part in current.parts
            if partitions is None or part.partition in partitions
        ]
        if paths := [
            self._path(part.folder) for part in selected_parts if part.count != 0
        ]:
            rows = read_parquet(self.spark, self.table.schema, *paths)
            file_path = F.col("_metadata.file_path")
        else:
            rows = create_small_dataframe(self.spark, [], self.table.schema).limit(0)
            file_path = F.lit("")
        if partition_as:
            return rows.withColumn(
                partition_as,
                F.regexp_extract(file_path, f"/{_PARTITION}=([^/]+)/[^/]+$", 1),
            )
        return rows

    def create(self, initial_rows: str | None = None) -> None:
        """Create the table if it does not exist, either empty or referencing existing Parquet files in place."""
        if not self.version():
            self._publish(
                _TableVersion(),
                (
                    [TablePart(files.qualify_path(self.spark, initial_rows))]
                    if initial_rows
                    else []
                ),
            )

    def clear(self) -> None:
        """Truncate the table. It remains readable with the same schema."""
        current = self._current()
        self._publish(replace(current, generation=current.generation + 1), [])

    def replace(
        self, rows: DataFrame, label: str | None = None, audit: WriteAudit | None = None
    ) -> WriteResult | None:
        """Overwrite the table with ``rows``. ``audit`` runs before the commit and can abort it by raising."""
        return self._write(rows, keep_stored=False, label=label, audit=audit)

    def append(self, rows: DataFrame, label: str | None = None) -> WriteResult | None:
        """Append rows without key validation. The caller must ensure the keys are new."""
        return self._write(rows, keep_stored=True, label=label)

    def insert(self, rows: DataFrame) -> WriteResult:
        """Insert rows atomically. For unique-key tables, fail if any key is null, duplicated or already stored."""
        return self._write(
            rows,
            keep_stored=True,
            audit=self._check_keys if self.table.unique else None,
        )

    def upsert(self, rows: DataFrame, label: str | None = None) -> None:
        """Upsert ``rows`` by key. This rewrites the whole table, so it is best suited to small tables."""
        self.create()
        unchanged_rows = self.read().join(rows, list(self.table.key), "left_anti")
        self.replace(unchanged_rows.unionByName(self._conform(rows)), label)

    def swap(
        self,
        partitions_to_drop: Collection[str | None],
        rows: DataFrame,
        partition: Column,
        label: str | None = None,
    ) -> None:
        """Atomically drop the given partitions and append ``rows``, partitioned by ``partition``. Other data is kept.

        Partition names must be non-empty and contain only letters, digits and hyphens.
        """
        current = self._current()
        if label in current.labels:
            return
        with self._new_folder() as folder:
            self._conform(rows, partition.alias(_PARTITION)).write.partitionBy(
                _PARTITION
            ).parquet(folder)
        retained_parts = [
            part for part in current.parts if part.partition not in partitions_to_drop
        ]
        self._publish(
            current,
            retained_parts + self._partitions_in(posixpath.basename(folder)),
            label,
        )

    def _write(
        self,
        rows: DataFrame,
        keep_stored: bool,
        label: str | None = None,
        audit: WriteAudit | None = None,
    ) -> WriteResult | None:
        current = self._current()
        if label in current.labels:
            return None
        with self._new_folder() as folder:
            result = write_parquet(self._conform(rows), folder)
            if audit:
                audit(result)
        part = TablePart(result.name, result.count)
        if keep_stored:
            self._publish(current, [*current.parts, part], label)
        else:
            self._publish(
                replace(current, generation=current.generation + 1), [part], label
            )
        return result

    @contextmanager
    def _new_folder(self) -> Iterator[str]:
        folder = files.new_folder_path(self.folder)
        try:
            yield folder
        except Exception:
            files.remove_if_owned(self.spark, folder)
            raise

    def _partitions_in(self, name: str) -> list[TablePart]:
        partition_folders = files.names(self.spark, self._path(name), f"{_PARTITION}=*")
        return [
            TablePart(f"{name}/{folder}", partition=folder.partition("=")[2])
            for folder in partition_folders
        ]

    def _conform(self, rows: DataFrame, *extra_columns: Column) -> DataFrame:
        expressions = {
            **self.table.defaults,
            **{name: f"`{name}`" for name in rows.columns},
        }
        casts = [
            F.expr(
                f"CAST({expressions.get(column.name, 'NULL')} AS {column.dataType.simpleString()}) AS {column.name}"
            )
            for column in self.table.schema
        ]
        return rows.select(*casts, *extra_columns)

    def _check_keys(self, result: WriteResult) -> None:
        key_columns = self.table.key
        key_counts = (
            result.rows.select(*key_columns)
            .unionByName(self.read().select(*key_columns))
            .groupBy(*key_columns)
            .count()
        )
        is_violation = reduce(
            operator.or_, map(F.isnull, key_columns), F.col("count") > 1
        )
        violation = key_counts.filter(is_violation).select(*key_columns).first()
        if violation is not None:
            raise KeyViolationError(
                f"null or repeated key in {self.table.name}: {violation.asDict()}"
            )

    def _current(self) -> _TableVersion:
        version = self.version()
        if not version:
            return _TableVersion()
        manifest = files.read_json(self.spark, self._version_file(version))
        if any(entry.get("overrides") for entry in manifest["parts"]):
            raise ValueError(
                f"{self.folder} holds unmerged changes of timbreline 0.1; export it with that version"
            )
        parts = [
            TablePart(entry["folder"], entry["count"], entry.get("partition"))
            for entry in manifest["parts"]
        ]
        return _TableVersion(
            version, manifest.get("generation", 0), parts, manifest.get("labels", [])
        )

    def _publish(
        self, base: _TableVersion, parts: list[TablePart], label: str | None = None
    ) -> None:
        labels = [*base.labels, label][-_MAX_RETAINED_LABELS:] if label else base.labels
        version = replace(base, number=base.number + 1, parts=parts, labels=labels)
        files.write_json(
            self.spark, self._version_file(version.number), asdict(version)
        )
        if self.keep_superseded:
            return
        files.remove_if_owned(self.spark, self._version_file(base.number))
        referenced_parents = {posixpath.dirname(part.folder) for part in parts}
        for part in set(base.parts) - set(parts):
            parent = posixpath.dirname(part.folder)
            is_parent_unused = (
                part.partition is not None and parent not in referenced_parents
            )
            files.remove_if_owned(
                self.spark, self._path(parent if is_parent_unused else part.folder)
            )

    def _version_file(self, version: int) -> str:
        return f"{self._versions}/{version:010d}.json"

    def _path(self, folder: str) -> str:
        """Resolve a folder to its full path. The table's own folders use relative paths so a store can be moved."""
        return folder if ":" in folder else f"{self.folder}/{folder}"


class Store:
    """The tables maintained by jobs, under one root folder.

    Progress counters are 64-bit by default, as unsampled harvests require. With ``wide_counters=False``
    they are 32-bit, matching snapshots. A 32-bit store can be reopened as 64-bit, but not vice versa.
    Set ``keep_superseded`` if tables are read while they are being overwritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        wide_counters: bool = True,
        keep_superseded: bool = False,
    ) -> None:
        self.spark = spark
        self.root = root
        self.keep_superseded = keep_superseded
        self.instruments = self.table(schemas.INSTRUMENTS)
        self.staging = self.table(schemas.STAGING)
        self.progress = self.table(
            schemas.WIDE_PROGRESS if wide_counters else schemas.PROGRESS
        )
        self.trends = self.table(schemas.TRENDS)
        self.core_tables = (self.instruments, self.staging, self.progress, self.trends)

    @classmethod
    def working_copy(
        cls, snapshot: Snapshot, *tables: schemas.Table, wide_counters: bool = False
    ) -> Store:
        """Create a scratch store, seeding the given tables with the snapshot's rows and column types."""
        store = cls(
            snapshot.spark, make_scratch_folder(snapshot.spark, "store"), wide_counters
        )
        for table in tables:
            snapshot.check(table)
            store.table(table).create(initial_rows=snapshot.path(table))
        return store

    def table(self, table: schemas.Table) -> StoredTable:
        """Return a handle to a table in this store, whether or not it exists yet."""
        return StoredTable(self.spark, self.root, table, self.keep_superseded)

    def create_tables(self) -> None:
        """Create any of the four core tables that do not exist yet."""
        for table in self.core_tables:
            table.create()

    def unused_folders(self) -> list[str]:
        """List the unreferenced data folders of all tables under the root."""
        tables = [
            schemas.Table(name, schemas.columns())
            for name in files.names(self.spark, self.root, "[a-z]*")
        ]
        return [
            folder
            for table in map(self.table, tables)
            if table.version()
            for folder in table.unused_folders()
        ]

    def create_views(self) -> None:
        """Register the current version of each core table as a temporary view with the same name."""
        for table in self.core_tables:
            table.read().createOrReplaceTempView(table.table.name)

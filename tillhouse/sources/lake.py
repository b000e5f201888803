"""Directory-based tables under a common root, with all-or-nothing multi-table commits.

Each table is stored at ``<root>/<layer>/<name>``, where any tool can read it. Spark's overwrite mode deletes
a table before writing it, and a retried append duplicates rows. A job therefore writes to a staging
directory, records a manifest of the renames that publish its files and progress markers, and then applies
them. A job that fails before writing the manifest changes nothing; if it fails afterwards, the next user
of the lake completes the renames.

Each table supports one writer at a time, and a DataFrame read from it is valid until the table next changes.

Superseded files are deleted if the current application wrote them. Files from earlier applications are
never deleted: they are moved to ``<root>/_retired``, which the lake's owner is responsible for cleaning up.
"""

from __future__ import annotations

import hashlib
import json
import threading
import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from posixpath import basename, dirname
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.runtime import with_footer_aggregates
from tillhouse.sources.folder import Folder

_STAGING = "_staging"
_MARKS = "_marks"
_RETIRED = "_retired"
_RENAMES = "renames.json"

# How long to wait for another application's pending commit before treating it as abandoned.
_PATIENCE_SECONDS = 5

_completion_lock = threading.Lock()

# This application's incomplete commits: manifest path -> whether the commit is still in progress.
_own_commits: dict[str, bool] = {}

# Paths of the files that this application has committed and not yet superseded.
_own_files: set[str] = set()


@dataclass(frozen=True, eq=False)
class Table:
    """The name, schema and file layout of a stored table.

    Attributes:
        name: Table directory relative to the root, such as ``silver/clients``.
        columns: Mapping of column name to SQL type.
        split_by: SQL expression to partition files by. Each file holds one value, included in its name.
        cluster_by: Column to range-partition files by, so that updates touch few files.
        file_format: Spark data source format.
        derived: SQL expressions for columns computed on read.
        write_options: Options passed to the DataFrame writer.
    """

    name: str
    columns: Mapping[str, str]
    split_by: str | None = None
    cluster_by: str | None = None
    file_format: str = "parquet"
    derived: tuple[str, ...] = ()
    write_options: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the table's columns in schema order and cast them to their declared types."""
        casts = [
            f"CAST(`{name}` AS {sql_type}) AS `{name}`"
            for name, sql_type in self.columns.items()
        ]
        return rows.selectExpr(*casts)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame that the optimizer can eliminate from joins and unions."""
        null_columns = [
            f"CAST(NULL AS {sql_type}) AS `{name}`"
            for name, sql_type in self.columns.items()
        ]
        return spark.sql(f"SELECT {', '.join(null_columns)} LIMIT 0")


class NotBuiltError(LookupError):
    """Raised when a required table has not been written or is older than its input."""


class Lake:
    """The tables and progress markers stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self._complete_switches()

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return bool(self._locations(table))

    def require(self, *tables: Table) -> None:
        """Raise ``NotBuiltError`` if any of the tables does not exist."""
        missing = [table.name for table in tables if not self.has(table)]
        if missing:
            raise NotBuiltError(
                f"not built yet under {self.folder.location}: {', '.join(missing)}"
            )

    def read(self, table: Table) -> DataFrame:
        """Read the table, returning an empty DataFrame if it does not exist."""
        return self._load(table, self._locations(table))

    def highest(self, table: Table, column: str) -> int | None:
        """Return the maximum of an integer column in a Parquet table, or ``None`` if it has no values.

        Uses footer statistics to avoid a scan. Falls back to scanning for linked files, whose column order
        may differ, and for all-null row groups, whose footer statistics Spark rejects.
        """
        locations = [self.folder.locate(path) for path in self._locations(table)]
        if not locations:
            return None
        if not self.mark(_link_key(table)):
            reader = with_footer_aggregates(self.spark).read.schema(table.schema)
            with suppress(Py4JJavaError):
                return (
                    reader.parquet(*locations, recursiveFileLookup=True)
                    .agg(F.max(column))
                    .first()[0]
                )
        return self.read(table).agg(F.max(column)).first()[0]

    def version(self, table: Table) -> str:
        """Return a fingerprint that changes on every write. Relies on Spark never reusing a file name."""
        content = [
            self.mark(_link_key(table)),
            sorted(map(basename, self._files(table))),
        ]
        return hashlib.sha256(json.dumps(content).encode()).hexdigest()[:16]

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a progress marker committed with a job's data, such as a stream's last batch ID."""
        path = f"{_MARKS}/{name}.json"
        return (
            json.loads(self.folder.read_text(path))
            if self.folder.exists(path)
            else default
        )

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored result."""
        with self.transaction() as transaction:
            transaction.replace(table, rows)
        return self.read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits, or is discarded if the block raises."""
        self._complete_switches()
        transaction = Transaction(self)
        try:
            yield transaction
            transaction.commit()
        finally:
            transaction.close()

    def _files(self, table: Table) -> list[str]:
        return [f"{table.name}/{name}" for name in self.folder.entries(table.name)]

    def _locations(self, table: Table) -> list[str]:
        return [table.name] * self.folder.exists(table.name) + self.mark(
            _link_key(table), []
        )

    def _load(self, table: Table, paths: Sequence[str], *extra_exprs: str) -> DataFrame:
        if paths:
            reader = self.spark.read.schema(table.schema).option(
                "recursiveFileLookup", True
            )
            df = reader.load(
                [self.folder.locate(path) for path in paths], table.file_format
            )
        else:
            df = table.empty(self.spark)
        return (
            df.selectExpr("*", *table.derived, *extra_exprs)
            if table.derived or extra_exprs
            else df
        )

    def _complete_switches(self) -> None:
        """Recover interrupted commits by applying the remaining renames in their manifests."""
        with _completion_lock:
            for manifest in (
                f"{_STAGING}/{name}/{_RENAMES}"
                for name in self.folder.entries(_STAGING)
            ):
                if not self.folder.exists(manifest) or _own_commits.get(manifest):
                    continue
                deadline = time.monotonic() + _PATIENCE_SECONDS * (
                    manifest not in _own_commits
                )
                while self.folder.exists(manifest) and time.monotonic() < deadline:
                    time.sleep(0.05)
                if self.folder.exists(manifest):
                    _apply_renames(
                        self.folder,
                        manifest,
                        json.loads(self.folder.read_text(manifest)),
                    )


def _link_key(table: Table) -> str:
    return f"link.{table.name.replace('/', '.')}"


def _apply_renames(folder: Folder, note: str, renames: Sequence[Sequence[str]]) -> None:
    """Apply the renames in order, then mark the manifest at ``note`` as done.

    A path is always vacated before it is reused, so an existing target means the rename was already applied.
    """
    for parent in {dirname(target) for _, target in renames}:
        folder.make_folder(parent)
    for source, target in renames:
        if not folder.exists(target) and folder.exists(note):
            folder.rename(source, target)
    folder.rename(note, f"{note}.done")
    _own_commits.pop(note, None)


def _filter_to_files_with_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``_file`` contains any of the keys.

    Paths are much longer than keys, so only the path hash is shuffled and sorted with each row. At worst,
    a hash collision selects an extra file. The generator stops Spark from deferring the hash past the join.
    """
    hashed_df = df.select(
        F.inline(
            F.array(F.struct(*keys.columns, F.xxhash64("_file").alias("_file_hash")))
        )
    )
    matched_hashes_df = (
        hashed_df.join(keys, keys.columns, "semi").select("_file_hash").distinct()
    )
    return df.join(
        F.broadcast(matched_hashes_df),
        F.xxhash64("_file") == F.col("_file_hash"),
        "semi",
    )


@dataclass
class _TableChange:
    """Pending changes to one table: staged directories, dropped files and whether it is a full overwrite."""

    staged: list[str] = field(default_factory=list)
    dropped: set[str] = field(default_factory=set)
    replaces_all: bool = False


class Transaction(Lake):
    """A writable view of a lake. It reads its own writes; other readers see them only after the commit.

    DataFrames returned by its methods are backed by the staging directory and are invalid after the commit.
    """

    def __init__(self, lake: Lake):
        self.spark, self.folder = lake.spark, lake.folder
        self._id = uuid.uuid4().hex
        self._staging = f"{_STAGING}/{self._id}"
        self._changes: defaultdict[str, _TableChange] = defaultdict(_TableChange)
        self._marks: dict[str, Any] = {}

    def mark(self, name: str, default: Any = None) -> Any:
        return self._marks[name] if name in self._marks else super().mark(name, default)

    def set_mark(self, name: str, value: Any) -> None:
        """Set a JSON-serializable progress marker to be committed with the tables."""
        self._marks[name] = value

    def new_folder(self) -> str:
        """Return a unique staging path for writing files to pass to ``replace_with_files``."""
        return f"{self._staging}/{uuid.uuid4().hex}"

    def drop(self, table: Table) -> None:
        """Drop the table from the lake."""
        self._changes[table.name] = _TableChange(replaces_all=True)
        if self.mark(_link_key(table)):
            self.set_mark(_link_key(table), [])

    def link(self, table: Table, location: str) -> None:
        """Replace the table with a link to external files, which are never copied, moved or rewritten."""
        self.drop(table)
        self.set_mark(_link_key(table), [location])

    def replace_with_files(self, table: Table, staged_dir: str) -> None:
        """Overwrite the table with the files in a directory obtained from ``new_folder``."""
        self.drop(table)
        self._changes[table.name].staged.append(staged_dir)

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        staged_dir = self._write(table, rows)
        self.replace_with_files(table, staged_dir)
        return self._load(table, [staged_dir])

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows to the table and return only the appended rows, as stored."""
        staged_dir = self._write(table, rows)
        self._changes[table.name].staged.append(staged_dir)
        return self._load(table, [staged_dir])

    def rewrite(
        self,
        table: Table,
        targets: DataFrame | Column,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the files that match ``targets`` by applying ``transform`` to their rows (copy-on-write).

        ``targets`` is a predicate or a DataFrame of key columns. ``transform`` receives every row of the
        matching files, so it must also return the rows it leaves unchanged. Other files are not modified.
        """
        matched_files: list[str] = []
        if managed_paths := self._locations_inside(table):
            df = self._load(table, managed_paths, "_metadata.file_path AS _file")
            is_predicate = isinstance(targets, Column)
            matches = (
                df.filter(targets)
                if is_predicate
                else _filter_to_files_with_keys(df, targets)
            )
            # Collects one path per file, no more than the driver already holds to plan the scan.
            matched_files = sorted(
                self.folder.name_of(uri)
                for (uri,) in matches.select("_file").distinct().collect()
            )
        self.append(table, transform(self._load(table, matched_files)))
        self._changes[table.name].dropped.update(matched_files)

    def overwrite_keys(self, table: Table, keys: DataFrame, rows: DataFrame) -> None:
        """Delete the existing rows that match ``keys`` and insert ``rows``."""

        def delete_and_insert(existing_df: DataFrame) -> DataFrame:
            return table.conform(
                existing_df.join(keys, keys.columns, "left_anti")
            ).union(table.conform(rows))

        self.rewrite(table, keys, delete_and_insert)

    def commit(self) -> None:
        """Write the commit manifest and apply its renames."""
        renames = [*self._table_renames(), *self._mark_renames()]
        manifest = f"{self._staging}/{_RENAMES}"
        if not renames:
            return
        self.folder.write(f"{manifest}.draft", json.dumps(renames).encode())
        _own_commits[manifest] = True
        try:
            self.folder.rename(f"{manifest}.draft", manifest)
            _apply_renames(self.folder, manifest, renames)
        except BaseException:
            _own_commits[manifest] = False
            raise

    def close(self) -> None:
        """Remove the staging directory, unless it is needed to recover an incomplete commit."""
        if not self.folder.exists(f"{self._staging}/{_RENAMES}"):
            Folder(self.spark, self.folder.locate(self._staging)).remove()

    def _files(self, table: Table) -> list[str]:
        change = self._changes.get(table.name, _TableChange())
        folders = change.staged if change.replaces_all else [table.name, *change.staged]
        files = (
            f"{folder}/{name}"
            for folder in folders
            for name in self.folder.entries(folder)
        )
        return [file for file in files if file not in change.dropped]

    def _locations_inside(self, table: Table) -> list[str]:
        change = self._changes.get(table.name, _TableChange())
        if change.dropped:
            return self._files(table) or change.staged[-1:]
        return [table.name] * (
            not change.replaces_all and self.folder.exists(table.name)
        ) + change.staged

    def _locations(self, table: Table) -> list[str]:
        return self._locations_inside(table) + self.mark(_link_key(table), [])

    def _write(self, table: Table, rows: DataFrame) -> str:
        rows = table.conform(rows)
        staged_dir = self.new_folder()
        if table.cluster_by:
            rows = rows.repartitionByRange(table.cluster_by)
        if table.split_by and self._write_split(table, rows, staged_dir):
            return staged_dir
        # An empty partitioned write produces no files, but readers need one to infer the schema.
        rows = table.empty(self.spark) if table.split_by else rows
        rows.write.options(**table.write_options).save(
            self.folder.locate(staged_dir), table.file_format
        )
        return staged_dir

    def _write_split(self, table: Table, rows: DataFrame, staged_dir: str) -> bool:
        """Write partitioned by ``split_by``, then flatten the directories so readers see no partition column."""
        temp_dir = self.new_folder()
        writer = rows.withColumn("part", F.expr(table.split_by)).write.partitionBy(
            "part"
        )
        writer.options(**table.write_options).save(
            self.folder.locate(temp_dir), table.file_format
        )
        partitions = self.folder.entries(temp_dir)
        for part in partitions:
            self.folder.make_folder(staged_dir)
            for name in self.folder.entries(f"{temp_dir}/{part}"):
                self.folder.rename(
                    f"{temp_dir}/{part}/{name}",
                    f"{staged_dir}/{part.replace('=', '-', 1)}-{name}",
                )
        return bool(partitions)

    def _table_renames(self) -> Iterator[tuple[str, str]]:
        for name, change in self._changes.items():
            if change.replaces_all and self.folder.exists(name):
                files = self.folder.entries(name)
                if not all(file.startswith("part-") for file in files):
                    raise FileExistsError(
                        f"{self.folder.locate(name)} holds files that are not a table's"
                    )
                yield self._superseded(name, [f"{name}/{file}" for file in files])
            yield from (
                self._superseded(file, [file])
                for file in change.dropped
                if dirname(file) == name
            )

            staged_files = [
                f"{folder}/{file}"
                for folder in change.staged
                for file in self.folder.entries(folder)
            ]
            targets = {
                file: f"{name}/{basename(file)}"
                for file in staged_files
                if file not in change.dropped
            }
            _own_files.update(map(self.folder.locate, targets.values()))
            can_rename_dir = (
                change.replaces_all and len(change.staged) == 1 and not change.dropped
            )
            yield from [(change.staged[0], name)] if can_rename_dir else targets.items()

    def _mark_renames(self) -> Iterator[tuple[str, str]]:
        for name, value in self._marks.items():
            staged_path = f"{self._staging}/{name}.json"
            target_path = f"{_MARKS}/{name}.json"
            self.folder.write(staged_path, json.dumps(value).encode())
            if self.folder.exists(target_path):
                yield self._superseded(target_path, [target_path])
            _own_files.add(self.folder.locate(target_path))
            yield staged_path, target_path

    def _superseded(self, name: str, files: Sequence[str]) -> tuple[str, str]:
        """Return the rename that vacates a superseded path.

        The path moves to staging for deletion if this application wrote all its files, otherwise to ``_retired``.
        """
        locations = set(map(self.folder.locate, files))
        is_owned = bool(locations) and locations <= _own_files
        _own_files.difference_update(locations)
        return name, (
            f"{self._staging}/superseded/{name}"
            if is_owned
            else f"{_RETIRED}/{self._id}/{name}"
        )

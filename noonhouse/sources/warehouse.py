"""Atomic publishing of plain Parquet tables.

Every write goes to a new folder, ``<table>/write=<id>[/<partition>=<value>]``. A release is a small
numbered manifest listing the folders of every table, and readers use the latest one. A single
rename therefore commits changes to several tables, interrupted writes are never visible to
readers, and earlier releases stay readable. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from noonhouse.sources.feeds import Schema
from noonhouse.sources.files import Folder
from noonhouse.sources.scratch import new_scratch_path

ROWS_PER_FILE = 10_000_000
# Metadata column added by scans, holding each row's source folder.
FOLDER = "_folder"

# Large enough that two days or months rarely share a bucket; AQE coalesces and splits by size.
_REPARTITION_BUCKETS = 1024
_RELEASES_DIR = "_releases"
_ENTRIES_FILE = "entries.json"


class PublishConflict(RuntimeError):
    """A concurrent writer published first. Retry the draft's changes against the new release."""


@dataclass(frozen=True)
class Table(Schema):
    """A warehouse table definition.

    ``partition`` is the date or boolean column that new writes are partitioned by. If it is not
    in the table's schema, ``partition_value`` is the SQL expression that derives it. Folders
    written with different partition columns can be read together.
    """

    partition: str | None = None
    partition_value: str | None = None
    file_format: str = "parquet"

    def by_month(self, partition_col: str, date_col: str) -> Table:
        """Return a copy of this table definition partitioned by the month of ``date_col``."""
        return Table(
            self.name, self.columns, partition_col, f"trunc(date({date_col}), 'month')"
        )


class Partition(NamedTuple):
    """A folder's partition column and string value; both are empty if it is unpartitioned."""

    column: str
    value: str


def parse_partition(folder: str) -> Partition:
    """Parse the partition column and value from a folder name."""
    column, _, value = folder.partition("/")[2].partition("=")
    return Partition(column, value)


class Warehouse:
    """A directory of tables and their releases. ``root`` defaults to a new scratch path."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.files = Folder(spark, root or new_scratch_path(spark, "warehouse"))
        self.root = self.files.root
        self._last_scans: dict[str, tuple[list[str], DataFrame]] = {}

    def release(self, number: int | None = None) -> Release:
        """Load a release, by default the latest. Release 0 is the empty warehouse."""
        if number is None:
            manifest_names = self.files.names(_RELEASES_DIR)
            number = (
                int(manifest_names[-1].removesuffix(".json")) if manifest_names else 0
            )
        manifest = (
            json.loads(self.files.read_text(_get_release_path(number)))
            if number
            else {}
        )
        return Release(self, number, **manifest)

    def read(self, table: Table) -> DataFrame:
        """Read a table's latest version. Use one ``release()`` for consistent multi-table reads."""
        return self.release().read(table)

    def draft(self) -> Draft:
        """Start a draft based on the latest release."""
        latest = self.release()
        return Draft(self, latest.number + 1, latest.folders, latest.progress)

    def roll_back(self, number: int) -> None:
        """Republish an earlier release, restoring its tables and load progress."""
        target = self.release(number)
        Draft(
            self, self.release().number + 1, target.folders, target.progress
        ).publish()

    def unused_folders(self, keep: int) -> list[str]:
        """Return write paths unreferenced by the last ``keep`` releases, for the caller to expire.

        The result includes unpublished writes, so call this only when no load is running.
        """
        if keep < 1:
            raise ValueError("the visible release must be kept")
        latest_number = self.release().number
        referenced_writes = {
            (table, folder.partition("/")[0])
            for number in range(max(latest_number - keep, 0) + 1, latest_number + 1)
            for table, folders in self.release(number).folders.items()
            for folder in folders
        }
        return [
            f"{self.root}/{table}/{write_dir}"
            for table in sorted(self.release().folders)
            for write_dir in self.files.names(table)
            if write_dir.startswith("write=")
            and (table, write_dir) not in referenced_writes
        ]

    def scan(self, table: Table, folders: list[str]) -> DataFrame:
        """Read the given folders of a table, adding a column with each row's source folder.

        Folders are immutable, so each table's last scan is reused to avoid repeated file listing.
        """
        cached_folders, df = self._last_scans.get(table.name, (None, None))
        if cached_folders != folders:
            layouts = defaultdict(list)
            for folder in folders:
                layouts[parse_partition(folder).column].append(folder)
            scans = [self._scan_layout(table, *layout) for layout in layouts.items()]
            df = reduce(DataFrame.unionByName, scans) if scans else self._no_rows(table)
            self._last_scans[table.name] = (folders, df)
        return df

    def _scan_layout(
        self, table: Table, partition_col: str, folders: list[str]
    ) -> DataFrame:
        base_path = f"{self.root}/{table.name}"
        paths = [f"{base_path}/{folder}" for folder in folders]
        df = self.spark.read.load(
            paths, table.file_format, f"{table.ddl}, write string", basePath=base_path
        )
        suffix_expr = (
            f" || '/{partition_col}=' || string({partition_col})"
            if partition_col
            else ""
        )
        return df.selectExpr(
            *table.columns, f"'write=' || write{suffix_expr} AS {FOLDER}"
        )

    def _no_rows(self, table: Table) -> DataFrame:
        columns = {**table.columns, FOLDER: "string"}
        null_exprs = [
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in columns.items()
        ]
        return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


@dataclass
class Release:
    """A point-in-time snapshot of all tables and the progress of each load."""

    warehouse: Warehouse
    number: int
    folders: dict[str, list[str]] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)

    @property
    def spark(self) -> SparkSession:
        """The SparkSession used to read and write the tables."""
        return self.warehouse.spark

    def folders_of(
        self, table: Table, predicate: Callable[[str], Any] | None = None
    ) -> list[str]:
        """Return a table's folder names, optionally filtered by ``predicate``."""
        return list(filter(predicate, self.folders.get(table.name, [])))

    def has(self, table: Table) -> bool:
        """Return whether the table has any folders in this release."""
        return bool(self.folders_of(table))

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema. The result is empty if it was never written."""
        return self.warehouse.scan(table, self.folders_of(table)).drop(FOLDER)


class Draft(Release):
    """An uncommitted release. It reads its own writes, which others cannot see until published.

    When used as a context manager, it is published on exit unless an exception was raised.
    """

    def __enter__(self) -> Draft:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error_type is None:
            self.publish()

    def append(
        self,
        table: Table,
        df: DataFrame,
        gather: bool = True,
        rows_per_file: int = ROWS_PER_FILE,
    ) -> DataFrame:
        """Append rows to a table and return them as read back from the new files.

        ``gather`` rebalances by the partition column before writing, splitting large partitions,
        to avoid one small file per task in every folder. Disable it if the data is already
        suitably partitioned or belongs to a single partition.
        """
        write_dir = _new_write_folder_name()
        columns = [
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in table.columns.items()
        ]
        if table.partition_value:
            columns.append(f"{table.partition_value} AS {table.partition}")
        df = df.selectExpr(*columns)
        if table.partition and gather:
            df = df.hint("rebalance", _REPARTITION_BUCKETS, table.partition)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            f"{self.warehouse.root}/{table.name}/{write_dir}",
            partitionBy=table.partition,
        )
        folders = [write_dir]
        if table.partition:
            partitions = self.warehouse.files.names(f"{table.name}/{write_dir}")
            folders = [f"{write_dir}/{partition}" for partition in partitions]
        self._add(table, folders)
        return self.warehouse.scan(table, folders).drop(FOLDER)

    def replace(self, table: Table, df: DataFrame, gather: bool = True) -> DataFrame:
        """Replace a table's contents and return the rows as read back from the new files."""
        self.folders[table.name] = []
        return self.append(table, df, gather)

    def log(self, table: Table, entries: Iterable[Mapping[str, Any]]) -> None:
        """Append a few entries to a JSON Lines table without running a Spark job."""
        write_dir = _new_write_folder_name()
        lines = "".join(json.dumps(entry, default=str) + "\n" for entry in entries)
        self.warehouse.files.write_text(
            f"{table.name}/{write_dir}/{_ENTRIES_FILE}", lines
        )
        self._add(table, [write_dir])

    def fold_log(self, table: Table) -> None:
        """Compact a log table into one file so release manifests do not grow without bound."""
        files = self.warehouse.files
        write_dir = _new_write_folder_name()
        paths = [
            f"{table.name}/{folder}/{_ENTRIES_FILE}"
            for folder in self.folders_of(table)
        ]
        files.write_text(
            f"{table.name}/{write_dir}/{_ENTRIES_FILE}",
            "".join(map(files.read_text, paths)),
        )
        self.folders[table.name] = [write_dir]

    def take_out(
        self,
        table: Table,
        row_filter: Callable[[DataFrame], DataFrame],
        folder_filter: Callable[[str], bool] | None = None,
    ) -> DataFrame:
        """Remove folders with a ``row_filter`` match from the manifest and return all their rows.

        Use this for copy-on-write updates and deletes, then append the rows to retain. Other
        folders are carried over, and those pruned by name with ``folder_filter`` are not scanned.
        Only folder names are collected to the driver.
        """
        df = self.warehouse.scan(table, self.folders_of(table, folder_filter))
        affected = {
            folder for (folder,) in row_filter(df).select(FOLDER).distinct().collect()
        }
        return self.take_out_folders(table, lambda folder: folder in affected)

    def take_out_partitions(self, table: Table, df: DataFrame) -> DataFrame:
        """Remove partitions affected by ``df`` from the manifest and return their existing rows."""
        values = df.selectExpr(
            f"string({table.partition_value or table.partition})"
        ).distinct()
        affected = {Partition(table.partition, value) for (value,) in values.collect()}
        return self.take_out_folders(
            table, lambda folder: parse_partition(folder) in affected
        )

    def take_out_folders(
        self, table: Table, predicate: Callable[[str], bool]
    ) -> DataFrame:
        """Remove folders matching ``predicate`` from the manifest and return their rows."""
        removed_folders = self.folders_of(table, predicate)
        self.folders[table.name] = self.folders_of(
            table, lambda folder: not predicate(folder)
        )
        return self.warehouse.scan(table, removed_folders).drop(FOLDER)

    def publish(self) -> None:
        """Atomically commit all changes in this draft."""
        pending_path = f"{_RELEASES_DIR}/_pending-{uuid.uuid4().hex}"
        manifest = {"folders": self.folders, "progress": self.progress}
        self.warehouse.files.write_text(pending_path, json.dumps(manifest, indent=1))
        try:
            self.warehouse.files.rename(pending_path, _get_release_path(self.number))
        except FileExistsError as error:
            raise PublishConflict(
                f"release {self.number} has been published already"
            ) from error

    def _add(self, table: Table, folders: list[str]) -> None:
        self.folders[table.name] = self.folders_of(table) + folders


def _new_write_folder_name() -> str:
    return f"write={uuid.uuid4().hex[:16]}"


def _get_release_path(number: int) -> str:
    return f"{_RELEASES_DIR}/{number:010d}.json"

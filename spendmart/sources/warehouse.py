"""Parquet table storage with atomic multi-table commits.

Overwriting a Parquet folder in place exposes partial data to readers if the job fails. Instead,
every write goes to a new folder, and each release has a JSON manifest listing the folders of each
table. Writes become visible to readers only when the next release is published::

    <root>/_releases/0000000007.json
    <root>/fct_campaign_performance/<write id>/part-*.parquet
    <root>/daily_spend/<write id>/stored_month=2025-06/part-*.parquet

A job that changes a few keys of a large table writes only a *patch*: one upsert or tombstone per
key. Patches are merged on read until :meth:`Warehouse.fold_patches` compacts them into the table.

This module never deletes table data. :meth:`Warehouse.unused_folders` lists what a retention job
may remove. A warehouse supports a single writer; if two overlap, the second to publish fails.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import greatest, isnull, least, substring, to_date, when
from pyspark.sql.types import StructType

from spendmart.functions.dates import date_literal
from spendmart.operators.lookups import materialize_exact_matches
from spendmart.session import run_concurrently
from spendmart.sources import files, patches
from spendmart.sources.literals import literal_table
from spendmart.sources.scratch import create_scratch_folder, scratch_scope

ENVIRONMENTS = ("development", "production")
# At this count, a table's patches are compacted into one, at a cost proportional to their size.
MAX_PATCHES = 50

# Compresses hash keys and JSON text to about half their size under the default codec, Snappy.
_COMPRESSION = "zstd"
_WRITE_ID_PATTERN = "[0-9a-f]" * 32
_MONTH_COLUMN = "stored_month"
# Sentinel partition values for rows with a null date and for unpartitioned folders, respectively.
_NO_MONTH, _ANY_MONTH = "none", "any"
# Partition dates are clamped to this range so outliers cannot create unbounded partitions.
_EARLIEST = date(2000, 1, 1)
_LATEST = date(2059, 12, 31)


def stored_month(date_col: str) -> Column:
    """Return the ``yyyy-MM`` partition value for a date or timestamp column."""
    day = least(
        greatest(to_date(date_col), date_literal(_EARLIEST)), date_literal(_LATEST)
    )
    return when(isnull(date_col), _NO_MONTH).otherwise(
        substring(day.cast("string"), 1, 7)
    )


def get_partition_months(first: date, last: date) -> set[str]:
    """Return the month partitions that cover an inclusive date range."""
    start, end = (min(max(day, _EARLIEST), _LATEST) for day in (first, last))
    return {
        f"{start + timedelta(offset):%Y-%m}" for offset in range((end - start).days + 1)
    }


@dataclass
class Snapshot:
    """A consistent warehouse state. Writes are invisible to other readers until published."""

    spark: SparkSession
    root: str
    number: int = 0
    # Table name -> schema, folders per month partition, and any patches with their key columns.
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    # Export name -> folder containing its non-Parquet files.
    exports: dict[str, str] = field(default_factory=dict)
    # Metadata that must be committed atomically with the data, such as applied batch IDs.
    notes: dict[str, Any] = field(default_factory=dict)
    # Catalog databases whose views are kept in sync with this warehouse.
    databases: list[str] = field(default_factory=list)

    def read(self, table: str, months: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally pruned to the folders that may contain the given months.

        A patched table can be read by month only if its keys determine the month partition.
        """
        df = self.read_unpatched(table, months)
        if not self.patch_folders(table):
            return df
        entry = self.tables[table]
        changes = self._changes(table)
        if months is not None and "month_of" in entry:
            changes = changes.where(stored_month(entry["month_of"]).isin(*months))
        return patches.apply_changes(df, changes, entry["keys"])

    def read_matching(
        self,
        table: str,
        lookup: DataFrame,
        months: Collection[str] | None = None,
        columns: Sequence[str] = ("*",),
    ) -> DataFrame:
        """Read the table rows that match a row in ``lookup`` on all lookup columns.

        Only ``columns`` are read; they must include the lookup columns and the patch keys.
        """
        df = self.read_unpatched(table, months).select(*columns)
        if not self.patch_folders(table):
            return materialize_exact_matches(df, lookup).select(*df.columns)
        changes = self._changes(table)
        keys = self.tables[table]["keys"]
        return patches.get_current_matches(df, changes, keys, lookup)

    def read_flagged(self, table: str, lookups: Mapping[str, DataFrame]) -> DataFrame:
        """Run multiple lookups against a patched table in a single scan.

        Rows from the latest patch are flagged as new; see ``patches.get_current_flagged_matches``.
        """
        entry = self.tables[table]
        df = self.read_unpatched(table)
        changes = self._changes(table)
        return patches.get_current_flagged_matches(
            df, changes, entry["keys"], lookups, entry["version"]
        )

    def read_unpatched(
        self, table: str, months: Collection[str] | None = None
    ) -> DataFrame:
        """Read the base table without patches, so its schema and size are cheap to inspect."""
        if table not in self.tables:
            raise LookupError(f"{self.root} has no table {table}")
        return self._scan(self._schema(table), self.folders(table, months))

    def max_rows(self, table: str) -> int:
        """Return an upper bound on the row count from Parquet footers, without merging patches."""
        versions = (
            self.read_unpatched(table).select().union(self._changes(table).select())
        )
        return versions.count()

    def folders(self, table: str, months: Collection[str] | None = None) -> list[str]:
        """List a table's base data folders, optionally pruned to the given months."""
        return [
            f"{self.root}/{folder}"
            for month, folders in self._months(table).items()
            if _may_contain_months(month, months)
            for folder in folders
        ]

    def patch_folders(self, table: str) -> list[str]:
        """List a table's patch folders, oldest first."""
        return [
            f"{self.root}/{patch}"
            for patch in self.tables.get(table, {}).get("patches", [])
        ]

    def months_with_folders(self, table: str, at_least: int) -> set[str]:
        """Return months with ``at_least`` or more folders, or an empty set for a missing table."""
        return {
            month
            for month, folders in self._months(table).items()
            if len(folders) >= at_least
        }

    def write(self, table: str, rows: DataFrame) -> None:
        """Create or overwrite a table with ``rows``."""
        folder = self._store(table, rows)
        self.tables[table] = {
            "schema": rows.schema.jsonValue(),
            "months": {_ANY_MONTH: [folder]},
        }

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write multiple tables concurrently."""
        run_concurrently(
            self.spark, lambda table: self.write(table, tables[table]), tables
        )

    def write_months(
        self,
        table: str,
        rows: DataFrame,
        month_of: str,
        replacing: Collection[str] | None = None,
        order: Sequence[str] = (),
    ) -> None:
        """Write ``rows`` partitioned by month, overwriting selected partitions or the whole table.

        ``rows`` replace exactly what ``read(table, replacing)`` returns. Other partitions keep
        their files, so an empty collection appends. Each file is sorted by ``order``.
        """
        folder = self.new_folder(table)
        output_df = rows.withColumn(_MONTH_COLUMN, stored_month(month_of))
        if order:
            output_df = output_df.sortWithinPartitions(_MONTH_COLUMN, *order)
        writer = output_df.write.partitionBy(_MONTH_COLUMN)
        writer.parquet(f"{self.root}/{folder}", compression=_COMPRESSION)

        existing = self._months(table)
        months = {
            month: list(existing[month])
            for month in existing
            if not _may_contain_months(month, replacing)
        }
        for partition_path in _list_month_partitions(
            self.spark, f"{self.root}/{folder}"
        ):
            month = partition_path.rpartition("=")[2]
            months.setdefault(month, []).append(f"{folder}/{_MONTH_COLUMN}={month}")
        if not months:
            months = {
                _ANY_MONTH: [
                    self._store(table, literal_table(self.spark, [], rows.schema))
                ]
            }

        entry = {
            "schema": rows.schema.jsonValue(),
            "months": months,
            "month_of": month_of,
        }
        if replacing is not None and self.patch_folders(table):
            retained_changes = self._changes(table).where(
                ~stored_month(month_of).isin(*replacing)
            )
            entry = {
                **self.tables[table],
                **entry,
                "patches": [self._store(table, retained_changes)],
            }
        self.tables[table] = entry

    def patch(
        self,
        table: str,
        keys: Sequence[str],
        rows: DataFrame,
        gone: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows``, replacing all existing rows per key, and delete the keys in ``gone``.

        Keys must be unique and non-null. Existing files are not rewritten.
        """
        entry = self.tables[table]
        entry.update(keys=list(keys), version=entry.get("version", 0) + 1)
        changes = patches.build_changes(
            rows, gone, keys, self._schema(table), entry["version"]
        )
        if len(self.patch_folders(table)) >= MAX_PATCHES:
            changes = patches.get_latest_changes(
                self._changes(table).unionByName(changes), keys
            )
            entry["patches"] = []
        entry.setdefault("patches", []).append(self._store(table, changes))

    def adopt(self, other: Snapshot) -> None:
        """Import a temporary warehouse's tables: move them within a file system, otherwise copy."""
        for table, entry in other.tables.items():
            (source,), folder = other.folders(table), self.new_folder(table)
            if files.move_folder(self.spark, source, f"{self.root}/{folder}"):
                self.tables[table] = {**entry, "months": {_ANY_MONTH: [folder]}}
            else:
                self.write(table, other.read(table))

    def point_views(self, tables: Iterable[str]) -> None:
        """Create or replace the given tables' catalog views so they read from this release."""

        def build_scan_sql(folders: Sequence[str]) -> str:
            return " UNION ALL ".join(
                f"SELECT * FROM parquet.`{folder}`" for folder in folders
            )

        for table in tables:
            query = build_scan_sql(self.folders(table))
            if self.patch_folders(table):
                changes = build_scan_sql(self.patch_folders(table))
                keys = self.tables[table]["keys"]
                query = patches.apply_changes_sql(
                    query, changes, keys, self._schema(table).names
                )
            for database in self.databases:
                self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW `{database}`.`{table}` AS {query}"
                )

    @staticmethod
    def new_folder(table: str) -> str:
        """Generate a unique folder path for a write, relative to the warehouse root."""
        return f"{table}/{uuid.uuid4().hex}"

    def to_json(self) -> str:
        """Serialize this snapshot as a JSON release manifest."""
        manifest_fields = ("number", "tables", "exports", "notes", "databases")
        return json.dumps({name: getattr(self, name) for name in manifest_fields})

    def _months(self, table: str) -> dict[str, list[str]]:
        return self.tables[table]["months"] if table in self.tables else {}

    def _schema(self, table: str) -> StructType:
        return StructType.fromJson(self.tables[table]["schema"])

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return literal_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def _changes(self, table: str) -> DataFrame:
        return self._scan(
            patches.change_schema(self._schema(table)), self.patch_folders(table)
        )

    def _store(self, table: str, rows: DataFrame) -> str:
        folder = self.new_folder(table)
        rows.write.parquet(f"{self.root}/{folder}", compression=_COMPRESSION)
        return folder


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables under one root folder, on any file system shared by all executors."""

    spark: SparkSession
    root: str

    @classmethod
    def for_environment(
        cls, spark: SparkSession, base: str, environment: str
    ) -> Warehouse:
        """Return the isolated development or production warehouse under ``base``."""
        if environment not in ENVIRONMENTS:
            raise ValueError(
                f"environment must be one of {ENVIRONMENTS}, not {environment!r}"
            )
        return cls(spark, f"{base}/{environment}")

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty development warehouse that is deleted when the application exits."""
        return cls.for_environment(
            spark, create_scratch_folder(spark, "warehouse"), "development"
        )

    def current(self) -> Snapshot:
        """Load the latest published release, or an empty snapshot if none exists."""
        latest_path = files.last_glob_match(self.spark, f"{self.root}/_releases/*.json")
        manifest = (
            json.loads(files.read_text(self.spark, latest_path)) if latest_path else {}
        )
        return Snapshot(self.spark, self.root, **manifest)

    def read(self, table: str) -> DataFrame:
        """Read a table from the current release. Later releases do not affect the result."""
        return self.current().read(table)

    @contextmanager
    def next_release(self) -> Iterator[Snapshot]:
        """Stage the writes made in this context and publish them atomically on success.

        On exit, scratch tables are deleted and the views of changed tables are refreshed.
        """
        release = self.current()
        previous = json.loads(release.to_json())
        with scratch_scope(self.spark):
            yield release
        if json.loads(release.to_json()) != previous:
            release.number += 1
            manifest_path = f"{self.root}/_releases/{release.number:010d}.json"
            files.publish_text(self.spark, manifest_path, release.to_json())
            tables = release.tables.items()
            release.point_views(
                name for name, entry in tables if entry != previous["tables"].get(name)
            )

    def publish(self, tables: Mapping[str, DataFrame]) -> Snapshot:
        """Atomically overwrite the given tables, leaving all others unchanged."""
        with self.next_release() as release:
            release.write_all(tables)
        return release

    def fold_patches(self) -> None:
        """Compact each patched table with a full rewrite, so reads no longer need a join."""
        with self.next_release() as release:
            for table in list(filter(release.patch_folders, release.tables)):
                if date_col := release.tables[table].get("month_of"):
                    release.write_months(table, release.read(table), date_col)
                else:
                    release.write(table, release.read(table))

    def register_views(self, database: str) -> None:
        """Register a catalog view per table for SQL and BI tools. Later releases refresh them."""
        with self.next_release() as release:
            release.databases = sorted({*release.databases, database})
        release.point_views(release.tables)

    def unused_folders(self) -> list[str]:
        """List unreferenced folders left by superseded versions and unpublished writes.

        Folders still referenced by a catalog view are excluded, e.g. after a crash between publish
        and view refresh. Paths that do not match the write ID pattern are never listed.
        """
        release = self.current()
        referenced = {f"{self.root}/{folder}" for folder in release.exports.values()}
        for table in release.tables:
            referenced.update(release.folders(table), release.patch_folders(table))
            for database in release.databases:
                referenced.update(self._folders_of_view(f"`{database}`.`{table}`"))
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        candidates = []
        for path in files.matches(self.spark, self.root, f"*/{_WRITE_ID_PATTERN}"):
            has_live_partition = path in referenced_parents
            candidates += (
                _list_month_partitions(self.spark, path)
                if has_live_partition
                else [path]
            )
        return [folder for folder in candidates if folder not in referenced]

    def _folders_of_view(self, view: str) -> list[str]:
        if not self.spark.catalog.tableExists(view):
            return []
        (ddl,) = self.spark.sql(f"SHOW CREATE TABLE {view}").first()
        folder_pattern = f"/([^/`]+/{_WRITE_ID_PATTERN}(?:/{_MONTH_COLUMN}=[^`]+)?)`"
        return [f"{self.root}/{folder}" for folder in re.findall(folder_pattern, ddl)]


def _list_month_partitions(spark: SparkSession, write: str) -> list[str]:
    return files.matches(spark, write, f"{_MONTH_COLUMN}=*")


def _may_contain_months(month: str, requested: Collection[str] | None) -> bool:
    """Return whether the ``month`` partition may contain rows from the requested months."""
    return (
        requested is None
        or month in requested
        or (month == _ANY_MONTH and len(requested) > 0)
    )

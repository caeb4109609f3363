"""Atomic multi-table commits on plain Parquet.

Overwriting a Parquet directory deletes it first, so readers can see partial data and a failed job
loses the table. Instead, every write goes to a new directory, and a small versioned manifest
records which directories are current:

    root/report/commit=000001-77b05d21/part-*.parquet
    root/leads/commit=000002-1f3a9c0e/bucket_of_64=7/part-*.parquet
    root/_manifests/000000000002.json

Readers see either all of a commit or none of it, and nothing is ever deleted. Each root supports
one writer at a time; a commit fails with no effect if a concurrent writer commits first.
"""

from __future__ import annotations

import copy
import json
import re
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from leadloom.session import observed, run_concurrently
from leadloom.sources.files import Folder

_TABLE_NAME_PATTERN = re.compile(r"[^\W_][\w-]*")
# Commit directories use Hive-style partition names so one scan can read and prune partitions across commits.
_COMMIT = "commit"


@dataclass(frozen=True)
class Replace:
    """Overwrite the entire table with `rows`."""

    rows: DataFrame
    partition_by: str | None = None
    file_format: str = "parquet"


@dataclass(frozen=True)
class Append:
    """Append `rows` to an unpartitioned Parquet table. An empty append adds no directory to the manifest."""

    rows: DataFrame


@dataclass(frozen=True)
class ReplacePartitions:
    """Overwrite the `column` partitions listed in `values` (all if None), including those absent from `rows`."""

    rows: DataFrame
    column: str
    values: Collection[Any] | None


@dataclass(frozen=True)
class Declare:
    """Register a table without writing data: either empty or backed by immutable Parquet files at `path`."""

    schema: str
    path: str | None = None


Change = Replace | Append | ReplacePartitions | Declare


class TableSet:
    """A snapshot of the tables under one root, as of when this instance last opened, refreshed or committed them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._manifests = Folder(spark, f"{self.root}/_manifests")
        manifest_files = [
            name for name in self._manifests.names() if name.endswith(".json")
        ]
        self._manifest = {"version": 0, "tables": {}, "progress": {}}
        if manifest_files:
            self._manifest = json.loads(self._manifests.read_text(manifest_files[-1]))

    def __contains__(self, name: str) -> bool:
        return name in self._manifest["tables"]

    @property
    def version(self) -> int:
        """The number of commits as of this snapshot."""
        return self._manifest["version"]

    def refresh(self) -> TableSet:
        """Advance to the latest commit. Writers must refresh before a read-modify-write cycle, never during one."""
        version = self.version
        while self._manifests.has(_manifest_name(version + 1)):
            version += 1
        if version > self.version:
            self._manifest = json.loads(
                self._manifests.read_text(_manifest_name(version))
            )
        return self

    def latest(self) -> TableSet:
        """Return a new snapshot at the latest commit, leaving this instance unchanged."""
        return copy.copy(self).refresh()

    def names(self) -> list[str]:
        """List the current table names."""
        return sorted(self._manifest["tables"])

    def progress(self, marker: str, default: Any = None) -> Any:
        """Return a progress marker committed with the tables, such as the last applied batch id."""
        return self._manifest["progress"].get(marker, default)

    def folders(self, name: str) -> list[str]:
        """List the directories containing a table's current data files, for use by external readers."""
        return [self._location(name, part) for part in self._parts(name)]

    def superseded_folders(self, name: str) -> list[str]:
        """List a table's directories that the current version does not reference.

        A retention job may delete them when no writer or reader of an older snapshot is active.
        """
        current, superseded = set(self.folders(name)), []
        active_commit_dirs = (
            {directory.rpartition("/")[0] for directory in current}
            if self.partition_column(name)
            else set()
        )
        for directory in self._subfolders(f"{self.root}/{name}"):
            superseded += (
                self._subfolders(directory)
                if directory in active_commit_dirs
                else [directory]
            )
        return sorted(set(superseded) - current)

    def partition_column(self, name: str) -> str | None:
        """Return the column used for partition overwrites, or None if the table has none."""
        return self._manifest["tables"].get(name, {}).get("column")

    def read(self, name: str, partitions: Collection[Any] | None = None) -> DataFrame:
        """Read a table, listing and scanning only `partitions` if given. The result is pinned to this version."""
        if name not in self:
            raise KeyError(f"No table {name!r} in {self.root}")
        table = self._manifest["tables"][name]
        schema, parts = (
            StructType.fromJson(table["schema"]).toNullable(),
            table["parts"],
        )
        if partitions is not None:
            partition_values = set(map(str, partitions))
            parts = [part for part in parts if part["value"] in partition_values]
        if not parts:
            return (
                self.spark.range(1)
                .select(lit(None).cast(schema).alias("row"))
                .select("row.*")
                .limit(0)
            )
        reader = self.spark.read.format(table["format"]).schema(schema)
        if "column" in table:
            reader = reader.option("basePath", f"{self.root}/{name}")
        return reader.load([self._location(name, part) for part in parts]).to(schema)

    def commit(
        self,
        changes: Mapping[str, Change | DataFrame],
        progress: Mapping[str, Any] | None = None,
        drop_others: bool = False,
    ) -> TableSet:
        """Write all `changes`, then publish them atomically with the `progress` markers.

        A plain DataFrame is treated as `Replace`. If `drop_others` is set, tables not in `changes`
        are dropped from the manifest.
        """
        for name in changes:
            if not _TABLE_NAME_PATTERN.fullmatch(name):
                raise ValueError(
                    f"{name!r} can't name a table: use letters, digits, '_' and '-'"
                )
        table_entries = run_concurrently(
            self.spark,
            {
                name: partial(self._apply, name, change)
                for name, change in changes.items()
            },
        )
        manifest = {
            "version": self.version + 1,
            "tables": (
                table_entries
                if drop_others
                else {**self._manifest["tables"], **table_entries}
            ),
            "progress": {**self._manifest["progress"], **(progress or {})},
        }
        self._manifests.create_text(
            _manifest_name(manifest["version"]), json.dumps(manifest)
        )
        self._manifest = manifest
        return self

    def _parts(self, name: str) -> list[dict]:
        return self._manifest["tables"][name]["parts"] if name in self else []

    def _location(self, name: str, part: dict) -> str:
        return part.get("external") or f"{self.root}/{name}/{part['folder']}"

    def _subfolders(self, directory: str) -> list[str]:
        return [
            f"{directory}/{entry}"
            for entry in Folder(self.spark, directory).names()
            if not entry.startswith(("_", "."))
        ]

    def _apply(self, name: str, change: Change | DataFrame) -> dict:
        """Write one change and return the table's new manifest entry."""
        match change:
            case DataFrame():
                return _build_manifest_entry(change.schema, [self._write(name, change)])
            case Replace(df, partition_by, file_format):
                return _build_manifest_entry(
                    df.schema,
                    [self._write(name, df, partition_by, file_format)],
                    file_format,
                )
            case Append(df):
                new_part, (count,) = observed(
                    df, partial(self._write, name), "count(1)"
                )
                return _build_manifest_entry(
                    df.schema,
                    [*self._parts(name), new_part] if count else self._parts(name),
                )
            case ReplacePartitions(df, column, _):
                return {
                    **_build_manifest_entry(
                        df.schema, self._replace_partitions(name, change)
                    ),
                    "column": column,
                }
            case Declare(schema, path):
                parts = [{"external": Folder(self.spark, path).uri()}] if path else []
                return _build_manifest_entry(StructType.fromDDL(schema), parts)
        raise TypeError(f"Not a table change: {change!r}")

    def _replace_partitions(self, name: str, change: ReplacePartitions) -> list[dict]:
        existing_parts = [] if change.values is None else self._parts(name)
        if existing_parts and self.partition_column(name) != change.column:
            raise ValueError(f"{name} is not partitioned by {change.column}")
        commit_dir = self._write(name, change.rows, change.column)["folder"]
        new_parts = [
            {
                "folder": f"{commit_dir}/{entry}",
                "value": unquote(entry.partition("=")[2]),
            }
            for entry in Folder(self.spark, f"{self.root}/{name}/{commit_dir}").names()
            if "=" in entry
        ]
        replaced_values = set(map(str, change.values or ()))
        if change.values is not None and (
            unexpected_values := {part["value"] for part in new_parts} - replaced_values
        ):
            raise ValueError(
                f"Rows for {name} lie outside the partitions to replace: {sorted(unexpected_values)}"
            )
        return [
            *(part for part in existing_parts if part["value"] not in replaced_values),
            *new_parts,
        ]

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ) -> dict:
        part = {"folder": f"{_COMMIT}={self.version + 1:06d}-{uuid.uuid4().hex[:8]}"}
        df.write.save(
            self._location(name, part), format=file_format, partitionBy=partition_by
        )
        return part


def _manifest_name(version: int) -> str:
    return f"{version:012d}.json"


def _build_manifest_entry(
    schema: StructType, parts: list[dict], file_format: str = "parquet"
) -> dict:
    return {"schema": schema.jsonValue(), "format": file_format, "parts": parts}


def publish(df: DataFrame, root: str, name: str) -> DataFrame:
    """Overwrite one table under `root` and read it back."""
    return TableSet(df.sparkSession, root).commit({name: df}).read(name)

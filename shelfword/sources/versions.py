"""Versioned Parquet tables with atomic multi-table commits and snapshot reads.

New rows are written to a new folder under ``data``. A numbered JSON manifest under ``versions``
lists the folders that make up each table, and publishing that manifest is the commit. A job that
fails before committing leaves only unreferenced folders. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfword.errors import MissingInputError
from shelfword.execution import run_concurrently
from shelfword.sources import files

# Once a table reaches MAX_FOLDERS, its newest folders are compacted. An older folder is included
# only if it has at most MERGE_RATIO times their rows, so small appends never rewrite a large table.
MAX_FOLDERS, MERGE_RATIO = 16, 2


@dataclass(frozen=True)
class TableAppend:
    """Rows to append to a table, and the function that merges rows during compaction."""

    rows: DataFrame
    merge: Callable[[DataFrame], DataFrame] = lambda df: df


@dataclass(frozen=True)
class Version:
    """A snapshot of the tables at ``root``, with JSON metadata in ``properties``."""

    spark: SparkSession
    root: str
    number: int = 0
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, root: str) -> Version:
        """Load the latest version, or an empty version 0 if nothing has been committed."""
        manifest_name = files.get_last_glob_match(spark, f"{root}/versions/*.json")
        if not manifest_name:
            return cls(spark, root)
        manifest = json.loads(
            files.read_text(spark, f"{root}/versions/{manifest_name}")
        )
        return cls(spark, root, **manifest)

    def read(self, name: str) -> DataFrame:
        """Read all data folders of a table without merging their rows."""
        if name not in self.tables:
            raise MissingInputError(f"No table {name} found at {self.root}")
        return self._read(name, self.tables[name]["folders"])

    def has_additions(self, name: str) -> bool:
        return len(self.tables[name]["folders"]) > 1

    def with_properties(self, **properties: Any) -> Version:
        """Return a copy with the given properties set, to be persisted by the next commit."""
        return replace(self, properties=self.properties | properties)

    def keeping(self, *names: str) -> Version:
        """Return a copy with only the named tables; the next commit drops the rest."""
        return replace(
            self, tables={n: table for n, table in self.tables.items() if n in names}
        )

    def cleared(self) -> Version:
        """Return an empty version that replaces this one when committed."""
        return Version(self.spark, self.root, self.number)

    def stage(self, changes: dict[str, DataFrame | TableAppend]) -> Version:
        """Stage overwrites and appends, visible only to the returned version until committed."""
        writes = [
            partial(self._write, name, change) for name, change in changes.items()
        ]
        table_metadata = run_concurrently(self.spark, *writes) if writes else []
        return replace(self, tables=self.tables | dict(zip(changes, table_metadata)))

    def combined(self, *staged: Version) -> Version:
        """Return a copy that includes the new tables of versions staged from this one."""
        staged_tables = {
            name: table for version in staged for name, table in version.tables.items()
        }
        return replace(self, tables=staged_tables | self.tables)

    def commit(
        self, changes: dict[str, DataFrame | TableAppend], **properties: Any
    ) -> Version:
        """Publish a new version with the given changes and properties, carrying over the rest."""
        manifest = {
            "number": self.number + 1,
            "tables": self.stage(changes).tables,
            "properties": self.properties | properties,
        }
        path = f"{self.root}/versions/{manifest['number']:010d}.json"
        files.publish_text(self.spark, path, json.dumps(manifest, ensure_ascii=False))
        return Version(self.spark, self.root, **manifest)

    def unused_folders(self) -> list[str]:
        """List data folders this version doesn't reference, for the caller's retention policy."""
        referenced = {
            folder for table in self.tables.values() for folder in table["folders"]
        }
        all_folders = files.list_folder(self.spark, f"{self.root}/data")
        return [
            f"{self.root}/data/{folder}"
            for folder in all_folders
            if folder not in referenced
        ]

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self.tables[name]["schema"])
        return self.spark.read.schema(schema).parquet(
            *[f"{self.root}/data/{f}" for f in folders]
        )

    def _too_large_to_merge(self, name: str, folders: list[str]) -> list[str]:
        retained = folders[:-2]
        merged_count = self._read(name, folders[-2:]).count()
        while (
            retained
            and (row_count := self._read(name, retained[-1:]).count())
            <= MERGE_RATIO * merged_count
        ):
            retained = retained[:-1]
            merged_count = merged_count + row_count
        return retained

    def _write(self, name: str, change: DataFrame | TableAppend) -> dict[str, Any]:
        existing = self.tables.get(name, {}).get("folders", [])
        if not isinstance(change, TableAppend):
            df, retained = change, []
        elif len(existing) < MAX_FOLDERS:
            df, retained = change.rows, existing
        else:
            retained = self._too_large_to_merge(name, existing)
            df = change.merge(
                self._read(name, existing[len(retained) :]).unionByName(change.rows)
            )
        folder = f"{name}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.root}/data/{folder}")
        return {"schema": df.schema.jsonValue(), "folders": [*retained, folder]}

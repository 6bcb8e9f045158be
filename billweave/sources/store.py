"""Atomic replace and append across multiple Parquet tables, using a write-then-publish protocol.

Spark writes each result to a new directory. A versioned manifest then records each table's
directories, along with the job's progress. Readers see the previous tables until that manifest is
committed, so a job can be interrupted at any point and safely rerun. Nothing is overwritten, and
unreferenced directories are deleted only on request and only by the run that wrote them.
"""

import json
from bisect import bisect_left
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, replace
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from billweave.errors import ConcurrentRunError, MissingTableError
from billweave.functions.expressions import aliased_columns
from billweave.operators.reshape import create_literal_table
from billweave.session import run_concurrently
from billweave.sources.files import Folder
from billweave.sources.scratch import output_folder

# An append that takes a table above this limit compacts its newest, smallest directories.
MAX_FOLDERS = 16


@dataclass(frozen=True)
class Written:
    """Metadata for a dataset written by Spark. Directory paths are relative to the store."""

    folder_rows: dict[str, int]
    schema: dict
    file_format: str = "parquet"

    @property
    def folders(self) -> list[str]:
        """The data directories, oldest first."""
        return list(self.folder_rows)

    @property
    def rows(self) -> int:
        """The total row count across all directories."""
        return sum(self.folder_rows.values())

    def extended_by(self, other: "Written") -> "Written":
        """Return this dataset with ``other`` appended. Both must have the same schema and file format."""
        return (
            replace(self, folder_rows=self.folder_rows | other.folder_rows)
            if other.rows
            else self
        )


Tables = Mapping[str, DataFrame | Written]


class Update(NamedTuple):
    """Tables to replace and append to in a single commit: ``store.publish(*update)``."""

    replacing: Tables | None = None
    appending: Tables | None = None


class Store:
    """The tables under one directory, as of the manifest this instance last loaded or published.

    Attributes:
        tables: Metadata for each published table.
        notes: JSON-serializable progress metadata, committed together with the tables.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, location)
        self.version = self._latest_version()
        manifest = (
            json.loads(self.folder.read_text(_manifest_name(self.version)))
            if self.version
            else {}
        )
        self.tables = {
            name: Written(**entry) for name, entry in manifest.get("tables", {}).items()
        }
        self.notes: dict[str, Any] = manifest.get("notes", {})

    @classmethod
    def for_job(cls, spark: SparkSession, job_name: str, target: str | None) -> "Store":
        """Open the store at ``target``, or a new store in the shared directory if no target is given."""
        return cls(spark, target or output_folder(spark, job_name))

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        """Read a published table. The returned DataFrame is a snapshot, unaffected by later commits."""
        if name not in self.tables:
            raise MissingTableError(
                f"no table {name} has been published in {self.folder.location}"
            )
        return self.scan(self.tables[name])

    def read_or_empty(self, name: str, schema: str) -> DataFrame:
        """Read a table, or return an empty DataFrame with the given DDL schema if it is not yet published."""
        return (
            self.read(name)
            if name in self.tables
            else create_literal_table(self.spark, schema, []).limit(0)
        )

    def scan(self, written: Written) -> DataFrame:
        """Read a written dataset, whether or not it has been published."""
        reader = self.spark.read.format(written.file_format).schema(
            StructType.fromJson(written.schema)
        )
        return reader.load([self.folder.path(folder) for folder in written.folders])

    def new_folder(self, name: str) -> str:
        """Return a unique directory path for a new version of ``name``, relative to the store."""
        return self.folder.new_name(f"{name}/{self.version + 1:08d}-")

    def write(self, name: str, df: DataFrame, file_format: str = "parquet") -> Written:
        """Write ``df`` and record its row count, without publishing it."""
        folder = self.new_folder(name)
        observation = Observation()
        df.observe(observation, *aliased_columns(rows="count(*)")).write.format(
            file_format
        ).save(self.folder.path(folder))
        return Written(
            {folder: observation.get["rows"]}, df.schema.jsonValue(), file_format
        )

    def write_all(self, tables: Tables) -> dict[str, Written]:
        """Write multiple tables concurrently. Tables that are already written are returned unchanged."""
        pending = {
            name: table
            for name, table in tables.items()
            if not isinstance(table, Written)
        }
        return {**tables, **run_concurrently(self.spark, self.write, pending)}

    def publish(
        self,
        replacing: Tables | None = None,
        appending: Tables | None = None,
        dropping: Collection[str] = (),
        **notes: Any,
    ) -> None:
        """Drop, replace and append to tables, in that order, and update ``notes`` in one atomic commit."""
        appending = appending or {}
        tables = {
            name: written
            for name, written in self.tables.items()
            if name not in dropping
        }
        for name, written in self.write_all({**(replacing or {}), **appending}).items():
            tables[name] = (
                tables[name].extended_by(written)
                if name in appending and name in tables
                else written
            )
        fragmented_tables = {
            name: tables[name]
            for name in appending
            if len(tables[name].folders) > MAX_FOLDERS
        }
        tables |= run_concurrently(self.spark, self._compacted, fragmented_tables)
        notes = {**self.notes, **notes}
        manifest = {
            "tables": {name: asdict(written) for name, written in tables.items()},
            "notes": notes,
        }
        temp_path = f"_manifests/draft-{uuid4().hex}"
        self.folder.create_text(temp_path, json.dumps(manifest))
        try:
            self.folder.rename(temp_path, _manifest_name(self.version + 1))
        except FileExistsError as error:
            raise ConcurrentRunError(
                f"another run has published to {self.folder.location}"
            ) from error
        self.version, self.tables, self.notes = self.version + 1, tables, notes

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table and the temporary view of the same name, and return the stored table."""
        self.publish({name: df})
        stored_df = self.read(name)
        stored_df.createOrReplaceTempView(name)
        return stored_df

    def free_unused(self) -> None:
        """Delete unreferenced directories written by this instance. DataFrames that read them become invalid."""
        referenced_folders = Store(self.spark, self.folder.location)._folders_in_use()
        for folder in self.folder.own_names - referenced_folders:
            self.folder.discard(folder)

    def unused_folders(self) -> list[str]:
        """List paths orphaned by replaced versions or interrupted runs, excluding writes that may still be published."""
        unreferenced = (
            set(self.folder.matching(f"[^_]*/{'[0-9]' * 8}-*")) - self._folders_in_use()
        )
        return [
            self.folder.path(folder)
            for folder in sorted(unreferenced)
            if int(folder.split("/")[1][:8]) <= self.version
        ]

    def _folders_in_use(self) -> set[str]:
        return {
            "/".join(folder.split("/")[:2])
            for written in self.tables.values()
            for folder in written.folders
        }

    def _compacted(self, name: str, table: Written) -> Written:
        """Compact the newest directories of a table.

        Stops at a directory with over twice their combined row count, which limits write amplification.
        """
        retained = dict(table.folder_rows)
        to_compact = dict([retained.popitem(), retained.popitem()])
        while retained and next(reversed(retained.values())) <= 2 * sum(
            to_compact.values()
        ):
            to_compact.update([retained.popitem()])
        compacted_df = self.scan(replace(table, folder_rows=to_compact)).hint(
            "rebalance"
        )
        return replace(table, folder_rows=retained).extended_by(
            self.write(name, compacted_df, table.file_format)
        )

    def _latest_version(self) -> int:
        """Binary-search for the latest manifest to avoid a directory listing. Versions are consecutive from 1."""
        upper_bound = 1
        while self.folder.has(_manifest_name(upper_bound)):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not self.folder.has(_manifest_name(version)),
        )


def _manifest_name(version: int) -> str:
    return f"_manifests/{version:08d}.json"

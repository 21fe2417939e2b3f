"""Parquet tables with atomic commits, so an interrupted job cannot corrupt them.

Each write goes to a new directory and is then committed by adding a versioned manifest that lists
the table's directories::

    table/_manifests/0000000002.json
    table/write-0000000001-3fa9c2d1/part=2023-01-01/*.parquet
    table/write-0000000002-b07e5a44/part=2023-01-02/*.parquet

Readers use the latest manifest, so they never see partial output and a job can overwrite a table
it is reading. Writes never delete data; ``clean_up`` removes superseded directories.
"""

import json
import time
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import timedelta
from itertools import pairwise
from operator import ne

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.operators.groups import union_all
from reelmart.sources import files
from reelmart.sources.schemas import conform_to_schema, create_empty_df

# Each append adds a directory to a partition. ``compact`` merges them above this threshold.
MAX_FOLDERS_PER_PART = 32

_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"


class Manifest:
    """A snapshot of a location's committed state, as of loading or this instance's last ``publish``.

    ``parts`` maps each partition to its directories. ``marks`` is job metadata that tracks which
    input has been processed. It is committed atomically with the data, so the two stay consistent.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.pattern = files.join(root, "_manifests", "*.json")
        latest_path = files.find_last_match(spark, self.pattern)
        state = json.loads(files.read_text(spark, latest_path)) if latest_path else {}
        self.exists = latest_path is not None
        self.number: int = state.get("number", -1)
        self.parts: dict[str, list[str]] = state.get("parts", {})
        self.marks: dict[str, str] = state.get("marks", {})
        self.columns = (
            StructType.fromJson(state["columns"]) if state.get("columns") else None
        )

    def claim(self) -> None:
        """Create the initial manifest if there is none. Raises if it would hide existing data."""
        if not self.exists:
            if files.list_entries(self.spark, self.root):
                raise FileExistsError(
                    f"{self.root} holds other data, which a write would hide"
                )
            # Commit an empty manifest so a failed first write is not mistaken for plain Parquet.
            self.publish({})

    def new_folder(self) -> str:
        """Return an output directory name for the next write, relative to the root."""
        self.claim()
        return files.generate_owned_dir_name(f"write-{self.number + 1:010d}")

    def check_columns(self, schema: StructType) -> None:
        """Raise ``ValueError`` on incompatible column names. Columns may only be appended."""
        if self.columns and any(map(ne, self.columns.names, schema.names)):
            raise ValueError(
                f"{self.root} holds {self.columns.names}, not {schema.names}"
            )

    def publish(
        self, parts: dict[str, list[str]], marks: Mapping[str, str] | None = None
    ) -> None:
        """Commit ``parts`` as a new version. Raises ``FileExistsError`` on a concurrent commit."""
        version = self.number + 1
        merged_marks = self.marks | dict(marks or {})
        schema_json = self.columns and self.columns.jsonValue()
        state = {
            "number": version,
            "columns": schema_json,
            "parts": parts,
            "marks": merged_marks,
        }
        old_folders = set(self.folders())
        new_folders = set().union(*parts.values())
        state["appended"] = (
            sorted(new_folders - old_folders) if old_folders <= new_folders else []
        )
        path = files.join(self.root, "_manifests", f"{version:010d}.json")
        files.create_file_atomically(
            self.spark, path, json.dumps(state, sort_keys=True)
        )
        self.exists, self.number, self.parts, self.marks = (
            True,
            version,
            parts,
            merged_marks,
        )

    def folders(self, parts: Collection[str] | None = None) -> list[str]:
        """Return the directories of the given partitions (default: all).

        Paths are relative to the root, except for linked directories, which are URIs.
        """
        partition_names = [
            name for name in self.parts if parts is None or name in parts
        ]
        return [folder for name in partition_names for folder in self.parts[name]]

    def paths(self, parts: Collection[str] | None = None) -> list[str]:
        """Return the full paths of ``folders``."""
        return [self.locate(folder) for folder in self.folders(parts)]

    def locate(self, folder: str) -> str:
        """Resolve a directory to its full path."""
        return folder if _is_linked(folder) else files.join(self.root, folder)

    def read(
        self, folders: Collection[str], schema: StructType | None = None
    ) -> DataFrame:
        """Read the given directories, using the schema of the latest write by default."""
        schema = schema or self.columns
        if schema is None:
            raise FileNotFoundError(f"no table is published in {self.root}")
        self.check_columns(schema)
        if not folders:
            return create_empty_df(self.spark, schema)
        managed_paths = [
            self.locate(folder) for folder in folders if not _is_linked(folder)
        ]
        # Partition discovery only works for a linked directory if it is read separately.
        path_groups = [
            managed_paths,
            *([folder] for folder in folders if _is_linked(folder)),
        ]
        reader = self.spark.read.schema(schema)
        return union_all(reader.parquet(*paths) for paths in path_groups if paths)

    def check_division(self, partition_scheme: str) -> None:
        """Record the partition scheme, or raise ``ValueError`` if a different one is recorded."""
        if self.marks.setdefault("division", partition_scheme) != partition_scheme:
            raise ValueError(
                f"{self.root} is divided by {self.marks['division']}, not {partition_scheme}"
            )

    def clean_up(self, retention: timedelta) -> list[str]:
        """Delete the ``unused_folders`` written by this run and return those from earlier runs.

        Linked data and files not managed by the table are never included.
        """
        return files.remove_owned_dirs(self.spark, self.unused_folders(retention))

    def unused_folders(self, retention: timedelta = timedelta(0)) -> list[str]:
        """List the directories left by failed writes or superseded at least ``retention`` ago.

        ``retention`` should cover the longest-running reader. In-progress writes are excluded.
        """
        referenced = set(self.folders())
        cutoff_ms = (time.time() - retention.total_seconds()) * 1000
        for manifest_file, next_manifest_file in pairwise(
            files.list_matches(self.spark, self.pattern)
        ):
            if retention and next_manifest_file.modified > cutoff_ms:
                state = json.loads(files.read_text(self.spark, manifest_file.path))
                referenced.update(*state["parts"].values())
        referenced_write_dirs = {folder.split("/")[0] for folder in referenced}
        in_progress_prefix = f"write-{self.number + 1:010d}"
        unused_paths = []
        for write_dir in files.list_matches(
            self.spark, files.join(self.root, "write-*")
        ):
            if write_dir.name in referenced or write_dir.name >= in_progress_prefix:
                continue
            if write_dir.name not in referenced_write_dirs:
                unused_paths.append(write_dir.path)
                continue
            parts = files.list_entries(self.spark, write_dir.path)
            unused_paths += [
                part.path
                for part in parts
                if f"{write_dir.name}/{part.name}" not in referenced
            ]
        return unused_paths


class StoredTable:
    """A table with an explicit schema, optionally partitioned by the expression ``part``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        part: Column | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.part = (
            None if part is None else F.coalesce(part.cast("string"), F.lit("null"))
        )
        self.manifest = Manifest(spark, root)
        self.manifest.check_columns(schema)

    @property
    def parts(self) -> list[str]:
        return list(self.manifest.parts)

    @property
    def marks(self) -> Mapping[str, str]:
        return self.manifest.marks

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (default: all), unaffected by later writes."""
        return self.manifest.read(self.manifest.folders(parts), self.schema)

    def read_written(self, folders: Collection[str]) -> DataFrame:
        """Read the directories returned by a write."""
        return self.manifest.read(folders, self.schema)

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the existing partitions that the rows of ``df`` belong to."""
        if self.part is None or not self.parts:
            return self.parts
        partitions_df = df.select(self.part.alias(_PARTITION_COLUMN)).distinct()
        return [
            row[_PARTITION_COLUMN]
            for row in partitions_df.filter(
                F.col(_PARTITION_COLUMN).isin(self.parts)
            ).collect()
        ]

    def append(
        self,
        df: DataFrame,
        marks: Mapping[str, str] | None = None,
        regroup: bool = True,
    ) -> dict[str, str]:
        """Append ``df`` to the table; see ``replace``."""
        return self.replace(df, (), marks, regroup)

    def replace(
        self,
        df: DataFrame,
        parts: Collection[str] | None = None,
        marks: Mapping[str, str] | None = None,
        regroup: bool = True,
    ) -> dict[str, str]:
        """Drop the given partitions (default: all) and add ``df`` in a single commit.

        ``regroup`` rebalances rows by partition to produce evenly sized files, splitting large
        partitions across tasks. It is unnecessary if each task already holds only a few partitions.
        Returns the new directory of each partition written.
        """
        written_folders = self._write(conform_to_schema(df, self.schema), regroup)
        self._publish(written_folders, self.parts if parts is None else parts, marks)
        return written_folders

    def link(
        self, part: str, path: str, marks: Mapping[str, str] | None = None
    ) -> None:
        """Add the Parquet data at ``path`` without copying it. It must not change afterwards."""
        self.manifest.claim()
        self._publish({part: files.qualify_path(self.spark, path)}, (), marks)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` into the table, matching on ``keys`` with null-safe equality.

        The keys must determine the partition, as only affected partitions are read and rewritten.
        ``df`` is evaluated more than once, so it should be materialized.
        """
        parts = self.parts_of(df)
        existing_df = self.read(parts).alias("stored")
        join_conditions = [
            F.col(f"stored.{key}").eqNullSafe(F.col(f"new.{key}")) for key in keys
        ]
        unchanged_df = existing_df.join(
            df.select(*keys).alias("new"), join_conditions, "left_anti"
        )
        self.replace(unchanged_df.unionByName(df.select(self.schema.names)), parts)

    def compact(
        self, reduce_fn: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Rewrite partitions fragmented by appends, optionally applying ``reduce_fn`` to them."""
        parts = self.manifest.parts
        if fragmented_partitions := [
            name for name in parts if len(parts[name]) > MAX_FOLDERS_PER_PART
        ]:
            df = self.read(fragmented_partitions)
            self.replace(reduce_fn(df) if reduce_fn else df, fragmented_partitions)

    def _write(self, df: DataFrame, regroup: bool) -> dict[str, str]:
        folder = self.manifest.new_folder()
        path = self.manifest.locate(folder)
        if self.part is None:
            df.write.parquet(path)
            return {_DEFAULT_PARTITION: folder}
        df = df.withColumn(_PARTITION_COLUMN, self.part)
        (df.hint("rebalance", _PARTITION_COLUMN) if regroup else df).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(path)
        return {
            entry.name.removeprefix(f"{_PARTITION_COLUMN}="): files.join(
                folder, entry.name
            )
            for entry in files.list_entries(self.spark, path)
        }

    def _publish(
        self,
        added: Mapping[str, str],
        dropped: Collection[str],
        marks: Mapping[str, str] | None,
    ) -> None:
        parts = {
            name: folders
            for name, folders in self.manifest.parts.items()
            if name not in dropped
        }
        for name, folder in added.items():
            parts[name] = [*parts.get(name, []), folder]
        self.manifest.columns = self.schema
        self.manifest.publish(parts, marks)


def store(df: DataFrame, root: str) -> DataFrame:
    """Overwrite the table at ``root`` with ``df`` and read it back."""
    table = StoredTable(df.sparkSession, root, df.schema.toNullable())
    table.replace(df)
    return table.read()


def read_folder(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a stored table, or a plain Parquet file or directory if there is no manifest."""
    manifest = Manifest(spark, path)
    if manifest.exists:
        return manifest.read(manifest.folders(), schema)
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def _is_linked(folder: str) -> bool:
    return ":/" in folder

"""A versioned Parquet table with atomic commits.

Overwriting a directory deletes it first, so a failure mid-write would lose the table. Instead,
each update is a regular Spark write to a new directory, committed by publishing a small manifest
that references it. Unaffected partitions are neither read nor rewritten.
"""

import json
from collections import deque
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from offblock import files
from offblock.scratch import cached

# Number of recent versions to retain, so that in-flight queries on them can finish.
RETAINED_VERSIONS = 10

_PARTITION_COLUMN = "part"


@dataclass
class _Manifest:
    version: int = 0
    schema: dict | None = None
    folders: dict[str, list[int]] = field(default_factory=dict)
    note: dict = field(default_factory=dict)


class VersionedTable:
    """A snapshot of the table at ``path`` when opened, plus the commits made by this instance.

    ``partition_expr`` is a non-null integer expression over the table's columns with bounded
    cardinality, such as a calendar month. Readers can omit it. Only a single writer is
    supported: a commit fails if another writer has published a version in the meantime.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_expr: Column | None = None
    ):
        self._spark = spark
        self._path = path
        self._partition = partition_expr
        self._manifest = _Manifest()
        if manifest_files := files.list_names(spark, f"{path}/versions"):
            manifest_json = files.read_text(
                spark, f"{path}/versions/{manifest_files[-1]}"
            )
            self._manifest = _Manifest(**json.loads(manifest_json))
        self._recent: deque[_Manifest] = deque(maxlen=RETAINED_VERSIONS)
        self._own_folders: list[files.ManagedDirectory] = []

    @property
    def exists(self) -> bool:
        """Whether any version has been committed."""
        return self._manifest.version > 0

    @property
    def version(self) -> int:
        """The current version, equal to the number of commits."""
        return self._manifest.version

    @property
    def note(self) -> Mapping:
        """Writer metadata committed with the data, such as the batches already applied."""
        return self._manifest.note

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        return self._scan(self._manifest.folders, partitions)

    def read_before_last(self, partitions: Iterable[int]) -> DataFrame:
        """Read the given partitions, excluding rows written by the latest commit."""
        return self._scan(dict(sorted(self._manifest.folders.items())[:-1]), partitions)

    def last_written(self) -> tuple[DataFrame, list[int]]:
        """Return the rows written by the latest commit, and their partitions."""
        latest_dir = max(self._manifest.folders)
        parts = self._manifest.folders[latest_dir]
        return self._scan({latest_dir: parts}), parts

    def written_since(self, version: int) -> list[int]:
        """Return the partitions containing rows written after ``version``."""
        newer_dirs = (
            name for name in self._manifest.folders if name > f"{version + 1:010d}"
        )
        return sorted(
            {part for name in newer_dirs for part in self._manifest.folders[name]}
        )

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values of the rows in ``df``."""
        if self._partition is None:
            return [0]
        return [row[0] for row in df.select(self._partition).distinct().collect()]

    def append(self, df: DataFrame, metadata: Mapping | None = None) -> None:
        """Append rows, creating the table if it does not exist."""
        self.replace_partitions([], df, metadata)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows, replacing existing rows with the same non-null keys."""
        if not self.exists:
            self.append(df)
            return
        with cached(df):
            self.replace_groups(df.select(*keys), df)

    def replace_groups(
        self, keys_df: DataFrame, df: DataFrame, metadata: Mapping | None = None
    ) -> None:
        """Delete the existing rows that match a row of ``keys_df``, and insert ``df``."""
        if not self.exists:
            self.append(df, metadata)
            return
        affected_parts = self.partitions_of(keys_df)
        unmatched_df = self.read(affected_parts).join(
            keys_df, keys_df.columns, "left_anti"
        )
        self.replace_partitions(
            affected_parts, unmatched_df.select(*df.columns).union(df), metadata
        )

    def replace(self, df: DataFrame, metadata: Mapping | None = None) -> None:
        """Replace all rows. ``table.replace(table.read())`` compacts the files of many appends."""
        existing_parts = [
            part for parts in self._manifest.folders.values() for part in parts
        ]
        self.replace_partitions(existing_parts, df, metadata)

    def replace_partitions(
        self, partitions: Iterable[int], df: DataFrame, metadata: Mapping | None = None
    ) -> None:
        """Delete the existing rows in the given partitions and insert ``df`` in one commit."""
        version = self._manifest.version + 1
        replaced_parts = set(partitions)
        version_dir = files.ManagedDirectory(
            self._spark, f"{self._path}/data", f"{version:010d}"
        )
        self._own_folders.append(version_dir)
        written_parts = self._write(df, version_dir.path)
        retained_dirs = {
            name: retained_parts
            for name, parts in self._manifest.folders.items()
            if (
                retained_parts := [part for part in parts if part not in replaced_parts]
            )
        }
        manifest = _Manifest(
            version=version,
            schema=df.schema.jsonValue(),
            folders={**retained_dirs, version_dir.name: written_parts},
            note={**self.note, **(metadata or {})},
        )
        manifest_json = json.dumps(asdict(manifest))
        files.publish_text(
            self._spark, f"{self._path}/versions", f"{version:010d}.json", manifest_json
        )
        self._manifest = manifest
        self._recent.append(manifest)
        self._remove_superseded()

    def unused_folders(self) -> list[str]:
        """List data directories the current version does not reference, for retention cleanup."""
        names = files.list_names(self._spark, f"{self._path}/data")
        return [
            f"{self._path}/data/{name}"
            for name in names
            if name not in self._manifest.folders
        ]

    def _write(self, df: DataFrame, path: str) -> list[int]:
        # Union onto an empty scan so the write runs in this table's session. A stateful stream's
        # micro-batch uses a session with adaptive execution off, which ignores "rebalance" hints.
        df = self._spark.read.schema(df.schema).parquet(path).union(df)
        if self._partition is None:
            df.hint("rebalance").write.parquet(f"{path}/{_PARTITION_COLUMN}=0")
        else:
            partitioned_df = df.withColumn(_PARTITION_COLUMN, self._partition).hint(
                "rebalance", _PARTITION_COLUMN
            )
            partitioned_df.write.mode("append").partitionBy(_PARTITION_COLUMN).parquet(
                path
            )
        return [
            int(name.partition("=")[2]) for name in files.list_names(self._spark, path)
        ]

    def _scan(
        self,
        parts_by_dir: Mapping[str, list[int]],
        partitions: Iterable[int] | None = None,
    ) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"nothing has been stored in {self._path} yet")
        selected_parts = None if partitions is None else set(partitions)
        paths = [
            f"{self._path}/data/{dir_name}/{_PARTITION_COLUMN}={part}"
            for dir_name, parts in parts_by_dir.items()
            for part in parts
            if selected_parts is None or part in selected_parts
        ]
        return self._spark.read.schema(
            StructType.fromJson(self._manifest.schema)
        ).parquet(*paths)

    def _remove_superseded(self) -> None:
        """Delete directories written by this instance that no retained version references."""
        referenced_dirs = {
            name for manifest in self._recent for name in manifest.folders
        }
        for directory in self._own_folders:
            if directory.name not in referenced_dirs:
                directory.remove()
        self._own_folders = [
            directory
            for directory in self._own_folders
            if directory.name in referenced_dirs
        ]

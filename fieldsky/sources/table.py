"""Parquet tables with atomic, manifest-based commits.

Overwriting a folder in place leaves the table unreadable if the job fails mid-write. Instead, every write goes to
a new folder and is committed by a small JSON manifest that lists the folders making up the table::

    <table>/write_id=<id>/<partition column>=<value>/part-*.parquet
    <table>/_manifest/0000000007.json

Files are never deleted, so in-flight reads are unaffected. Manifest versions are consecutive and must all be
retained. A table supports only one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldsky.operators.relational import broadcast_if_small

_WRITE_ID_COLUMN = "write_id"
_UNPARTITIONED_KEY = ""
_COMPACTION_MARKER = "-merged"


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits to the table first. None of the failed write is visible."""


class MicroBatch(NamedTuple):
    """Identifies a micro-batch by streaming query ID and batch ID."""

    query_id: str
    number: int


class _Files:
    """Minimal Hadoop FileSystem wrapper for manifest I/O on any file system that Spark supports."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._folder = folder
        self._fs = self._path(folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, pattern: str) -> list[str]:
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._path(self._folder, pattern)) or []
        ]

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(self._folder, name))

    def read(self, name: str) -> bytes:
        stream = self._fs.open(self._path(self._folder, name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> bool:
        """Create ``name`` atomically by renaming a temporary file. Return False if it already exists."""
        temp_path = self._path(self._folder, f"{uuid.uuid4().hex}.draft")
        target_path = self._path(self._folder, name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return not self._fs.exists(target_path) and self._fs.rename(
            temp_path, target_path
        )


def _manifest_filename(version: int) -> str:
    return f"{version:010d}.json"


def _get_compaction_generation(folder: str) -> int:
    """Return how many times the rows in a folder have been auto-compacted."""
    return int(folder.partition("/")[0].partition(_COMPACTION_MARKER)[2] or 0)


class Manifest:
    """A small, versioned JSON document. Each update writes the next version as a new file."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._files = _Files(spark, f"{folder}/_manifest")

    def load(self) -> dict:
        """Return the latest manifest, including its ``version``, or ``{"version": 0}`` if there is none.

        The latest version is found by exponential search, which avoids listing the folder.
        """

        def is_missing(version: int) -> bool:
            return not self._files.exists(_manifest_filename(version))

        upper_bound = next(filter(is_missing, (1 << exponent for exponent in count())))
        latest_version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return (
            json.loads(self._files.read(_manifest_filename(latest_version)))
            if latest_version
            else {"version": 0}
        )

    def update(self, snapshot: dict, **changes: object) -> None:
        """Commit ``snapshot`` plus ``changes`` as the next version. Fail if another writer has committed since the load."""
        document = {**snapshot, **changes, "version": snapshot["version"] + 1}
        if not self._files.create(
            _manifest_filename(document["version"]), json.dumps(document).encode()
        ):
            raise ConcurrentWriteError(f"{self._folder} was changed by another writer")


@dataclass(frozen=True)
class Table:
    """A Parquet table tracked by a manifest.

    ``schema`` (DDL) is enforced on write: extra columns are dropped and missing ones are filled with null. It also
    lets the table be read before its first write. Without it, the schema of the latest write is used. Values of
    ``partition_by`` must be numbers, dates or simple strings. The partition column and the ``required`` columns
    must not be null. ``on_change`` is called after every write.

    Every write method accepts an optional streaming ``batch`` that makes it idempotent: the write is a no-op if
    that batch has already been committed.

    Once a partition accumulates ``merge_after`` folders of the same generation, they are compacted into one folder
    of the next generation. Folders per partition and write amplification therefore grow only logarithmically.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    on_change: Callable[[], None] | None = None
    merge_after: int = 8

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return self._load()["version"] > 0

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions as strings."""
        return sorted(self._load()["folders"])

    def has_batch(self, batch: MicroBatch) -> bool:
        """Return whether this micro-batch has already been committed."""
        return self._holds(self._load(), batch)

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to ``partitions``. Pruned partitions are never listed."""
        return self._read(self._load(), partitions)

    def overwrite(self, df: DataFrame, batch: MicroBatch | None = None) -> None:
        """Overwrite the whole table with ``df``."""
        snapshot = self._load()
        self._write(snapshot, df, snapshot["folders"], batch)

    def append(self, df: DataFrame, batch: MicroBatch | None = None) -> None:
        """Append ``df`` to the table."""
        self._write(self._load(), df, (), batch)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[object],
        batch: MicroBatch | None = None,
    ) -> None:
        """Overwrite the given partitions with ``df``. Rows that belong to other partitions are appended."""
        self._write(self._load(), df, partitions, batch)

    def replace_matching(
        self, df: DataFrame, keys: DataFrame, batch: MicroBatch | None = None
    ) -> None:
        """Upsert by deleting the rows that match ``keys`` on all of its columns and inserting ``df``.

        Only partitions with deleted rows are rewritten. If ``keys`` includes the partition column, the scan is
        pruned to its partitions. ``keys`` is evaluated several times, so it should be cheap to compute or cached.
        """
        snapshot = self._load()
        affected_partitions = set(snapshot["folders"])
        if affected_partitions and self.partition_by in keys.columns:
            affected_partitions &= self._partitions_of(keys)
        if affected_partitions:
            keys = broadcast_if_small(keys)
            if self.partition_by:
                affected_partitions = self._partitions_of(
                    self._read(snapshot, affected_partitions).join(
                        keys, keys.columns, "left_semi"
                    )
                )
        if affected_partitions:
            unmatched_df = self._read(snapshot, affected_partitions).join(
                keys, keys.columns, "left_anti"
            )
            df = df.unionByName(unmatched_df, allowMissingColumns=True)
        self._write(snapshot, df, affected_partitions, batch)

    def compact(self, max_writes: int = 1) -> None:
        """Compact each partition that spans more than ``max_writes`` write folders into evenly sized files."""
        snapshot = self._load()
        fragmented = [
            partition
            for partition, folders in snapshot["folders"].items()
            if len(folders) > max_writes
        ]
        if fragmented:
            self._write(
                snapshot,
                self._read(snapshot, fragmented).hint("rebalance", *self._partitioning),
                fragmented,
                None,
            )

    def unused_folders(self) -> list[str]:
        """List the folders of superseded, failed or in-progress writes, for a retention job to expire by age."""
        referenced = {
            folder for folders in self._load()["folders"].values() for folder in folders
        }
        write_folders = _Files(self.spark, self.path).names(f"{_WRITE_ID_COLUMN}=*")
        existing = {
            folder
            for write_folder in write_folders
            for folder in self._folders_of(write_folder).values()
        }
        return [f"{self.path}/{folder}" for folder in sorted(existing - referenced)]

    @property
    def _partitioning(self) -> list[str]:
        return [self.partition_by] if self.partition_by else []

    def _load(self) -> dict:
        return {"folders": {}, "batches": {}, **Manifest(self.spark, self.path).load()}

    @staticmethod
    def _holds(snapshot: dict, batch: MicroBatch | None) -> bool:
        return (
            batch is not None
            and snapshot["batches"].get(batch.query_id, -1) >= batch.number
        )

    def _partitions_of(self, df: DataFrame) -> set[str]:
        return {
            row[0]
            for row in df.select(F.col(self.partition_by).cast("string"))
            .distinct()
            .collect()
        }

    def _folders_of(self, write_folder: str) -> dict[str, str]:
        if not self.partition_by:
            return {_UNPARTITIONED_KEY: write_folder}
        names = _Files(self.spark, f"{self.path}/{write_folder}").names(
            f"{self.partition_by}=*"
        )
        return {name.partition("=")[2]: f"{write_folder}/{name}" for name in names}

    @staticmethod
    def _folders_in(snapshot: dict, partitions: Iterable[object] | None) -> list[str]:
        selected_partitions = (
            snapshot["folders"]
            if partitions is None
            else sorted({str(partition) for partition in partitions})
        )
        return [
            folder
            for partition in selected_partitions
            for folder in snapshot["folders"].get(partition, ())
        ]

    def _read(self, snapshot: dict, partitions: Iterable[object] | None) -> DataFrame:
        return self._read_folders(snapshot, self._folders_in(snapshot, partitions))

    def _read_folders(self, snapshot: dict, folders: Iterable[str]) -> DataFrame:
        if not self.schema and not snapshot["version"]:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        schema = (
            StructType.fromDDL(self.schema)
            if self.schema
            else StructType.fromJson(snapshot["schema"])
        )
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(
            StructType(list(schema)).add(_WRITE_ID_COLUMN, "string")
        )
        return (
            reader.option("basePath", self.path)
            .parquet(*paths)
            .selectExpr(*schema.names)
        )

    def _in_schema(self, df: DataFrame) -> DataFrame:
        input_columns = set(df.columns)
        return df.selectExpr(
            *[
                f"CAST({field.name if field.name in input_columns else 'NULL'} AS {field.dataType.simpleString()}) {field.name}"
                for field in StructType.fromDDL(self.schema)
            ]
        )

    def _never_null(self, column_name: str) -> Column:
        return F.coalesce(
            F.col(column_name),
            F.raise_error(f"{column_name} must not be null in {self.path}"),
        )

    def _write(
        self,
        snapshot: dict,
        df: DataFrame,
        replaced_partitions: Iterable[object],
        batch: MicroBatch | None,
    ) -> None:
        if self._holds(snapshot, batch):
            return
        snapshot = self._commit(
            snapshot, df, set(self._folders_in(snapshot, replaced_partitions)), batch
        )
        for generation in count():
            candidates = (
                [
                    name
                    for name in names
                    if _get_compaction_generation(name) == generation
                ]
                for names in snapshot["folders"].values()
            )
            if not (
                folders_to_compact := {
                    name
                    for names in candidates
                    if len(names) >= self.merge_after
                    for name in names
                }
            ):
                break
            compacted_df = self._read_folders(snapshot, folders_to_compact).hint(
                "rebalance", *self._partitioning
            )
            snapshot = self._commit(
                snapshot,
                compacted_df,
                folders_to_compact,
                None,
                f"{_COMPACTION_MARKER}{generation + 1}",
            )
        if self.on_change:
            self.on_change()

    def _commit(
        self,
        snapshot: dict,
        df: DataFrame,
        replaced_folders: set[str],
        batch: MicroBatch | None,
        suffix: str = "",
    ) -> dict:
        """Write ``df`` to a new folder, commit it in place of ``replaced_folders``, and return the new snapshot."""
        if self.schema:
            df = self._in_schema(df)
        df = df.withColumns(
            {
                name: self._never_null(name)
                for name in (*self.required, *self._partitioning)
            }
        )
        if self.sort_by:
            df = df.sortWithinPartitions(*self._partitioning, *self.sort_by)
        write_folder = f"{_WRITE_ID_COLUMN}={uuid.uuid4().hex}{suffix}"
        df.write.partitionBy(*self._partitioning).parquet(f"{self.path}/{write_folder}")

        active_folders = {
            partition: [name for name in names if name not in replaced_folders]
            for partition, names in snapshot["folders"].items()
        }
        for partition, folder in self._folders_of(write_folder).items():
            active_folders.setdefault(partition, []).append(folder)
        changes = {
            "folders": {
                partition: names for partition, names in active_folders.items() if names
            },
            "batches": (
                {**snapshot["batches"], batch.query_id: batch.number}
                if batch
                else snapshot["batches"]
            ),
            "schema": df.schema.jsonValue(),
        }
        Manifest(self.spark, self.path).update(snapshot, **changes)
        return {**snapshot, **changes, "version": snapshot["version"] + 1}

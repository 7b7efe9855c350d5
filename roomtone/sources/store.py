"""Versioned Parquet tables with atomic overwrites.

Use a plain `Sink` for append-only data. Overwriting plain Parquet deletes the old files before
the new ones are complete, so every write here goes to a new directory, and a small JSON
manifest then lists the directories that make up the table::

    data/write=<id>/day=2024-03-01/part-....parquet
    _versions/0000000007/table.json

Readers always see a consistent snapshot, a failed job leaves the table unchanged, and a retry
of an already committed load is detected.
"""

import json
import uuid
from collections.abc import Collection
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    regexp_extract,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType

from roomtone.sources.files import Folder

# The directory name that Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_VERSION_FILE = "table.json"

# Suitable for up to about 100 million rows. Use more buckets for larger datasets.
BUCKETS = 16


class LoadId(NamedTuple):
    """Idempotency key for a write. Load numbers increase monotonically per writer."""

    writer: str
    number: int


class StagedWrite(NamedTuple):
    """Data that has been written but not yet committed to the table."""

    folders: list[str]
    schema: StructType


class ConcurrentChangeError(RuntimeError):
    """A concurrent job has already replaced the data that this commit would replace."""


@dataclass(frozen=True)
class _Version:
    number: int = 0
    partition_by: str | None = None
    columns: list[dict] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    loads: dict[str, int] = field(default_factory=dict)


def _version_folder(number: int) -> str:
    return f"_versions/{number:010d}"


class Table:
    """A versioned table, optionally partitioned by one date or integer column.

    ``partition_by`` may be omitted for an existing table. ``schema`` is used for reads before
    the first write. Replaced directories are retained so that in-flight reads can finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        schema: str | None = None,
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._empty_schema = schema
        self._version = _Version()
        self._written: set[str] = set()
        if self.exists() and partition_by not in (None, self._version.partition_by):
            raise ValueError(f"the table at {path} is not split by {partition_by}")
        self.partition_by = partition_by or self._version.partition_by

    @property
    def path(self) -> str:
        """The table's root directory."""
        return self._folder.path

    def exists(self) -> bool:
        """Return whether the table has at least one committed version."""
        return self._latest().number > 0

    def create(self) -> None:
        """Commit an empty table if none exists, so readers need not wait for the first write."""
        if not self.exists():
            self.commit(StagedWrite([], self.read().schema), [])

    def progress(self, writer_id: str) -> int | None:
        """Return a writer's last committed load number, or None if there is none."""
        return self._latest().loads.get(writer_id)

    def has(self, load_id: LoadId | None) -> bool:
        """Return whether this load, or a later one from the same writer, has been committed."""
        last_committed = self.progress(load_id.writer) if load_id else None
        return last_committed is not None and last_committed >= load_id.number

    def require_sole_writer(self, load_id: LoadId) -> None:
        """Raise if another writer has committed a load to this table.

        A stream that has lost its checkpoint gets a new writer ID and would duplicate every row.
        """
        if self._latest().loads.keys() - {load_id.writer}:
            raise RuntimeError(
                f"{self.path} was filled under another checkpoint; use a new table"
            )

    def partition_name(self) -> Column:
        """Return an expression for a row's partition value, in the format `folders` expects."""
        return coalesce(col(self.partition_by).cast("string"), lit(NULL_PARTITION))

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df``: one per day, week or bucket."""
        partitions_df = (
            df.select(self.partition_by).distinct().select(self.partition_name())
        )
        return {value for (value,) in partitions_df.collect()}

    def partitions(self) -> set[str]:
        """Return the partition values that currently contain data."""
        return {name.rpartition("=")[2] for name in self.folders()}

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the current data directories, optionally filtered to the given partitions."""
        return [
            name
            for name in self._latest().folders
            if partitions is None or name.rpartition("=")[2] in partitions
        ]

    def read(self, folders: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given directories. Later commits are not visible."""
        version = self._latest()
        if version.number:
            schema = StructType.fromJson({"fields": version.columns})
        elif self._empty_schema:
            schema = StructType.fromDDL(self._empty_schema)
        else:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        base_path = f"{self.path}/data"
        paths = [
            f"{base_path}/{name}"
            for name in (version.folders if folders is None else folders)
        ]
        reader = self.spark.read.schema(schema)
        if not paths:
            # limit(0) marks the relation as empty, so the optimizer can eliminate joins with it.
            return reader.parquet().limit(0)
        return (
            reader.option("basePath", base_path).parquet(*paths).select(*schema.names)
        )

    def files(self) -> DataFrame:
        """List the ``folder``, ``partition`` and ``bytes`` of each data file without opening it."""
        paths = [f"{self.path}/data/{name}" for name in self.folders()]
        files_df = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        folder = regexp_extract("path", r".*/data/(write=.*)/", 1)
        return files_df.select(
            folder.alias("folder"),
            substring_index(folder, "=", -1).alias("partition"),
            col("length").alias("bytes"),
        )

    def append(self, df: DataFrame, load_id: LoadId | None = None) -> None:
        """Append rows to the table."""
        self.replace([], df, load_id)

    def overwrite(self, df: DataFrame, load_id: LoadId | None = None) -> None:
        """Overwrite the entire table."""
        self.replace(self.folders(), df, load_id)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        staged = self.write_draft(df)
        self.commit(
            staged, self.folders({name.rpartition("=")[2] for name in staged.folders})
        )

    def replace(
        self, folders: Collection[str], df: DataFrame, load_id: LoadId | None = None
    ) -> None:
        """Replace the given directories with ``df``, unless the load is already committed."""
        if not self.has(load_id):
            self.commit(self.write_draft(df), folders, load_id)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition to avoid small files. Large partitions are split across tasks."""
        return df.hint("rebalance", self.partition_by) if self.partition_by else df

    def write_draft(self, df: DataFrame) -> StagedWrite:
        """Stage a DataFrame in a new directory, where it can be validated before `commit`."""
        write_dir = f"write=w{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/data/{write_dir}", partitionBy=self.partition_by)
        folders = (
            self._partition_folders(write_dir) if self.partition_by else [write_dir]
        )
        self._written.update(folders)
        return StagedWrite(folders, df.schema)

    def commit(
        self,
        staged: StagedWrite,
        replaces: Collection[str],
        load_id: LoadId | None = None,
    ) -> None:
        """Atomically commit a staged write in place of the ``replaces`` directories."""
        while True:
            version = self._next_version(staged, set(replaces), load_id)
            # Optimistic concurrency: if another job commits this version first, retry on top of it.
            manifest_json = json.dumps(asdict(version))
            if self._folder.claim(
                _version_folder(version.number), _VERSION_FILE, manifest_json
            ):
                self._version = version
                return

    def erase_own(self, replaced: Collection[str]) -> None:
        """Delete the replaced directories written by this instance. All others stay on disk."""
        for name in self._written.intersection(replaced).difference(self.folders()):
            self._folder.remove(f"data/{name}")
            self._written.remove(name)

    def unused_paths(self) -> list[str]:
        """List directories that were replaced or never committed, for manual cleanup."""
        referenced, unreferenced = set(self.folders()), []
        active_write_dirs = {name.partition("/")[0] for name in referenced}
        for write_dir in self._folder.children("data"):
            if write_dir not in active_write_dirs:
                unreferenced.append(write_dir)
            elif self.partition_by:
                unreferenced += [
                    name
                    for name in self._partition_folders(write_dir)
                    if name not in referenced
                ]
        return [f"{self.path}/data/{name}" for name in unreferenced]

    def _partition_folders(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{name}"
            for name in self._folder.children(f"data/{write_dir}")
            if "=" in name
        ]

    def _latest(self) -> _Version:
        """Return the latest version. Numbers are contiguous, so galloping search avoids listing."""
        number, step = self._version.number, 1
        while step:
            found = self._folder.exists(_version_folder(number + step))
            number, step = (number + step, step * 2) if found else (number, step // 2)
        if number > self._version.number:
            manifest_json = self._folder.read_text(
                f"{_version_folder(number)}/{_VERSION_FILE}"
            )
            self._version = _Version(**json.loads(manifest_json))
        return self._version

    def _next_version(
        self, staged: StagedWrite, replaced: set[str], load_id: LoadId | None
    ) -> _Version:
        current = self._latest()
        if not replaced.issubset(current.folders) or self.has(load_id):
            raise ConcurrentChangeError(
                f"{self.path} changed during the write; run the job again"
            )
        retained_folders = [name for name in current.folders if name not in replaced]
        columns = {
            column["name"]: column for column in current.columns if retained_folders
        }
        columns |= {column.name: column.jsonValue() for column in staged.schema}
        return _Version(
            number=current.number + 1,
            partition_by=self.partition_by,
            columns=list(columns.values()),
            folders=retained_folders + staged.folders,
            loads=current.loads | ({load_id.writer: load_id.number} if load_id else {}),
        )


class BucketedChatterTable(Table):
    """A table hash-partitioned by ``username``, so updates rewrite only the affected buckets."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, buckets: int = BUCKETS
    ):
        # The column name includes the bucket count, so opening with a different count fails.
        bucket_col = f"bucket_of_{buckets}"
        super().__init__(spark, path, bucket_col, f"{schema}, {bucket_col} int")
        self._buckets = buckets

    def with_bucket(self, df: DataFrame, username_col: str = "username") -> DataFrame:
        """Add the bucket partition column by hashing ``username_col``."""
        bucket = pmod(xxhash64(username_col), lit(self._buckets))
        return df.withColumn(self.partition_by, bucket.cast("int"))

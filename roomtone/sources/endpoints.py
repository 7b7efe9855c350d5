"""Sources and sinks configured by format and options, so a directory can replace a broker."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from roomtone.sources.files import Folder, new_staging_name
from roomtone.sources.store import LoadId

# A backlog is processed in micro-batches of roughly these sizes, each committed separately.
_BATCH_BYTES = 64 * 2**30
_BATCH_LIMIT_OPTIONS = {"maxbytespertrigger", "maxfilespertrigger"}
_KAFKA_DEFAULTS = {"startingOffsets": "earliest", "maxOffsetsPerTrigger": "500000000"}


@dataclass(frozen=True)
class Source:
    """A Spark source: a file or directory at ``path``, or a connector configured by ``options``."""

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def kafka(cls, servers: str, topic: str, **options: str) -> Self:
        """Create a source that reads from a Kafka topic."""
        connection_options = {"kafka.bootstrap.servers": servers, "subscribe": topic}
        return cls(format="kafka", options=connection_options | options)

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """Read the source's current contents as a batch DataFrame."""
        return spark.read.load(self.path, self.format, schema, **self.options)

    def stream(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """Read existing and newly arriving data as a streaming DataFrame."""
        path, options = self.path, dict(self.options)
        if self.format == "kafka":
            options = _KAFKA_DEFAULTS | options
        if path is not None:
            if _BATCH_LIMIT_OPTIONS.isdisjoint(map(str.lower, options)):
                options["maxBytesPerTrigger"] = str(_BATCH_BYTES)
            if Folder(spark, path).is_file():
                # File streams accept a directory or a glob, but not the path of a single file.
                path = f"{path[:-1]}[{path[-1]}]"
        return spark.readStream.load(path, self.format, schema, **options)


@dataclass(frozen=True)
class Sink:
    """An append-only Spark sink: a directory at ``path``, or a connector configured by ``options``.

    File sinks provide exactly-once delivery. Connectors have their own guarantees, such as
    at-least-once for Kafka.
    """

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    partition_by: Sequence[str] = ()

    @classmethod
    def kafka(cls, servers: str, topic: str, **options: str) -> Self:
        """Create a sink that writes to a Kafka topic."""
        connection_options = {"kafka.bootstrap.servers": servers, "topic": topic}
        return cls(format="kafka", options=connection_options | options)

    @classmethod
    def search_index(cls, nodes: str, index: str, **options: str) -> Self:
        """Create an Elasticsearch sink for scored records, with ``entry_id`` as the document ID."""
        connection_options = {
            "es.nodes": nodes,
            "es.resource": index,
            "es.mapping.id": "entry_id",
        }
        return cls(
            format="org.elasticsearch.spark.sql", options=connection_options | options
        )

    @classmethod
    def console(cls) -> Self:
        """Create a console sink for low-volume streams. Every row is collected and printed."""
        return cls(
            format="console", options={"numRows": str(2**31 - 1), "truncate": "false"}
        )

    @classmethod
    def by_day(cls, path: str) -> Self:
        """Create a plain Parquet sink partitioned by ``day``."""
        return cls(path, partition_by=["day"])

    def as_source(self) -> Source:
        """Return this sink's output directory as a source for downstream jobs."""
        if self.path is None:
            raise ValueError(f"a {self.format} sink has no folder to read back")
        return Source(self.path, self.format)

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return an appending stream writer, rebalancing any partitions to avoid small files."""
        if self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        writer = df.writeStream.format(self.format).options(**self.options)
        if self.path is not None:
            writer = writer.option("path", self.path)
        return writer.partitionBy(*self.partition_by) if self.partition_by else writer

    def append(self, df: DataFrame, load_id: LoadId) -> None:
        """Append one batch. File sinks add it as a subdirectory, atomically and idempotently.

        Directories written by `stream_writer` are rejected, as their readers would miss the batch.
        """
        writer = df.write.format(self.format).options(**self.options).mode("append")
        if self.path is None:
            writer.save()
            return
        folder = Folder(df.sparkSession, self.path)
        if folder.exists("_spark_metadata"):
            raise RuntimeError(
                f"{self.path} belongs to another kind of job; use a new folder"
            )
        batch_dir = f"load={load_id.writer}-{load_id.number}"
        if not folder.exists(batch_dir):
            staging_dir = new_staging_name()
            writer.save(
                f"{folder.path}/{staging_dir}", partitionBy=list(self.partition_by)
            )
            folder.rename(staging_dir, batch_dir)

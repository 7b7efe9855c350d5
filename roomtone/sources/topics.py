"""Read a message topic from a broker, a topic dump, or a directory of JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roomtone.sources import schemas
from roomtone.sources.endpoints import Sink, Source


def topic_folder_sink(path: str) -> Sink:
    """Return a sink that emulates a topic using text files with one record per line."""
    return Sink(path, "text")


def read_topic(
    spark: SparkSession, source: Source, *, streaming: bool = False
) -> DataFrame:
    """Read a topic's records as a streaming or batch DataFrame.

    Kafka and topic dumps return the `schemas.TOPIC_RECORDS` columns. The output of
    `topic_folder_sink` has no offsets and returns only ``value``.
    """
    read_fn = source.stream if streaming else source.read
    if source.format == "kafka":
        return from_kafka_columns(read_fn(spark))
    if source.format == "text":
        return read_fn(spark).select(col("value").cast("binary"))
    return read_fn(spark, schemas.TOPIC_RECORDS)


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Rename and cast the Kafka source columns to match `schemas.TOPIC_RECORDS`."""
    return records.select(
        col("offset").alias("log_offset"),
        col("partition").cast("bigint").alias("log_partition"),
        col("timestamp").alias("broker_ts"),
        "value",
    )

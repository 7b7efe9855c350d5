"""Read input tables by name from ``<data_dir>/<name>.parquet`` (a file or a directory)."""

from pyspark.sql import DataFrame, SparkSession

from roomtone.sources import schemas
from roomtone.sources.endpoints import Source


def _source(data_dir: str, name: str) -> Source:
    return Source(f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return _source(data_dir, name).read(spark, schemas.BY_TABLE_NAME[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table's files in place, with no ordering guarantee."""
    return _source(data_dir, name).stream(spark, schemas.BY_TABLE_NAME[name])


def read_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the index of scored messages, the input to most reports."""
    return read_table(spark, data_dir, "indexed_messages")

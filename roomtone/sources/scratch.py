"""Scratch directories on storage shared by all executors."""

import tempfile
import uuid
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from roomtone.session import run_concurrently, settings
from roomtone.sources.files import Folder

_WRITE_CONFIG = {
    # Shuffle files are not read again once a result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Executors and their Python workers retain the memory allocated for their largest batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
    "spark.sql.parquet.compression.codec": "zstd",
}


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] not in ("local", "local-cluster"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="roomtone-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path under ``spark.checkpoint.dir`` that nothing else uses."""
    return f"{_get_checkpoint_root(spark)}/roomtone/{prefix}-{uuid.uuid4().hex}"


def write_and_read(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. ``path`` must not exist yet."""
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Intermediate results of one computation, materialized as Parquet in a `new_scratch_path`.

    A materialized result has no lineage, survives executor loss, and has a known size that
    Spark uses to choose downstream join strategies. The directory is deleted at the end of a
    ``with`` block, or otherwise when the application exits.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        parent, _, self._name = new_scratch_path(spark, prefix).rpartition("/")
        self._parent = Folder(spark, parent)
        self._parent.make(self._name)
        self._parent.remove_at_exit(self._name)
        self.address = self._parent.address(self._name)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._parent.remove(self._name)

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame in the scratch directory and read it back."""
        with settings(df.sparkSession, _WRITE_CONFIG):
            return write_and_read(df, f"{self.address}/{uuid.uuid4().hex}")

    def save_together(self, *dfs: DataFrame) -> list[DataFrame]:
        """Call `save` on several DataFrames concurrently."""
        spark = dfs[0].sparkSession
        with settings(spark, _WRITE_CONFIG):
            return run_concurrently(spark, *(partial(self.save, df) for df in dfs))

    def save_and_measure(self, df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Like `save`, but also compute one aggregate metric in the same pass."""
        observation = Observation()
        saved_df = self.save(df.observe(observation, metric.alias("value")))
        return saved_df, observation.get["value"]

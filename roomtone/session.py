"""Spark session setup. Jobs run in any session, and results do not depend on these settings."""

import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

# Static config, fixed at session startup. The Spark UI opens a port, so it is opt-in.
_STARTUP_CONFIG = {"spark.ui.enabled": "false"}

# Applied only if not already set by the cluster or the caller.
_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has statistics that enable data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    app_name: str, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master and resource settings are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map=_STARTUP_CONFIG | dict(options or {})
    )
    spark = builder.getOrCreate()
    for key, value in _DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def local_mode_config(cores: int, memory: str = "6g") -> dict[str, str]:
    """Return `build_session` options that reduce the overhead of short runs on a local disk."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": memory,
        # A fixed heap layout reuses memory pages. Allocating new ones is slow on virtual machines.
        "spark.driver.extraJavaOptions": (
            f"-Xms{memory} -XX:NewRatio=7 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
        ),
        # Capturing the Python call site of every column makes plans five times slower to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Lets streaming queries share compiled code and Python workers with the session.
        "spark.sql.artifact.isolation.enabled": "false",
        # Without its native library, Hadoop spawns a process for each file and link it accesses.
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing"
            ".FileSystemBasedCheckpointFileManager"
        ),
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so workers do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so small stages can share the cluster."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

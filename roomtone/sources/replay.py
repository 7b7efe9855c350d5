"""Replay historical data in arrival order.

A job with a watermark treats old rows as late, so it cannot read a table's files out of order.
"""

import math
from collections.abc import Iterator
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx, unix_micros

from roomtone.functions.times import from_epoch_micros, timestamp_literal
from roomtone.operators.ranges import range_index
from roomtone.sources.files import Folder

ROWS_PER_REPLAY_BATCH = 500_000_000


class ReplayBatches:
    """A table split into batches of roughly equal size by its non-null ``arrival_col`` timestamp.

    ``at_least`` is the minimum batch count; large tables get more. Rows with the same arrival
    time stay in one batch. For `deliver`, ``arrival_col`` may also be a log sequence number.
    """

    def __init__(self, df: DataFrame, arrival_col: str, at_least: int):
        self._rows = df
        self._column = arrival_col
        num_batches = max(at_least, math.ceil(df.count() / ROWS_PER_REPLAY_BATCH))
        is_timestamp = dict(df.dtypes)[arrival_col] == "timestamp"
        sort_key = self._order = (
            unix_micros(arrival_col) if is_timestamp else col(arrival_col)
        )
        quantiles = percentile_approx(
            sort_key, [n / num_batches for n in range(num_batches)], 1000 * num_batches
        )
        min_key, lower_bounds, max_key = df.agg(
            F.min(sort_key), quantiles, F.max(sort_key)
        ).first()
        self._bounds = (
            [min_key, *lower_bounds[1:], max_key + 1]
            if lower_bounds
            else [0] * (num_batches + 1)
        )

    def ends(self) -> list[datetime]:
        """Return the exclusive end time of each batch, in order."""
        return [from_epoch_micros(bound) for bound in self._bounds[1:]]

    def parts(self) -> list[DataFrame]:
        """Return one DataFrame per batch, in order."""
        arrival_time = col(self._column)
        return [
            self._rows.filter(
                (arrival_time >= timestamp_literal(start))
                & (arrival_time < timestamp_literal(end))
            )
            for start, end in pairwise(map(from_epoch_micros, self._bounds))
        ]

    def inbox(self, path: str) -> DataFrame:
        """Return the stream fed by `deliver`, so a job can start before the first batch arrives."""
        spark = self._rows.sparkSession
        Folder(spark, path).make("inbox")
        reader = spark.readStream.schema(self._rows.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(f"{path}/inbox")

    def deliver(self, path: str) -> Iterator[DataFrame]:
        """Move batches one at a time into an input directory under ``path``, which must be new.

        Yields the input stream after each move. Process all available data before advancing.
        """
        batch_index = range_index(self._order, self._bounds[1:], "bigint")
        self._rows.withColumn("number", batch_index).write.partitionBy(
            "number"
        ).parquet(f"{path}/held")
        folder = Folder(self._rows.sparkSession, path)
        for index in range(len(self._bounds) - 1):
            if folder.exists(staging_dir := f"held/number={index}"):
                folder.rename(staging_dir, f"inbox/{index}")
            yield self.inbox(path)

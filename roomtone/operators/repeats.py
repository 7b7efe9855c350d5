"""Streaming deduplication."""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest

from roomtone.functions.times import (
    from_epoch_micros,
    timestamp_literal,
    format_interval,
)

_MIN_WATERMARK_TIME = from_epoch_micros(1)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key. State is unbounded because keys never expire."""
    return _deduplicate_arrow_batches(stream, keys).dropDuplicates(list(keys))


def clamp_watermark_time(time_col: str) -> Column:
    """Clamp a timestamp to after the initial watermark (the epoch), so unset times are not late."""
    return greatest(time_col, timestamp_literal(_MIN_WATERMARK_TIME))


def deduplicate_within_watermark(
    stream: DataFrame, keys: Sequence[str], time_col: str, watermark_delay: timedelta
) -> DataFrame:
    """Keep the first row for each key, expiring state with a watermark on ``time_col``.

    Duplicates may be up to ``watermark_delay`` apart, and the stream may be out of order by the
    same amount. Older rows are dropped as late data.
    """
    timestamped = _deduplicate_arrow_batches(stream, keys).withColumn(
        "_clock", clamp_watermark_time(time_col)
    )
    watermarked = timestamped.withWatermark("_clock", format_interval(watermark_delay))
    return watermarked.dropDuplicatesWithinWatermark(list(keys)).drop("_clock")


def _deduplicate_arrow_batches(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop duplicates within each Arrow batch before the shuffle.

    Streaming deduplication has no map-side step, so all duplicates of a hot key would
    otherwise be shuffled to one task.
    """
    key_cols = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = (
                pa.table(batch)
                .select(key_cols)
                .append_column("_row", [np.arange(len(batch))])
            )
            first_rows = indexed.group_by(key_cols, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema)

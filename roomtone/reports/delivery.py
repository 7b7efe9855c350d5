"""Health reports for message delivery from the chat clients to the topic."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_max,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    explode_outer,
    greatest,
    isnotnull,
    lag,
    length,
    lit,
    map_filter,
    map_keys,
    pmod,
    regexp_extract_all,
    shiftright,
    size,
    struct,
    when,
    zeroifnull,
)

from roomtone.functions import wire
from roomtone.functions.times import (
    TEN_MINUTES,
    duration_micros,
    micros_between,
    utc_day,
)
from roomtone.operators.events import outcome_counts
from roomtone.operators.filters import filter_not_null
from roomtone.operators.records import (
    POSITION_COLUMNS,
    with_payload,
    with_valid_event_time,
)
from roomtone.operators.running import exact_quantiles, cumulative_value_counts
from roomtone.operators.sequences import with_blocks

# The audit packs 2^6 offsets into each bitmap, then merges bitmaps into blocks of 2^22 offsets.
_BITMAP_BITS = 6
_OFFSET_BLOCK_BITS = 22


def ingest_counters(events: DataFrame) -> DataFrame:
    """Count sent, failed and ignored events per collector and UTC day."""
    day = utc_day("received_at").alias("day")
    return events.groupBy("collector_id", day).agg(*outcome_counts())


def collector_outages(events: DataFrame, blocks: int | None = None) -> DataFrame:
    """Return outage intervals from a collector's disconnect to its next welcome event, if any.

    An interval (``spell``) is a run of disconnects plus the welcome that ends it. Intervals are
    first merged within blocks. Only a block's first interval and an open last one can cross a
    block boundary, so only those are merged again across the collector's full history.
    """
    is_welcome = col("event_type") == "welcome"
    connection_events = (
        filter_not_null(events, "received_at")
        .filter(col("event_type").isin("welcome", "disconnect"))
        .select("collector_id", "received_at", "event_id", "event_type")
    )
    events_with_blocks = with_blocks(
        connection_events, "received_at", "event_id", blocks
    )
    intervals = events_with_blocks.select(
        "collector_id",
        "block",
        struct("received_at", "event_id").alias("start"),
        when(is_welcome, col("received_at")).alias("up_at"),
        when(is_welcome, 0).otherwise(1).alias("disconnects"),
    )
    is_complete = (col("spell") > 0) & isnotnull("up_at")
    block_intervals = _merge_outage_intervals(intervals).withColumn(
        "block", when(is_complete, col("block"))
    )
    merged_intervals = _merge_outage_intervals(block_intervals)
    return merged_intervals.filter(col("disconnects") > 0).select(
        "start.event_id",
        "collector_id",
        col("start.received_at").alias("down_at"),
        "up_at",
        "disconnects",
    )


def _merge_outage_intervals(intervals: DataFrame) -> DataFrame:
    window = Window.partitionBy("collector_id", "block").orderBy("start")
    prior_welcome_count = count("up_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("spell", prior_welcome_count)
        .groupBy("collector_id", "block", "spell")
        .agg(
            F.min("start").alias("start"),
            F.max("up_at").alias("up_at"),
            F.sum("disconnects").alias("disconnects"),
        )
    )


def offset_audit(records: DataFrame) -> DataFrame:
    """Count redelivered records and missing offsets per topic partition.

    Adjacent offsets are packed into 64-bit bitmaps on the map side, so the shuffle carries one
    row for up to 64 records.
    """
    offset_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod("log_offset", lit(64)).cast("int")
    )
    bitmaps = records.groupBy(
        "log_partition", shiftright("log_offset", _BITMAP_BITS)
    ).agg(
        count("*").alias("deliveries"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        bit_or(offset_bit).alias("present"),
    )
    gaps = regexp_extract_all(F.bin("present"), lit("0+(?=1)"), 0)
    ranges = bitmaps.select(
        "*",
        bit_count("present").alias("records"),
        size(gaps).alias("gaps"),
        zeroifnull(length(array_max(gaps))).alias("longest_gap"),
    )
    block_id = shiftright("first_offset", _OFFSET_BLOCK_BITS)
    block_ranges = _merge_offset_ranges(
        ranges.withColumn("stretch", block_id), "log_partition", "stretch"
    )
    return _merge_offset_ranges(block_ranges, "log_partition").select(
        "log_partition",
        "records",
        (col("deliveries") - col("records")).alias("redelivered"),
        "first_offset",
        "last_offset",
        (col("last_offset") - col("first_offset") - col("records") + 1).alias(
            "missing"
        ),
        "gaps",
        "longest_gap",
    )


def _merge_offset_ranges(ranges: DataFrame, *keys: str) -> DataFrame:
    """Merge disjoint offset ranges into one per key, also counting the gaps between them."""
    window = Window.partitionBy(*keys).orderBy("first_offset")
    gap_before = col("first_offset") - lag("last_offset").over(window) - 1
    return (
        ranges.withColumn("gap_before", gap_before)
        .groupBy(*keys)
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum("records").alias("records"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            (F.sum("gaps") + count_if(col("gap_before") > 0)).alias("gaps"),
            F.max(greatest("longest_gap", "gap_before")).alias("longest_gap"),
        )
    )


def delivery_delay(
    records: DataFrame, late_after: timedelta = TEN_MINUTES
) -> DataFrame:
    """Compute exact quantiles of event-to-broker latency per UTC day of broker time."""
    delays = (
        with_valid_event_time(with_payload(records, ["timestamp"]))
        .select(
            *POSITION_COLUMNS,
            utc_day("broker_ts").alias("day"),
            micros_between("ts", "broker_ts").alias("delay"),
        )
        .distinct()
    )
    is_late = col("delay") > duration_micros(late_after)
    return (
        cumulative_value_counts(delays, "delay", ["day"])
        .groupBy("day")
        .agg(
            F.sum("rows").alias("records"),
            *exact_quantiles(
                "delay", {"median_us": Fraction(1, 2), "p99_us": Fraction(99, 100)}
            ),
            F.max("delay").alias("max_us"),
            F.sum(when(is_late, col("rows")).otherwise(0)).alias("late"),
        )
    )


def field_profile(records: DataFrame) -> DataFrame:
    """Profile each top-level JSON field that producers send.

    Reports record and null counts, first and last seen times, and whether the payload schema
    declares the field.
    """
    null_fields = map_filter("members", lambda _, value: value.isNull())
    record_fields = (
        records.withColumn("members", wire.members("value"))
        .select(
            *POSITION_COLUMNS,
            "broker_ts",
            array_distinct(map_keys("members")).alias("names"),
            map_keys(null_fields).alias("null_names"),
        )
        .distinct()
    )
    return (
        record_fields.select(
            "broker_ts", "null_names", explode_outer("names").alias("member")
        )
        .filter(isnotnull("member"))
        .groupBy("member")
        .agg(
            count("*").alias("records"),
            count_if(array_contains("null_names", col("member"))).alias("nulls"),
            F.min("broker_ts").alias("first_seen"),
            F.max("broker_ts").alias("last_seen"),
        )
        .withColumn("declared", col("member").isin(*wire.PAYLOAD_FIELDS))
    )

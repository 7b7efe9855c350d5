"""Conversions between topic records and messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    octet_length,
    shiftrightunsigned,
    when,
    xxhash64,
)

from roomtone.functions import wire
from roomtone.functions.evaluation import evaluate_once
from roomtone.functions.times import parse_utc
from roomtone.functions.wire import PAYLOAD_FIELDS

# Composite key of a record. Rows with the same partition and offset are redeliveries.
POSITION_COLUMNS = ("log_partition", "log_offset")

# Maximum number of topic partitions that a record ID can encode.
_MAX_PARTITIONS = 2**16


def has_offset_columns(df: DataFrame) -> bool:
    """Return whether the partition and offset columns exist. JSON Lines sources lack them."""
    return set(POSITION_COLUMNS) <= set(df.columns)


def record_id() -> Column:
    """Encode a record's partition and offset as a numeric ID that is stable across redeliveries."""
    return col("log_offset") * _MAX_PARTITIONS + col("log_partition")


def with_entry_id(records: DataFrame) -> DataFrame:
    """Add a replay-stable ``entry_id``: the record ID if available, else a hash of the value."""
    content_hash = shiftrightunsigned(xxhash64("value"), 1)
    return records.withColumn(
        "entry_id", record_id() if has_offset_columns(records) else content_hash
    )


def to_records(df: DataFrame, fields: Sequence[str] = PAYLOAD_FIELDS) -> DataFrame:
    """Serialize each row to a JSON ``value`` for publishing to a topic."""
    return df.select(wire.encode(fields).alias("value"))


def with_payload(
    records: DataFrame, fields: Sequence[str] = PAYLOAD_FIELDS, **typed_fields: str
) -> DataFrame:
    """Add the fields of each record's ``value`` as columns, with nulls for corrupt records."""
    decoded = records.withColumn(
        "payload", evaluate_once(wire.decode("value", fields, **typed_fields))
    )
    valid_payload = when(
        isnull(f"payload.{wire.CORRUPT_RECORD_COLUMN}"), col("payload")
    )
    payload_cols = [
        valid_payload[name].alias(name) for name in (*fields, *typed_fields)
    ]
    return decoded.select(*records.columns, *payload_cols)


def records_to_posts(records: DataFrame) -> DataFrame:
    """Convert records to the relay's post schema so that live views can consume a topic.

    Records published by the relay keep their ``msg_id``. Others get one derived from their
    partition and offset, made negative to avoid collisions with relay IDs.
    """
    msg_id = coalesce("msg_id", -1 - record_id()).alias("msg_id")
    posts = with_payload(records, msg_id="string")
    return posts.withColumn("msg_id", col("msg_id").try_cast("bigint")).select(
        msg_id, *PAYLOAD_FIELDS, col("broker_ts").alias("arrived_at")
    )


def with_event_time(payloads: DataFrame) -> DataFrame:
    """Add the event time ``ts``, parsed from ``timestamp``, or null if it is invalid."""
    return payloads.withColumn("ts", evaluate_once(parse_utc("timestamp")))


def with_valid_event_time(payloads: DataFrame) -> DataFrame:
    """Apply `with_event_time` and drop rows without a valid event time."""
    return with_event_time(payloads).filter(isnotnull("ts"))


def triage(records: DataFrame) -> DataFrame:
    """Deduplicate and decode records, adding a rejection ``reason`` that is null if valid.

    A valid record has a ``message`` and a ``ts``. The others are dead letters, and only they
    keep their raw bytes in ``value``. Decoding runs after the deduplication shuffle, so its
    parallelism is not limited by the topic's partition count.
    """
    if not has_offset_columns(records):
        raise ValueError(
            "redeliveries can be told only on a topic with partitions and offsets"
        )
    reason = (
        when(isnull("value") | (octet_length("value") == 0), "unparsed")
        .when(isnull("message"), "no_message")
        .when(isnull("ts"), "bad_time")
    )
    return (
        with_event_time(with_payload(records.distinct()))
        .withColumn("reason", reason)
        .withColumn("value", when(isnotnull("reason"), col("value")))
        .drop("timestamp")
    )

"""Convert raw chat client events to message payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, get, isnull, size, when

from roomtone.functions.text import extract_nickname
from roomtone.functions.times import format_utc

# Event type of a message sent to an entire channel.
PUBLIC_MESSAGE = "pubmsg"


def _is_public_message() -> Column:
    return col("event_type").eqNullSafe(PUBLIC_MESSAGE)


def _failure_reason() -> Column:
    no_arguments = isnull("arguments") | (size("arguments") == 0)
    return when(isnull("source"), "no_source").when(no_arguments, "no_arguments")


def to_payloads(events: DataFrame) -> DataFrame:
    """Extract the payload fields from public messages with a sender and at least one argument."""
    return events.filter(_is_public_message() & _failure_reason().isNull()).select(
        extract_nickname("source").alias("username"),
        get("arguments", 0).alias("message"),
        format_utc("received_at").alias("timestamp"),
        "channel",
    )


def rejected_events(events: DataFrame) -> DataFrame:
    """Return the public messages rejected by `to_payloads`, with all columns plus a ``reason``."""
    return events.filter(
        _is_public_message() & _failure_reason().isNotNull()
    ).withColumn("reason", _failure_reason())


def outcome_counts() -> list[Column]:
    """Build the ``sent``, ``failed`` and ``ignored`` counts. Each event falls in exactly one."""
    return [
        count_if(_is_public_message() & _failure_reason().isNull()).alias("sent"),
        count_if(_is_public_message() & _failure_reason().isNotNull()).alias("failed"),
        count_if(~_is_public_message()).alias("ignored"),
    ]

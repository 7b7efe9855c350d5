"""Chat activity reports: message volume by chatter and over time."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    explode,
    hll_union_agg,
    least,
    lit,
    sequence,
    unix_date,
)

from roomtone.functions import bands
from roomtone.functions.sketches import distinct_estimate, distinct_sketch
from roomtone.functions.times import (
    TEN_MINUTES,
    period_start,
    slot,
    slot_start,
    utc_day,
)
from roomtone.operators.filters import filter_not_null
from roomtone.operators.ranking import top
from roomtone.operators.running import running_totals

# Windows per chunk of the time axis. Chunking distributes a long axis across tasks.
_AXIS_CHUNK_SIZE = 10_000


def top_chatters(messages: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` most active chatters and their share of all messages with a sender."""
    counts = (
        filter_not_null(messages, "username")
        .groupBy("username")
        .agg(bands.message_count())
    )
    total = counts.agg(F.sum("messages")).scalar()
    top_k = top(counts, k, desc("messages"), "username")
    return top_k.withColumn("share", col("messages") / total)


def top_messages(messages: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent message texts with their distinct sender counts.

    Senders are counted in a second scan for the top ``k`` texts only, which is far cheaper than
    shuffling every (text, sender) pair.
    """
    order = (desc("uses"), "message")
    counts = (
        filter_not_null(messages, "message")
        .groupBy("message")
        .agg(count("*").alias("uses"))
    )
    top_k = broadcast(top(counts, k, *order))
    return (
        messages.join(top_k, "message")
        .groupBy("rank", "message", "uses")
        .agg(count_distinct("username").alias("chatters"))
    )


def chatter_activity(messages: DataFrame) -> DataFrame:
    """Return each chatter's message count, toxic message count and latest timestamp."""
    return (
        filter_not_null(messages, "username")
        .groupBy("username")
        .agg(bands.message_count(), bands.toxic_count(), F.max("ts").alias("last_ts"))
    )


def daily_messages(messages: DataFrame) -> DataFrame:
    """Count messages per chatter and UTC day. Supports streaming input."""
    valid_messages = filter_not_null(messages, "username", "ts")
    return valid_messages.groupBy("username", utc_day("ts").alias("day")).agg(
        bands.message_count()
    )


def with_cumulative_messages(daily_counts: DataFrame) -> DataFrame:
    """Add each chatter's running total to `daily_messages` (at most one row per chatter-day)."""
    cumulative_window = Window.partitionBy("username").orderBy("day")
    return daily_counts.withColumn(
        "cumulative", F.sum("messages").over(cumulative_window)
    )


def chatter_growth(messages: DataFrame) -> DataFrame:
    """Return daily and cumulative message counts for each chatter's active days."""
    return with_cumulative_messages(daily_messages(messages))


def community_growth(messages: DataFrame) -> DataFrame:
    """Count messages and new chatters per UTC day, with running totals of both."""
    message_days = filter_not_null(messages, "ts").select(
        "username", utc_day("ts").alias("day")
    )
    traffic = message_days.select(
        "day", lit(1).alias("messages"), lit(0).alias("new_chatters")
    )
    new_chatters = (
        filter_not_null(message_days, "username")
        .groupBy("username")
        .agg(F.min("day").alias("day"))
        .select("day", lit(0).alias("messages"), lit(1).alias("new_chatters"))
    )
    daily_counts = (
        traffic.unionByName(new_chatters)
        .groupBy("day")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("new_chatters").alias("new_chatters"),
        )
    )
    # An unpartitioned window is safe here: there is one row per day regardless of message volume.
    cumulative_window = Window.orderBy("day")
    return daily_counts.select(
        "*",
        F.sum("messages").over(cumulative_window).alias("cumulative_messages"),
        F.sum("new_chatters").over(cumulative_window).alias("cumulative_chatters"),
    )


def window_counts(messages: DataFrame, width: timedelta = TEN_MINUTES) -> DataFrame:
    """Count messages, distinct texts and non-null scores in each non-empty time window."""
    return (
        filter_not_null(messages, "ts")
        .groupBy(period_start("ts", width).alias("window_start"))
        .agg(
            bands.message_count(),
            count_distinct("message").alias("unique_messages"),
            count(bands.SCORE).alias("scores"),
        )
    )


def accumulate_windows(windows: DataFrame, value_col: str) -> DataFrame:
    """Add the running total ``cumulative_<value_col>``. ``window_start`` must be unique."""
    cumulative = running_totals(
        windows, [value_col], "window_start", utc_day("window_start")
    )
    return cumulative.drop(f"total_{value_col}")


def timeline(messages: DataFrame, width: timedelta = TEN_MINUTES) -> DataFrame:
    """Return `window_counts` with empty windows zero-filled and a running count of scores."""
    axis = _time_axis(messages, width)
    counts = window_counts(messages, width)
    return accumulate_windows(
        axis.join(counts, "window_start", "left").fillna(0), "scores"
    )


def _time_axis(messages: DataFrame, width: timedelta) -> DataFrame:
    """Generate the ``window_start`` of every window from the first message to the last."""
    bounds = messages.agg(slot(F.min("ts"), width), slot(F.max("ts"), width)).toDF(
        "first", "last"
    )
    chunk_start = explode(sequence("first", "last", lit(_AXIS_CHUNK_SIZE)))
    chunks = bounds.select(chunk_start.alias("start"), "last").repartition("start")
    chunk_end = least(col("start") + _AXIS_CHUNK_SIZE - 1, col("last"))
    slots = chunks.select(explode(sequence("start", chunk_end)).alias("slot"))
    return slots.select(slot_start(col("slot"), width).alias("window_start"))


def window_estimates(messages: DataFrame, width: timedelta = TEN_MINUTES) -> DataFrame:
    """Count messages and estimate distinct texts per window.

    Uses bounded memory and supports streaming input.
    """
    estimate = distinct_estimate(distinct_sketch("message")).alias("unique_estimate")
    return (
        filter_not_null(messages, "ts", "message")
        .groupBy(period_start("ts", width).alias("window_start"))
        .agg(bands.message_count(), estimate)
    )


def chatter_sketches(messages: DataFrame) -> DataFrame:
    """Build an HLL ``sketch`` of chatters per channel and UTC day, to store and merge later."""
    return (
        filter_not_null(messages, "username", "channel", "ts")
        .groupBy("channel", utc_day("ts").alias("day"))
        .agg(distinct_sketch("username").alias("sketch"))
    )


def active_chatters(sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling 7-day active chatters per channel from `chatter_sketches`."""
    week_window = (
        Window.partitionBy("channel").orderBy(unix_date("day")).rangeBetween(-6, 0)
    )
    return sketches.withColumn(
        "week_sketch", hll_union_agg("sketch").over(week_window)
    ).select(
        "channel",
        "day",
        distinct_estimate(col("sketch")).alias("day_chatters"),
        distinct_estimate(col("week_sketch")).alias("week_chatters"),
    )

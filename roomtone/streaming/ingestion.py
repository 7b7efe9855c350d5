"""Jobs upstream of the topic: ingestion, relay, deduplication and late-data routing."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from roomtone.functions import wire
from roomtone.functions.times import (
    TEN_MINUTES,
    duration_micros,
    micros_between,
    period_start,
)
from roomtone.operators.events import outcome_counts, rejected_events, to_payloads
from roomtone.operators.merging import cached
from roomtone.operators.records import to_records, with_valid_event_time
from roomtone.operators.repeats import (
    deduplicate_within_watermark,
    clamp_watermark_time,
)
from roomtone.sources.endpoints import Sink
from roomtone.sources.store import LoadId
from roomtone.streaming.job import Schedule, StreamJob, get_late_event_watermark


def start_ingestion(
    events: DataFrame, topic: Sink, rejects: Sink, schedule: Schedule
) -> StreamJob:
    """Publish public messages as JSON, routing those without a sender or text to ``rejects``.

    The job's totals count the events as ``sent``, ``failed`` and ``ignored``.
    """
    observed_events = events.observe("outcomes", *outcome_counts())
    return (
        StreamJob(schedule)
        .append("publish", to_records(to_payloads(observed_events)), topic)
        .append("reject", rejected_events(events), rejects)
    )


def start_relay(
    posts: DataFrame, topic: Sink, log_sink: Sink, schedule: Schedule
) -> StreamJob:
    """Publish every post as JSON without validation, and also write it as a chat log line."""
    return (
        StreamJob(schedule)
        .append("publish", to_records(posts, ["msg_id", *wire.PAYLOAD_FIELDS]), topic)
        .append("echo", posts.select(wire.format_log_line().alias("value")), log_sink)
    )


def start_deduplication(
    posts: DataFrame,
    output: Sink,
    late_output: Sink,
    schedule: Schedule,
    watermark_delay: timedelta = TEN_MINUTES,
) -> StreamJob:
    """Deduplicate posts by ``msg_id``, keeping the first delivery.

    Ids expire by ``arrived_at`` rather than event time, which may be missing or days old. If a
    post is more than ``watermark_delay`` behind later arrivals, its id may already be evicted from
    state. It then goes to ``late_output``, so it is neither lost nor emitted twice.
    """
    name = "deduplicate"
    deduplicated = deduplicate_within_watermark(
        posts, ["msg_id"], "arrived_at", watermark_delay
    )
    # Spark does not expose the rows it drops as late, so each batch also includes the raw input.
    tagged = deduplicated.withColumn("_first", lit(True)).union(
        posts.withColumn("_first", lit(False))
    )

    def route_batch(batch_df: DataFrame, load: LoadId) -> None:
        checkpoint = schedule.for_stage(name).checkpoint
        watermark = get_late_event_watermark(
            batch_df.sparkSession, checkpoint, load.number
        )
        is_first = col("_first")
        is_late = clamp_watermark_time("arrived_at") <= watermark
        with cached(batch_df.filter(is_first | is_late)) as routed:
            output.append(routed.filter(is_first).drop("_first"), load)
            if routed.filter(~is_first).count():
                late_output.append(routed.filter(~is_first).drop("_first"), load)

    return StreamJob(schedule).for_each_batch(
        name, tagged, route_batch, large_state=True
    )


def start_late_split(
    posts: DataFrame,
    path: str,
    schedule: Schedule,
    width: timedelta = TEN_MINUTES,
    grace_period: timedelta = TEN_MINUTES,
) -> StreamJob:
    """Write posts with a valid event time to ``path``, partitioned by ``arrival``.

    A post is ``late`` if it arrived more than ``grace_period`` after the end of its window, and
    ``timely`` otherwise. ``overdue_us`` holds the microseconds past that deadline.
    """
    overdue = micros_between("window_start", "arrived_at") - duration_micros(
        width + grace_period
    )
    classified = (
        with_valid_event_time(posts)
        .withColumn("window_start", period_start("ts", width))
        .withColumn("overdue_us", overdue)
        .withColumn("arrival", when(overdue > 0, "late").otherwise("timely"))
    )
    return StreamJob(schedule).append(
        "split", classified, Sink(path, partition_by=["arrival"])
    )

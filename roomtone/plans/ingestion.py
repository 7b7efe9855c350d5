"""Queries that publish client events and relay posts to the topic and decode its records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from roomtone.functions.wire import PAYLOAD_FIELDS
from roomtone.jobs.scored_store import route_records
from roomtone.operators import records
from roomtone.operators.events import rejected_events
from roomtone.operators.records import POSITION_COLUMNS
from roomtone.plans import sql
from roomtone.sources import schemas
from roomtone.sources.endpoints import Sink
from roomtone.sources.files import Folder
from roomtone.sources.replay import ReplayBatches
from roomtone.sources.scratch import new_scratch_path, write_and_read
from roomtone.sources.tables import read_table, stream_table
from roomtone.sources.topics import topic_folder_sink
from roomtone.streaming import ingestion
from roomtone.streaming.job import Schedule


def ingest_chat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingestion job on the client events and decode the published records."""
    scratch_dir = new_scratch_path(spark, "ingestion")
    topic = topic_folder_sink(f"{scratch_dir}/topic")
    events = stream_table(spark, data_dir, "chat_events")
    schedule = Schedule(f"{scratch_dir}/checkpoint")
    ingestion.start_ingestion(
        events, topic, Sink(f"{scratch_dir}/rejects"), schedule
    ).wait()
    return records.with_payload(topic.as_source().read(spark)).drop("value")


INGEST_CHAT_EVENTS_SQL = f"""
SELECT split_part(source, '!', 1) AS username, arguments[1] AS message,
    replace(strftime(received_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS "timestamp", channel
FROM {sql.EVENTS} WHERE event_type = 'pubmsg' AND source IS NOT NULL AND len(arguments) > 0
"""


def event_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine public messages that cannot be converted to payloads, and return the reasons."""
    rejects = rejected_events(read_table(spark, data_dir, "chat_events"))
    quarantined = write_and_read(rejects, new_scratch_path(spark, "rejected-events"))
    return quarantined.select("event_id", "channel", "received_at", "reason")


EVENT_REJECTS_SQL = f"""
SELECT event_id, channel, received_at, if(source IS NULL, 'no_source', 'no_arguments') AS reason
FROM {sql.EVENTS}
WHERE event_type = 'pubmsg' AND (source IS NULL OR arguments IS NULL OR len(arguments) = 0)
"""


def relay_posts_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the relay on the posts and return each published record with its decoded fields."""
    scratch_dir = new_scratch_path(spark, "relay")
    topic = topic_folder_sink(f"{scratch_dir}/topic")
    echo_sink = Sink(f"{scratch_dir}/echo", "text")
    posts = stream_table(spark, data_dir, "chat_posts")
    ingestion.start_relay(
        posts, topic, echo_sink, Schedule(f"{scratch_dir}/checkpoint")
    ).wait()
    published = records.with_payload(topic.as_source().read(spark), msg_id="bigint")
    return published.select("msg_id", *PAYLOAD_FIELDS, "value")


def parse_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each topic record's payload fields and event time, with nulls where parsing fails."""
    decoded = records.with_event_time(
        records.with_payload(read_table(spark, data_dir, "topic_records"))
    )
    return decoded.select(*POSITION_COLUMNS, *PAYLOAD_FIELDS, "ts")


PARSE_TOPIC_RECORDS_SQL = f"""
SELECT log_partition, log_offset, username, message, "timestamp", channel, ts FROM {sql.RECORDS}
"""


def topic_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the topic into valid records and dead letters, and return the dead letters."""
    dead_letters = route_records(
        read_table(spark, data_dir, "topic_records"), new_scratch_path(spark, "triage")
    )
    value_bytes = octet_length("value").cast("bigint")
    return dead_letters.select(
        *POSITION_COLUMNS, "reason", value_bytes.alias("value_bytes")
    )


TOPIC_DEAD_LETTERS_SQL = f"""
SELECT log_partition, log_offset,
    CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'unparsed'
        WHEN message IS NULL THEN 'no_message' ELSE 'bad_time' END AS reason,
    octet_length(value) AS value_bytes
FROM {sql.DISTINCT_RECORDS} WHERE message IS NULL OR ts IS NULL
"""


def stream_deduplicate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay posts in arrival order and deduplicate them across stream restarts."""
    scratch_dir = new_scratch_path(spark, "deduplication")
    output_sink = Sink(f"{scratch_dir}/posts")
    schedule = Schedule(f"{scratch_dir}/checkpoint")
    replay = ReplayBatches(
        read_table(spark, data_dir, "chat_posts"), "arrived_at", at_least=2
    )
    for posts in replay.deliver(f"{scratch_dir}/replay"):
        ingestion.start_deduplication(
            posts, output_sink, Sink(f"{scratch_dir}/stragglers"), schedule
        ).wait()
    Folder(spark, scratch_dir).make("posts")
    return (
        output_sink.as_source()
        .read(spark, schemas.CHAT_POSTS)
        .select("msg_id", *PAYLOAD_FIELDS)
    )


STREAM_DEDUPLICATE_POSTS_SQL = """
SELECT DISTINCT msg_id, username, message, "timestamp", channel FROM chat_posts
"""


def stream_late_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split out posts that arrived after their window's deadline and return their lateness."""
    scratch_dir = new_scratch_path(spark, "late-posts")
    posts = stream_table(spark, data_dir, "chat_posts")
    ingestion.start_late_split(
        posts, f"{scratch_dir}/posts", Schedule(f"{scratch_dir}/checkpoint")
    ).wait()
    schema = "msg_id bigint, window_start timestamp, overdue_us bigint, arrival string"
    output_df = spark.read.schema(schema).parquet(f"{scratch_dir}/posts")
    return output_df.filter(col("arrival") == "late").drop("arrival")


STREAM_LATE_POSTS_SQL = f"""
SELECT msg_id, {sql.WINDOW} AS window_start,
    epoch_us(arrived_at) - epoch_us(window_start + INTERVAL 20 MINUTE) AS overdue_us
FROM {sql.POSTS} WHERE overdue_us > 0
"""

"""Queries for monitoring delivery from chat clients to the topic."""

from pyspark.sql import DataFrame, SparkSession

from roomtone.plans import sql
from roomtone.reports import delivery
from roomtone.sources.tables import read_table


def ingest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sent, failed and ignored events per collector and day."""
    return delivery.ingest_counters(read_table(spark, data_dir, "chat_events"))


INGEST_COUNTERS_SQL = f"""
SELECT collector_id, received_at::DATE AS day,
    count(*) FILTER (event_type = 'pubmsg' AND source IS NOT NULL AND len(arguments) > 0) AS sent,
    count(*) FILTER (event_type = 'pubmsg') - sent AS failed,
    count(*) FILTER (event_type <> 'pubmsg') AS ignored
FROM {sql.EVENTS} GROUP BY collector_id, day
"""


def collector_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collector's outages, to distinguish missing data from inactivity."""
    return delivery.collector_outages(read_table(spark, data_dir, "chat_events"))


COLLECTOR_OUTAGES_SQL = f"""
WITH signals AS (
    SELECT *, event_type = 'disconnect' AS is_down, count(*) FILTER (event_type = 'welcome') OVER (
        PARTITION BY collector_id ORDER BY received_at DESC, event_id DESC) AS welcomes_to_come
    FROM {sql.EVENTS} WHERE received_at IS NOT NULL AND event_type IN ('disconnect', 'welcome'))
SELECT first(event_id ORDER BY received_at, event_id) AS event_id, collector_id,
    min(received_at) AS down_at, max(received_at) FILTER (NOT is_down) AS up_at,
    count(*) FILTER (is_down) AS disconnects
FROM signals GROUP BY collector_id, welcomes_to_come HAVING disconnects > 0
"""


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and redelivered records in each topic partition."""
    return delivery.offset_audit(read_table(spark, data_dir, "topic_records"))


TOPIC_OFFSET_AUDIT_SQL = """
WITH steps AS (
    SELECT *, log_offset - 1 - lag(log_offset) OVER (
        PARTITION BY log_partition ORDER BY log_offset) AS gap
    FROM topic_records)
SELECT log_partition, count(DISTINCT log_offset) AS records, count(*) - records AS redelivered,
    min(log_offset) AS first_offset, max(log_offset) AS last_offset,
    sum(greatest(gap, 0))::BIGINT AS missing, count(*) FILTER (gap > 0) AS gaps,
    max(greatest(gap, 0)) AS longest_gap
FROM steps GROUP BY log_partition
"""


def topic_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily statistics on the latency from event time to arrival at the broker."""
    return delivery.delivery_delay(read_table(spark, data_dir, "topic_records"))


TOPIC_DELIVERY_DELAY_SQL = f"""
WITH delays AS (
    SELECT broker_ts::DATE AS day, epoch_us(broker_ts) - epoch_us(ts) AS delay
    FROM {sql.DISTINCT_RECORDS} WHERE ts IS NOT NULL)
SELECT day, count(*) AS records, list(delay ORDER BY delay)[(records + 1) // 2] AS median_us,
    list(delay ORDER BY delay)[(99 * records + 99) // 100] AS p99_us, max(delay) AS max_us,
    count(*) FILTER (delay > 600000000) AS late
FROM delays GROUP BY day
"""


def topic_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields that producers send, including when each was first and last seen."""
    return delivery.field_profile(read_table(spark, data_dir, "topic_records"))


TOPIC_FIELD_PROFILE_SQL = f"""
SELECT member, count(*) AS records, count(*) FILTER (json_type(object, member) = 'NULL') AS nulls,
    min(broker_ts) AS first_seen, max(broker_ts) AS last_seen,
    member IN ('username', 'message', 'timestamp', 'channel') AS declared
FROM (SELECT *, unnest(json_keys(object)) AS member FROM {sql.DISTINCT_RECORDS}) GROUP BY member
"""

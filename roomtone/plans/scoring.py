"""Pipelines that score posts and topic records and store the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from roomtone.functions import bands
from roomtone.functions.bands import SCORE
from roomtone.functions.wire import PAYLOAD_FIELDS
from roomtone.jobs import scored_store
from roomtone.jobs.search_index import SearchIndex
from roomtone.operators import plugins
from roomtone.operators.lexicon import Lexicon
from roomtone.operators.records import POSITION_COLUMNS, with_payload
from roomtone.operators.sentiment import with_sentiment
from roomtone.plans import sql
from roomtone.plans.charts import DASHBOARD_REFRESH_SQL
from roomtone.sources import schemas
from roomtone.sources.endpoints import Sink
from roomtone.sources.files import Folder
from roomtone.sources.replay import ReplayBatches
from roomtone.sources.scratch import new_scratch_path
from roomtone.sources.tables import read_index, read_table, stream_table
from roomtone.sources.topics import read_topic, topic_folder_sink
from roomtone.streaming import indexing, ingestion, scoring
from roomtone.streaming.chain import HeatmapPipeline, LiveDashboard
from roomtone.streaming.job import Schedule

_USABLE_RECORDS = (
    f"(FROM {sql.DISTINCT_RECORDS} WHERE message IS NOT NULL AND ts IS NOT NULL)"
)


def _lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    return Lexicon(read_table(spark, data_dir, "mood_words"))


def score_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lexicon match count and sentiment score of each post."""
    posts = with_sentiment(
        read_table(spark, data_dir, "chat_posts"), _lexicon(spark, data_dir)
    )
    return posts.select("msg_id", "sentiment.hits", col("sentiment.score").alias(SCORE))


SCORE_MESSAGES_SQL = (
    f"SELECT msg_id, hits, sentiment_score FROM {sql.scored('chat_posts')}"
)


def score_with_plugin(
    spark: SparkSession,
    data_dir: str,
    scorer: plugins.Scorer = plugins.emoticon_balance,
) -> DataFrame:
    """Apply a custom scorer and return the score and scoring status of each post."""
    posts = plugins.with_plugin_score(read_table(spark, data_dir, "chat_posts"), scorer)
    return posts.select("msg_id", SCORE, "status")


SCORE_WITH_PLUGIN_SQL = """
WITH faces AS (
    SELECT *, len(regexp_extract_all(message, ':[)D]')) AS smiles,
        len(regexp_extract_all(message, ':[(]')) AS frowns
    FROM chat_posts)
SELECT msg_id,
    if(message = '', NULL, (smiles - frowns) / greatest(smiles + frowns, 1))::FLOAT
        AS sentiment_score,
    CASE WHEN message IS NULL THEN 'no_message' WHEN message = '' THEN 'failed' ELSE 'ok' END
        AS status
FROM faces
"""


def score_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job on the whole topic and return its output."""
    root = new_scratch_path(spark, "scoring")
    sink = Sink.by_day(f"{root}/store")
    schedule = Schedule(f"{root}/checkpoint")
    records = stream_table(spark, data_dir, "topic_records")
    scoring.start_scoring(records, _lexicon(spark, data_dir), sink, schedule).wait()
    return (
        sink.as_source()
        .read(spark, schemas.SCORED_MESSAGES)
        .select(*PAYLOAD_FIELDS, SCORE)
    )


SCORE_TOPIC_STREAM_SQL = f"""
SELECT username, message, "timestamp", channel, sentiment_score FROM {sql.scored(sql.RECORDS)}
"""


def score_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate scoring job restarts and count the output rows per partition and offset.

    The topic is replayed in batches, and the job is restarted for each. Deleting the first commit
    log entry simulates a worst-case crash: the batch is written but not committed to the checkpoint.
    """
    root = new_scratch_path(spark, "restart-drill")
    sink = Sink.by_day(f"{root}/store")
    schedule = Schedule(f"{root}/checkpoint")
    lexicon = _lexicon(spark, data_dir)
    batches = ReplayBatches(
        read_table(spark, data_dir, "topic_records"), "broker_ts", at_least=3
    )
    for batch_index, records in enumerate(batches.deliver(f"{root}/replay")):
        scoring.start_scoring(records, lexicon, sink, schedule).wait()
        if batch_index == 0:
            Folder(spark, root).remove("checkpoint/score/commits/0")
    schema = f"log_partition bigint, log_offset bigint, {schemas.SCORED_MESSAGES}"
    by_position = sink.as_source().read(spark, schema).groupBy(*POSITION_COLUMNS)
    return by_position.agg(count("*").alias("copies"), F.max(SCORE).alias(SCORE))


SCORE_STREAM_RESTART_SQL = f"""
SELECT log_partition, log_offset, count(*) AS copies, sentiment_score
FROM {sql.scored(sql.RECORDS)} GROUP BY ALL
"""


def score_stream_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic twice, simulating a lost checkpoint, and return the stored rows."""
    root = new_scratch_path(spark, "replay-drill")
    store = scored_store.open_message_store(spark, f"{root}/store")
    quarantine = scored_store.open_quarantine_store(spark, f"{root}/quarantine")
    lexicon = _lexicon(spark, data_dir)
    records = stream_table(spark, data_dir, "topic_records")
    for checkpoint in ("checkpoint", "fresh-checkpoint"):
        schedule = Schedule(f"{root}/{checkpoint}")
        scoring.start_upserting(records, lexicon, store, quarantine, schedule).wait()
    return store.read().drop("day")


SCORE_STREAM_REPLAY_SQL = f"""
SELECT log_partition, log_offset, username, message, ts, channel, sentiment_score,
    {sql.label()} AS label
FROM {sql.scored(_USABLE_RECORDS)}
"""


def backfill_scored_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the store from the whole topic twice and return daily aggregates."""
    root = new_scratch_path(spark, "backfill")
    store = scored_store.open_message_store(spark, f"{root}/store")
    quarantine = scored_store.open_quarantine_store(spark, f"{root}/quarantine")
    lexicon = _lexicon(spark, data_dir)
    records = read_table(spark, data_dir, "topic_records")
    with scored_store.materialize_scored_records(records, lexicon):
        for _ in range(2):
            scored_store.backfill(records, lexicon, store, quarantine)
    ts_bounds = [F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")]
    by_day = store.read().groupBy("day")
    return by_day.agg(
        bands.message_count(), bands.toxic_count(), bands.mean_score(), *ts_bounds
    )


BACKFILL_SCORED_STORE_SQL = f"""
SELECT ts::DATE AS day, count(*) AS messages, count(*) FILTER ({sql.TOXIC}) AS toxic,
    avg(sentiment_score) AS mean_score, min(ts) AS first_ts, max(ts) AS last_ts
FROM {sql.scored(_USABLE_RECORDS)} GROUP BY ALL
"""


def publish_scored_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish to the scored topic and return each record's decoded fields and raw value."""
    root = new_scratch_path(spark, "scored-topic")
    topic = topic_folder_sink(f"{root}/topic")
    schedule = Schedule(f"{root}/checkpoint")
    records = stream_table(spark, data_dir, "topic_records")
    scoring.start_scored_topic(
        records, _lexicon(spark, data_dir), topic, schedule
    ).wait()
    published = with_payload(topic.as_source().read(spark), sentiment_score="float")
    return published.select(*PAYLOAD_FIELDS, SCORE, "value")


def chat_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process client events end to end and return the hourly heatmap for each channel."""
    events = stream_table(spark, data_dir, "chat_events")
    pipeline = HeatmapPipeline(
        events, _lexicon(spark, data_dir), new_scratch_path(spark, "chain")
    )
    pipeline.drain()
    return pipeline.report()


_DATED_MESSAGES = f"""(
    SELECT split_part(source, '!', 1) AS username, arguments[1] AS message, received_at AS ts,
        channel
    FROM {sql.EVENTS}
    WHERE event_type = 'pubmsg' AND source IS NOT NULL
        AND message IS NOT NULL AND ts IS NOT NULL)"""

CHAT_TO_DASHBOARD_SQL = f"""
SELECT {sql.HOUR} AS hour_start, channel, {sql.label()} AS label, count(*) AS messages,
    count(DISTINCT username) AS chatters
FROM {sql.scored(_DATED_MESSAGES)} GROUP BY ALL
"""

_SCORED_EVENTS = sql.scored(
    f"""(
    SELECT split_part(source, '!', 1) AS username, arguments[1] AS message, received_at AS ts,
        channel
    FROM {sql.EVENTS} WHERE event_type = 'pubmsg' AND source IS NOT NULL AND len(arguments) > 0)"""
)


def live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start all stages once, replay the client events in batches, and return the charts."""
    root = new_scratch_path(spark, "live-dashboard")
    batches = ReplayBatches(
        read_table(spark, data_dir, "chat_events"), "event_id", at_least=3
    )
    dashboard = LiveDashboard(
        batches.inbox(f"{root}/replay"), _lexicon(spark, data_dir), root
    )
    job = dashboard.start(every="100 milliseconds")
    try:
        for _ in batches.deliver(f"{root}/replay"):
            job.catch_up()
    finally:
        job.stop()
    return dashboard.charts()


LIVE_DASHBOARD_SQL = DASHBOARD_REFRESH_SQL.replace(sql.INDEX, _SCORED_EVENTS)


def index_chat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the message index from client events, restarting for each batch."""
    root = new_scratch_path(spark, "indexing")
    topic = topic_folder_sink(f"{root}/topic")
    index_path = f"{root}/indexed_messages.parquet"
    lexicon = _lexicon(spark, data_dir)
    schedule = Schedule(f"{root}/checkpoint")
    batches = ReplayBatches(
        read_table(spark, data_dir, "chat_events"), "event_id", at_least=3
    )
    for events in batches.deliver(f"{root}/replay"):
        ingestion.start_ingestion(
            events, topic, Sink(f"{root}/rejects"), schedule
        ).wait()
        records = read_topic(spark, topic.as_source(), streaming=True)
        indexing.start_indexing(records, lexicon, index_path, schedule).wait()
    return read_index(spark, root).drop("load", "day")


# Excludes ``entry_id`` and ``indexed_at``, which vary between runs.
INDEXED_EVENTS_SQL = (
    f"SELECT username, message, ts, channel, sentiment_score FROM {_SCORED_EVENTS}"
)


def relay_to_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay posts to a search index and return each document with its decoded fields."""
    root = new_scratch_path(spark, "search-delivery")
    topic = topic_folder_sink(f"{root}/topic")
    schedule = Schedule(f"{root}/checkpoint")
    posts = stream_table(spark, data_dir, "chat_posts")
    ingestion.start_relay(posts, topic, Sink(f"{root}/echo", "text"), schedule).wait()

    index = SearchIndex("chat-sentiments", folder=root)
    reject_sink = Sink(f"{root}/rejects")
    lexicon = _lexicon(spark, data_dir)
    records = read_topic(spark, topic.as_source(), streaming=True)
    indexing.start_search_delivery(
        records, lexicon, index, reject_sink, schedule
    ).wait()

    documents = index.documents(spark).withColumn("value", col("document"))
    decoded = with_payload(documents, sentiment_score="float")
    return decoded.select("index_name", "doc_id", *PAYLOAD_FIELDS, SCORE, "document")


# Excludes the raw JSON, since the same document can be serialized in more than one way.
SEARCH_DOCUMENTS_SQL = f"""
SELECT 'chat-sentiments' AS index_name, msg_id::VARCHAR AS doc_id, username, message, "timestamp",
    channel, sentiment_score
FROM {sql.scored(sql.DISTINCT_POSTS)}
"""

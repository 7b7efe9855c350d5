"""Streaming jobs that read and score records from the message topic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from roomtone.functions.bands import SCORE
from roomtone.functions.times import utc_day
from roomtone.functions.wire import PAYLOAD_FIELDS
from roomtone.jobs.scored_store import upsert_records
from roomtone.learning.abuse import AbuseModel
from roomtone.operators.filters import filter_not_null
from roomtone.operators.lexicon import Lexicon
from roomtone.operators.plugins import Scorer, with_plugin_score
from roomtone.operators.records import (
    to_records,
    with_entry_id,
    with_payload,
    with_event_time,
)
from roomtone.operators.sentiment import with_score
from roomtone.sources.endpoints import Sink
from roomtone.sources.store import Table
from roomtone.streaming.job import Schedule, StreamJob


def start_scoring(
    records: DataFrame, scorer: Lexicon | Scorer, store: Sink, schedule: Schedule
) -> StreamJob:
    """Decode and score every record, and append it to the store.

    Nothing is filtered or deduplicated: malformed records are stored as nulls, and redelivered
    ones are stored again. Besides the payload and score, rows include ``entry_id``, ``ts``,
    ``day``, ``indexed_at`` and any offset metadata from the topic. A search index that uses
    ``entry_id`` as its document id holds each record once, even after a lost checkpoint.
    ``scorer`` is a lexicon or any function from text to a number.
    """
    messages = with_event_time(with_payload(with_entry_id(records))).drop("value")
    enriched = messages.withColumns(
        {"indexed_at": current_timestamp(), "day": utc_day("ts")}
    )
    return StreamJob(schedule).append(
        "score", with_message_score(enriched, scorer), store
    )


def start_scored_topic(
    records: DataFrame, scorer: Lexicon | Scorer, topic: Sink, schedule: Schedule
) -> StreamJob:
    """Publish every record that has a message to a second topic, with its score added."""
    messages = filter_not_null(with_payload(records), "message").select(*PAYLOAD_FIELDS)
    scored_records = to_records(
        with_message_score(messages, scorer), [*PAYLOAD_FIELDS, SCORE]
    )
    return StreamJob(schedule).append("publish", scored_records, topic)


def start_upserting(
    records: DataFrame,
    lexicon: Lexicon,
    store: Table,
    quarantine: Table,
    schedule: Schedule,
) -> StreamJob:
    """Upsert valid and invalid records by topic position, so replays create no duplicates.

    Unlike `start_scoring`, this job can safely reprocess the topic after losing its checkpoint.
    """
    return StreamJob(schedule).for_each_batch(
        "upsert",
        records,
        lambda batch_df, _: upsert_records(batch_df, lexicon, store, quarantine),
    )


def start_classifying(
    posts: DataFrame, lexicon: Lexicon, model_path: str, store: Sink, schedule: Schedule
) -> StreamJob:
    """Append each post with its score and the saved model's ``probability`` that it is abusive."""
    predictions = AbuseModel.load(model_path).rate(with_score(posts, lexicon))
    return StreamJob(schedule).append("classify", predictions, store)


def with_message_score(df: DataFrame, scorer: Lexicon | Scorer) -> DataFrame:
    """Add a score for each ``message`` using a lexicon or a scoring function."""
    if isinstance(scorer, Lexicon):
        return with_score(df, scorer)
    return with_plugin_score(df, scorer)

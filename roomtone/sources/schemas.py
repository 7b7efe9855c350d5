"""Explicit schemas for the input tables. Schema inference is never used."""

CHAT_EVENTS = (
    "event_id bigint, collector_id bigint, channel string, event_type string, source string, "
    "arguments array<string>, received_at timestamp"
)
CHAT_POSTS = (
    "msg_id bigint, username string, message string, timestamp string, channel string, "
    "arrived_at timestamp"
)
TOPIC_RECORDS = (
    "log_offset bigint, log_partition bigint, broker_ts timestamp, value binary"
)
INDEXED_MESSAGES = (
    "entry_id bigint, username string, message string, ts timestamp, channel string, "
    "sentiment_score float, indexed_at timestamp"
)
MESSAGE_REVIEWS = "review_id bigint, entry_id bigint, reviewer string, toxic int, reviewed_at timestamp"
MOOD_WORDS = "word string, kind string, weight bigint"
WORD_EDITS = (
    "edit_id bigint, word string, edit_type string, kind string, weight bigint, "
    "edited_at timestamp"
)
STOP_WORDS = "word string"

BY_TABLE_NAME = {
    "chat_events": CHAT_EVENTS,
    "chat_posts": CHAT_POSTS,
    "topic_records": TOPIC_RECORDS,
    "indexed_messages": INDEXED_MESSAGES,
    "message_reviews": MESSAGE_REVIEWS,
    "mood_words": MOOD_WORDS,
    "word_edits": WORD_EDITS,
    "stop_words": STOP_WORDS,
}

# Output schema of the scoring stream, regardless of its source.
SCORED_MESSAGES = (
    "entry_id bigint, username string, message string, timestamp string, channel string, "
    "ts timestamp, sentiment_score float, indexed_at timestamp, day date"
)

"""Streaming views, each run until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from roomtone.operators.lexicon import Lexicon
from roomtone.plans import sql
from roomtone.sources.endpoints import Sink
from roomtone.sources.replay import ReplayBatches
from roomtone.sources.scratch import new_scratch_path
from roomtone.sources.tables import read_table, stream_table
from roomtone.streaming import boards, mood, windows
from roomtone.streaming.job import Schedule

_DATED_POSTS = (
    f"(SELECT *, {sql.WINDOW} AS window_start FROM {sql.POSTS} WHERE ts IS NOT NULL)"
)
_SCORED_POSTS = sql.scored(f"(FROM {_DATED_POSTS} WHERE message IS NOT NULL)")


def _create_view_location(spark: SparkSession, name: str) -> tuple[str, Schedule]:
    root = new_scratch_path(spark, name)
    return f"{root}/result", Schedule(f"{root}/checkpoint")


def _read_posts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "chat_posts")


def _lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    return Lexicon(read_table(spark, data_dir, "mood_words"))


def stream_ten_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per ten-minute window, with a running total of scored posts."""
    path, schedule = _create_view_location(spark, "window-counts")
    table = windows.counts_table(spark, path)
    windows.start_counts(_read_posts_stream(spark, data_dir), table, schedule).wait()
    return table.read()


STREAM_TEN_MINUTE_COUNTS_SQL = f"""
SELECT window_start, count(*) AS messages, count(message) AS scored,
    sum(count(message)) OVER (ORDER BY window_start)::BIGINT AS cumulative_scored
FROM {_DATED_POSTS} GROUP BY window_start
"""


def stream_ten_minute_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of message texts and users per ten-minute window."""
    path, schedule = _create_view_location(spark, "window-unique")
    table = windows.unique_table(spark, path)
    windows.start_unique(_read_posts_stream(spark, data_dir), table, schedule).wait()
    return table.read()


STREAM_TEN_MINUTE_UNIQUE_SQL = f"""
SELECT window_start, count(DISTINCT message) AS unique_messages,
    count(DISTINCT username) AS unique_chatters
FROM {_DATED_POSTS} GROUP BY window_start
"""


def stream_ten_minute_unique_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message count and approximate distinct text count per ten-minute window."""
    path, schedule = _create_view_location(spark, "window-estimates")
    table = windows.estimates_table(spark, path)
    windows.start_estimates(_read_posts_stream(spark, data_dir), table, schedule).wait()
    return table.read()


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay posts in arrival order and return the final count of each closed window."""
    root = new_scratch_path(spark, "closed-windows")
    sink = Sink(f"{root}/result")
    schedule = Schedule(f"{root}/checkpoint")
    timestamps = read_table(spark, data_dir, "chat_posts").select(
        "timestamp", "arrived_at"
    )
    for posts in ReplayBatches(timestamps, "arrived_at", at_least=2).deliver(
        f"{root}/replay"
    ):
        windows.start_closed_windows(posts, sink, schedule).wait()
    return sink.as_source().read(spark, windows.CLOSED_WINDOWS_SCHEMA)


def stream_top_chatters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaderboard of the 100 most active users."""
    path, schedule = _create_view_location(spark, "top-chatters")
    leaderboard = boards.chatter_board(spark, path)
    boards.start_top_chatters(
        _read_posts_stream(spark, data_dir), leaderboard, schedule
    ).wait()
    return leaderboard.read()


STREAM_TOP_CHATTERS_SQL = sql.top(
    "SELECT username, count(*) AS messages FROM chat_posts WHERE username IS NOT NULL GROUP BY ALL",
    order="messages DESC, username",
    k=100,
)


def stream_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaderboard of the 10 most frequent keywords in the raw topic records."""
    path, schedule = _create_view_location(spark, "top-keywords")
    leaderboard = boards.keyword_board(spark, path)
    records = stream_table(spark, data_dir, "topic_records")
    stop_words = read_table(spark, data_dir, "stop_words")
    boards.start_top_keywords(records, leaderboard, schedule, stop_words).wait()
    return leaderboard.read()


STREAM_TOP_KEYWORDS_SQL = sql.top(
    f"""SELECT token, count(*) AS uses
    FROM (SELECT unnest({sql.TOKENS}) AS token FROM {sql.RECORDS})
    WHERE {sql.NOT_STOP_WORD} GROUP BY token""",
    order="uses DESC, token",
    k=10,
)


def stream_user_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and cumulative post counts for each user."""
    path, schedule = _create_view_location(spark, "chatter-growth")
    table = boards.growth_table(spark, path)
    boards.start_chatter_growth(
        _read_posts_stream(spark, data_dir), table, schedule
    ).wait()
    return table.read().drop(table.partition_by)


STREAM_USER_GROWTH_SQL = f"""
SELECT DISTINCT username, ts::DATE AS day,
    count(*) OVER (PARTITION BY username, ts::DATE) AS messages,
    count(*) OVER (PARTITION BY username ORDER BY ts::DATE) AS cumulative
FROM {_DATED_POSTS} WHERE username IS NOT NULL
"""


def stream_mood_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post count and mean score per hour and sentiment band."""
    path, schedule = _create_view_location(spark, "heatmap")
    table = mood.heatmap_table(spark, path)
    mood.start_heatmap(
        _read_posts_stream(spark, data_dir), _lexicon(spark, data_dir), table, schedule
    ).wait()
    return table.read().drop("score_sum")


STREAM_MOOD_HEATMAP_SQL = f"""
SELECT {sql.HOUR} AS hour_start, {sql.label()} AS label, count(*) AS messages,
    avg(sentiment_score) AS mean_score
FROM {_SCORED_POSTS} GROUP BY ALL
"""


def stream_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per distinct sentiment score."""
    path, schedule = _create_view_location(spark, "score-counts")
    table = mood.score_counts_table(spark, path)
    lexicon = _lexicon(spark, data_dir)
    mood.start_score_counts(
        _read_posts_stream(spark, data_dir), lexicon, table, schedule
    ).wait()
    return table.read()


STREAM_SCORE_COUNTS_SQL = f"""
SELECT sentiment_score, count(*) AS messages
FROM {sql.scored('chat_posts')} WHERE message IS NOT NULL GROUP BY sentiment_score
"""


def stream_toxicity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel and window with five or more posts, at least 25% of them toxic."""
    path, schedule = _create_view_location(spark, "alerts")
    table = mood.alerts_table(spark, path)
    mood.start_alerts(
        _read_posts_stream(spark, data_dir), _lexicon(spark, data_dir), table, schedule
    ).wait()
    return table.read().drop("day")


STREAM_TOXICITY_ALERTS_SQL = f"""
SELECT channel, window_start, count(*) AS messages, count(*) FILTER ({sql.TOXIC}) AS toxic,
    min(sentiment_score) AS worst_score
FROM (SELECT DISTINCT * FROM {_SCORED_POSTS}) WHERE channel IS NOT NULL
GROUP BY channel, window_start HAVING messages >= 5 AND 4 * toxic >= messages
"""


def stream_chatter_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's aggregates and the timestamp, channel and score of their latest post."""
    path, schedule = _create_view_location(spark, "profiles")
    table = mood.profiles_table(spark, path)
    mood.start_profiles(
        _read_posts_stream(spark, data_dir), _lexicon(spark, data_dir), table, schedule
    ).wait()
    return table.read().drop(table.partition_by)


STREAM_CHATTER_PROFILES_SQL = f"""
SELECT username, count(*) AS messages, count(*) FILTER ({sql.TOXIC}) AS toxic,
    avg(sentiment_score) AS mean_score, max(ts) AS last_ts,
    last(channel ORDER BY ts, msg_id) AS last_channel,
    last(sentiment_score ORDER BY ts, msg_id) AS last_score
FROM (SELECT DISTINCT * FROM {_SCORED_POSTS}) WHERE username IS NOT NULL GROUP BY username
"""

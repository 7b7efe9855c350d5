"""Streaming leaderboards for chatters and keywords, and cumulative post counts per chatter.

The state store holds the total count per key, and each micro-batch emits the updated counts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from roomtone.functions import bands
from roomtone.operators.filters import filter_not_null, remove_stop_words
from roomtone.operators.merging import max_by_key, merge_partitions
from roomtone.operators.ranking import top
from roomtone.operators.records import with_payload, with_valid_event_time
from roomtone.reports.activity import daily_messages, with_cumulative_messages
from roomtone.reports.keywords import count_tokens
from roomtone.sources.store import BUCKETS, BucketedChatterTable, LoadId, Table
from roomtone.streaming.job import Schedule, StreamJob


def chatter_board(spark: SparkSession, path: str) -> Table:
    """Return the leaderboard table maintained by `start_top_chatters`."""
    return Table(spark, path, schema="rank int, username string, messages bigint")


def start_top_chatters(
    posts: DataFrame, board: Table, schedule: Schedule, k: int = 100
) -> StreamJob:
    """Maintain a leaderboard of the top ``k`` chatters by post count."""
    counts = (
        filter_not_null(posts, "username")
        .groupBy("username")
        .agg(bands.message_count())
    )

    def write_batch(updates_df: DataFrame, load_id: LoadId) -> None:
        _update_board(board, updates_df, k, load_id)

    return StreamJob(schedule).for_each_batch(
        "chatters", counts, write_batch, once_per=board, mode="update", large_state=True
    )


def keyword_board(spark: SparkSession, path: str) -> Table:
    """Return the leaderboard table maintained by `start_top_keywords`."""
    return Table(spark, path, schema="rank int, token string, uses bigint")


def start_top_keywords(
    records: DataFrame,
    board: Table,
    schedule: Schedule,
    stop_words: DataFrame | None = None,
    k: int = 10,
) -> StreamJob:
    """Maintain a leaderboard of the ``k`` most frequent tokens in the topic."""
    counts = count_tokens(with_payload(records, ["message"]))

    def write_batch(updates_df: DataFrame, load_id: LoadId) -> None:
        _update_board(board, remove_stop_words(updates_df, stop_words), k, load_id)

    return StreamJob(schedule).for_each_batch(
        "keywords", counts, write_batch, once_per=board, mode="update", large_state=True
    )


def _update_board(board: Table, updates_df: DataFrame, k: int, load_id: LoadId) -> None:
    """Recompute the top ``k``. Counts never decrease, so only ranked or updated keys qualify."""
    key_col, count_col = updates_df.columns
    candidates = max_by_key(
        board.read().select(key_col, count_col).unionByName(updates_df), key_col
    )
    board.overwrite(top(candidates, k, desc(count_col), key_col), load_id)


def growth_table(
    spark: SparkSession, path: str, buckets: int = BUCKETS
) -> BucketedChatterTable:
    """Return the table maintained by `start_chatter_growth`."""
    schema = "username string, day date, messages bigint, cumulative bigint"
    return BucketedChatterTable(spark, path, schema, buckets)


def start_chatter_growth(
    posts: DataFrame, table: BucketedChatterTable, schedule: Schedule
) -> StreamJob:
    """Maintain daily and cumulative post counts per chatter, correcting for late-arriving posts.

    Each micro-batch reads and rewrites only the buckets of chatters with new posts.
    """

    def recompute_totals(daily_counts: DataFrame) -> DataFrame:
        return with_cumulative_messages(
            max_by_key(daily_counts.repartition("username"), "username", "day")
        )

    def upsert(updates_df: DataFrame, load_id: LoadId) -> None:
        merge_partitions(
            table,
            table.with_bucket(updates_df).withColumn("cumulative", lit(0)),
            recompute_totals,
            load_id,
        )

    counts = daily_messages(with_valid_event_time(posts))
    return StreamJob(schedule).for_each_batch(
        "growth", counts, upsert, once_per=table, mode="update", large_state=True
    )

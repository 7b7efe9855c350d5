"""Message sequence reports: toxic episodes, sessions, floods, mood transitions and retention."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    exists,
    explode,
    lit,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from roomtone.functions import bands
from roomtone.functions.bands import SCORE
from roomtone.functions.times import (
    TEN_MINUTES,
    duration_micros,
    micros_between,
    slot,
    utc_day,
)
from roomtone.operators.filters import filter_not_null
from roomtone.operators.joins import adaptive_skew_join
from roomtone.operators.ranking import top_per_group
from roomtone.operators.sequences import pair_consecutive_rows, with_blocks
from roomtone.operators.sessions import aggregate_sessions, session_slots


def toxic_episodes(
    messages: DataFrame, gap: timedelta = TEN_MINUTES, min_messages: int = 3
) -> DataFrame:
    """Sessionize each channel's toxic messages, splitting on pauses longer than ``gap``."""
    toxic_messages = filter_not_null(messages, "channel", "ts").filter(bands.is_toxic())
    slots = session_slots(toxic_messages, ["channel"], gap)
    user_stats = toxic_messages.groupBy(
        "channel", slot("ts", gap).alias("slot"), "username"
    ).agg(count("*").alias("toxic"), F.min(SCORE).alias("worst_score"))
    episodes = aggregate_sessions(
        adaptive_skew_join(user_stats, slots, ["channel", "slot"]),
        ["channel"],
        F.sum("toxic").alias("toxic"),
        count_distinct("username").alias("chatters"),
        F.min("worst_score").alias("worst_score"),
    )
    return episodes.filter(col("toxic") >= min_messages)


def chatter_sessions(
    entries: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Return each chatter's sessions, with the scores of the first and last messages."""
    sort_key = struct("ts", "entry_id", SCORE)
    slots = session_slots(
        filter_not_null(entries, "username", "ts").filter(bands.is_scored()),
        ["username"],
        gap,
        bands.message_count(),
        bands.toxic_count(),
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
    )
    return aggregate_sessions(
        slots,
        ["username"],
        F.sum("messages").alias("messages"),
        F.sum("toxic").alias("toxic"),
        F.min("first")[SCORE].alias("first_score"),
        F.max("last")[SCORE].alias("last_score"),
    )


def message_floods(
    messages: DataFrame, gap: timedelta = timedelta(seconds=60), min_posts: int = 3
) -> DataFrame:
    """Find runs in which a chatter repeats a message in a channel. Duplicate records count once.

    Most messages are posted only once or twice. A count by hash filters those out cheaply, so
    only the remaining candidates are compared by text and sorted.
    """
    keys = ["username", "channel", "message"]
    posts = filter_not_null(messages, *keys, "ts").select(
        *keys, "ts", xxhash64(*keys).alias("hash")
    )
    repeated_hashes = posts.groupBy("hash").count().filter(col("count") >= min_posts)
    candidates = adaptive_skew_join(posts, repeated_hashes, ["hash"], "left_semi")
    slots = session_slots(candidates, keys, gap, count_distinct("ts").alias("posts"))
    runs = aggregate_sessions(slots, keys, F.sum("posts").alias("posts"))
    return runs.filter(col("posts") >= min_posts)


def mood_transitions(
    entries: DataFrame, reply_within: timedelta = TEN_MINUTES, blocks: int | None = None
) -> DataFrame:
    """Count band transitions between consecutive messages from different chatters in a channel."""
    order = ("ts", "entry_id")
    scored = (
        filter_not_null(entries, "username", "channel", "ts")
        .filter(bands.is_scored())
        .select("channel", "ts", "entry_id", "username", SCORE)
    )
    counts = (
        pair_consecutive_rows(with_blocks(scored, *order, blocks), ["channel"], *order)
        .filter(col("previous.username") != col("next.username"))
        .filter(
            micros_between("previous.ts", "next.ts") <= duration_micros(reply_within)
        )
        .groupBy(
            bands.label(f"previous.{SCORE}").alias("previous_label"),
            bands.label(f"next.{SCORE}").alias("next_label"),
        )
        .agg(count("*").alias("pairs"))
    )
    source_band_total = F.sum("pairs").over(Window.partitionBy("previous_label"))
    return counts.withColumn("share", col("pairs") / source_band_total)


def newcomer_return(
    entries: DataFrame, exposure: timedelta = TEN_MINUTES, return_days: int = 7
) -> DataFrame:
    """Compute newcomer retention by first-seen day, split by early exposure to toxicity.

    A newcomer counts as exposed if another chatter posted a toxic message in the same channel
    within ``exposure`` after the newcomer's first message.
    """
    messages = filter_not_null(entries, "username", "channel", "ts")
    newcomers = _first_appearances(messages, return_days).withColumn(
        "slot", slot("ts", exposure)
    )

    def is_exposure(candidate):
        delay = micros_between("ts", candidate["at"])
        return (candidate["username"] != col("username")) & delay.between(
            1, duration_micros(exposure)
        )

    was_exposed = coalesce(exists("witnesses", is_exposure), lit(False))
    return (
        adaptive_skew_join(
            newcomers,
            _candidate_toxic_messages(messages, exposure),
            ["channel", "slot"],
            "left",
        )
        .groupBy(utc_day("ts").alias("debut_day"), was_exposed.alias("met_toxicity"))
        .agg(count("*").alias("newcomers"), count_if("returned").alias("returned"))
    )


def _first_appearances(messages: DataFrame, return_days: int) -> DataFrame:
    """Return each chatter's first ``ts`` and ``channel``.

    ``returned`` is true if they posted again on a later UTC day within ``return_days``.
    """
    active_days = messages.groupBy("username", utc_day("ts").alias("day")).agg(
        F.min(struct("ts", "entry_id", "channel")).alias("first")
    )
    gap_days = datediff(F.max("day"), F.min("day"))
    return (
        top_per_group(active_days, ["username"], 2, "day")
        .groupBy("username")
        .agg(
            F.min("first").alias("debut"),
            gap_days.between(1, return_days).alias("returned"),
        )
        .select("username", "debut.ts", "debut.channel", "returned")
    )


def _candidate_toxic_messages(messages: DataFrame, width: timedelta) -> DataFrame:
    """Collect up to four toxic messages per channel and slot, enough to determine exposure.

    An exposure window covers the end of one slot and the start of the next, so only the slot's
    last toxic message and the next slot's first one matter. Each also needs a fallback from a
    different chatter, in case the newcomer wrote it.
    """
    time_ranges = (
        messages.filter(bands.is_toxic())
        .groupBy("channel", slot("ts", width).alias("own_slot"), "username")
        .agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    )
    is_next_slot = col("ahead") == 1
    candidates = time_ranges.withColumn("ahead", explode(lit([0, 1]))).select(
        "channel",
        (col("own_slot") - col("ahead")).alias("slot"),
        "ahead",
        "username",
        when(is_next_slot, col("first")).otherwise(col("last")).alias("at"),
    )
    boundary_order = when(is_next_slot, unix_micros("at")).otherwise(-unix_micros("at"))
    return (
        top_per_group(
            candidates, ["channel", "slot", "ahead"], 2, boundary_order, "username"
        )
        .groupBy("channel", "slot")
        .agg(collect_list(struct("username", "at")).alias("witnesses"))
    )

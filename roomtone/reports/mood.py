"""Sentiment and toxicity reports: overall and by channel, time and chatter."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    grouping,
    least,
    lit,
    percentile_approx,
    pmod,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from roomtone.functions import bands
from roomtone.functions.bands import SCORE
from roomtone.functions.times import HOUR, slot, utc_day
from roomtone.operators.filters import filter_not_null
from roomtone.operators.ranking import top

_HOURS_PER_WEEK = 7 * 24
# The Unix epoch fell on a Thursday, three days after the start of the week.
_EPOCH_HOUR_OF_WEEK = 3 * 24


def mood_summary(messages: DataFrame) -> DataFrame:
    """Return counts, toxic share and mean score per ``level``: ``all``, ``channel``, ``user``."""
    measures = bands.sentiment_aggregates()
    # Aggregate separately, because grouping sets would omit the overall row on empty input.
    overall = messages.agg(
        lit("all").alias("level"), lit(None).cast("string").alias("name"), *measures
    )
    level = when(grouping("channel") == 0, "channel").otherwise("user")
    subtotals = messages.groupingSets(
        [["channel"], ["username"]], "channel", "username"
    ).agg(
        level.alias("level"), coalesce("channel", "username").alias("name"), *measures
    )
    return overall.unionByName(subtotals.drop("channel", "username"))


def room_verdicts(messages: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Classify each channel's toxic share as ``worse`` or ``better`` than overall, or ``unclear``.

    Small channels can have extreme shares by chance, so ``verdict`` tests whether the overall
    toxic share lies outside the channel's Wilson score interval, [``low``, ``high``]. The default
    interval is wide because toxic messages arrive in bursts rather than independently.
    """
    scored = messages.filter(bands.is_scored())
    overall = scored.agg(bands.toxic_share()).scalar()
    toxic_count = col("toxic")
    z_squared = deviations**2
    margin = deviations * sqrt(toxic_count * (1 - col("toxic_share")) + z_squared / 4)
    centre = toxic_count + z_squared / 2
    adjusted_total = col("scored") + z_squared
    low = (centre - margin) / adjusted_total
    high = (centre + margin) / adjusted_total
    verdict = (
        when(low > overall, "worse").when(high < overall, "better").otherwise("unclear")
    )
    return (
        filter_not_null(scored, "channel")
        .groupBy("channel")
        .agg(bands.scored_count(), bands.toxic_count(), bands.toxic_share())
        .withColumns({"low": low, "high": high, "verdict": verdict})
    )


def mood_by_weekday_hour(messages: DataFrame) -> DataFrame:
    """Aggregate sentiment for all 168 UTC hours of the week, including empty ones. Monday is 1."""
    hour_of_week = pmod(slot("ts", HOUR) + _EPOCH_HOUR_OF_WEEK, lit(_HOURS_PER_WEEK))
    hourly_stats = (
        filter_not_null(messages, "ts")
        .filter(bands.is_scored())
        .groupBy(hour_of_week.alias("id"))
        .agg(
            bands.scored_count(),
            bands.toxic_count(),
            bands.toxic_share(),
            bands.mean_score(),
        )
    )
    all_hours = messages.sparkSession.range(_HOURS_PER_WEEK, numPartitions=1)
    return all_hours.join(hourly_stats, "id", "left").select(
        (floor(col("id") / 24) + 1).cast("int").alias("weekday"),
        (col("id") % 24).cast("int").alias("hour_of_day"),
        zeroifnull("scored").alias("scored"),
        zeroifnull("toxic").alias("toxic"),
        "toxic_share",
        "mean_score",
    )


def daily_mood_trend(messages: DataFrame) -> DataFrame:
    """Return daily sentiment per channel, with the prior day's mean and the 7-day toxic share."""
    daily_stats = (
        filter_not_null(messages, "channel", "ts")
        .filter(bands.is_scored())
        .groupBy("channel", utc_day("ts").alias("day"))
        .agg(bands.scored_count(), bands.toxic_count(), bands.mean_score())
    )
    window = Window.partitionBy("channel").orderBy(unix_date("day"))
    week_window = window.rangeBetween(-6, 0)
    return daily_stats.select(
        "*",
        F.max("mean_score").over(window.rangeBetween(-1, -1)).alias("previous_mean"),
        (F.sum("toxic").over(week_window) / F.sum("scored").over(week_window)).alias(
            "week_toxic_share"
        ),
    )


def most_toxic_chatters(
    entries: DataFrame, k: int = 100, min_scored: int = 20
) -> DataFrame:
    """Return the top ``k`` chatters by toxic share, each with their lowest-scoring message.

    Chatters need at least ``min_scored`` scored messages to qualify. Message text is fetched for
    the top ``k`` only, which keeps it out of the ranking shuffle.
    """
    eligible_chatters = (
        filter_not_null(entries, "username")
        .filter(bands.is_scored())
        .groupBy("username")
        .agg(bands.scored_count(), bands.toxic_count(), bands.toxic_share())
        .filter((col("scored") >= min_scored) & (col("toxic") > 0))
    )
    top_k = top(eligible_chatters, k, desc("toxic_share"), desc("toxic"), "username")
    worst = F.min(struct(SCORE, "entry_id", "message"))
    return (
        entries.filter(bands.is_toxic())
        .join(broadcast(top_k), "username")
        .groupBy(*top_k.columns)
        .agg(
            worst["entry_id"].alias("worst_entry_id"),
            worst["message"].alias("worst_message"),
        )
    )


def toxicity_concentration(
    messages: DataFrame, percents: Sequence[int] = (1, 5, 10, 25, 50, 100)
) -> DataFrame:
    """Count toxic messages from the most toxic N% of chatters, for each N in ``percents``.

    Chatters are bucketed by toxic message count, so only the buckets need sorting. There are at
    most about sqrt(2 n) buckets for n toxic messages.
    """
    per_chatter = (
        filter_not_null(messages, "username")
        .filter(bands.is_scored())
        .groupBy("username")
        .agg(bands.toxic_count())
    )
    # An empty bucket ensures one output row per percentage even when no messages are scored.
    empty_bucket = messages.sparkSession.range(1, numPartitions=1).select("id", "id")
    buckets = (
        per_chatter.groupBy("toxic").count().union(empty_bucket).toDF("each", "members")
    )

    window = Window.orderBy(desc("each"))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_buckets = buckets.select(
        "*",
        zeroifnull(F.sum("members").over(preceding_window)).alias("ahead"),
        F.sum("members").over(full_window).alias("population"),
    ).withColumn("top_percent", explode(lit(list(percents))))

    max_rank = call_function(
        "div", col("population") * col("top_percent") + 99, lit(100)
    )
    selected_count = greatest(lit(0), least(col("members"), max_rank - col("ahead")))
    toxic_count = F.sum(selected_count * col("each"))
    return ranked_buckets.groupBy("top_percent").agg(
        F.sum(selected_count).alias("chatters"),
        toxic_count.alias("toxic"),
        try_divide(toxic_count, F.sum(col("members") * col("each"))).alias("share"),
    )


def score_quantiles(messages: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of each channel's non-neutral scores.

    Each result is an observed score with a relative rank error of at most 1 / ``accuracy``.
    """
    fractions = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    quantiles = percentile_approx(SCORE, list(fractions.values()), accuracy)
    return (
        filter_not_null(messages, "channel")
        .filter(bands.is_scored() & (F.abs(SCORE) > 0))
        .groupBy("channel")
        .agg(
            bands.message_count(),
            *[quantiles[i].alias(name) for i, name in enumerate(fractions)]
        )
    )

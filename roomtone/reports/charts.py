"""Score distribution reports: heatmaps, score counts and the histogram."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    least,
    lit,
    zeroifnull,
)

from roomtone.functions import bands
from roomtone.functions.bands import SCORE
from roomtone.functions.times import HOUR, period_start
from roomtone.operators.filters import filter_not_null
from roomtone.operators.running import running_totals


def heatmap(messages: DataFrame, axis: Column) -> DataFrame:
    """Count messages per ``axis`` value and band, with each band's ``share`` of that value."""
    counts = (
        messages.filter(bands.is_scored())
        .groupBy(axis, bands.label().alias("label"))
        .agg(bands.message_count())
    )
    group_total = F.sum("messages").over(Window.partitionBy(counts.columns[0]))
    return counts.withColumn("share", col("messages") / group_total)


def heatmap_by_hour(messages: DataFrame) -> DataFrame:
    """Return the `heatmap` grouped by UTC hour."""
    return heatmap(
        filter_not_null(messages, "ts"), period_start("ts", HOUR).alias("hour_start")
    )


def heatmap_by_channel(messages: DataFrame) -> DataFrame:
    """Return one row per channel, with counts for each band and for unlabelled messages."""
    unlabelled = count("*") - count_if(bands.is_scored())
    return messages.groupBy("channel").agg(
        *bands.band_counts(), unlabelled.alias("unlabelled")
    )


def room_heatmap(messages: DataFrame) -> DataFrame:
    """Count messages and distinct chatters per UTC hour, channel and band."""
    hour_start = period_start("ts", HOUR).alias("hour_start")
    return (
        filter_not_null(messages, "ts")
        .filter(bands.is_scored())
        .groupBy(hour_start, "channel", bands.label().alias("label"))
        .agg(bands.message_count(), count_distinct("username").alias("chatters"))
    )


def messages_per_score(messages: DataFrame) -> DataFrame:
    """Count messages per distinct score, including out-of-range scores."""
    scored = filter_not_null(messages, SCORE)
    return scored.groupBy(bands.normalize_negative_zero().alias(SCORE)).agg(
        bands.message_count()
    )


def score_counts(messages: DataFrame) -> DataFrame:
    """Return `messages_per_score` within [-1, 1], with the share at or below each score."""
    per_score = messages_per_score(messages.filter(bands.is_scored()))
    counts = running_totals(per_score, ["messages"], SCORE, bands.score_bucket())
    share = col("cumulative_messages") / col("total_messages")
    return counts.select(SCORE, "messages", share.alias("share_at_or_below"))


def score_histogram(messages: DataFrame, bin_width: float = 0.125) -> DataFrame:
    """Count messages per score bin from -1 to 1, keeping empty bins. The last bin includes 1."""
    bins_per_unit = round(1 / bin_width) if bin_width > 0 else 0
    if abs(bins_per_unit * bin_width - 1) > 1e-9:
        raise ValueError(
            f"a whole number of bins must fit between 0 and 1, not {bin_width=}"
        )

    bin_id = least(
        floor(col(SCORE).cast("double") * bins_per_unit), lit(bins_per_unit - 1)
    )
    counts = messages.filter(bands.is_scored()).groupBy(bin_id.alias("id")).count()
    bins = messages.sparkSession.range(-bins_per_unit, bins_per_unit, numPartitions=1)
    return bins.join(counts, "id", "left").select(
        (col("id") / bins_per_unit).alias("bin_start"),
        zeroifnull("count").alias("messages"),
    )

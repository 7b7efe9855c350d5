"""Build the dashboard data: one table per chart, all with the same schema."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    isnotnull,
    lit,
    timestamp_seconds,
    unix_date,
)

from roomtone.functions import bands
from roomtone.functions.bands import SCORE
from roomtone.functions.times import HOUR, TEN_MINUTES, period_start, utc_day
from roomtone.operators.filters import between, filter_not_null
from roomtone.operators.ranking import top
from roomtone.reports import activity, keywords
from roomtone.session import run_concurrently
from roomtone.sources.scratch import Scratch
from roomtone.sources.store import Table

CHARTS = ("heatmap", "scores", "growth", "keywords", "chatters", "unique", "cumulative")

TOP_N_LIMITS = {"keywords": 10, "chatters": 100}
POINT_COLUMN_TYPES = {
    "item": "string",
    "bucket": "timestamp",
    "score": "float",
    "amount": "bigint",
}


def build_chart_points(messages: DataFrame, scratch: Scratch) -> dict[str, DataFrame]:
    """Return each chart's points as ``chart``, ``item``, ``bucket``, ``score`` and ``amount``.

    ``unique`` and ``cumulative`` are the two series of the ten-minute chart. Five charts derive
    from two materialized aggregates, so only ``keywords`` and ``unique`` rescan the messages.
    """

    def count_messages_by(*keys: Column | str) -> DataFrame:
        return messages.groupBy(*keys).agg(bands.message_count())

    def sum_counts_by(counts: DataFrame, *keys: Column | str) -> DataFrame:
        return counts.groupBy(*keys).agg(F.sum("messages").alias("messages"))

    window_start = period_start("ts", TEN_MINUTES).alias("window_start")
    by_score, by_chatter = scratch.save_together(
        count_messages_by(window_start, bands.normalize_negative_zero().alias(SCORE)),
        count_messages_by("username", utc_day("ts").alias("day")),
    )

    windowed_counts = filter_not_null(by_score, "window_start")
    hour_start = period_start("window_start", HOUR).alias("hour_start")
    heatmap = sum_counts_by(
        windowed_counts.filter(bands.is_scored()),
        hour_start,
        bands.label().alias("label"),
    )
    score_count = F.sum(col("messages") * isnotnull(SCORE).cast("int")).alias("scores")
    cumulative = activity.accumulate_windows(
        windowed_counts.groupBy("window_start").agg(score_count), "scores"
    )

    chatter_counts = filter_not_null(by_chatter, "username")
    midnight = timestamp_seconds(unix_date("day").cast("bigint") * 86_400)
    growth = activity.with_cumulative_messages(
        filter_not_null(chatter_counts, "day")
    ).withColumn("midnight", midnight)
    top_chatters = top(
        sum_counts_by(chatter_counts, "username"),
        TOP_N_LIMITS["chatters"],
        desc("messages"),
        "username",
    )
    top_keywords = keywords.top_keywords(messages, k=TOP_N_LIMITS["keywords"])
    chart_specs = {
        "heatmap": (heatmap, "label", "hour_start", None, "messages"),
        "scores": (
            sum_counts_by(filter_not_null(by_score, SCORE), SCORE),
            None,
            None,
            SCORE,
            "messages",
        ),
        "growth": (growth, "username", "midnight", None, "cumulative"),
        "keywords": (top_keywords, "token", None, None, "uses"),
        "chatters": (top_chatters, "username", None, None, "messages"),
        "unique": (
            activity.window_counts(messages),
            None,
            "window_start",
            None,
            "unique_messages",
        ),
        "cumulative": (cumulative, None, "window_start", None, "cumulative_scores"),
    }
    return {chart: to_chart_points(chart, *chart_specs[chart]) for chart in CHARTS}


def to_chart_points(
    chart: str, report: DataFrame, *source_columns: str | None
) -> DataFrame:
    """Convert a report to points, given a source column or None per `POINT_COLUMN_TYPES` entry."""
    columns = [
        (col(source) if source else lit(None)).cast(data_type).alias(name)
        for source, (name, data_type) in zip(
            source_columns, POINT_COLUMN_TYPES.items(), strict=True
        )
    ]
    return report.select(lit(chart).alias("chart"), *columns)


def refresh_dashboard(
    messages: DataFrame,
    destination: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> None:
    """Overwrite every chart table under ``destination``, optionally filtering to a time range."""
    spark = messages.sparkSession
    with Scratch(spark, "dashboard") as scratch:
        writes = [
            partial(Table(spark, f"{destination}/{chart}").overwrite, points)
            for chart, points in build_chart_points(
                between(messages, start, end), scratch
            ).items()
        ]
        run_concurrently(spark, *writes)


def read_dashboard(spark: SparkSession, destination: str) -> DataFrame:
    """Read the published points of all charts into one DataFrame."""
    tables = [Table(spark, f"{destination}/{chart}").read() for chart in CHARTS]
    return reduce(
        DataFrame.union,
        (table.select("chart", *POINT_COLUMN_TYPES) for table in tables),
    )

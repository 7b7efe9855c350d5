"""Incrementally update all dashboard charts from a stream of scored messages.

Each message contributes to a few chart points, whose counts are held in Spark's state store. Each
batch emits the changed counts, so even late data never requires rereading earlier messages.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from roomtone.functions import bands
from roomtone.functions.bands import SCORE
from roomtone.functions.text import tokens
from roomtone.functions.times import DAY, HOUR, TEN_MINUTES, period_start
from roomtone.jobs.dashboard import (
    CHARTS,
    POINT_COLUMN_TYPES,
    TOP_N_LIMITS,
    to_chart_points,
)
from roomtone.operators.filters import filter_not_null
from roomtone.operators.merging import cached, max_by_key, merge_partitions
from roomtone.operators.repeats import deduplicate_stream
from roomtone.session import run_concurrently
from roomtone.sources.store import BUCKETS, BucketedChatterTable, LoadId, Table
from roomtone.streaming.job import Schedule, StreamJob

_KEYS = ("chart", "item", "bucket", "score")

# ``amount`` may be a running total, so each point also stores its own count in ``added``.
_CHART_SCHEMA = ", ".join(
    ["chart string", *map(" ".join, POINT_COLUMN_TYPES.items()), "added bigint"]
)


def start_charts(
    messages: DataFrame, destination: str, schedule: Schedule, buckets: int = BUCKETS
) -> StreamJob:
    """Maintain one table per chart under ``destination``, matching the output of a full refresh.

    The per-chatter growth chart is split into ``buckets``, and a batch rewrites only the affected
    ones. The other charts stay small regardless of traffic and are overwritten in full.
    """
    counts = (
        _contributions(messages).groupBy(*_KEYS).agg(F.sum("amount").alias("amount"))
    )

    def update_charts(batch_df: DataFrame, load: LoadId) -> None:
        spark = batch_df.sparkSession
        with cached(batch_df.withColumn("added", col("amount"))) as changed:
            # This evaluates the batch, so state advances even if every table already has it.
            changed_charts = {
                row.chart for row in changed.select("chart").distinct().collect()
            }
            updates = []
            for chart in CHARTS:
                table = _chart_table(spark, destination, chart, buckets)
                table.require_sole_writer(load)
                if chart in changed_charts:
                    points = changed.filter(col("chart") == chart)
                    updates.append(partial(_update_chart, chart, table, points, load))
            if updates:
                run_concurrently(spark, *updates)

    for chart in CHARTS:
        _chart_table(messages.sparkSession, destination, chart, buckets).create()
    job = StreamJob(schedule)
    return job.for_each_batch(
        "charts", counts, update_charts, mode="update", large_state=True
    )


def _contributions(messages: DataFrame) -> DataFrame:
    """Return the ``amount`` that each message contributes to each of its chart points."""

    def build_point(chart: str, condition: Column, **fields: Column) -> Column:
        fields = {"amount": lit(1)} | fields
        values = [
            fields.get(key, lit(None)).cast(dtype).alias(key)
            for key, dtype in POINT_COLUMN_TYPES.items()
        ]
        return when(condition, struct(lit(chart).alias("chart"), *values))

    has_ts = isnotnull("ts")
    has_username = isnotnull("username")
    username = col("username")
    window, hour, day = (
        period_start("ts", width) for width in (TEN_MINUTES, HOUR, DAY)
    )
    points = array(
        build_point(
            "heatmap", has_ts & bands.is_scored(), item=bands.label(), bucket=hour
        ),
        build_point("scores", isnotnull(SCORE), score=bands.normalize_negative_zero()),
        build_point("growth", has_ts & has_username, item=username, bucket=day),
        build_point("chatters", has_username, item=username),
        build_point("cumulative", has_ts, bucket=window, amount=isnotnull(SCORE)),
    )
    token_df = messages.select(
        explode(tokens("message")).alias("token"), lit(1).alias("uses")
    )
    digest = unhex(sha2("message", 256))
    digests = messages.filter(has_ts).select(
        window.alias("window"), digest.alias("digest")
    )
    deduplicated = deduplicate_stream(digests, digests.columns).withColumn(
        "is_text", isnotnull("digest")
    )
    point_dfs = (
        filter_not_null(messages.select(inline(points)), "chart"),
        to_chart_points("keywords", token_df, "token", None, None, "uses"),
        to_chart_points("unique", deduplicated, None, "window", None, "is_text"),
    )
    return reduce(DataFrame.unionByName, point_dfs)


def _chart_table(
    spark: SparkSession, destination: str, chart: str, buckets: int
) -> Table:
    if chart == "growth":
        return BucketedChatterTable(
            spark, f"{destination}/{chart}", _CHART_SCHEMA, buckets
        )
    return Table(spark, f"{destination}/{chart}", schema=_CHART_SCHEMA)


def _update_chart(chart: str, table: Table, changed: DataFrame, load: LoadId) -> None:
    if isinstance(table, BucketedChatterTable):
        merge_partitions(
            table,
            table.with_bucket(changed, "item"),
            partial(_get_latest_points, chart),
            load,
        )
    else:
        table.overwrite(
            _get_latest_points(chart, table.read().unionByName(changed)), load
        )


def _get_latest_points(chart: str, points: DataFrame) -> DataFrame:
    """Merge a chart's existing and changed points. Counts only grow, so the maximum is current."""
    latest = max_by_key(points, *_KEYS)
    if chart in TOP_N_LIMITS:
        return latest.orderBy(desc("amount"), "item").limit(TOP_N_LIMITS[chart])
    if chart in ("growth", "cumulative"):
        # Each series has one point per day or per ten minutes, regardless of traffic.
        cumulative_window = Window.partitionBy("item").orderBy("bucket")
        return latest.withColumn("amount", F.sum("added").over(cumulative_window))
    return latest

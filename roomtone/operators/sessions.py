"""Sessionization based on an inactivity gap.

Time is bucketed into slots the length of the gap. A key's rows in one slot always share a
session, so they are first pre-aggregated on the map side. The window that follows sees one row
per slot, so its size is bounded by the time range, even for a hot key.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lag

from roomtone.functions.times import duration_micros, micros_between, slot


def session_slots(
    df: DataFrame, keys: Sequence[str], gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Aggregate rows by key and ``slot`` of ``ts``, and assign a per-key ``session`` number.

    Each row also has ``started_at``, ``ended_at`` and the given aggregates. Inactivity of exactly
    ``gap`` does not end a session.
    """
    slots = df.groupBy(*keys, slot("ts", gap).alias("slot")).agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), *aggregates
    )
    key_window = Window.partitionBy(*keys).orderBy("slot")
    idle_micros = micros_between(lag("ended_at").over(key_window), "started_at")
    session_number = count_if("_opens").over(
        key_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    flagged = slots.withColumn("_opens", idle_micros > duration_micros(gap))
    return flagged.withColumn("session", session_number).drop("_opens")


def aggregate_sessions(
    slots: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Roll up `session_slots` by session: keys, ``started_at``, ``ended_at`` and aggregates."""
    time_bounds = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    return (
        slots.groupBy(*keys, "session").agg(*time_bounds, *aggregates).drop("session")
    )

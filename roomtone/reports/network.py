"""Interaction graph reports. A message starting with ``name:`` addresses that chatter."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, zeroifnull

from roomtone.functions import bands
from roomtone.functions.text import extract_addressee
from roomtone.operators.graphs import connected_components, page_rank
from roomtone.operators.joins import salted_join, adaptive_skew_join


def _count_addressed_messages(messages: DataFrame, chatters: DataFrame) -> DataFrame:
    """Count total and toxic messages per sender and addressee, for addressees in ``chatters``."""
    pairs = (
        messages.select(
            col("username").alias("sender"),
            extract_addressee("message").alias("addressee"),
            bands.SCORE,
        )
        .filter(col("sender") != col("addressee"))
        .groupBy("sender", "addressee")
        .agg(bands.message_count(), bands.toxic_count())
    )
    usernames = chatters.select(col("username").alias("addressee")).distinct()
    return adaptive_skew_join(pairs, usernames, ["addressee"]).select(*pairs.columns)


def address_pairs(messages: DataFrame) -> DataFrame:
    """Return each (sender, addressee) pair with toxic message counts in both directions."""
    pair_cols = ("sender", "addressee")
    pair_window = Window.partitionBy(least(*pair_cols), greatest(*pair_cols))
    reverse_toxic = F.sum("toxic").over(pair_window) - col("toxic")
    return _count_addressed_messages(messages, messages).withColumn(
        "toxic_back", reverse_toxic
    )


def hostile_groups(messages: DataFrame) -> DataFrame:
    """Find connected components of the toxic message graph, each named by its minimum username."""
    edges = _count_addressed_messages(messages.filter(bands.is_toxic()), messages)
    members = connected_components(
        edges.select("sender", "addressee").toDF("source", "target")
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_name"), count("*").alias("group_size")
    )
    joined = salted_join(
        members, groups, ["component"], size="group_size", spread_by="node"
    )
    return joined.select(col("node").alias("username"), "group_name", "group_size")


def chatter_influence(
    messages: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return each chatter's PageRank, weighted by addressed messages, and toxic message count."""
    edges = _count_addressed_messages(messages, messages).select(
        "sender", "addressee", "messages"
    )
    ranks = page_rank(edges.toDF("source", "target", "weight"), iterations, damping)
    toxic_counts = messages.filter(bands.is_toxic()).groupBy("username").count()
    return (
        ranks.toDF("username", "influence")
        .join(toxic_counts, "username", "left")
        .select("username", "influence", zeroifnull("count").alias("toxic"))
    )

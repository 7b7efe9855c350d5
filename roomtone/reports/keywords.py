"""Keyword and token frequency reports.

Tokens are pre-aggregated on the map side before any shuffle, and stop words are removed after
aggregation, so frequent tokens do not cause skew.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    get,
    inline,
    isnotnull,
    lag,
    lit,
    posexplode_outer,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from roomtone.functions import bands
from roomtone.functions.text import distinct_tokens, tokens
from roomtone.functions.times import utc_day
from roomtone.operators.filters import filter_not_null, remove_stop_words
from roomtone.operators.ranking import top, top_per_group

# Per-task frequency sketches are merged into this many groups before the final merge.
_SKETCH_GROUPS = 256


def count_tokens(messages: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count the ``uses`` of each ``token``, grouped by ``group_cols``. Supports streaming input."""
    exploded = messages.select(*group_cols, explode(tokens("message")).alias("token"))
    return exploded.groupBy(*exploded.columns).agg(count("*").alias("uses"))


def vocabulary(messages: DataFrame) -> DataFrame:
    """Return each token's occurrence count, message count and distinct chatter count."""
    # In a message's sorted tokens, a first occurrence is one that differs from its predecessor.
    is_first_use = ~col("token").eqNullSafe(get("sorted", col("position") - 1))
    return (
        messages.select("username", sort_array(tokens("message")).alias("sorted"))
        .select(
            "username", "sorted", posexplode_outer("sorted").alias("position", "token")
        )
        .filter(isnotnull("token"))
        .groupBy("token", "username")
        .agg(count("*").alias("uses"), count_if(is_first_use).alias("messages"))
        .groupBy("token")
        .agg(
            F.sum("uses").alias("uses"),
            F.sum("messages").alias("messages"),
            count("username").alias("chatters"),
        )
    )


def top_keywords(
    messages: DataFrame, stop_words: DataFrame | None = None, k: int = 10
) -> DataFrame:
    """Return the ``k`` most frequent tokens."""
    return top(
        remove_stop_words(count_tokens(messages), stop_words), k, desc("uses"), "token"
    )


def top_keywords_by(
    messages: DataFrame,
    group_col: str,
    stop_words: DataFrame | None = None,
    k: int = 10,
) -> DataFrame:
    """Return the ``k`` most frequent tokens for each non-null value of ``group_col``."""
    counts = remove_stop_words(
        count_tokens(filter_not_null(messages, group_col), group_col), stop_words
    )
    return top_per_group(counts, [group_col], k, desc("uses"), "token")


def trending_keywords(
    messages: DataFrame, stop_words: DataFrame | None = None, k: int = 10
) -> DataFrame:
    """Return the top ``k`` tokens by day-over-day increase for each UTC day after the first."""
    valid_messages = filter_not_null(messages, "ts", "message")
    first_day = valid_messages.agg(utc_day(F.min("ts"))).scalar()
    counts = remove_stop_words(
        count_tokens(valid_messages, utc_day("ts").alias("day")), stop_words
    )

    window = Window.partitionBy("token").orderBy("day")
    has_previous_day = lag("day").over(window) == date_sub("day", 1)
    previous_uses = when(has_previous_day, lag("uses").over(window)).otherwise(0)
    increase = col("uses") - col("previous_uses")
    trending = counts.withColumn("previous_uses", previous_uses).filter(
        (increase > 0) & (col("day") > first_day)
    )
    return top_per_group(trending, ["day"], k, increase.desc(), "token")


def toxic_keywords(
    messages: DataFrame, word_list: DataFrame, min_toxic: int = 5
) -> DataFrame:
    """Return tokens in at least ``min_toxic`` toxic messages, flagging those in ``word_list``.

    ``lift`` is the token's rate in toxic messages divided by its rate in non-toxic messages.
    Both rates use Laplace smoothing, adding one message with the token and one without.
    """
    scored = filter_not_null(messages, "message").filter(bands.is_scored())
    count_exprs = [
        count_if(bands.is_toxic()).alias("toxic_messages"),
        count_if(~bands.is_toxic()).alias("other_messages"),
    ]
    totals = scored.agg(struct(*count_exprs)).scalar()
    counts = (
        scored.select(bands.SCORE, explode(distinct_tokens("message")).alias("token"))
        .groupBy("token")
        .agg(*count_exprs)
        .filter(col("toxic_messages") >= min_toxic)
    )

    def smoothed_rate(count_col: str) -> Column:
        return (col(count_col) + 1) / (totals[count_col] + 2)

    return counts.join(word_list, col("token") == col("word"), "left").select(
        *counts.columns,
        (smoothed_rate("toxic_messages") / smoothed_rate("other_messages")).alias(
            "lift"
        ),
        isnotnull("word").alias("listed"),
    )


def frequent_keywords(
    messages: DataFrame, stop_words: DataFrame | None = None, min_share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter tokens in one pass with a fixed number of counters per task.

    Returns every token with at least ``min_share`` of all occurrences, and none with under half
    of that. A frequent-items sketch with c counters has an error below 3.5 / c of the total. It
    is sized to make that a fifth of ``min_share``, and the cutoff is midway between the two shares.
    """
    num_counters = lit(math.ceil(3.5 * 5 / min_share))
    sketch = call_function("approx_top_k_accumulate", col("token"), num_counters)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), num_counters)
    top_tokens = call_function(
        "approx_top_k_estimate", col("sketch"), lit(math.ceil(2 / min_share))
    )
    exploded = messages.select(explode(tokens("message")).alias("token"))
    return (
        remove_stop_words(exploded, stop_words)
        .groupBy(spark_partition_id() % _SKETCH_GROUPS)
        .agg(sketch.alias("sketch"), count("*").alias("uses"))
        # Without a grouping key, a task with no rows emits an empty sketch, which Spark rejects.
        .groupBy(lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("uses").alias("total_uses"))
        .select(inline(top_tokens).alias("token", "uses_estimate"), "total_uses")
        .filter(col("uses_estimate") >= 0.75 * min_share * col("total_uses"))
    )

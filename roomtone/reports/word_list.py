"""Reports on lexicon usage and scoring quality.

Duplicate posts must be counted once. Posts are scored before they are deduplicated, so the
shuffle carries a few numbers per post instead of the message text.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide

from roomtone.functions import bands
from roomtone.operators.filters import filter_not_null
from roomtone.operators.lexicon import POLARITY, Lexicon, build_word_roles
from roomtone.operators.sentiment import (
    VALUE_SCALE,
    explode_hits,
    with_score,
    with_sentiment,
)


def word_usage(posts: DataFrame, words: DataFrame) -> DataFrame:
    """Return hit counts, modifier counts and total value per polarity word, even if unused."""
    usage = (
        explode_hits(posts, build_word_roles(words), "msg_id")
        .distinct()
        .groupBy("word")
        .agg(
            count("*").alias("hits"),
            count_if("intensified").alias("intensified"),
            count_if("negated").alias("negated"),
            (
                F.sum(col("value").cast("decimal(18, 0)")).cast("double") / VALUE_SCALE
            ).alias("total_value"),
        )
    )
    polarity_words = words.filter(col("kind") == POLARITY).select("word")
    return polarity_words.join(usage, "word", "left").fillna(0)


def neutral_breakdown(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return zero-score counts by cause and the polarity-word share of tokens, per channel."""
    sentiment_df = with_sentiment(filter_not_null(posts, "message"), lexicon)
    tokens = col("tokens")
    hits = col("hits")
    score = col("score")
    return (
        sentiment_df.select("msg_id", "channel", "sentiment.*")
        .distinct()
        .groupBy("channel")
        .agg(
            count_if(tokens == 0).alias("no_tokens"),
            count_if((tokens > 0) & (hits == 0)).alias("no_hits"),
            count_if((hits > 0) & (score == 0)).alias("balanced"),
            count_if(score != 0).alias("polar"),
            try_divide(F.sum(hits), F.sum(tokens)).alias("coverage"),
        )
    )


def scorer_agreement(messages: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return a confusion matrix of stored sentiment bands against the lexicon's bands.

    ``share`` is relative to the stored band's total, and ``mean_gap`` is the mean absolute
    difference between the two scores.
    """
    scored_df = with_score(
        filter_not_null(messages, "message").filter(bands.is_scored()),
        lexicon,
        "list_score",
    )
    abs_diff = F.abs(col("list_score").cast("double") - col(bands.SCORE))
    confusion_matrix = scored_df.groupBy(
        bands.label().alias("stored_label"),
        bands.label("list_score").alias("list_label"),
    ).agg(bands.message_count(), avg(abs_diff).alias("mean_gap"))
    band_total = F.sum("messages").over(Window.partitionBy("stored_label"))
    return confusion_matrix.withColumn("share", col("messages") / band_total)


def change_impact(
    posts: DataFrame, old_lexicon: Lexicon, new_lexicon: Lexicon
) -> DataFrame:
    """Count the posts that a lexicon change would move between each pair of sentiment bands."""
    scored_df = with_score(
        with_score(filter_not_null(posts, "message"), old_lexicon, "old_score"),
        new_lexicon,
        "new_score",
    )
    return (
        scored_df.select("msg_id", "old_score", "new_score")
        .distinct()
        .groupBy(
            bands.label("old_score").alias("old_label"),
            bands.label("new_score").alias("new_label"),
        )
        .agg(
            bands.message_count(),
            count_if(col("old_score") != col("new_score")).alias("rescored"),
        )
    )

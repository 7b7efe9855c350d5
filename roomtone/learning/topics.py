"""Topic clustering of chat messages, with sentiment per topic.

A single message is too short to identify a topic, but a channel stays on one for a while. Messages
are therefore grouped into conversations, each conversation becomes a hashed TF-IDF vector of its
tokens, and Spark's k-means clusters the vectors by cosine distance. A message inherits the topic
of its conversation.

Toxic messages are excluded from training; otherwise the most toxic topic would be the insults
themselves. Links and addressees are stripped, and text repeated by bots or floods is deduplicated.
"""

from datetime import timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    lit,
    log,
    pmod,
    regexp_replace,
    sort_array,
    struct,
    xxhash64,
)

from roomtone.functions import bands
from roomtone.functions.evaluation import evaluate_once
from roomtone.functions.text import distinct_tokens
from roomtone.functions.times import slot
from roomtone.operators.filters import filter_not_null, remove_stop_words
from roomtone.operators.ranking import top_per_group

CONVERSATION_LENGTH = timedelta(minutes=30)

# Tokens are hashed into this many features, so each cluster centroid takes 512 KB.
_NUM_DIMENSIONS = 2**16
# An initial, wider hash bounds the size of a conversation's token set, regardless of its volume.
_WORD_CODES = 2**20

_LINK_OR_ADDRESSEE_PATTERN = r"https?://\S+|\A\S+: "


def conversation() -> Column:
    """Return an id shared by a channel's messages within one `CONVERSATION_LENGTH` window."""
    return xxhash64("channel", slot("ts", CONVERSATION_LENGTH)).alias("conversation")


def extract_conversation_tokens(
    messages: DataFrame, stop_words: DataFrame | None = None
) -> DataFrame:
    """Return the distinct (``conversation``, ``token``) pairs used to train the topic model."""
    non_toxic_df = filter_not_null(messages, "message").filter(
        ~bands.is_toxic().eqNullSafe(True)
    )
    tokens = distinct_tokens(regexp_replace("message", _LINK_OR_ADDRESSEE_PATTERN, " "))
    deduplicated_df = (
        non_toxic_df.select(conversation(), evaluate_once(tokens).alias("wording"))
        .groupBy("wording")
        .agg(F.min("conversation").alias("conversation"))
    )
    tokens_df = deduplicated_df.select(
        "conversation", explode("wording").alias("token")
    )
    return remove_stop_words(tokens_df, stop_words).distinct()


def cluster_conversations(
    tokens_df: DataFrame, num_topics: int = 20, max_iter: int = 8
) -> DataFrame:
    """Assign a ``topic`` to each ``conversation``.

    ``tokens_df`` is the output of `extract_conversation_tokens` and is read multiple times.
    """
    token_hashes = collect_set(pmod(F.hash("token"), lit(_WORD_CODES))).alias("codes")
    hashing_tf = HashingTF(
        numFeatures=_NUM_DIMENSIONS, binary=True, inputCol="codes", outputCol="present"
    )
    tf_df = hashing_tf.transform(tokens_df.groupBy("conversation").agg(token_hashes))
    # Add an empty conversation so that a token present in all others still has a nonzero IDF.
    empty_doc_df = tokens_df.sparkSession.range(1, numPartitions=1).select(
        "id", array().alias("codes")
    )
    corpus_df = tf_df.union(hashing_tf.transform(empty_doc_df))
    tfidf_df = (
        IDF(inputCol="present", outputCol="features").fit(corpus_df).transform(tf_df)
    )

    # Spark's k-means fails on fewer than two distinct points.
    if len(tfidf_df.select("features").distinct().take(2)) < 2:
        return tfidf_df.select("conversation", lit(0).alias("topic"))
    kmeans = KMeans(k=num_topics, maxIter=max_iter, seed=1, distanceMeasure="cosine")
    model = kmeans.setInitMode("random").setPredictionCol("topic").fit(tfidf_df)
    return model.transform(tfidf_df).select("conversation", "topic")


def compute_topic_word_weights(tokens_df: DataFrame, topics_df: DataFrame) -> DataFrame:
    """Compute a ``weight`` measuring how overrepresented each ``token`` is in each ``topic``."""
    counts_df = (
        tokens_df.join(topics_df, "conversation").groupBy("topic", "token").count()
    )
    sizes_df = counts_df.groupBy("topic").agg(F.sum("count").alias("size"))
    # In both windows, a partition holds at most one row per topic.
    shares_df = sizes_df.withColumn(
        "share", col("size") / F.sum("size").over(Window.partitionBy())
    )
    expected_count = col("share") * F.sum("count").over(Window.partitionBy("token"))
    weight = (col("count") * log(col("count") / expected_count)).alias("weight")
    return counts_df.join(shares_df, "topic").select("topic", "token", weight)


def summarize_topic_sentiment(
    messages: DataFrame,
    topics_df: DataFrame,
    weights_df: DataFrame,
    num_keywords: int = 8,
) -> DataFrame:
    """Return each topic's top ``keywords`` and aggregate sentiment, including toxic messages.

    Messages from conversations with no training tokens have a null topic.
    """
    ranked_tokens = sort_array(collect_list(struct("rank", "token")))
    keywords_df = (
        top_per_group(weights_df, ["topic"], num_keywords, desc("weight"), "token")
        .groupBy("topic")
        .agg(array_join(ranked_tokens["token"], " ").alias("keywords"))
    )
    scores_df = filter_not_null(messages, "message").select(conversation(), bands.SCORE)
    sentiment_df = (
        scores_df.join(topics_df, "conversation", "left")
        .groupBy("topic")
        .agg(*bands.sentiment_aggregates())
    )
    return sentiment_df.join(keywords_df, "topic", "left").select(
        *keywords_df.columns, *sentiment_df.columns[1:]
    )

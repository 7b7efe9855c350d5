"""Models trained on historical messages, and their results."""

from pyspark.sql import DataFrame, SparkSession

from roomtone.jobs import training
from roomtone.learning.abuse import AbuseModel, build_training_examples
from roomtone.learning.slang import propagate_polarity
from roomtone.operators.lexicon import Lexicon
from roomtone.plans import sql
from roomtone.sources.endpoints import Sink
from roomtone.sources.scratch import new_scratch_path
from roomtone.sources.tables import read_index, read_table, stream_table
from roomtone.streaming.job import Schedule
from roomtone.streaming.scoring import start_classifying


def toxicity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an abuse classifier on moderator labels and score every indexed message."""
    entries = read_index(spark, data_dir)
    reviews = read_table(spark, data_dir, "message_reviews")
    return training.train_abuse_model(
        entries, reviews, new_scratch_path(spark, "abuse-model")
    )


def stream_classify_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the abuse model, then score the post stream with the model and lexicon."""
    root = new_scratch_path(spark, "classifying")
    entries = read_index(spark, data_dir)
    reviews = read_table(spark, data_dir, "message_reviews")
    AbuseModel.train(build_training_examples(entries, reviews)).save(f"{root}/model")

    posts = stream_table(spark, data_dir, "chat_posts")
    sink = Sink(f"{root}/rated")
    lexicon = Lexicon(read_table(spark, data_dir, "mood_words"))
    start_classifying(
        posts, lexicon, f"{root}/model", sink, Schedule(f"{root}/checkpoint")
    ).wait()
    return sink.as_source().read(
        spark, "msg_id bigint, sentiment_score float, probability double"
    )


def learn_outside_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the indexed text and scores, and predict a score for every message."""
    return training.train_score_model(
        read_index(spark, data_dir), new_scratch_path(spark, "score-model")
    ).select("entry_id", "split", "predicted_score")


def chatter_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regular users into four segments by their sentiment distribution."""
    return training.segment_chatters(
        read_index(spark, data_dir), new_scratch_path(spark, "segments")
    )


def chat_topic_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model and return the keywords and toxicity rate of each topic."""
    entries = read_index(spark, data_dir)
    stop_words = read_table(spark, data_dir, "stop_words")
    return training.discover_topics(
        entries, stop_words, new_scratch_path(spark, "topics")
    )


def spread_word_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest polarities for frequent words that are missing from the lexicon."""
    words, stop_words = (
        read_table(spark, data_dir, name) for name in ("mood_words", "stop_words")
    )
    return propagate_polarity(read_index(spark, data_dir), words, stop_words)


def _polarity_step_sql(step: int) -> str:
    return f"""step_{step} AS MATERIALIZED (
    SELECT token, count(*) AS texts, coalesce(any_value(listed), avg(text_value)) AS polarity
    FROM (
        SELECT token, listed, avg(polarity) OVER (PARTITION BY text_id) AS text_value
        FROM links JOIN step_{step - 1} USING (token))
    GROUP BY token)"""


SPREAD_WORD_POLARITY_SQL = f"""
WITH texts AS (SELECT message, min(entry_id) AS text_id FROM indexed_messages GROUP BY message),
links AS MATERIALIZED (
    SELECT DISTINCT text_id, token, weight / 1000 AS listed
    FROM (SELECT text_id, unnest({sql.TOKENS}) AS token FROM texts)
    LEFT JOIN mood_words ON word = token AND kind = 'polarity'
    WHERE {sql.NOT_STOP_WORD}),
step_0 AS (SELECT DISTINCT token, coalesce(listed, 0) AS polarity FROM links),
{", ".join(_polarity_step_sql(step) for step in range(1, 6))}
SELECT * FROM step_5 WHERE texts >= 5 AND token NOT IN (SELECT word FROM mood_words)
"""

"""Training jobs that write models, results and quality reports to a new folder."""

import logging

from pyspark.sql import DataFrame

from roomtone.learning import abuse, score_model, segments, topics
from roomtone.learning.abuse import AbuseModel
from roomtone.learning.score_model import ScoreModel
from roomtone.sources.scratch import Scratch, write_and_read

logger = logging.getLogger(__name__)


def train_abuse_model(
    entries: DataFrame, reviews: DataFrame, destination: str
) -> DataFrame:
    """Train the abuse classifier and write ``model``, ``ratings`` and ``quality``.

    Returns the ratings for all entries, computed with the reloaded model.
    """
    AbuseModel.train(abuse.build_training_examples(entries, reviews)).save(
        f"{destination}/model"
    )
    # Run inference before joining the verdicts so the join does not shuffle message text.
    predictions = abuse.with_verdicts(
        AbuseModel.load(f"{destination}/model").rate(entries), reviews
    )
    ratings = write_and_read(
        predictions.select("entry_id", "split", "abusive", "probability"),
        f"{destination}/ratings",
    )
    _report(abuse.quality(ratings), destination)
    return ratings


def train_score_model(entries: DataFrame, destination: str) -> DataFrame:
    """Train the score model and write ``model``, ``predictions`` and ``quality``.

    Returns the predictions for all entries, computed with the reloaded model.
    """
    examples = score_model.with_split(entries)
    ScoreModel.train(examples).save(f"{destination}/model")
    model = ScoreModel.load(f"{destination}/model")
    predictions = write_and_read(
        model.predict(examples).drop("message"), f"{destination}/predictions"
    )
    _report(score_model.quality(predictions), destination)
    return predictions


def segment_chatters(messages: DataFrame, destination: str) -> DataFrame:
    """Write segment assignments to ``chatters``, and centroids and sizes to ``segments``.

    Returns the chatters with their segments.
    """
    with Scratch(messages.sparkSession, "mood-mixes") as scratch:
        band_shares = scratch.save(segments.mood_mixes(messages))
        chatters = write_and_read(
            segments.with_segments(band_shares), f"{destination}/chatters"
        )
    segments.compute_segment_centroids(chatters).write.parquet(
        f"{destination}/segments"
    )
    return chatters


def discover_topics(
    messages: DataFrame, stop_words: DataFrame | None, destination: str, count: int = 20
) -> DataFrame:
    """Find up to ``count`` topics and write their ``conversations``, ``words`` and ``moods``.

    Returns the topic sentiment summary written to ``moods``.
    """
    with Scratch(messages.sparkSession, "topics") as scratch:
        tokens = scratch.save(topics.extract_conversation_tokens(messages, stop_words))
        assignments = topics.cluster_conversations(tokens, count)
        assignments = write_and_read(assignments, f"{destination}/conversations")
        weights = write_and_read(
            topics.compute_topic_word_weights(tokens, assignments),
            f"{destination}/words",
        )
    return write_and_read(
        topics.summarize_topic_sentiment(messages, assignments, weights),
        f"{destination}/moods",
    )


def _report(quality: DataFrame, destination: str) -> None:
    metrics = write_and_read(quality, f"{destination}/quality").first()
    logger.info(
        "quality of %s/model on held-out entries: %s", destination, metrics.asDict()
    )

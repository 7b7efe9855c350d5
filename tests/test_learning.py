"""Tests for the ML jobs, evaluated on held-out entries and synthetic chats with ground truth."""

import random
from collections import Counter
from datetime import timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from roomtone.jobs import training
from roomtone.learning.abuse import AbuseModel, build_training_examples
from roomtone.learning.score_model import ScoreModel, with_split
from roomtone.learning.segments import SHARE_COLUMNS
from roomtone.plans import learning
from roomtone.plans.scoring import SCORE_MESSAGES_SQL
from roomtone.session import settings
from roomtone.sources import schemas
from roomtone.sources.endpoints import Sink
from roomtone.sources.tables import read_index, read_table
from roomtone.streaming.scoring import start_classifying
from tests.samples import START, make_entry
from tests.support import (
    StreamInputFolder,
    assert_matches_sql,
    assert_same_rows,
    make_df,
    get_physical_plan,
    rows,
)

EDGE_CASE_TEXTS = [("idiot",), ("never seen before",), ("",), (None,)]


@pytest.fixture(scope="module")
def abuse_run(spark, data_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("abuse"))
    reviews = read_table(spark, data_dir, "message_reviews")
    training.train_abuse_model(read_index(spark, data_dir), reviews, output_dir)
    return output_dir


def test_abuse_model_meets_auc_threshold_and_reports_test_metrics(spark, abuse_run):
    ratings = spark.read.parquet(f"{abuse_run}/ratings")
    assert all(0 <= probability <= 1 for (probability,) in rows(ratings, "probability"))

    held_out = rows(ratings.where("split = 'test'"), "abusive", "probability")
    pairwise_diffs = np.subtract.outer(
        *([p for y, p in held_out if y is label] for label in (True, False))
    )
    auc = (np.sign(pairwise_diffs).mean() + 1) / 2
    metrics = spark.read.parquet(f"{abuse_run}/quality").first()
    assert auc >= 0.8
    assert (metrics.entries, metrics.auc) == (
        len(held_out),
        pytest.approx(auc, abs=1e-3),
    )


def test_entries_are_split_by_label_and_id(spark, awkward_dir):
    expected_sql = """
        SELECT entry_id, CASE WHEN abusive IS NULL THEN 'unlabelled'
            WHEN entry_id % 5 = 0 THEN 'test' ELSE 'train' END AS split, abusive
        FROM indexed_messages LEFT JOIN (
            SELECT entry_id, nullif(sum(2 * toxic - 1), 0) > 0 AS abusive
            FROM message_reviews WHERE toxic IN (0, 1) GROUP BY entry_id) USING (entry_id)
        WHERE message IS NOT NULL"""
    ratings = learning.toxicity_classifier(spark, awkward_dir)
    assert_matches_sql(ratings.drop("probability"), awkward_dir, expected_sql)


def test_held_out_entries_do_not_leak_into_training(spark):
    texts = make_df(spark, [("zork",), ("",)], "message string")
    entry_rows = [
        make_entry(1, START, 1, "hi"),
        make_entry(2, START, -1, "idiot"),
        make_entry(5, START, -1, "zork"),
    ]
    entries = make_df(spark, entry_rows, schemas.INDEXED_MESSAGES)
    review_rows = [
        (entry_id, entry_id, "mod", int(entry_id > 1), START) for entry_id in (1, 2, 5)
    ]
    examples = build_training_examples(
        entries, make_df(spark, review_rows, schemas.MESSAGE_REVIEWS)
    )

    probabilities = dict(rows(AbuseModel.train(examples).rate(texts)))
    scores = dict(rows(ScoreModel.train(with_split(entries)).predict(texts)))
    assert probabilities["zork"] == probabilities[""] and scores["zork"] == scores[""]


def test_abuse_model_learns_rare_token_in_large_vocabulary(spark):
    word_expr = "translate(string(id DIV 2 * 1000 + n), '0123456789', 'abcdefghij')"
    filler_expr = f"array_join(transform(sequence(0, 999), n -> {word_expr}), ' ')"
    negative_examples = spark.range(600).selectExpr(
        f"{filler_expr} AS message", "false AS abusive"
    )
    model = AbuseModel.train(
        negative_examples.union(
            make_df(spark, [("zork", True)], negative_examples.schema.toDDL())
        )
    )

    probabilities = dict(
        rows(model.rate(make_df(spark, [("zork",), ("",)], "message string")))
    )
    assert probabilities["zork"] > probabilities[""]


def test_training_examples_use_inner_join(spark, data_dir):
    reviews = read_table(spark, data_dir, "message_reviews")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_physical_plan(
            build_training_examples(read_index(spark, data_dir), reviews)
        )
    assert "Inner" in plan and "Outer" not in plan


def test_model_trained_on_single_class_handles_edge_case_texts(spark):
    examples = make_df(spark, [("hi", False)], "message string, abusive boolean")
    probabilities = dict(
        rows(
            AbuseModel.train(examples).rate(
                make_df(spark, EDGE_CASE_TEXTS, "message string")
            )
        )
    )
    assert probabilities.pop(None) is None
    assert all(0 < probability < 0.5 for probability in probabilities.values())


def test_streaming_predictions_match_batch_across_restarts(
    spark, tmp_path, schedule, lexicon, abuse_run, awkward_tables, awkward_dir
):
    posts = StreamInputFolder(spark, tmp_path / "posts", schemas.CHAT_POSTS)
    sink = Sink(f"{tmp_path}/rated")
    for _ in posts.add_roughly(awkward_tables["chat_posts"], schedule.checkpoint):
        start_classifying(
            posts.stream, lexicon, f"{abuse_run}/model", sink, schedule
        ).wait()

    model = AbuseModel.load(f"{abuse_run}/model")
    columns = ("msg_id", "probability")
    batch_predictions = model.rate(read_table(spark, awkward_dir, "chat_posts"))
    assert rows(sink.as_source().read(spark), *columns) == rows(
        batch_predictions, *columns
    )


def test_streamed_toxic_posts_have_higher_abuse_probability(spark, data_dir):
    predictions = learning.stream_classify_posts(spark, data_dir)
    expected_sql = f"SELECT msg_id, sentiment_score FROM ({SCORE_MESSAGES_SQL})"
    assert_matches_sql(predictions.drop("probability"), data_dir, expected_sql)
    means = dict(
        rows(predictions.groupBy(col("sentiment_score") < -0.5).avg("probability"))
    )
    assert means[True] > 2 * means[False] and means[None] is None


def test_score_model_beats_mean_baseline_on_held_out_entries(spark, data_dir, tmp_path):
    result = training.train_score_model(read_index(spark, data_dir), str(tmp_path))
    predictions = result.toArrow().to_pandas()
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    mse = ((test.sentiment_score - test.predicted_score) ** 2).mean()
    baseline_mse = ((test.sentiment_score - train.sentiment_score.mean()) ** 2).mean()

    assert (
        predictions.predicted_score.between(-1, 1).all()
        and (test.entry_id % 5 == 0).all()
    )
    assert mse <= 0.5 * baseline_mse
    metrics = tuple(spark.read.parquet(f"{tmp_path}/quality").first())
    assert metrics == pytest.approx((len(test), mse, baseline_mse), rel=1e-4)


def test_segmentation_explains_most_variance_and_writes_centroids(
    spark, data_dir, tmp_path
):
    result = training.segment_chatters(read_index(spark, data_dir), str(tmp_path))
    chatters = result.toArrow().to_pandas()
    features = chatters[list(SHARE_COLUMNS)]
    segments = features.groupby(chatters.segment)

    assert set(chatters.segment) == {0, 1, 2, 3} and np.allclose(
        features.sum(axis=1), 1
    )
    assert (
        features - segments.transform("mean")
    ).var().sum() <= 0.5 * features.var().sum()
    centroids = [
        (int(segment_id), len(group), *group.mean().tolist())
        for segment_id, group in segments
    ]
    assert_same_rows(rows(spark.read.parquet(f"{tmp_path}/segments")), centroids)


def test_segmentation_groups_identical_chatters_and_excludes_low_activity(
    spark, tmp_path
):
    entry_rows = [
        make_entry(0, START, -1.0, username=name)
        for name in ["a", "b"] * 10 + ["c"] * 9
    ]
    entries = make_df(spark, entry_rows, schemas.INDEXED_MESSAGES)
    chatters = training.segment_chatters(entries, str(tmp_path))
    assert rows(chatters, "username", "toxic_share", "segment") == [
        ("a", 1.0, 0),
        ("b", 1.0, 0),
    ]


def test_discovers_overlapping_topics_in_noisy_corpus(spark, tmp_path):
    rng = random.Random(5)
    vocabulary = [
        "".join(letters) for letters in product("bcdfghklmnprstvwz", repeat=3)
    ]
    rng.shuffle(vocabulary)
    # Each topic shares a third of its words with the next. All use the same background words.
    topic_words = [vocabulary[200 * n :][:300] for n in range(4)]
    background_words = vocabulary[1000:]

    def sample_words(words: list[str], count: int) -> list[str]:
        return [words[int(len(words) ** rng.random()) - 1] for _ in range(count)]

    entry_rows = [make_entry(-1, None, message=None), make_entry(-2, None, message="")]
    for entry_id in range(6000):
        hour = START + timedelta(hours=entry_id // 15)
        topic = entry_id // 15 % 4
        text = " ".join(
            [
                "The",
                *sample_words(topic_words[topic], 3),
                *sample_words(background_words, 3),
            ]
        )
        if entry_id % 15 == 0:
            text = (
                f"next round starts in {entry_id} minutes https://bot.example/{topic}"
            )
        is_toxic = topic == 0 and entry_id % 3 == 1
        entry_rows.append(
            make_entry(
                entry_id, hour, -0.9 * is_toxic, "stupid idiot" if is_toxic else text
            )
        )

    entries = make_df(spark, entry_rows, schemas.INDEXED_MESSAGES)
    stop_words = make_df(spark, [("THE",)], schemas.STOP_WORDS)
    topic_stats = training.discover_topics(entries, stop_words, str(tmp_path), count=10)
    message_counts = Counter()
    for keywords, count, toxic_share in rows(
        topic_stats, "keywords", "messages", "toxic_share"
    ):
        if count >= 200:
            overlaps = [
                len(set(keywords.split()) & set(words[:100])) for words in topic_words
            ]
            topic = overlaps.index(max(overlaps))
            message_counts[topic] += count
            assert max(overlaps) >= 5 and toxic_share == pytest.approx(
                (topic == 0) / 3, abs=0.03
            )
            assert {"the", "idiot", "round", "https"}.isdisjoint(keywords.split())
    assert len(message_counts) == 4 and min(message_counts.values()) >= 1000
    assert rows(topic_stats.where("topic IS NULL"), "messages") == [(1,)]

"""Tests that approximate and sampled queries stay within bounds derived from exact results."""

import bisect
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, timestamp_micros, translate, when

from roomtone.plans import activity, keywords, live, moderation, mood, sql
from roomtone.reports.activity import (
    active_chatters,
    chatter_sketches,
    window_estimates,
)
from roomtone.reports.keywords import frequent_keywords
from roomtone.reports.moderation import review_sample
from roomtone.session import settings
from roomtone.sources.tables import read_index, read_table
from tests.support import rows, run_sql, to_tuples


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def run_reference_sql(folder: str, statement: str) -> list[tuple]:
    return sorted(to_tuples(run_sql(folder, statement)))


def assert_estimates_close(
    estimates: list[tuple], expected_rows: list[tuple], exact_columns: int
) -> None:
    for estimate, expected in zip(sorted(estimates), expected_rows, strict=True):
        assert estimate[:exact_columns] == expected[:exact_columns]
        assert estimate[exact_columns:] == pytest.approx(
            expected[exact_columns:], rel=0.05, abs=2
        )


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (activity.ten_minute_unique_approx, sql.INDEX),
        (live.stream_ten_minute_unique_approx, sql.POSTS),
    ],
    ids=["batch", "stream"],
)
def test_unique_messages_per_window(spark, folder, query, table):
    reference_sql = f"""SELECT {sql.WINDOW}, count(*), count(DISTINCT message)
        FROM {table} WHERE ts IS NOT NULL AND message IS NOT NULL GROUP BY 1"""
    assert_estimates_close(
        rows(query(spark, folder)),
        run_reference_sql(folder, reference_sql),
        exact_columns=2,
    )


def test_daily_and_weekly_chatters(spark, folder):
    reference_sql = f"""SELECT DISTINCT channel, ts::DATE,
            count(DISTINCT username) OVER (PARTITION BY channel, ts::DATE),
            count(DISTINCT username) OVER (
                PARTITION BY channel ORDER BY ts::DATE RANGE INTERVAL 6 DAY PRECEDING)
        FROM {sql.INDEX} WHERE username IS NOT NULL AND channel IS NOT NULL AND ts IS NOT NULL"""
    estimates = rows(activity.active_chatters_approx(spark, folder))
    assert_estimates_close(
        estimates, run_reference_sql(folder, reference_sql), exact_columns=2
    )


def test_high_cardinality_sketches_are_compact_accurate_and_ignore_duplicates(spark):
    id_string = col("id").cast("string")
    messages_df = spark.range(200_000).withColumns(
        {
            "username": id_string,
            "message": id_string,
            "channel": lit("#a"),
            "ts": timestamp_micros("id"),
        }
    )
    sketches_df = chatter_sketches(messages_df)
    assert len(sketches_df.first().sketch) < 20_000
    assert active_chatters(sketches_df).first().week_chatters == pytest.approx(
        200_000, rel=0.03
    )

    baseline, with_duplicates = (
        window_estimates(df).first()
        for df in (messages_df, messages_df.union(messages_df))
    )
    assert (
        baseline.unique_estimate
        == with_duplicates.unique_estimate
        == pytest.approx(200_000, rel=0.03)
    )


def assert_frequent(estimates: list[tuple], exact_counts: dict[str, int]) -> None:
    total = sum(exact_counts.values())
    assert {
        token for token, count in exact_counts.items() if count >= 0.002 * total
    } <= {row[0] for row in estimates}
    for token, estimate, reported_total in estimates:
        assert exact_counts[token] >= 0.001 * total and reported_total == total
        assert abs(estimate - exact_counts[token]) <= 0.001 * total


def test_frequent_keywords(spark, folder):
    reference_sql = f"""SELECT token, count(*) FROM (SELECT unnest({sql.TOKENS}) AS token FROM {sql.INDEX})
        WHERE {sql.NOT_STOP_WORD} GROUP BY token"""
    estimates = rows(keywords.frequent_keywords_approx(spark, folder))
    assert_frequent(estimates, dict(run_reference_sql(folder, reference_sql)))


def test_frequent_keywords_when_cardinality_exceeds_sketch_capacity(spark):
    word = (
        when(col("id") % 500 == 0, "borderline")
        .when(col("id") % 1100 == 1, "rare")
        .when(col("id") % 3 == 0, "hot")
        .otherwise(translate(col("id").cast("string"), "0123456789", "abcdefghij"))
    )
    messages_df = spark.range(300_000).select(word.alias("message"))
    empty_partitions_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": 50,
    }
    with settings(spark, empty_partitions_conf):
        estimates = rows(frequent_keywords(messages_df))
    assert_frequent(estimates, Counter(messages_df.toArrow()["message"].to_pylist()))


def test_score_quantiles_are_within_rank_error(spark, folder):
    reference_sql = f"""SELECT channel, list(sentiment_score ORDER BY sentiment_score) FROM indexed_messages
        WHERE channel IS NOT NULL AND {sql.SCORED} AND sentiment_score <> 0 GROUP BY channel"""
    result = sorted(rows(mood.score_quantiles_approx(spark, folder)))
    for (channel, count, *quantiles), (expected_channel, scores) in zip(
        result, run_reference_sql(folder, reference_sql), strict=True
    ):
        assert (channel, count) == (expected_channel, len(scores))
        for probability, score in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            min_rank = scores.index(score) + 1
            max_rank = bisect.bisect_right(scores, score)
            assert (
                min_rank - 0.01 * count - 1
                <= probability * count
                <= max_rank + 0.01 * count + 1
            )


def test_closed_windows_count_at_least_on_time_posts(spark, folder):
    reference_sql = f"""WITH dated AS (
            SELECT *, max(ts) OVER (ORDER BY arrived_at) AS newest, max(ts) OVER () AS final
            FROM {sql.POSTS} WHERE ts IS NOT NULL)
        SELECT {sql.WINDOW} AS start, count(*) FILTER (newest <= ts + INTERVAL 10 MINUTE), count(*)
        FROM dated WHERE final >= start + INTERVAL 20 MINUTE GROUP BY start"""
    result = rows(live.stream_closed_windows(spark, folder))
    counts = dict(result)
    assert len(counts) == len(result) and min(counts.values()) > 0
    for window_start, on_time_count, total_count in run_reference_sql(
        folder, reference_sql
    ):
        assert on_time_count <= counts.pop(window_start, 0) <= total_count
    assert not counts


def test_review_sample_is_uniform_fills_each_stratum_and_excludes_reviewed_entries(
    spark, folder
):
    reference_sql = f"""SELECT entry_id, {sql.label()}, message FROM indexed_messages
        ANTI JOIN message_reviews USING (entry_id) WHERE message IS NOT NULL AND {sql.SCORED}"""
    candidates = run_reference_sql(folder, reference_sql)
    sample = rows(moderation.review_sample(spark, folder))

    assert set(sample) <= set(candidates) and len(set(sample)) == len(sample)
    for label in {row[1] for row in candidates}:
        candidate_ids = [row[0] for row in candidates if row[1] == label]
        sampled_ids = [row[0] for row in sample if row[1] == label]
        assert len(sampled_ids) == min(100, len(candidate_ids))
        if len(candidate_ids) >= 200:
            assert (
                30
                <= sum(
                    entry_id < candidate_ids[len(candidate_ids) // 2]
                    for entry_id in sampled_ids
                )
                <= 70
            )


def test_review_sample_depends_on_seed_but_not_row_order(spark, data_dir):
    entries_df = read_index(spark, data_dir)
    reviews_df = read_table(spark, data_dir, "message_reviews")
    sample = rows(review_sample(entries_df, reviews_df))
    assert (
        rows(review_sample(entries_df.repartition(7, "message"), reviews_df)) == sample
    )
    assert rows(review_sample(entries_df, reviews_df, seed=1)) != sample

"""Tests for live views under restarts, batch replays and late data. All posts are synthetic."""

from dataclasses import dataclass
from datetime import datetime
from pathlib import Path
from typing import Any

import pytest

from roomtone.operators.records import with_valid_event_time
from roomtone.plans import live
from roomtone.reports.activity import window_estimates
from roomtone.sources import schemas
from roomtone.sources.endpoints import Sink
from roomtone.sources.store import Table
from roomtone.sources.tables import read_table
from roomtone.streaming import boards, mood, windows
from roomtone.streaming.job import Schedule
from tests.samples import START, make_post, naive_at
from tests.support import (
    StreamInputFolder,
    assert_matches_sql,
    delete_last_commit,
    rows,
    run_sql,
)


@dataclass(frozen=True)
class View:
    open_table: Any
    start: Any
    sql: str
    scores: bool = False


VIEWS = {
    "counts": View(
        windows.counts_table, windows.start_counts, live.STREAM_TEN_MINUTE_COUNTS_SQL
    ),
    "unique": View(
        windows.unique_table, windows.start_unique, live.STREAM_TEN_MINUTE_UNIQUE_SQL
    ),
    "chatters": View(
        boards.chatter_board, boards.start_top_chatters, live.STREAM_TOP_CHATTERS_SQL
    ),
    "growth": View(
        boards.growth_table, boards.start_chatter_growth, live.STREAM_USER_GROWTH_SQL
    ),
    "heatmap": View(
        mood.heatmap_table, mood.start_heatmap, live.STREAM_MOOD_HEATMAP_SQL, True
    ),
    "alerts": View(
        mood.alerts_table, mood.start_alerts, live.STREAM_TOXICITY_ALERTS_SQL, True
    ),
    "scores": View(
        mood.score_counts_table,
        mood.start_score_counts,
        live.STREAM_SCORE_COUNTS_SQL,
        True,
    ),
    "profiles": View(
        mood.profiles_table, mood.start_profiles, live.STREAM_CHATTER_PROFILES_SQL, True
    ),
}


@pytest.fixture
def posts(spark, tmp_path) -> StreamInputFolder:
    return StreamInputFolder(spark, tmp_path / "posts", schemas.CHAT_POSTS)


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "result")


@pytest.mark.parametrize("name", VIEWS)
def test_view_matches_sql_after_restarts_and_batch_replay(
    spark, posts, path, schedule, lexicon, awkward_tables, awkward_dir, name
):
    view = VIEWS[name]
    inputs = [posts.stream, lexicon] if view.scores else [posts.stream]
    for _ in posts.add_roughly(awkward_tables["chat_posts"], schedule.checkpoint):
        view.start(*inputs, view.open_table(spark, path), schedule).wait()

    columns = run_sql(awkward_dir, view.sql).column_names
    assert_matches_sql(
        view.open_table(spark, path).read().select(columns), awkward_dir, view.sql
    )


def test_keyword_leaderboard_matches_sql_after_restarts(
    spark, tmp_path, path, schedule, awkward_tables, awkward_dir
):
    topic = StreamInputFolder(spark, tmp_path / "topic", schemas.TOPIC_RECORDS)
    leaderboard = boards.keyword_board(spark, path)
    stop_words = read_table(spark, awkward_dir, "stop_words")
    for _ in topic.add_roughly(awkward_tables["topic_records"], schedule.checkpoint):
        boards.start_top_keywords(
            topic.stream, leaderboard, schedule, stop_words
        ).wait()
    assert_matches_sql(leaderboard.read(), awkward_dir, live.STREAM_TOP_KEYWORDS_SQL)


def test_estimates_are_independent_of_batch_boundaries(
    spark, posts, path, schedule, awkward_tables, awkward_dir
):
    table = windows.estimates_table(spark, path)
    for _ in posts.add_roughly(awkward_tables["chat_posts"], schedule.checkpoint):
        windows.start_estimates(posts.stream, table, schedule).wait()
    batch_estimates = window_estimates(
        with_valid_event_time(read_table(spark, awkward_dir, "chat_posts"))
    )
    assert rows(table.read()) == rows(batch_estimates)


def test_chatter_reentering_leaderboard_keeps_full_count(spark, posts, path, schedule):
    leaderboard = boards.chatter_board(spark, path)
    leaders = []
    for name, count in [("ann", 2), ("bob", 3), ("ann", 2)]:
        posts.add([make_post(1, "10:00", username=name)] * count)
        boards.start_top_chatters(posts.stream, leaderboard, schedule, k=1).wait()
        leaders += rows(leaderboard.read())
    assert leaders == [(1, "ann", 2), (1, "bob", 3), (1, "ann", 4)]


@pytest.mark.parametrize("name", ["growth", "profiles", "alerts"])
def test_single_post_update_reads_only_affected_partition(
    spark, posts, path, schedule, lexicon, name
):
    view = VIEWS[name]
    table = view.open_table(spark, path)
    inputs = [posts.stream, lexicon][: 1 + view.scores]
    posts.add(
        [make_post(n, "10:00", "idiot", f"u{n % 9}", day=1 + n % 9) for n in range(45)]
    )
    view.start(*inputs, table, schedule).wait()

    affected_df = table.read().filter(
        "day = '2024-03-01'" if name == "alerts" else "username = 'u0'"
    )
    (partition,) = table.partitions_of(affected_df)
    unaffected_files = [
        file
        for file in Path(path).rglob("*.parquet")
        if f"={partition}/" not in str(file)
    ]
    for file in unaffected_files:
        file.write_text("spoilt on purpose, so that reading it fails")
    posts.add([make_post(99, "10:01", "idiot", "u0")])
    view.start(*inputs, table, schedule).wait()
    assert unaffected_files and (6,) in rows(
        table.read(table.folders({partition})), "messages"
    )


def test_late_post_updates_chatter_running_totals_for_later_days(
    spark, posts, path, schedule
):
    table = boards.growth_table(spark, path)
    history = [
        make_post(1, "10:00", username=name, day=day) for name in "ab" for day in (1, 3)
    ]
    for batch in (history, [make_post(2, "10:00", username="a", day=2)]):
        posts.add(batch)
        boards.start_chatter_growth(posts.stream, table, schedule).wait()

    totals = rows(table.read().selectExpr("username", "day(day)", "cumulative"))
    assert totals == [("a", 1, 1), ("a", 2, 2), ("a", 3, 3), ("b", 1, 1), ("b", 3, 2)]
    with pytest.raises(ValueError, match="not split by"):
        boards.growth_table(spark, path, buckets=5)


def test_alert_is_raised_updated_and_retracted(spark, posts, path, schedule, lexicon):
    alerts = mood.alerts_table(spark, path)
    snapshots = []
    alerting_batch = [
        make_post(n, "10:01", "idiot" if n < 2 else "hi") for n in range(5)
    ]
    for batch in (
        alerting_batch,
        [*alerting_batch, make_post(5, "10:02")],
        [make_post(n, "10:03") for n in range(6, 9)],
    ):
        posts.add(batch)
        mood.start_alerts(posts.stream, lexicon, alerts, schedule).wait()
        snapshots.append(rows(alerts.read(), "window_start", "messages", "toxic"))
    assert snapshots == [[(naive_at("10:00"), 5, 2)], [(naive_at("10:00"), 6, 2)], []]


@pytest.mark.parametrize(
    ("name", "committed"), [("alerts", False), ("alerts", True), ("profiles", True)]
)
def test_failure_before_or_after_commit_does_not_double_count(
    spark, posts, path, schedule, lexicon, monkeypatch, name, committed
):
    view, original_commit = VIEWS[name], Table.commit

    def failing_commit(*args):
        if committed:
            original_commit(*args)
        raise OSError("made-up failure")

    table = view.open_table(spark, path)
    posts.add([make_post(n, "10:01", "idiot") for n in range(5)])
    monkeypatch.setattr(Table, "commit", failing_commit)
    with pytest.raises(Exception, match="made-up failure"):
        view.start(posts.stream, lexicon, table, schedule).wait()
    monkeypatch.undo()
    posts.add([make_post(4, "10:01", "idiot", arrived="11:00"), make_post(5, "10:02")])
    view.start(posts.stream, lexicon, table, schedule).wait()
    assert rows(table.read(), "messages", "toxic") == [(6, 5)]


@pytest.mark.parametrize("name", ["heatmap", "chatters", "unique"])
def test_view_rejects_different_checkpoint(spark, posts, path, schedule, lexicon, name):
    view = VIEWS[name]
    table = view.open_table(spark, path)
    inputs = [posts.stream, lexicon][: 1 + view.scores]
    posts.add([make_post(1, "10:00", "good")])
    view.start(*inputs, table, schedule).wait()
    previous_rows = rows(table.read())
    with pytest.raises(Exception, match="another checkpoint"):
        view.start(*inputs, table, Schedule(f"{path}-new")).wait()
    assert len(previous_rows) == 1 and rows(table.read()) == previous_rows


def test_closed_window_is_final_and_its_state_is_evicted(spark, posts, path, schedule):
    def run_batch(*event_times):
        posts.add([make_post(1, event_time) for event_time in event_times])
        metrics = windows.start_closed_windows(
            posts.stream, Sink(path), schedule
        ).wait()
        return sorted(rows(spark.read.parquet(path))), metrics["late_drops"]

    assert run_batch("00:05", "00:19:59.999999") == ([], 0)
    assert run_batch("00:06", "00:20") == ([(naive_at("00:00"), 2)], 0)
    delete_last_commit(schedule.checkpoint)
    expected_windows = [
        (naive_at("00:00"), 2),
        (naive_at("00:10"), 1),
        (naive_at("00:20"), 1),
    ]
    assert run_batch("00:07", "03:00") == (expected_windows, 1)
    assert (
        spark.read.format("statestore").load(f"{schedule.checkpoint}/close").count()
        == 1
    )


def test_counts_late_drops_and_keeps_on_time_pre_epoch_post(
    spark, posts, path, schedule
):
    pre_epoch_post = (0, "ann", "hi", "1969-12-31T23:00:00", "#a", START)
    first_batch = [pre_epoch_post, make_post(1, "00:05"), make_post(2, "01:00")]
    for batch in (
        first_batch,
        [*[make_post(3, "00:06")] * 50, make_post(4, "01:01"), make_post(5, "02:00")],
    ):
        posts.add(batch)
        metrics = windows.start_closed_windows(
            posts.stream, Sink(path), schedule
        ).wait()

    expected_windows = [
        (datetime(1969, 12, 31, 23), 1),
        (naive_at("00:00"), 1),
        (naive_at("01:00"), 2),
    ]
    assert sorted(rows(spark.read.parquet(path))) == expected_windows
    log = windows.late_drops_log(Sink(path), schedule).read(spark)
    assert metrics["late_drops"] == 50 and rows(log, "late_drops") == [(50,)]

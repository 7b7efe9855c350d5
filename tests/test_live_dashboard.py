"""Tests that live charts match a full refresh after each batch. All events are synthetic."""

import pytest
from pyspark.errors import StreamingQueryException

from roomtone.jobs.dashboard import read_dashboard
from roomtone.plans.scoring import LIVE_DASHBOARD_SQL
from roomtone.sources import schemas
from roomtone.streaming.chain import LiveDashboard
from roomtone.streaming.dashboard import start_charts
from roomtone.streaming.job import Schedule
from tests.samples import at, make_entry, naive_at
from tests.support import StreamInputFolder, assert_matches_sql, rows, write_tables


def test_charts_match_sql_after_every_restart(spark, tmp_path, lexicon, awkward_tables):
    events = StreamInputFolder(spark, tmp_path / "events", schemas.CHAT_EVENTS)
    dashboard = LiveDashboard(events.stream, lexicon, f"{tmp_path}/live", buckets=2)
    all_events = awkward_tables["chat_events"]
    delivered_events = []
    for batch_index, _ in enumerate(
        events.add_roughly(all_events, f"{tmp_path}/live/checkpoints")
    ):
        dashboard.drain()
        delivered_events += all_events[batch_index::3]
        tables_dir = write_tables(
            tmp_path / str(batch_index),
            awkward_tables | {"chat_events": delivered_events},
        )
        assert_matches_sql(dashboard.charts(), tables_dir, LIVE_DASHBOARD_SQL)


def test_late_message_updates_running_totals_and_unique_chart_ignores_duplicates(
    spark, tmp_path, schedule
):
    messages = StreamInputFolder(spark, tmp_path / "in", schemas.INDEXED_MESSAGES)
    path = f"{tmp_path}/charts"
    for days in ([5], [5, 1]):
        messages.add([make_entry(day, at("10:00", day)) for day in days])
        start_charts(messages.stream, path, schedule).wait()

    time_series = read_dashboard(spark, path).filter(
        "chart IN ('cumulative', 'growth', 'unique')"
    )
    assert rows(time_series, "chart", "bucket", "amount") == [
        ("cumulative", naive_at("10:00", 1), 1),
        ("cumulative", naive_at("10:00", 5), 3),
        ("growth", naive_at("00:00", 1), 1),
        ("growth", naive_at("00:00", 5), 3),
        ("unique", naive_at("10:00", 1), 1),
        ("unique", naive_at("10:00", 5), 1),
    ]
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        start_charts(messages.stream, path, Schedule(f"{tmp_path}/other")).wait()

"""Tests for report parameters and the physical plan properties that must hold at any scale."""

import re

import pytest

from roomtone.jobs.scored_store import load_entries
from roomtone.operators.filters import between
from roomtone.plans.catalog import all_queries
from roomtone.reports.charts import score_histogram
from roomtone.reports.search import best_matches
from roomtone.session import settings
from roomtone.sources import schemas
from roomtone.sources.store import Table
from tests.samples import START, at, make_entry
from tests.support import make_df, get_physical_plan, rows

QUERIES = all_queries()


@pytest.fixture
def plan(spark, data_dir):
    """Yield a function that returns the untruncated physical plan of a catalog query."""
    with settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        yield lambda name: get_physical_plan(QUERIES[name](spark, data_dir))


def test_time_range_is_half_open_and_prunes_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), "day")
    timestamps = [
        at("23:59:59.999999"),
        at("00:00", day=2),
        at("12:00", day=2),
        at("00:00", day=3),
    ]
    entry_rows = [
        make_entry(entry_id, ts) for entry_id, ts in enumerate([*timestamps, None])
    ]
    load_entries(make_df(spark, entry_rows, schemas.INDEXED_MESSAGES), table)
    for path in tmp_path.rglob("*.parquet"):
        if path.parent.name != "day=2024-03-02":
            path.write_text("spoilt on purpose, so that reading it fails")

    in_range = between(table.read(), at("00:00", day=2), at("00:00", day=3))
    assert rows(in_range, "entry_id") == [(1,), (2,)]


def test_histogram_bin_width_must_evenly_divide_score_range(spark):
    scores = make_df(
        spark, [(-1.0,), (-0.0,), (0.5,), (1.0,), (1.5,)], "sentiment_score float"
    )
    assert sorted(rows(score_histogram(scores, 0.5))) == [
        (-1, 1),
        (-0.5, 0),
        (0, 1),
        (0.5, 2),
    ]
    for width in (0.3, 0, -1):
        with pytest.raises(ValueError, match="whole number of bins"):
            score_histogram(scores, width)


def test_search_prefers_rare_terms_and_short_messages_and_matches_whole_tokens(spark):
    # Synthetic messages, ordered from best match to no match.
    texts = [
        "LAG spike",
        "spike",
        "lag",
        "so much lag again today",
        "lag" * 2,
        "flag",
        "",
        None,
    ]
    entry_rows = [
        make_entry(entry_id, START, message=text) for entry_id, text in enumerate(texts)
    ]
    matches = best_matches(
        make_df(spark, entry_rows, schemas.INDEXED_MESSAGES), ["lag", "Spike", "lag"]
    )
    assert rows(matches, "rank", "entry_id") == [(1, 0), (2, 1), (3, 2), (4, 3)]


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("heatmap_by_hour", {"ts", "sentiment_score"}),
        ("score_counts", {"sentiment_score"}),
        ("top_chatters", {"username"}),
        ("top_keywords", {"message", "word"}),
        ("cumulative_user_messages", {"username", "ts"}),
        ("topic_offset_audit", {"log_partition", "log_offset"}),
    ],
)
def test_report_prunes_unused_columns(plan, name, columns):
    read_schemas = " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan(name)))
    assert set(re.findall(r"(\w+):", read_schemas)) == columns


def test_time_range_is_pushed_down_to_index_scan(plan):
    (pushed_filters,) = re.findall(
        r"indexed_messages.* PushedFilters: \[(.*?)\]", plan("range_chatters")
    )
    assert (
        "GreaterThanOrEqual(ts," in pushed_filters and "LessThan(ts," in pushed_filters
    )


def test_toxic_filter_is_pushed_down_to_parquet_scan(plan):
    for pushed_filters in re.findall(
        r"PushedFilters: \[(.*?)\]", plan("toxic_episodes")
    ):
        assert "LessThan(sentiment_score,-0.5)" in pushed_filters


@pytest.mark.parametrize(
    "name", ["top_chatters", "top_keywords", "top_messages", "search_messages"]
)
def test_top_k_avoids_global_sort(plan, name):
    assert "TakeOrderedAndProject" in plan(name) and "rangepartitioning" not in plan(
        name
    )


@pytest.mark.parametrize(
    "name", ["top_keywords_by_label", "trending_keywords", "review_sample"]
)
def test_top_k_per_group_applies_limit_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan(name))

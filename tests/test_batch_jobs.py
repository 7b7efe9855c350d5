"""Tests for batch job reruns, failure recovery and small inputs. All data is synthetic."""

from datetime import date

import pytest
from pyspark import StorageLevel
from pyspark.sql.functions import udf

from roomtone.jobs import compaction, rescoring, scored_store
from roomtone.jobs.dashboard import CHARTS, read_dashboard, refresh_dashboard
from roomtone.jobs.repair import deduplicate_entries
from roomtone.jobs.rollup import DailyRollup
from roomtone.jobs.word_list import publish_word_list
from roomtone.operators.lexicon import Lexicon
from roomtone.plans import sql
from roomtone.plans.maintenance import compact_message_store
from roomtone.plans.scoring import backfill_scored_store
from roomtone.sources import schemas
from roomtone.sources.store import Table
from roomtone.sources.tables import read_index, read_table
from tests.samples import START, WORDS, at, make_entry, make_record
from tests.support import to_float32, assert_matches_sql, make_df, rows, write_tables


def index(spark, *entries):
    return make_df(spark, list(entries), schemas.INDEXED_MESSAGES)


def fail_after_commits(monkeypatch, allowed: int) -> None:
    original_commit = Table.commit
    remaining_calls = iter(range(allowed))

    def commit_or_fail(*args):
        if next(remaining_calls, None) is None:
            raise OSError("made-up failure")
        original_commit(*args)

    monkeypatch.setattr(Table, "commit", commit_or_fail)


@pytest.fixture
def store(spark, tmp_path) -> Table:
    """Build a store from three loads, each with rows for March 1, March 2 and a null timestamp."""
    store = Table(spark, str(tmp_path / "store"), "day")
    for batch_index in range(3):
        timestamps = enumerate(
            [at("10:00"), at("10:00", day=2), None], start=10 * batch_index
        )
        entries = [
            make_entry(entry_id, ts, 0.25, "idiot") for entry_id, ts in timestamps
        ]
        scored_store.load_entries(index(spark, *entries), store)
    return store


@pytest.fixture
def scorings(spark, monkeypatch):
    """Stub ``scored_store`` scoring with a constant 0 and return an accumulator of rows scored."""
    call_count = spark.sparkContext.accumulator(0)

    @udf("float")
    def score(_):
        call_count.add(1)
        return 0.0

    def with_score(messages_df, _):
        return messages_df.withColumn("sentiment_score", score("message"))

    monkeypatch.setattr(scored_store, "with_score", with_score)
    return call_count


def test_batch_is_scored_before_either_upsert_starts(
    spark, tmp_path, lexicon, scorings, monkeypatch
):
    scored_counts_at_upsert = []
    monkeypatch.setattr(
        scored_store,
        "upsert",
        lambda *_, **__: scored_counts_at_upsert.append(scorings.value),
    )
    store = scored_store.open_message_store(spark, f"{tmp_path}/store")
    quarantine = scored_store.open_quarantine_store(spark, f"{tmp_path}/dead")
    records_df = make_df(
        spark,
        [make_record(1), make_record(2), (3, 0, START, None)] * 2,
        schemas.TOPIC_RECORDS,
    )
    scored_store.upsert_records(records_df, lexicon, store, quarantine)
    assert scored_counts_at_upsert == [3, 3]


def test_backfill_overwrites_only_affected_partitions_and_quarantines_once(
    spark, tmp_path, lexicon
):
    store = scored_store.open_message_store(spark, f"{tmp_path}/store")
    quarantine = scored_store.open_quarantine_store(spark, f"{tmp_path}/dead")
    malformed = (9, 0, START, b"{cut")
    for records in (
        [make_record(1), make_record(2, day=2), malformed],
        [make_record(3, day=2), malformed] * 2,
    ):
        scored_store.backfill(
            make_df(spark, records, schemas.TOPIC_RECORDS), lexicon, store, quarantine
        )

    assert rows(store.read(), "log_offset", "day") == [
        (1, date(2024, 3, 1)),
        (3, date(2024, 3, 2)),
    ]
    assert rows(quarantine.read(), "log_offset", "value", "reason") == [
        (9, b"{cut", "no_message")
    ]


def test_backfill_query_scores_once_and_writes_twice(
    spark, tmp_path, scorings, monkeypatch
):
    original_overwrite = Table.overwrite_partitions
    written_dirs = []

    def overwrite_spy(table, messages_df):
        original_overwrite(table, messages_df)
        written_dirs.extend(table.folders())

    monkeypatch.setattr(Table, "overwrite_partitions", overwrite_spy)
    input_dir = write_tables(
        tmp_path,
        {"topic_records": [make_record(1), make_record(1), make_record(2, day=2)]},
    )
    assert rows(backfill_scored_store(spark, input_dir), "messages") == [(1,), (1,)]
    assert len(set(written_dirs)) == 4
    assert scorings.value == 2


def test_backfill_with_cached_scores_matches_uncached_backfill(
    spark, tmp_path, lexicon, awkward_tables
):
    edge_cases = [
        make_record(None),
        make_record(-1, None),
        make_record(-2, "good"),
        make_record(-2, "bad"),
        (None,) * 4,
    ]
    records_df = make_df(
        spark, awkward_tables["topic_records"] + edge_cases * 2, schemas.TOPIC_RECORDS
    )

    def backfill_twice(name: str) -> tuple[list, list]:
        store = scored_store.open_message_store(spark, f"{tmp_path}/{name}/store")
        quarantine = scored_store.open_quarantine_store(
            spark, f"{tmp_path}/{name}/dead"
        )
        for _ in range(2):
            scored_store.backfill(records_df, lexicon, store, quarantine)
        return rows(store.read()), rows(quarantine.read())

    with scored_store.materialize_scored_records(records_df, lexicon) as scored_df:
        cached_result = backfill_twice("shared")
        assert scored_df.storageLevel != StorageLevel.NONE
    assert scored_df.storageLevel == StorageLevel.NONE
    assert cached_result == backfill_twice("separate")


def test_backfill_ignores_scores_cached_for_another_lexicon(spark, tmp_path, lexicon):
    store = scored_store.open_message_store(spark, f"{tmp_path}/store")
    quarantine = scored_store.open_quarantine_store(spark, f"{tmp_path}/dead")
    records_df = make_df(spark, [make_record(1, "idiot")], schemas.TOPIC_RECORDS)
    empty_lexicon = Lexicon(make_df(spark, [], schemas.MOOD_WORDS))
    with scored_store.materialize_scored_records(records_df, lexicon):
        for current_lexicon, expected_label in [
            (lexicon, "toxic"),
            (empty_lexicon, "neutral"),
        ]:
            scored_store.backfill(records_df, current_lexicon, store, quarantine)
            assert rows(store.read(), "label") == [(expected_label,)]


def test_valid_and_dead_letter_records_cover_entire_topic(spark, tmp_path, awkward_dir):
    records_df = read_table(spark, awkward_dir, "topic_records")
    dead_letter_df = scored_store.route_records(records_df, f"{tmp_path}/split")
    valid_df = spark.read.parquet(f"{tmp_path}/split/route=usable")

    assert set(rows(dead_letter_df, *records_df.columns)) < set(rows(records_df))
    assert valid_df.count() + dead_letter_df.count() == records_df.distinct().count()


def test_compaction_writes_one_file_per_partition_and_preserves_rows(store):
    original_rows = rows(store.read())
    assert len(store.read().inputFiles()) == 9
    assert compaction.compact(store, target_bytes=100) == 0
    assert compaction.compact(store) == 3
    assert len(store.read().inputFiles()) == 3 and rows(store.read()) == original_rows
    assert compaction.compact(store) == 0


def test_compaction_merges_to_target_size_and_skips_large_files(spark, tmp_path):
    def make_incompressible_df(num_rows: int, num_files: int):
        return spark.range(num_rows, numPartitions=num_files).selectExpr(
            "xxhash64(id) AS x", "1 AS part"
        )

    table = Table(spark, str(tmp_path), "part")
    table.append(make_incompressible_df(20_000, num_files=1))
    (large_file_dir,) = table.folders()
    table.append(make_incompressible_df(60_000, num_files=60))

    assert compaction.compact(table, target_bytes=200_000) == 1
    assert large_file_dir in table.folders() and table.files().count() == 4
    assert table.read().count() == 80_000


def test_interrupted_compaction_preserves_rows_and_resumes(store, monkeypatch):
    original_rows = rows(store.read())
    fail_after_commits(monkeypatch, allowed=1)
    with pytest.raises(OSError, match="made-up failure"):
        compaction.compact(store, partitions_per_commit=1)
    monkeypatch.undo()

    assert rows(store.read()) == original_rows
    assert compaction.compact(store) == 2


def test_compaction_aborts_on_row_count_mismatch(store, monkeypatch):
    write_draft = store.write_draft
    original_dirs = store.folders()
    monkeypatch.setattr(
        store, "write_draft", lambda df: write_draft(df.filter("entry_id > 0"))
    )
    with pytest.raises(RuntimeError, match="row counts"):
        compaction.compact(store)
    assert store.folders() == original_dirs


def test_compaction_preserves_concurrent_appends(spark, store, monkeypatch):
    write_draft = store.write_draft

    def write_with_concurrent_append(df):
        scored_store.load_entries(
            index(spark, make_entry(99, at("11:00"))), Table(spark, store.path)
        )
        return write_draft(df)

    monkeypatch.setattr(store, "write_draft", write_with_concurrent_append)
    compaction.compact(store)
    assert store.read().count() == 10


def test_compaction_query_accounts_for_every_row(spark, awkward_dir):
    result_df = compact_message_store(spark, awkward_dir)
    summary_sql = f"""
        SELECT ts::DATE AS day, count(*) AS messages, min(entry_id) AS first_entry_id,
            max(entry_id) AS last_entry_id, sum(strlen(message))::BIGINT AS message_bytes
        FROM {sql.INDEX} GROUP BY day"""
    assert_matches_sql(
        result_df.drop("files_before", "files_after"), awkward_dir, summary_sql
    )
    file_counts = rows(result_df, "files_before", "files_after")
    assert {after for _, after in file_counts} == {1} and max(file_counts)[0] > 1


def test_rescoring_resumes_and_preserves_original_score(
    spark, store, lexicon, monkeypatch
):
    original_rows = rows(store.read().drop("sentiment_score"))
    fail_after_commits(monkeypatch, allowed=1)
    with pytest.raises(OSError, match="made-up failure"):
        rescoring.rescore(store, lexicon, partitions_per_commit=1)
    monkeypatch.undo()

    assert [rescoring.rescore(store, lexicon) for _ in range(2)] == [2, 0]
    score_columns = ("original_score", "sentiment_score")
    assert rows(store.read(), *score_columns) == [(0.25, to_float32(-0.8))] * 9
    rescoring.rescore(store, Lexicon(make_df(spark, [], schemas.MOOD_WORDS)))
    assert rows(store.read(), *score_columns) == [(0.25, 0.0)] * 9
    assert rows(store.read().drop(*score_columns, "scored_with")) == original_rows


def test_rescored_store_has_updated_labels_and_accepts_upserts(
    spark, tmp_path, lexicon
):
    store = scored_store.open_message_store(spark, f"{tmp_path}/store")
    quarantine = scored_store.open_quarantine_store(spark, f"{tmp_path}/dead")
    records_df = make_df(
        spark, [make_record(1, "idiot"), make_record(2, "idiot")], schemas.TOPIC_RECORDS
    )
    scored_store.upsert_records(records_df, lexicon, store, quarantine)

    rescoring.rescore(store, Lexicon(make_df(spark, [], schemas.MOOD_WORDS)))
    assert rows(store.read(), "log_offset", "label") == [(1, "neutral"), (2, "neutral")]
    scored_store.upsert_records(
        records_df.filter("log_offset = 1"), lexicon, store, quarantine
    )
    assert rows(store.read(), "log_offset", "label") == [(1, "toxic"), (2, "neutral")]


def test_deduplication_keeps_first_entries_and_maps_duplicates_to_them(
    spark, tmp_path, awkward_dir
):
    repaired = Table(spark, f"{tmp_path}/repaired")
    removed = Table(spark, f"{tmp_path}/removed")
    deduplicate_entries(read_index(spark, awkward_dir), repaired, removed)

    first_id_expr = "min(entry_id) OVER (PARTITION BY ts, username, message, channel)"
    is_duplicate = f"ts IS NOT NULL AND entry_id > {first_id_expr}"
    duplicates_sql = f"SELECT entry_id, {first_id_expr} AS kept_entry_id FROM indexed_messages QUALIFY {is_duplicate}"
    assert_matches_sql(removed.read(), awkward_dir, duplicates_sql)
    deduplicated_sql = f"FROM indexed_messages QUALIFY NOT ({is_duplicate})"
    assert_matches_sql(repaired.read().drop("copies"), awkward_dir, deduplicated_sql)

    deduplicate_entries(repaired.read(), repaired, removed)
    assert rows(removed.read()) == []


def test_rollup_loads_incrementally_and_aggregates_late_entries_by_event_date(
    spark, tmp_path
):
    entries_df = index(
        spark,
        make_entry(1, at("10:00"), -1.0, indexed=at("10:00")),
        make_entry(2, at("11:00"), 0.5, indexed=at("00:00", day=9)),
    )
    DailyRollup(spark, str(tmp_path)).load(entries_df, until=at("00:00", day=9))
    rollup = DailyRollup(spark, str(tmp_path))
    assert rollup.loaded_until() == at("00:00", day=9)
    assert rows(rollup.read()) == [(date(2024, 3, 1), "#a", 1, 1, 1, -1.0)]

    for day in (10, 10, 2):
        rollup.load(entries_df, until=at("00:00", day))
    assert rows(rollup.read()) == [(date(2024, 3, 1), "#a", 2, 2, 1, -0.25)]


def test_dashboard_refresh_overwrites_all_charts_with_selected_time_range(
    spark, tmp_path
):
    entries_df = index(
        spark,
        make_entry(1, at("10:00")),
        make_entry(2, at("11:00"), username="bob"),
        make_entry(3, at("12:00")),
    )
    refresh_dashboard(entries_df, str(tmp_path))
    refresh_dashboard(entries_df, str(tmp_path), at("11:00"), at("12:00"))

    dashboard_df = read_dashboard(spark, str(tmp_path))
    assert rows(dashboard_df, "chart", "amount") == [
        (chart, 1) for chart in sorted(CHARTS)
    ]
    assert rows(dashboard_df.filter("chart = 'chatters'"), "item") == [("bob",)]


def test_dashboard_refresh_scans_index_four_times(spark, tmp_path):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    entries_df = index(spark, make_entry(1, at("10:00")))
    refresh_dashboard(
        entries_df.mapInArrow(count_rows, entries_df.schema), str(tmp_path)
    )
    assert rows_scanned.value == 4


def test_word_list_versions_are_retained_and_edits_are_idempotent(
    spark, tmp_path, words
):
    edit_rows = [
        (1, " Zork", "put", "polarity", -900, START),
        (2, "zork", "put", "polarity", 5000, START),
        (3, "scum", "drop", None, None, START),
    ]
    edits_df = make_df(spark, edit_rows, schemas.WORD_EDITS)
    first_path = publish_word_list(words, edits_df, str(tmp_path))
    edited_df = spark.read.parquet(f"{first_path}/words")
    second_path = publish_word_list(edited_df, edits_df, str(tmp_path))

    assert set(rows(edited_df.drop("edit_id"))) == {
        *WORDS[1:],
        ("zork", "polarity", -900),
    }
    assert second_path != first_path and rows(
        spark.read.parquet(f"{second_path}/words")
    ) == rows(edited_df)
    assert rows(spark.read.parquet(f"{first_path}/previous")) == rows(words)
    assert rows(spark.read.parquet(f"{first_path}/rejected"), "edit_id", "status") == [
        (2, "bad_weight")
    ]


def test_word_list_with_duplicate_word_is_not_published(spark, tmp_path):
    words_df = make_df(spark, [*WORDS, ("very", "polarity", 100)], schemas.MOOD_WORDS)
    with pytest.raises(ValueError, match="'very' has more than one entry"):
        publish_word_list(
            words_df, make_df(spark, [], schemas.WORD_EDITS), str(tmp_path)
        )
    assert not list(tmp_path.glob("version-*"))

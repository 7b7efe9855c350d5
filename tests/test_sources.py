"""Tests for tables, scratch directories, topics and replay batches."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, timestamp_seconds, when

from roomtone.operators.merging import upsert
from roomtone.session import settings
from roomtone.sources import schemas
from roomtone.sources.endpoints import Sink, Source
from roomtone.sources.files import Folder
from roomtone.sources.replay import ReplayBatches
from roomtone.sources.scratch import Scratch, new_scratch_path
from roomtone.sources.store import ConcurrentChangeError, StagedWrite, LoadId, Table
from roomtone.sources.tables import read_table
from roomtone.sources.topics import from_kafka_columns
from tests.samples import START
from tests.support import assert_same_rows, make_df, get_physical_plan, rows

TABLE_SCHEMA = "id bigint, value string, day date"
FRIDAY = date(2024, 3, 1)
SATURDAY = date(2024, 3, 2)
FIRST_ROWS = [(1, "a", FRIDAY), (2, "b", SATURDAY), (3, None, None)]


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table(spark, str(tmp_path / "table"), "day", TABLE_SCHEMA)
    table.append(make_df(spark, FIRST_ROWS, TABLE_SCHEMA), LoadId("first", 5))
    return table


def test_reopened_table_preserves_rows_and_partitioning(spark, table):
    reopened = Table(spark, table.path)
    assert rows(reopened.read()) == FIRST_ROWS and reopened.partition_by == "day"
    with pytest.raises(ValueError, match="not split by id"):
        Table(spark, table.path, "id")


def test_unwritten_table_reads_as_empty_only_with_schema(spark, tmp_path):
    assert rows(Table(spark, str(tmp_path), schema=TABLE_SCHEMA).read()) == []
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_append_skips_duplicate_and_stale_load_ids_per_writer(spark, table):
    new_df = make_df(spark, [(4, "d", FRIDAY)], TABLE_SCHEMA)
    for load_id in (
        LoadId("first", 5),
        LoadId("first", 4),
        LoadId("second", 0),
        LoadId("second", 0),
    ):
        Table(spark, table.path).append(new_df, load_id)
    assert rows(table.read()) == [*FIRST_ROWS, (4, "d", FRIDAY)]


def test_partition_overwrite_preserves_other_partitions_and_reader_snapshots(
    spark, table
):
    snapshot_df = table.read()
    table.overwrite_partitions(
        make_df(spark, [(8, "x", SATURDAY), (9, "y", None)], TABLE_SCHEMA)
    )
    assert rows(table.read(), "id") == [(1,), (8,), (9,)]
    assert rows(snapshot_df) == FIRST_ROWS


def test_failed_write_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="made-up failure"):
        table.overwrite(table.read().filter(raise_error("made-up failure").isNull()))
    assert rows(table.read()) == FIRST_ROWS


def test_commit_raises_after_concurrent_overwrite(spark, table):
    folders = table.folders()
    staged_write = table.write_draft(table.read())
    Table(spark, table.path).overwrite(make_df(spark, [(7, "z", FRIDAY)], TABLE_SCHEMA))
    with pytest.raises(ConcurrentChangeError):
        table.commit(staged_write, folders)
    assert rows(table.read()) == [(7, "z", FRIDAY)]


def test_commit_retries_after_concurrent_append(spark, table, monkeypatch):
    def claim_after_concurrent_append(folder, *args):
        monkeypatch.undo()
        Table(spark, table.path).append(
            make_df(spark, [(4, "d", FRIDAY)], TABLE_SCHEMA)
        )
        return folder.claim(*args)

    monkeypatch.setattr(Folder, "claim", claim_after_concurrent_append)
    table.append(make_df(spark, [(5, "e", FRIDAY)], TABLE_SCHEMA))
    assert rows(table.read(), "id") == [(1,), (2,), (3,), (4,), (5,)]


def test_concurrent_commits_are_all_applied(spark, table):
    schema = table.read().schema

    def commit_many(writer_id: int) -> None:
        writer_table = Table(spark, table.path)
        for write_id in range(25):
            writer_table.commit(
                StagedWrite([f"write={writer_id}-{write_id}"], schema), replaces=[]
            )

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(commit_many, range(4)))
    assert len(set(table.folders())) == len(table.folders()) == 3 + 100


def test_overwritten_folders_are_retained_and_listed_as_unused(spark, table):
    (previous_write_dir,) = Path(table.path, "data").iterdir()
    table.overwrite(make_df(spark, [(1, "x", FRIDAY)], TABLE_SCHEMA))
    assert table.unused_paths() == [str(previous_write_dir)]


def test_upsert_rewrites_only_partitions_with_updated_rows(spark, table):
    old_folders = {day: table.folders({str(day)}) for day in (FRIDAY, SATURDAY)}
    changes_df = make_df(
        spark, [(1, "a", FRIDAY), (4, "d", FRIDAY), (2, None, SATURDAY)], TABLE_SCHEMA
    )
    upsert(table, changes_df, ["id"], mutable=["value"])

    assert rows(table.read(), "id", "value") == [
        (1, "a"),
        (2, None),
        (3, None),
        (4, "d"),
    ]
    folders = table.folders()
    assert set(old_folders[FRIDAY]) <= set(folders) and set(
        old_folders[SATURDAY]
    ).isdisjoint(folders)
    upsert(table, changes_df, ["id"], mutable=["value"])
    assert table.folders() == folders


def test_upsert_detects_existing_keys_without_shuffling_non_key_columns(spark, table):
    folders = table.folders()
    failing_column = raise_error("made-up failure").cast("string")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        upsert(table, table.read().withColumn("value", failing_column), ["id"])
    assert table.folders() == folders


def test_upsert_inserts_new_keys_without_join_or_cache(spark, table, monkeypatch):
    plans = []
    monkeypatch.setattr(
        table,
        "replace",
        lambda _, merged_df: plans.append(get_physical_plan(merged_df)),
    )
    upsert(
        table,
        make_df(spark, [(0, "x", FRIDAY), (4, "y", FRIDAY)], TABLE_SCHEMA),
        ["id"],
    )
    (plan,) = plans
    assert "Join" not in plan and "InMemory" not in plan


@pytest.mark.parametrize("mutable", [[], ["value"]])
@pytest.mark.parametrize("repeats", [[], FIRST_ROWS * 2])
@pytest.mark.parametrize(
    "new", [[], [(4, None, None), (5, "", FRIDAY), (5, "", FRIDAY)]]
)
def test_upsert_inserts_new_rows_as_is_and_skips_existing_rows(
    spark, table, new, repeats, mutable
):
    for _ in range(2):
        upsert(table, make_df(spark, repeats + new, TABLE_SCHEMA), ["id"], mutable)
        assert_same_rows(rows(table.read()), FIRST_ROWS + new)


@pytest.mark.parametrize("repeats", [[], FIRST_ROWS])
def test_upsert_never_treats_null_keys_as_duplicates(spark, table, repeats):
    null_key_row = (None, "x", FRIDAY)
    for _ in range(2):
        upsert(table, make_df(spark, [*repeats, null_key_row], TABLE_SCHEMA), ["id"])
    assert_same_rows(rows(table.read()), [*FIRST_ROWS, null_key_row, null_key_row])


def test_file_sink_append_is_idempotent_per_load_id(spark, tmp_path):
    sink = Sink(str(tmp_path))
    for batch_id in (0, 0, 1):
        sink.append(spark.range(batch_id, batch_id + 1), LoadId("job", batch_id))
    assert rows(sink.as_source().read(spark), "id") == [(0,), (1,)]


def test_append_rejects_streaming_file_sink_directory(spark, tmp_path):
    (tmp_path / "_spark_metadata").mkdir()
    with pytest.raises(RuntimeError, match="another kind of job"):
        Sink(str(tmp_path)).append(spark.range(1), LoadId("job", 0))


def test_kafka_source_starts_at_earliest_offset_and_maps_to_topic_schema(spark):
    # No broker is available, so use a stub session that returns the reader options.
    stub_session = SimpleNamespace(
        readStream=SimpleNamespace(load=lambda *_, **options: options)
    )
    assert (
        Source.kafka("broker:9092", "chat").stream(stub_session)["startingOffsets"]
        == "earliest"
    )

    kafka_schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    actual_df = from_kafka_columns(
        make_df(spark, [(None, b"{}", 2, 7, START)], kafka_schema)
    )
    expected_df = make_df(spark, [(7, 2, START, b"{}")], schemas.TOPIC_RECORDS)
    assert (actual_df.dtypes, rows(actual_df)) == (
        expected_df.dtypes,
        rows(expected_df),
    )


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark, tmp_path):
    (tmp_path / "other.txt").write_text("kept")
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}), Scratch(
            spark, "t"
        ) as scratch:
            assert scratch.save(spark.range(3)).count() == 3
            assert list(tmp_path.rglob("*.parquet"))
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == [
        "other.txt"
    ]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=stub_context, conf={}), "test")


def test_replay_batches_contain_each_row_once_in_arrival_order(spark, awkward_dir):
    posts_df = read_table(spark, awkward_dir, "chat_posts")
    batches = [
        rows(batch_df)
        for batch_df in ReplayBatches(posts_df, "arrived_at", at_least=2).parts()
    ]

    assert_same_rows(batches[0] + batches[1], rows(posts_df))
    assert max(row[-1] for row in batches[0]) < min(row[-1] for row in batches[1])


def test_replay_batches_are_balanced_despite_epoch_timestamp_outlier(spark):
    arrival = timestamp_seconds(
        when(col("id") > 0, 1_700_000_000 + col("id")).otherwise(0)
    )
    batches = ReplayBatches(
        spark.range(900).withColumn("arrival", arrival), "arrival", 3
    ).parts()
    assert [batch_df.count() for batch_df in batches] == pytest.approx([300] * 3, abs=2)

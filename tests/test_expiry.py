"""Tests for message expiry, including recovery from interrupted runs. All data is synthetic."""

from datetime import date
from pathlib import Path

import pytest

from roomtone.jobs.compaction import compact
from roomtone.jobs.expiry import Archive, expire, mood_history
from roomtone.jobs.scored_store import load_entries
from roomtone.sources import schemas
from roomtone.sources.store import Table
from tests.samples import at, make_entry
from tests.support import make_df, rows

CUTOFF = date(2024, 3, 3)
ENTRIES = [
    make_entry(1, at("23:59:59", day=2), -1.0),
    make_entry(2, at("00:00", day=3), indexed=at("12:00", day=1)),
    make_entry(3, None, indexed=at("23:59:59", day=2)),
    make_entry(4, None, indexed=at("00:00", day=3)),
]


def load(store: Table) -> None:
    load_entries(make_df(store.spark, ENTRIES, schemas.INDEXED_MESSAGES), store)


def ids_on_disk(spark, *paths: str) -> list[tuple]:
    return rows(spark.read.parquet(*paths, recursiveFileLookup=True), "entry_id")


@pytest.fixture
def store(spark, tmp_path) -> Table:
    table = Table(spark, f"{tmp_path}/store", "day")
    load(table)
    return table


@pytest.fixture
def archive(spark, tmp_path) -> Archive:
    return Archive(spark, f"{tmp_path}/archive")


def test_expiry_replaces_old_rows_with_counts_and_is_idempotent(
    spark, tmp_path, store, archive
):
    retained_rows = rows(store.read().filter("entry_id IN (2, 4)"))
    retained_dirs = store.folders({"2024-03-03"})
    expire(store, archive, CUTOFF)
    assert (
        rows(store.read()) == retained_rows
        and store.folders({"2024-03-03"}) == retained_dirs
    )
    assert ids_on_disk(spark, f"{store.path}/data") == [(2,), (4,)]
    columns = spark.read.parquet(f"{tmp_path}/archive").columns
    assert columns == ["day", "channel", "label", "messages", "run"]

    files_before = set(tmp_path.rglob("*"))
    expire(store, archive, CUTOFF)
    assert set(tmp_path.rglob("*")) == files_before


def test_files_from_earlier_jobs_are_reported_as_unused_but_not_deleted(
    spark, store, archive
):
    files_before = set(Path(store.path).rglob("*"))
    reopened_store = Table(spark, store.path)
    expire(reopened_store, archive, CUTOFF)
    assert rows(reopened_store.read(), "entry_id") == [(2,), (4,)]
    assert files_before <= set(Path(store.path).rglob("*"))
    assert ids_on_disk(spark, *reopened_store.unused_paths()) == [(1,), (3,), (4,)]


@pytest.mark.parametrize("step", [(Table, "commit"), (Archive, "publish")])
def test_interrupted_expiry_counts_rows_exactly_once(store, archive, monkeypatch, step):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(*step, raise_interrupted)
        expire(store, archive, CUTOFF)
    load(store)
    compact(store)
    expire(store, archive, CUTOFF)
    assert rows(mood_history(store, archive), "day", "label", "kept", "expired") == [
        (date(2024, 3, 2), "neutral", 0, 2),
        (date(2024, 3, 2), "toxic", 0, 2),
        (date(2024, 3, 3), "neutral", 4, 0),
    ]


def test_expiry_rejects_mismatched_archive(spark, tmp_path, store, archive):
    expire(store, archive, CUTOFF)
    with pytest.raises(RuntimeError, match="not the archive of this store"):
        expire(store, Archive(spark, f"{tmp_path}/other"), date.max)
    assert store.read().count() == 2

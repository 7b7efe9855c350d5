"""Tests for the message and search indexes under replays and restarts. All posts are synthetic."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from roomtone.jobs.search_index import SearchIndex
from roomtone.plans import scoring as plans
from roomtone.sources import schemas
from roomtone.sources.endpoints import Sink
from roomtone.sources.store import LoadId
from roomtone.streaming.indexing import start_indexing, start_search_delivery
from roomtone.streaming.job import Schedule
from tests.samples import START, make_record
from tests.support import (
    StreamInputFolder,
    assert_matches_sql,
    assert_same_rows,
    delete_last_commit,
    make_df,
    rows,
)


@pytest.fixture
def records(spark, tmp_path) -> StreamInputFolder:
    return StreamInputFolder(spark, tmp_path / "records", schemas.TOPIC_RECORDS)


def make_relayed_record(msg_id, message) -> tuple:
    return 0, 0, START, json.dumps({"msg_id": msg_id, "message": message}).encode()


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])
def test_index_assigns_unique_id_to_every_accepted_event(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    index = plans.index_chat_events(spark, tables_dir)
    assert ", ".join(map(" ".join, index.dtypes)) == schemas.INDEXED_MESSAGES
    assert_matches_sql(
        index.drop("entry_id", "indexed_at"), tables_dir, plans.INDEXED_EVENTS_SQL
    )
    entry_ids = rows(index.filter("indexed_at IS NOT NULL"), "entry_id")
    assert sorted(entry_ids) == [(i,) for i in range(index.count())]


def test_entry_ids_are_stable_across_batch_replay(
    spark, tmp_path, records, lexicon, schedule
):
    path, previous_rows = f"{tmp_path}/index", set()
    for expected_count in (5, 10):
        for copies in (3, 0, 2):
            records.add([make_record(1)] * copies)
        start_indexing(records.stream, lexicon, path, schedule).wait()
        delete_last_commit(schedule.checkpoint)
        current_rows = rows(spark.read.parquet(path), "entry_id", "indexed_at")
        assert sorted(entry_id for entry_id, _ in current_rows) == list(
            range(expected_count)
        )
        assert previous_rows <= set(current_rows)
        previous_rows = set(current_rows)

    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        start_indexing(
            records.stream, lexicon, path, Schedule(f"{tmp_path}/other")
        ).wait()
    assert spark.read.parquet(path).count() == 10


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])
def test_search_index_contains_each_post_once(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    documents = plans.relay_to_search_index(spark, tables_dir)
    assert_matches_sql(
        documents.drop("document"), tables_dir, plans.SEARCH_DOCUMENTS_SQL
    )


def test_search_delivery_upserts_documents_by_id(
    spark, tmp_path, records, lexicon, schedule
):
    index = SearchIndex("chat", folder=str(tmp_path))
    rejects = Sink(f"{tmp_path}/rejects")
    first_batch = [
        make_relayed_record(1, "old"),
        make_relayed_record(2, "same"),
        make_relayed_record(2, "same"),
        make_relayed_record(None, "no id"),
    ]
    for batch in (
        first_batch,
        [
            make_relayed_record(1, "new"),
            make_relayed_record(2, "same"),
            make_relayed_record(3, None),
        ],
    ):
        records.add(batch)
        start_search_delivery(records.stream, lexicon, index, rejects, schedule).wait()
        delete_last_commit(schedule.checkpoint)

    documents = rows(index.documents(spark), "doc_id", "document")
    messages = [
        (doc_id, json.loads(document)["message"]) for doc_id, document in documents
    ]
    assert messages == [("1", "new"), ("2", "same"), ("3", None)]
    assert rows(rejects.as_source().read(spark), "value") == [first_batch[-1][-1:]]


def test_each_id_is_scored_once_per_batch(spark, tmp_path, records, schedule):
    calls = spark.sparkContext.accumulator(0)

    def scorer(_):
        calls.add(1)
        return 0.5

    index = SearchIndex("chat", folder=str(tmp_path))
    rejects = Sink(f"{tmp_path}/rejects")
    for batch_number in (1, 2):
        records.add(
            [
                make_relayed_record(0, "again"),
                make_relayed_record(batch_number, "new"),
                make_relayed_record(None, "no id"),
            ]
            * 3
        )
        start_search_delivery(records.stream, scorer, index, rejects, schedule).wait()
        assert calls.value == 2 * batch_number
    assert rows(index.documents(spark), "doc_id") == [("0",), ("1",), ("2",)]


def test_records_without_id_are_written_to_rejects_unchanged(
    spark, tmp_path, records, lexicon, schedule
):
    # Synthetic malformed records.
    malformed_records = [
        (1, 0, START, b"{cut"),
        (2, 0, START, b""),
        (3, 0, START, None),
        (None,) * 4,
    ]
    invalid_records = [
        make_relayed_record(None, "no id"),
        make_relayed_record("seven", "no number"),
        *malformed_records,
    ] * 2
    index = SearchIndex("chat", folder=str(tmp_path))
    rejects = Sink(f"{tmp_path}/rejects")
    for batch in (
        invalid_records,
        [],
        invalid_records
        + [make_relayed_record(1, None), make_relayed_record(2, "")] * 2,
    ):
        records.add(batch)
        start_search_delivery(records.stream, lexicon, index, rejects, schedule).wait()

    rejected_df = rejects.as_source().read(spark).drop("load")
    assert_same_rows(
        rows(rejected_df),
        rows(make_df(spark, invalid_records * 2, schemas.TOPIC_RECORDS)),
    )
    documents = [
        json.loads(text)
        for _, text in rows(index.documents(spark), "doc_id", "document")
    ]
    assert [(doc["message"], doc["sentiment_score"]) for doc in documents] == [
        (None, None),
        ("", 0.0),
    ]


@pytest.mark.parametrize(
    ("id_column", "ids"),
    [("message", ["good", "hi"]), ("sentiment_score", ["0.0", "0.7"])],
)
def test_id_column_is_configurable(
    spark, tmp_path, records, lexicon, schedule, id_column, ids
):
    index = SearchIndex("chat", id_column, folder=str(tmp_path))
    rejects = Sink(f"{tmp_path}/r")
    records.add(
        [
            make_relayed_record(1, "hi"),
            make_relayed_record(2, "hi"),
            make_relayed_record(None, "good"),
            make_relayed_record(3, None),
        ]
    )
    start_search_delivery(records.stream, lexicon, index, rejects, schedule).wait()
    assert rows(index.documents(spark), "doc_id") == [(doc_id,) for doc_id in ids]
    assert rows(rejects.as_source().read(spark), "value") == [
        make_relayed_record(3, None)[-1:]
    ]


def test_put_deduplicates_rows_by_id(spark, tmp_path):
    index = SearchIndex("chat", folder=str(tmp_path))
    index.put(
        make_df(spark, [(1, "a"), (1, "b")], "msg_id bigint, message string"),
        LoadId("job", 0),
    )
    assert rows(index.documents(spark), "doc_id") == [("1",)]


def test_elasticsearch_sink_receives_options_and_deduplicated_documents(
    tmp_path, records, lexicon, schedule, monkeypatch
):
    append_calls = []
    monkeypatch.setattr(
        Sink, "append", lambda sink, batch, _: append_calls.append((sink, rows(batch)))
    )
    records.add([make_relayed_record(7, "hi")] * 2)
    index = SearchIndex("chat", host="search.example", port=9201)
    start_search_delivery(
        records.stream, lexicon, index, Sink(f"{tmp_path}/r"), schedule
    ).wait()

    ((sink, documents),) = append_calls
    assert documents == [(7, None, "hi", None, None, 0.0)]
    assert sink.options == {
        "es.nodes": "search.example",
        "es.port": "9201",
        "es.resource": "chat",
        "es.mapping.id": "msg_id",
    }


@pytest.mark.parametrize(
    "wrong",
    [
        {"name": "Chat"},
        {"name": "../up"},
        {"host": "http://a"},
        {"port": 0},
        {"id_column": ""},
    ],
)
def test_search_index_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError, match="must"):
        SearchIndex(**{"name": "chat"} | wrong)


def test_search_delivery_fails_fast_on_missing_id_column(
    spark, tmp_path, records, lexicon, schedule
):
    index = SearchIndex("chat", id_column="entry_id")
    with pytest.raises(ValueError, match="id column entry_id"):
        start_search_delivery(
            records.stream, lexicon, index, Sink(f"{tmp_path}/r"), schedule
        )
    assert not spark.streams.active

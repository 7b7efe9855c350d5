"""Tests for streaming jobs from chat ingestion to storage, across restarts, on synthetic data."""

import json
import time
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from roomtone.functions.wire import PAYLOAD_FIELDS
from roomtone.jobs.scored_store import open_message_store, open_quarantine_store
from roomtone.operators.lexicon import Lexicon
from roomtone.operators.plugins import emoticon_balance
from roomtone.operators.records import POSITION_COLUMNS, records_to_posts, with_payload
from roomtone.plans import ingestion as ingestion_plans
from roomtone.plans import scoring as scoring_plans
from roomtone.sources import schemas
from roomtone.sources.endpoints import Sink, Source
from roomtone.sources.topics import topic_folder_sink
from roomtone.streaming import ingestion, scoring
from roomtone.streaming.chain import HeatmapPipeline
from roomtone.streaming.job import Schedule, StreamJob
from tests.samples import START, at, make_post, make_record
from tests.support import (
    StreamInputFolder,
    to_float32,
    assert_matches_sql,
    assert_same_rows,
    delete_last_commit,
    make_df,
    rows,
    run_sql,
    to_tuples,
)


@pytest.fixture
def events(spark, tmp_path) -> StreamInputFolder:
    return StreamInputFolder(spark, tmp_path / "events", schemas.CHAT_EVENTS)


@pytest.fixture
def posts(spark, tmp_path) -> StreamInputFolder:
    return StreamInputFolder(spark, tmp_path / "posts", schemas.CHAT_POSTS)


@pytest.fixture
def records(spark, tmp_path) -> StreamInputFolder:
    return StreamInputFolder(spark, tmp_path / "records", schemas.TOPIC_RECORDS)


def test_ingestion_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, events, schedule, awkward_tables, awkward_dir
):
    topic_sink = topic_folder_sink(f"{tmp_path}/topic")
    reject_sink = Sink(f"{tmp_path}/rejects")
    for _ in events.add_roughly(awkward_tables["chat_events"], schedule.checkpoint):
        ingestion.start_ingestion(
            events.stream, topic_sink, reject_sink, schedule
        ).wait()

    published_df = with_payload(topic_sink.as_source().read(spark)).drop("value")
    assert_matches_sql(
        published_df, awkward_dir, ingestion_plans.INGEST_CHAT_EVENTS_SQL
    )
    rejected_df = (
        reject_sink.as_source()
        .read(spark)
        .select("event_id", "channel", "received_at", "reason")
    )
    assert_matches_sql(rejected_df, awkward_dir, ingestion_plans.EVENT_REJECTS_SQL)


def test_ingestion_counts_each_json_log_line_once(spark, tmp_path, schedule):
    message = {"event_type": "pubmsg", "source": "ann!u@h", "arguments": ["hi"]}
    log_events = [message, message, message | {"arguments": []}, {"event_type": "ping"}]
    (tmp_path / "log.json").write_text(
        "\n".join([*map(json.dumps, log_events), "{cut off"])
    )
    stream_df = Source(f"{tmp_path}/log.json", "json").stream(
        spark, schemas.CHAT_EVENTS
    )

    sinks = topic_folder_sink(f"{tmp_path}/topic"), Sink(f"{tmp_path}/rejects")
    totals = ingestion.start_ingestion(stream_df, *sinks, schedule).wait()
    assert totals == {"sent": 2, "failed": 1, "ignored": 2}


def test_relay_publishes_and_echoes_each_post_once(
    spark, tmp_path, posts, schedule, awkward_tables
):
    input_posts = awkward_tables["chat_posts"]
    topic_sink = topic_folder_sink(f"{tmp_path}/topic")
    echo_sink = Sink(f"{tmp_path}/echo", "text")
    for _ in posts.add_roughly(input_posts, schedule.checkpoint):
        ingestion.start_relay(posts.stream, topic_sink, echo_sink, schedule).wait()

    payloads = [
        json.loads(value) for (value,) in rows(topic_sink.as_source().read(spark))
    ]
    assert {tuple(payload) for payload in payloads} == {("msg_id", *PAYLOAD_FIELDS)}
    assert_same_rows(
        [tuple(payload.values()) for payload in payloads], [p[:5] for p in input_posts]
    )
    assert echo_sink.as_source().read(spark).count() == len(input_posts)


def test_relay_query_matches_input_posts(spark, data_dir):
    result_df = ingestion_plans.relay_posts_to_topic(spark, data_dir).drop("value")
    assert_matches_sql(
        result_df, data_dir, "SELECT * EXCLUDE (arrived_at) FROM chat_posts"
    )


def test_scored_topic_payload_is_valid_json_with_five_fields(spark, awkward_dir):
    published_rows = rows(scoring_plans.publish_scored_topic(spark, awkward_dir))
    expected_rows = to_tuples(
        run_sql(awkward_dir, scoring_plans.SCORE_TOPIC_STREAM_SQL)
    )

    assert_same_rows(
        [row[:5] for row in published_rows],
        [row for row in expected_rows if row[1] is not None],
    )
    for *fields, score, value in published_rows:
        payload = json.loads(value)
        assert to_float32(payload.pop("sentiment_score")) == score
        assert payload == dict(zip(PAYLOAD_FIELDS, fields, strict=True))


def test_deduplication_state_survives_restart_and_evicts_expired_ids(
    spark, tmp_path, posts, schedule
):
    first_post = make_post(1, "10:00")
    invalid_time_post = (2, None, None, "never", None, at("10:01"))
    epoch_post = (0, "ann", "hi", None, "#a", datetime(1970, 1, 1, tzinfo=UTC))
    delayed_post = make_post(3, "00:00", arrived="10:05")
    same_content_post = make_post(4, "10:00")
    output_sink = Sink(f"{tmp_path}/output")
    late_sink = Sink(f"{tmp_path}/stragglers")
    first_batch = [epoch_post, *[first_post] * 50, invalid_time_post]
    second_batch = [
        make_post(1, "10:00", arrived="10:04"),
        invalid_time_post,
        delayed_post,
        same_content_post,
    ]
    for batch in (
        first_batch,
        second_batch,
        [make_post(5, "11:00")],
        [make_post(6, "10:50"), make_post(7, "10:51")],
    ):
        posts.add(batch)
        ingestion.start_deduplication(
            posts.stream, output_sink, late_sink, schedule
        ).wait()

    assert rows(output_sink.as_source().read(spark), "msg_id") == [
        (n,) for n in [*range(6), 7]
    ]
    assert rows(late_sink.as_source().read(spark), "msg_id") == [(6,)]
    assert (
        spark.read.format("statestore")
        .load(f"{schedule.checkpoint}/deduplicate")
        .count()
        == 2
    )


def test_relayed_posts_preserve_ids_on_topic_with_offsets(
    spark, tmp_path, records, schedule, data_dir
):
    relayed_rows = rows(ingestion_plans.relay_posts_to_topic(spark, data_dir), "value")
    step = timedelta(milliseconds=1)
    topic_rows = [
        (n, 0, START + n * step, value.encode())
        for n, (value,) in enumerate(relayed_rows)
    ]
    output_sink = Sink(f"{tmp_path}/output")
    for batch in (
        topic_rows[::2],
        [*topic_rows[1::2], make_record(0, partition=1), make_record(1, partition=1)],
    ):
        records.add(batch)
        job = ingestion.start_deduplication(
            records_to_posts(records.stream), output_sink, Sink(), schedule
        )
        job.wait()

    deduplicated_df = (
        output_sink.as_source().read(spark).select("msg_id", *PAYLOAD_FIELDS)
    )
    expected_sql = ingestion_plans.STREAM_DEDUPLICATE_POSTS_SQL
    assert_matches_sql(deduplicated_df.filter("msg_id >= 0"), data_dir, expected_sql)
    assert deduplicated_df.filter("msg_id < 0").count() == 2


def test_scored_topic_keeps_all_records_when_lexicon_grows(
    spark, tmp_path, records, schedule, words
):
    extra_words_df = spark.range(60_000).selectExpr(
        "concat('w', id)", "'polarity'", "id % 1000"
    )
    topic_sink = topic_folder_sink(f"{tmp_path}/topic")
    for words_df, offsets in [
        (words, range(2)),
        (words.union(extra_words_df), range(2, 5)),
    ]:
        records.add([make_record(offset) for offset in offsets])
        scoring.start_scored_topic(
            records.stream, Lexicon(words_df), topic_sink, schedule
        ).wait()
    assert topic_sink.as_source().read(spark).count() == 5


def test_post_is_late_one_microsecond_after_window_deadline(
    spark, tmp_path, posts, schedule
):
    for row in (
        make_post(1, "10:09", arrived="10:20"),
        make_post(2, "10:00", arrived="10:20:00.000001"),
    ):
        posts.add([row])
        ingestion.start_late_split(posts.stream, f"{tmp_path}/split", schedule).wait()
        delete_last_commit(schedule.checkpoint)
    output_rows = rows(
        spark.read.parquet(f"{tmp_path}/split"), "msg_id", "arrival", "overdue_us"
    )
    assert output_rows == [(1, "timely", 0), (2, "late", 1)]


def test_scoring_writes_each_delivery_once_as_plain_parquet(
    spark, tmp_path, records, schedule, lexicon, awkward_dir
):
    topic_rows = to_tuples(run_sql(awkward_dir, "FROM topic_records"))
    path = f"{tmp_path}/store"
    for _ in records.add_roughly(topic_rows, schedule.checkpoint):
        scoring.start_scoring(
            records.stream, lexicon, Sink.by_day(path), schedule
        ).wait()

    stored_df = spark.read.parquet(path)
    result_df = stored_df.select(*PAYLOAD_FIELDS, "sentiment_score")
    assert_matches_sql(result_df, awkward_dir, scoring_plans.SCORE_TOPIC_STREAM_SQL)
    assert len(set(rows(stored_df, "entry_id"))) == len(set(topic_rows))


def test_small_batch_from_many_tasks_writes_one_file_per_day(
    tmp_path, records, schedule, lexicon
):
    for offset in range(4):
        records.add([make_record(offset, day=day, partition=day) for day in (1, 2, 3)])
    sink = Sink.by_day(f"{tmp_path}/store")
    scoring.start_scoring(records.stream, lexicon, sink, schedule).wait()
    assert len(list(tmp_path.glob("store/day=*/*.parquet"))) == 3


def test_connectors_receive_connection_options_and_required_columns(
    records, schedule, lexicon, monkeypatch
):
    # No external services are available, so the writer only records its options and columns.
    options = {}
    columns = []
    original_stream_writer = Sink.stream_writer

    def recording_writer(sink, df):
        columns[:] = df.columns
        return original_stream_writer(sink, df)

    monkeypatch.setattr(Sink, "stream_writer", recording_writer)
    monkeypatch.setattr(
        DataStreamWriter, "options", lambda self, **kw: options.update(kw) or self
    )
    monkeypatch.setattr(DataStreamWriter, "start", lambda self: None)

    for stream_df in (records.stream, records.stream.select("value")):
        scoring.start_scoring(
            stream_df, lexicon, Sink.search_index("node", "chat"), schedule
        )
        assert (options["es.nodes"], options["es.resource"]) == ("node", "chat")
        assert options["es.mapping.id"] in columns
    scoring.start_scored_topic(
        records.stream, lexicon, Sink.kafka("broker:9092", "out"), schedule
    )
    assert (options["kafka.bootstrap.servers"], options["topic"]) == (
        "broker:9092",
        "out",
    )
    assert columns == ["value"]


def test_stored_batch_is_not_rescored_on_restart(spark, tmp_path, records, schedule):
    call_count = spark.sparkContext.accumulator(0)

    def counting_scorer(text):
        call_count.add(1)
        return emoticon_balance(text)

    sink = Sink.by_day(f"{tmp_path}/store")
    for batch in ([make_record(1, ":)"), make_record(2, "")], [make_record(3, ":(")]):
        records.add(batch)
        scoring.start_scoring(records.stream, counting_scorer, sink, schedule).wait()
        delete_last_commit(schedule.checkpoint)

    stored_rows = rows(
        sink.as_source().read(spark), "log_offset", "sentiment_score", "status"
    )
    assert stored_rows == [(1, 1.0, "ok"), (2, None, "failed"), (3, -1.0, "ok")]
    assert call_count.value == 3


def test_replay_after_checkpoint_loss_writes_nothing(
    spark, tmp_path, records, schedule, lexicon, awkward_tables, awkward_dir
):
    store = open_message_store(spark, f"{tmp_path}/store")
    quarantine = open_quarantine_store(spark, f"{tmp_path}/dead")
    for _ in records.add_roughly(awkward_tables["topic_records"], schedule.checkpoint):
        scoring.start_upserting(
            records.stream, lexicon, store, quarantine, schedule
        ).wait()
    folders = store.folders(), quarantine.folders()
    scoring.start_upserting(
        records.stream, lexicon, store, quarantine, schedule.for_stage("new")
    ).wait()

    assert (store.folders(), quarantine.folders()) == folders
    assert_matches_sql(
        store.read().drop("day"), awkward_dir, scoring_plans.SCORE_STREAM_REPLAY_SQL
    )
    dead_letters = to_tuples(
        run_sql(awkward_dir, ingestion_plans.TOPIC_DEAD_LETTERS_SQL)
    )
    assert_same_rows(
        rows(quarantine.read(), *POSITION_COLUMNS, "reason"),
        [row[:3] for row in dead_letters],
    )


def test_replay_with_different_lexicon_updates_scores(
    spark, tmp_path, records, lexicon
):
    tables = open_message_store(spark, f"{tmp_path}/store"), open_quarantine_store(
        spark, f"{tmp_path}/q"
    )
    records.add([make_record(1, "zork"), make_record(2, "hi", day=2)])
    slang_lexicon = Lexicon(
        make_df(spark, [("zork", "polarity", -1000)], schemas.MOOD_WORDS)
    )
    for run_name, run_lexicon in {"old": lexicon, "new": slang_lexicon}.items():
        schedule = Schedule(f"{tmp_path}/{run_name}")
        scoring.start_upserting(records.stream, run_lexicon, *tables, schedule).wait()
    assert rows(tables[0].read(), "log_offset", "label") == [
        (1, "toxic"),
        (2, "neutral"),
    ]


def make_pubmsg_event(day: int) -> tuple:
    return 1, 1, "#a", "pubmsg", "ann!u@h", ["hi"], at("10:00", day)


def test_pipeline_resumes_every_stage(
    tmp_path, events, lexicon, awkward_tables, awkward_dir
):
    pipeline = HeatmapPipeline(events.stream, lexicon, f"{tmp_path}/chain")
    for _ in events.add_roughly(
        awkward_tables["chat_events"], f"{tmp_path}/chain/checkpoints"
    ):
        pipeline.drain()
    assert_matches_sql(
        pipeline.report(), awkward_dir, scoring_plans.CHAT_TO_DASHBOARD_SQL
    )


def test_pipeline_fails_if_store_and_topic_counts_differ(
    tmp_path, events, lexicon, monkeypatch
):
    monkeypatch.setattr(scoring, "with_entry_id", lambda df: df.union(df))
    events.add([make_pubmsg_event(day=1)])
    with pytest.raises(
        RuntimeError, match="1 messages were published, but 2 are stored"
    ):
        HeatmapPipeline(events.stream, lexicon, f"{tmp_path}/chain").drain()


def test_running_pipeline_rebuilds_only_day_partitions_with_new_events(
    tmp_path, events, lexicon
):
    pipeline = HeatmapPipeline(events.stream, lexicon, f"{tmp_path}/chain")
    job = pipeline.start(every="100 milliseconds")
    try:
        for day in (1, 2):
            events.add([make_pubmsg_event(day)])
            deadline = time.monotonic() + 60
            while pipeline.report().count() < day and time.monotonic() < deadline:
                assert all(query.isActive for query in job.queries.values())
                time.sleep(0.2)
    finally:
        job.wait(seconds=0)
    written_partitions = sorted(
        path.name for path in tmp_path.glob("chain/report/data/*/day=*")
    )
    assert written_partitions == ["day=2024-03-01", "day=2024-03-02"]


def test_job_with_trigger_interval_processes_new_files_until_stopped(tmp_path, posts):
    batch_sizes = []
    job = StreamJob(Schedule(str(tmp_path / "checkpoint"), every="100 milliseconds"))
    job.for_each_batch(
        "watch", posts.stream, lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    for size in (1, 2):
        posts.add([make_post(1, "10:00")] * size)
        deadline = time.monotonic() + 60
        while len(batch_sizes) < size and time.monotonic() < deadline:
            time.sleep(0.05)

    assert job.queries["watch"].isActive
    job.wait(seconds=0)
    assert batch_sizes == [1, 2] and not job.queries["watch"].isActive


def test_query_failure_stops_all_queries_in_job(tmp_path, posts):
    posts.add([make_post(1, "10:00")])
    job = StreamJob(Schedule(str(tmp_path / "checkpoint"), every="100 milliseconds"))
    job.append("echo", posts.stream, Sink.console())
    job.for_each_batch("broken", posts.stream, lambda batch_df, load_id: 1 / 0)
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        job.wait(seconds=60)
    assert not any(query.isActive for query in job.queries.values())
    assert not list(Path(tmp_path, "checkpoint", "broken", "commits").iterdir())

"""End-to-end tests for every CLI subcommand on a small synthetic dataset."""

import pytest

from roomtone.cli import build_parser, main
from roomtone.cli.reports import REPORTS
from roomtone.jobs.dashboard import read_dashboard
from roomtone.plans.catalog import all_queries
from roomtone.sources.store import Table
from tests.samples import START, WORDS, at, make_entry, make_post, make_record
from tests.support import rows, write_tables


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    texts = ["you idiot", "very good"] * 6
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        {
            "chat_events": [
                (1, 1, "#a", "pubmsg", "ann!u@h", [text], START) for text in texts
            ],
            "chat_posts": [
                make_post(n, f"1{n // 10}:00", text) for n, text in enumerate(texts)
            ],
            "topic_records": [make_record(n, text) for n, text in enumerate(texts)],
            "indexed_messages": [
                make_entry(n, at("10:00"), 0.5, text) for n, text in enumerate(texts)
            ],
            "message_reviews": [(n, n, "mod", 1 - n % 2, START) for n in range(12)],
            "mood_words": WORDS,
            "word_edits": [(1, "idiot", "drop", None, None, START)],
        },
    )


@pytest.fixture
def run(spark, tables, tmp_path, capsys):
    """Return a CLI runner that expands ``@name`` to an input table and ``/name`` to a temp path."""

    def resolve_arg(arg: str) -> str:
        if arg.startswith("@"):
            return f"{tables}/{arg[1:]}.parquet"
        return f"{tmp_path}{arg}" if arg.startswith("/") else arg

    def run_command(command: str, *literal_args: str) -> str:
        main([*map(resolve_arg, command.split()), *literal_args])
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("storing", ["score --store", "index --index"])
def test_client_events_to_dashboard_pipeline(spark, run, tmp_path, storing):
    run(
        "ingest --events @chat_events --output /topic --rejects /rejects --checkpoint /c1"
    )
    run(f"{storing} /store --topic /topic --words @mood_words --checkpoint /c2")
    run(
        "dashboard --index /store --destination /charts --start 2024-03-01 --end 2024-03-02"
    )

    heatmap_df = read_dashboard(spark, f"{tmp_path}/charts").filter("chart = 'heatmap'")
    assert rows(heatmap_df, "item", "amount") == [("nice", 6), ("toxic", 6)]
    assert run("search --index /store --start 2024-03-01 IDIOT").count("you idiot") == 6

    for name in REPORTS:
        assert run(f"report {name} --index /store").startswith("+-")
    for job in ("repair", "train-scores", "rollup --until 9999-01-01"):
        run(f"{job} --index /store --destination /{job.split()[0]}")
    assert rows(Table(spark, f"{tmp_path}/rollup").read(), "messages") == [(12,)]


def test_relay_logs_every_post_in_large_batch(spark, run, tmp_path):
    write_tables(
        tmp_path / "busy", {"chat_posts": [make_post(n, "10:00") for n in range(1500)]}
    )
    run("relay --posts /busy/chat_posts.parquet --output /topic --checkpoint /c")
    assert spark.read.text(f"{tmp_path}/c/chat-log").count() == 1500


def test_relay_to_search_index_pipeline_is_idempotent(spark, run, tmp_path):
    run("relay --posts @chat_posts --output /topic --checkpoint /relay")
    feed_command = "feed-search --topic /topic --words @mood_words --name chat --folder /s --rejects /r"
    for checkpoint in ("/first", "/after-losing-it"):
        run(f"{feed_command} --checkpoint {checkpoint}")
        assert Table(spark, f"{tmp_path}/s/chat").read().count() == 12


def test_client_events_to_live_dashboard_pipeline(spark, run, tmp_path):
    run("live-dashboard --events @chat_events --words @mood_words --root /live")
    heatmap_df = read_dashboard(spark, f"{tmp_path}/live/charts").filter(
        "chart = 'heatmap'"
    )
    assert rows(heatmap_df, "item", "amount") == [("nice", 6), ("toxic", 6)]


def test_expire_prints_directories_to_delete(spark, run, tmp_path):
    run("load-index --index @indexed_messages --store /store")
    (expired_dir,) = run(
        "expire --store /store --archive /archive --cutoff 2024-03-02"
    ).split()
    assert spark.read.parquet(expired_dir).count() == 12
    assert Table(spark, f"{tmp_path}/store").read().count() == 0
    assert rows(spark.read.parquet(f"{tmp_path}/archive"), "label", "messages") == [
        ("nice", 12)
    ]


def test_rescore_applies_published_word_edits(spark, run, tmp_path):
    run("load-index --index @indexed_messages --store /store")
    run("compact --store /store")
    words_path = run(
        "publish-words --words @mood_words --edits @word_edits --destination /words"
    )
    assert (
        run("rescore --store /store --words", words_path.strip()) == "rescored 1 days\n"
    )

    rescored_df = (
        Table(spark, f"{tmp_path}/store").read().filter("message = 'you idiot'")
    )
    assert set(rows(rescored_df, "original_score", "sentiment_score")) == {(0.5, 0.0)}


def test_abuse_model_trained_on_reviews_classifies_posts(spark, run, tmp_path):
    run(
        "train-abuse --index @indexed_messages --reviews @message_reviews --destination /abuse"
    )
    input_args = "--posts @chat_posts --words @mood_words --model /abuse/model"
    run(f"classify {input_args} --output /rated --checkpoint /c")
    probabilities = dict(
        rows(spark.read.parquet(f"{tmp_path}/rated"), "message", "probability")
    )
    assert probabilities["you idiot"] > 0.5 > probabilities["very good"]


POSTS = "--posts @chat_posts --checkpoint /c"
TOPIC = "--topic @topic_records --topic-format parquet"
WORD_LIST = "--words @mood_words"
INDEX = "--index @indexed_messages"


@pytest.mark.parametrize(
    ("line", "expected_rows"),
    [
        (f"live-counts {POSTS} --table /out", 2),
        (f"live-unique {POSTS} --table /out", 2),
        (f"live-estimates {POSTS} --table /out", 2),
        (f"live-chatters {POSTS} --table /out", 1),
        (f"live-growth {POSTS} --table /out", 1),
        (f"live-heatmap {POSTS} {WORD_LIST} --table /out", 4),
        (f"live-scores {POSTS} {WORD_LIST} --table /out", 2),
        (f"live-alerts {POSTS} {WORD_LIST} --table /out", 1),
        (f"live-profiles {POSTS} {WORD_LIST} --table /out", 1),
        (
            f"live-keywords {TOPIC} --stop-words @stop_words --checkpoint /c --table /out",
            4,
        ),
        (
            f"upsert {TOPIC} {WORD_LIST} --quarantine /dead --checkpoint /c --store /out",
            12,
        ),
        (f"backfill {TOPIC} {WORD_LIST} --quarantine /dead --store /out", 12),
        (f"rollup {INDEX} --until 2024-03-02 --destination /out", 1),
    ],
    ids=lambda value: str(value).split()[0],
)
def test_command_populates_output_table(spark, run, tmp_path, line, expected_rows):
    run(line)
    assert Table(spark, f"{tmp_path}/out").read().count() == expected_rows


@pytest.mark.parametrize(
    ("line", "written"),
    [
        (f"relay {POSTS} --output /out --echo -", "out/*.txt"),
        (
            f"deduplicate {POSTS} --stragglers /s --output /out --output-format json",
            "out/*/*.json",
        ),
        (
            f"score {TOPIC} --scorer builtins:len --checkpoint /c --store /out",
            "out/day=*/part-*",
        ),
        (f"split-late {POSTS} --output /out", "out/arrival=timely/*.parquet"),
        (
            f"close-windows {POSTS} --output /out --output-option compression=gzip",
            "out/*.gz.*",
        ),
        (
            f"publish-scored {TOPIC} {WORD_LIST} --output /out --checkpoint /c",
            "out/*.txt",
        ),
        (
            f"chain --events @chat_events {WORD_LIST} --root /out",
            "out/report/**/*.parquet",
        ),
        (f"repair {INDEX} --destination /out", "out/removed/**/*.parquet"),
        (f"train-scores {INDEX} --destination /out", "out/quality/*.parquet"),
        (f"segments {INDEX} --destination /out", "out/segments/*.parquet"),
        (f"topics {INDEX} --destination /out", "out/moods/*.parquet"),
    ],
    ids=lambda value: value.split()[0],
)
def test_command_writes_output_files(run, tmp_path, line, written):
    run(line)
    assert list(tmp_path.glob(written))


def test_query_prints_or_writes_results(spark, run, tables, tmp_path):
    assert "ann" in run("query top_chatters --data", tables)
    run("query top_chatters --output /out --data", tables)
    assert rows(spark.read.parquet(f"{tmp_path}/out")) == [(1, "ann", 12, 1.0)]


def test_reports_read_backfilled_store_and_filter_by_time_range(spark, run, tmp_path):
    run(f"backfill {TOPIC} {WORD_LIST} --quarantine /dead --store /store")
    for name in (
        "most_toxic_chatters",
        "chatter_sessions",
        "mood_transitions",
        "newcomer_return",
    ):
        assert run(f"report {name} --index /store").startswith("+-")

    for end, expected in {"12:00": [], "12:01": [("ann", 12, 6)]}.items():
        run(
            f"report chatter_activity --index /store --end 2024-03-01T{end} --output /{end[-1]}"
        )
        report_df = spark.read.parquet(f"{tmp_path}/{end[-1]}")
        assert rows(report_df, "username", "messages", "toxic") == expected


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["query", "--help"])
    assert set(all_queries()) <= set(capsys.readouterr().out.split())


def test_missing_source_location_is_rejected(run):
    with pytest.raises(SystemExit, match="give --posts"):
        run("live-counts --table /out --checkpoint /c")


def test_plain_parquet_is_not_compacted_in_place(run):
    with pytest.raises(SystemExit, match="load-index"):
        run("compact --store /")

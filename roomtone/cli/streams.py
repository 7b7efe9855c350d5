"""Subcommands for the streaming jobs."""

import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import replace
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from roomtone.cli.arguments import (
    STOP_WORDS_OPTION,
    WORDS_OPTION,
    Command,
    OptionAdder,
    command,
    endpoint_options,
    load_lexicon,
    optional_option,
    required_option,
    build_sink,
    build_source,
    load_stop_words,
)
from roomtone.jobs.scored_store import open_message_store, open_quarantine_store
from roomtone.jobs.search_index import SearchIndex
from roomtone.operators.lexicon import Lexicon
from roomtone.operators.plugins import Scorer, TextBlobScorer
from roomtone.operators.records import records_to_posts
from roomtone.sources import schemas
from roomtone.sources.endpoints import Sink
from roomtone.sources.store import BUCKETS
from roomtone.sources.topics import read_topic
from roomtone.streaming import boards, indexing, ingestion, mood, scoring, windows
from roomtone.streaming.chain import HeatmapPipeline, LiveDashboard
from roomtone.streaming.job import Schedule, StreamJob

logger = logging.getLogger(__name__)

JobStarter = Callable[[SparkSession, Namespace, Schedule], StreamJob]

EVENTS = endpoint_options("events", "the chat clients' events")
POSTS = endpoint_options(
    "posts", "the posts that reach the relay, or a Kafka topic of payloads"
)
TOPIC_IN = endpoint_options(
    "topic", "the topic: text for JSON lines, parquet for a capture", "text"
)
TOPIC_OUT = endpoint_options("output", "the topic to publish to", "text")
OUTPUT = endpoint_options("output", "where to append the result")
TABLE = required_option("table", "the folder of the table to keep current")
PARTS = optional_option(
    "buckets", "the table's parts; default: %(default)s", type=int, default=BUCKETS
)
ROOT = required_option("root", "the folder for the output of all stages")
EVERY = optional_option(
    "every", "run until stopped, at an interval such as '10 seconds'"
)


def stream_command(*options: OptionAdder) -> Callable[[JobStarter], Command]:
    """Like `command`, but adds checkpoint and trigger options and awaits the job's termination."""

    def decorator(start_job: JobStarter) -> Command:
        @wraps(start_job)
        def run(spark: SparkSession, args: Namespace) -> None:
            totals = start_job(
                spark, args, Schedule(args.checkpoint, args.every)
            ).wait()
            logger.info("%s has caught up %s", args.job, dict(totals) or "")

        checkpoint_option = required_option(
            "checkpoint", "the folder that the job resumes from"
        )
        return command(*options, checkpoint_option, EVERY)(run)

    return decorator


def _add_scorer_options(parser: ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument("--words", help="the word list, as Parquet")
    group.add_argument(
        "--scorer", metavar="MODULE:FUNCTION", help="a function from text to score"
    )
    group.add_argument(
        "--textblob", action="store_true", help="use the textblob package"
    )


def _resolve_scorer(spark: SparkSession, args: Namespace) -> Lexicon | Scorer:
    if args.textblob:
        return TextBlobScorer()
    return (
        pkgutil.resolve_name(args.scorer) if args.scorer else load_lexicon(spark, args)
    )


def _events(spark: SparkSession, args: Namespace) -> DataFrame:
    return build_source(args, "events").stream(spark, schemas.CHAT_EVENTS)


def _read_post_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    source = build_source(args, "posts")
    if source.format == "kafka":
        return records_to_posts(read_topic(spark, source, streaming=True))
    return source.stream(spark, schemas.CHAT_POSTS)


def _records(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_topic(spark, build_source(args, "topic"), streaming=True)


@stream_command(
    EVENTS, TOPIC_OUT, required_option("rejects", "the folder for unusable events")
)
def ingest(spark: SparkSession, args: Namespace, schedule: Schedule) -> StreamJob:
    """Extract public messages from client events and publish them to the topic."""
    topic_sink = build_sink(args, "output")
    rejects_sink = Sink(args.rejects)
    return ingestion.start_ingestion(
        _events(spark, args), topic_sink, rejects_sink, schedule
    )


@stream_command(
    POSTS,
    TOPIC_OUT,
    optional_option(
        "echo",
        "the chat log's folder, or - for the terminal; default: in the checkpoint",
    ),
)
def relay(spark: SparkSession, args: Namespace, schedule: Schedule) -> StreamJob:
    """Publish every post and echo it to a chat log or the console."""
    log_path = args.echo or f"{args.checkpoint}/chat-log"
    echo_sink = Sink.console() if log_path == "-" else Sink(log_path, "text")
    return ingestion.start_relay(
        _read_post_stream(spark, args), build_sink(args, "output"), echo_sink, schedule
    )


@stream_command(
    POSTS,
    OUTPUT,
    required_option("stragglers", "the folder for posts far out of order"),
)
def deduplicate(spark: SparkSession, args: Namespace, schedule: Schedule) -> StreamJob:
    """Deduplicate the stream of posts."""
    sinks = build_sink(args, "output"), Sink(args.stragglers)
    return ingestion.start_deduplication(
        _read_post_stream(spark, args), *sinks, schedule
    )


@stream_command(POSTS, required_option("output", "the folder for both kinds of posts"))
def split_late(spark: SparkSession, args: Namespace, schedule: Schedule) -> StreamJob:
    """Write on-time and late posts to separate directories."""
    return ingestion.start_late_split(
        _read_post_stream(spark, args), args.output, schedule
    )


@stream_command(
    TOPIC_IN, _add_scorer_options, endpoint_options("store", "where to append the rows")
)
def score(spark: SparkSession, args: Namespace, schedule: Schedule) -> StreamJob:
    """Score every topic record and append it to the store."""
    sink = build_sink(args, "store")
    store_sink = replace(sink, partition_by=["day"]) if sink.path else sink
    return scoring.start_scoring(
        _records(spark, args), _resolve_scorer(spark, args), store_sink, schedule
    )


@stream_command(
    TOPIC_IN,
    _add_scorer_options,
    required_option("index", "the folder to append the entries to"),
)
def index(spark: SparkSession, args: Namespace, schedule: Schedule) -> StreamJob:
    """Score every topic record and append it to the index with a unique ID."""
    records = _records(spark, args)
    return indexing.start_indexing(
        records, _resolve_scorer(spark, args), args.index, schedule
    )


@stream_command(
    TOPIC_IN,
    _add_scorer_options,
    required_option("name", "the name of the search index"),
    optional_option("id-column", "default: %(default)s", default=SearchIndex.id_column),
    optional_option("host", "default: %(default)s", default=SearchIndex.host),
    optional_option("port", "default: %(default)s", type=int, default=SearchIndex.port),
    optional_option("folder", "a folder to stand in for the server"),
    required_option("rejects", "the folder for records without an id"),
)
def feed_search(spark: SparkSession, args: Namespace, schedule: Schedule) -> StreamJob:
    """Write relayed posts to a search index as one scored document per ID."""
    search_index = SearchIndex(
        args.name, args.id_column, args.host, args.port, args.folder
    )
    records = _records(spark, args)
    scorer = _resolve_scorer(spark, args)
    return indexing.start_search_delivery(
        records, scorer, search_index, Sink(args.rejects), schedule
    )


@stream_command(TOPIC_IN, _add_scorer_options, TOPIC_OUT)
def publish_scored(
    spark: SparkSession, args: Namespace, schedule: Schedule
) -> StreamJob:
    """Publish each message with its score to a second topic."""
    topic_sink = build_sink(args, "output")
    return scoring.start_scored_topic(
        _records(spark, args), _resolve_scorer(spark, args), topic_sink, schedule
    )


@stream_command(
    endpoint_options("topic", "the message topic, with positions"),
    WORDS_OPTION,
    required_option("store", "the table of scored messages"),
    required_option("quarantine", "the table of unusable records"),
)
def upsert(spark: SparkSession, args: Namespace, schedule: Schedule) -> StreamJob:
    """Upsert records by topic position, avoiding duplicates even if the checkpoint is lost."""
    tables = open_message_store(spark, args.store), open_quarantine_store(
        spark, args.quarantine
    )
    records = _records(spark, args)
    lexicon = load_lexicon(spark, args)
    return scoring.start_upserting(records, lexicon, *tables, schedule)


@stream_command(
    POSTS,
    WORDS_OPTION,
    required_option("model", "a model that train-abuse has saved"),
    OUTPUT,
)
def classify(spark: SparkSession, args: Namespace, schedule: Schedule) -> StreamJob:
    """Score posts with the abuse model and the lexicon."""
    posts = _read_post_stream(spark, args)
    lexicon = load_lexicon(spark, args)
    return scoring.start_classifying(
        posts, lexicon, args.model, build_sink(args, "output"), schedule
    )


@stream_command(POSTS, TABLE)
def live_counts(spark: SparkSession, args: Namespace, schedule: Schedule) -> StreamJob:
    """Maintain post counts per ten-minute window and their running total."""
    table = windows.counts_table(spark, args.table)
    return windows.start_counts(_read_post_stream(spark, args), table, schedule)


@stream_command(POSTS, TABLE)
def live_unique(spark: SparkSession, args: Namespace, schedule: Schedule) -> StreamJob:
    """Maintain exact counts of distinct texts and chatters per ten-minute window."""
    table = windows.unique_table(spark, args.table)
    return windows.start_unique(_read_post_stream(spark, args), table, schedule)


@stream_command(POSTS, TABLE)
def live_estimates(
    spark: SparkSession, args: Namespace, schedule: Schedule
) -> StreamJob:
    """Maintain an approximate count of distinct texts per ten-minute window."""
    table = windows.estimates_table(spark, args.table)
    return windows.start_estimates(_read_post_stream(spark, args), table, schedule)


@stream_command(POSTS, OUTPUT)
def close_windows(
    spark: SparkSession, args: Namespace, schedule: Schedule
) -> StreamJob:
    """Append each ten-minute window's count once, after a ten-minute watermark delay."""
    return windows.start_closed_windows(
        _read_post_stream(spark, args), build_sink(args, "output"), schedule
    )


@stream_command(POSTS, TABLE)
def live_chatters(
    spark: SparkSession, args: Namespace, schedule: Schedule
) -> StreamJob:
    """Maintain a leaderboard of the most active chatters."""
    leaderboard = boards.chatter_board(spark, args.table)
    return boards.start_top_chatters(
        _read_post_stream(spark, args), leaderboard, schedule
    )


@stream_command(TOPIC_IN, STOP_WORDS_OPTION, TABLE)
def live_keywords(
    spark: SparkSession, args: Namespace, schedule: Schedule
) -> StreamJob:
    """Maintain a leaderboard of the most frequent keywords."""
    leaderboard = boards.keyword_board(spark, args.table)
    stop_words = load_stop_words(spark, args)
    return boards.start_top_keywords(
        _records(spark, args), leaderboard, schedule, stop_words
    )


@stream_command(POSTS, TABLE, PARTS)
def live_growth(spark: SparkSession, args: Namespace, schedule: Schedule) -> StreamJob:
    """Maintain a running total of posts per chatter."""
    table = boards.growth_table(spark, args.table, args.buckets)
    return boards.start_chatter_growth(_read_post_stream(spark, args), table, schedule)


@stream_command(POSTS, WORDS_OPTION, TABLE)
def live_heatmap(spark: SparkSession, args: Namespace, schedule: Schedule) -> StreamJob:
    """Maintain the hourly sentiment heatmap."""
    table = mood.heatmap_table(spark, args.table)
    return mood.start_heatmap(
        _read_post_stream(spark, args), load_lexicon(spark, args), table, schedule
    )


@stream_command(POSTS, WORDS_OPTION, TABLE)
def live_scores(spark: SparkSession, args: Namespace, schedule: Schedule) -> StreamJob:
    """Maintain post counts per score."""
    table = mood.score_counts_table(spark, args.table)
    return mood.start_score_counts(
        _read_post_stream(spark, args), load_lexicon(spark, args), table, schedule
    )


@stream_command(POSTS, WORDS_OPTION, TABLE)
def live_alerts(spark: SparkSession, args: Namespace, schedule: Schedule) -> StreamJob:
    """Maintain toxicity alerts by room and window."""
    table = mood.alerts_table(spark, args.table)
    return mood.start_alerts(
        _read_post_stream(spark, args), load_lexicon(spark, args), table, schedule
    )


@stream_command(POSTS, WORDS_OPTION, TABLE, PARTS)
def live_profiles(
    spark: SparkSession, args: Namespace, schedule: Schedule
) -> StreamJob:
    """Maintain one sentiment profile per chatter."""
    table = mood.profiles_table(spark, args.table, args.buckets)
    return mood.start_profiles(
        _read_post_stream(spark, args), load_lexicon(spark, args), table, schedule
    )


@command(EVENTS, WORDS_OPTION, ROOT, EVERY)
def chain(spark: SparkSession, args: Namespace) -> None:
    """Ingest, score and store new client events, then update each room's heatmap."""
    _run_stages(
        HeatmapPipeline(_events(spark, args), load_lexicon(spark, args), args.root),
        args.every,
    )


@command(EVENTS, WORDS_OPTION, ROOT, PARTS, EVERY)
def live_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Ingest, score and store new client events, then update all dashboard charts."""
    events = _events(spark, args)
    lexicon = load_lexicon(spark, args)
    _run_stages(LiveDashboard(events, lexicon, args.root, args.buckets), args.every)


def _run_stages(stages: HeatmapPipeline | LiveDashboard, every: str | None) -> None:
    if every:
        stages.start(every).wait()
    else:
        stages.drain()

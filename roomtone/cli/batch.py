"""Subcommands for the batch jobs."""

from argparse import Namespace
from datetime import date, datetime

from pyspark.sql import SparkSession

from roomtone.cli.arguments import (
    END_OPTION,
    INDEX_OPTION,
    START_OPTION,
    STOP_WORDS_OPTION,
    WORDS_OPTION,
    command,
    endpoint_options,
    index_of,
    load_lexicon,
    optional_option,
    required_option,
    build_source,
    load_stop_words,
)
from roomtone.jobs import compaction, expiry, rescoring, scored_store, training
from roomtone.jobs.dashboard import refresh_dashboard
from roomtone.jobs.repair import deduplicate_entries
from roomtone.jobs.rollup import DailyRollup
from roomtone.jobs.word_list import publish_word_list
from roomtone.sources import schemas
from roomtone.sources.endpoints import Source
from roomtone.sources.store import Table
from roomtone.sources.topics import read_topic

STORE = required_option("store", "the folder of the table")
DESTINATION = required_option("destination", "the folder to write to")


def _open_table(spark: SparkSession, args: Namespace) -> Table:
    table = Table(spark, args.store)
    if not table.exists():
        raise SystemExit(
            f"{args.store} is no table; load-index makes one from plain Parquet"
        )
    return table


@command(INDEX_OPTION, DESTINATION, START_OPTION, END_OPTION)
def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Overwrite all dashboard chart tables."""
    refresh_dashboard(index_of(spark, args), args.destination, args.start, args.end)


@command(
    endpoint_options("topic", "the message topic, with positions"),
    WORDS_OPTION,
    STORE,
    required_option("quarantine", "the table of unusable records"),
)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the store's daily partitions covered by the topic's history."""
    scored_store.backfill(
        read_topic(spark, build_source(args, "topic")),
        load_lexicon(spark, args),
        scored_store.open_message_store(spark, args.store),
        scored_store.open_quarantine_store(spark, args.quarantine),
    )


@command(INDEX_OPTION, STORE)
def load_index(spark: SparkSession, args: Namespace) -> None:
    """Append an exported index to a store partitioned by day."""
    scored_store.load_entries(index_of(spark, args), Table(spark, args.store, "day"))


@command(STORE, WORDS_OPTION)
def rescore(spark: SparkSession, args: Namespace) -> None:
    """Rescore the stored messages, preserving their original scores."""
    day_count = rescoring.rescore(_open_table(spark, args), load_lexicon(spark, args))
    print(f"rescored {day_count} days")


@command(
    STORE,
    optional_option(
        "target-mb", "the size to aim for; default: 256", type=int, default=256
    ),
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's small files and print its unused directories."""
    table = _open_table(spark, args)
    compaction.compact(table, args.target_mb * 2**20)
    for path in table.unused_paths():
        print(path)


@command(
    STORE,
    required_option("archive", "the folder for the counts of expired messages"),
    required_option("cutoff", "the first UTC day to keep", type=date.fromisoformat),
)
def expire(spark: SparkSession, args: Namespace) -> None:
    """Archive counts of expired messages, delete those messages and print unused directories."""
    table = _open_table(spark, args)
    expiry.expire(table, expiry.Archive(spark, args.archive), args.cutoff)
    for path in table.unused_paths():
        print(path)


@command(INDEX_OPTION, DESTINATION)
def repair(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate replayed entries, writing both the repaired index and the removed duplicates."""
    tables = [
        Table(spark, f"{args.destination}/{name}") for name in ("repaired", "removed")
    ]
    deduplicate_entries(index_of(spark, args), *tables)


@command(
    INDEX_OPTION,
    DESTINATION,
    required_option(
        "until", "how far the index is complete, in UTC", type=datetime.fromisoformat
    ),
)
def rollup(spark: SparkSession, args: Namespace) -> None:
    """Merge newly indexed entries into the daily per-room sentiment rollup."""
    DailyRollup(spark, args.destination).load(index_of(spark, args), args.until)


@command(
    WORDS_OPTION,
    required_option("edits", "the proposed changes, as Parquet"),
    DESTINATION,
)
def publish_words(spark: SparkSession, args: Namespace) -> None:
    """Publish the next version of the lexicon and print its path."""
    words = Source(args.words).read(spark, schemas.MOOD_WORDS)
    edits = Source(args.edits).read(spark, schemas.WORD_EDITS)
    print(f"{publish_word_list(words, edits, args.destination)}/words")


@command(
    INDEX_OPTION,
    required_option("reviews", "the verdicts of moderators, as Parquet"),
    DESTINATION,
)
def train_abuse(spark: SparkSession, args: Namespace) -> None:
    """Train an abuse classifier on moderator reviews."""
    reviews = Source(args.reviews).read(spark, schemas.MESSAGE_REVIEWS)
    training.train_abuse_model(index_of(spark, args), reviews, args.destination)


@command(INDEX_OPTION, DESTINATION)
def train_scores(spark: SparkSession, args: Namespace) -> None:
    """Train a model to predict the index's sentiment scores from message text."""
    training.train_score_model(index_of(spark, args), args.destination)


@command(INDEX_OPTION, DESTINATION)
def segments(spark: SparkSession, args: Namespace) -> None:
    """Cluster chatters by their sentiment distribution."""
    training.segment_chatters(index_of(spark, args), args.destination)


@command(INDEX_OPTION, STOP_WORDS_OPTION, DESTINATION)
def topics(spark: SparkSession, args: Namespace) -> None:
    """Discover conversation topics and compute the sentiment of each."""
    training.discover_topics(
        index_of(spark, args), load_stop_words(spark, args), args.destination
    )

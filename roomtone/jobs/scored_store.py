"""Load scored messages into a store partitioned by day."""

from contextlib import AbstractContextManager, nullcontext

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when

from roomtone.functions.bands import SCORE, label
from roomtone.functions.times import utc_day, week_start
from roomtone.operators.lexicon import Lexicon
from roomtone.operators.merging import cached, upsert
from roomtone.operators.records import POSITION_COLUMNS, triage
from roomtone.operators.sentiment import with_score
from roomtone.session import run_concurrently
from roomtone.sources.scratch import write_and_read
from roomtone.sources.store import Table


def open_message_store(spark: SparkSession, path: str) -> Table:
    """Open the table of valid records with score and band, partitioned by UTC event date."""
    schema = (
        "log_partition bigint, log_offset bigint, username string, message string, ts timestamp, "
        "channel string, sentiment_score float, label string, day date"
    )
    return Table(spark, path, "day", schema)


def open_quarantine_store(spark: SparkSession, path: str) -> Table:
    """Open the table of invalid payloads and rejection reasons, partitioned by broker week."""
    schema = (
        "log_partition bigint, log_offset bigint, broker_ts timestamp, value binary, "
        "reason string, week date"
    )
    return Table(spark, path, "week", schema)


def load_entries(entries: DataFrame, store: Table) -> None:
    """Append already scored messages to a store partitioned by the day of ``ts``."""
    store.append(store.arrange(entries.withColumn("day", utc_day("ts"))))


def route_records(records: DataFrame, destination: str) -> DataFrame:
    """Write one record per log position to ``route=usable`` or ``route=dead`` in a new folder.

    Returns the dead letters.
    """
    route = when(isnull("reason"), "usable").otherwise("dead")
    routed = write_and_read(
        triage(records).withColumn("route", route), destination, "route"
    )
    return routed.filter(col("route") == "dead").drop("route")


def materialize_scored_records(
    records: DataFrame, lexicon: Lexicon
) -> AbstractContextManager[DataFrame]:
    """Return a context manager that caches one decoded, scored record per log position.

    Within the context, every `backfill` with the same records and lexicon reuses the cached rows
    instead of reading and scoring the topic again.
    """
    scored = with_score(triage(records), lexicon)
    return (
        cached(scored)
        if scored.storageLevel == StorageLevel.NONE
        else nullcontext(scored)
    )


def backfill(
    records: DataFrame, lexicon: Lexicon, store: Table, quarantine: Table
) -> None:
    """Overwrite only the day partitions for which ``records`` contains messages.

    ``records`` must therefore contain the full history of those days, including late arrivals.
    """
    with materialize_scored_records(records, lexicon) as scored:
        store.overwrite_partitions(store.arrange(_select_valid_messages(scored)))
        upsert(quarantine, _select_dead_letters(scored), POSITION_COLUMNS)


def upsert_records(
    records: DataFrame, lexicon: Lexicon, store: Table, quarantine: Table
) -> None:
    """Upsert a batch by log position, inserting new records and updating existing scores."""
    with cached(with_score(triage(records), lexicon)) as scored:
        # Materialize the cache first so the two writers do not both decode and score the batch.
        scored.select("reason").write.format("noop").mode("append").save()
        run_concurrently(
            store.spark,
            lambda: upsert(
                store, _select_valid_messages(scored), POSITION_COLUMNS, mutable=[SCORE]
            ),
            lambda: upsert(quarantine, _select_dead_letters(scored), POSITION_COLUMNS),
        )


def _select_valid_messages(scored: DataFrame) -> DataFrame:
    messages = scored.filter(isnull("reason"))
    return messages.select(
        *POSITION_COLUMNS, "username", "message", "ts", "channel", SCORE
    ).withColumns({"label": label(), "day": utc_day("ts")})


def _select_dead_letters(scored: DataFrame) -> DataFrame:
    dead_letters = scored.filter(isnotnull("reason")).select(
        *POSITION_COLUMNS, "broker_ts", "value", "reason"
    )
    return dead_letters.withColumn("week", week_start(utc_day("broker_ts")))

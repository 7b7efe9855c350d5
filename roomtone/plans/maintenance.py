"""Message store maintenance: deduplication, rescoring, rollups, compaction and retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length, zeroifnull

from roomtone.functions import bands
from roomtone.jobs import compaction, expiry, rescoring
from roomtone.jobs.repair import deduplicate_entries
from roomtone.jobs.rollup import DailyRollup
from roomtone.jobs.scored_store import load_entries
from roomtone.operators.lexicon import Lexicon
from roomtone.plans import sql
from roomtone.sources.replay import ReplayBatches
from roomtone.sources.scratch import new_scratch_path
from roomtone.sources.store import Table
from roomtone.sources.tables import read_index, read_table


def index_remove_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated index and return each retained entry's original occurrence count."""
    root = new_scratch_path(spark, "repair")
    deduplicated = Table(spark, f"{root}/repaired")
    deduplicate_entries(
        read_index(spark, data_dir), deduplicated, Table(spark, f"{root}/removed")
    )
    return deduplicated.read().select("entry_id", "copies")


INDEX_REMOVE_REPLAYS_SQL = """
SELECT min(entry_id) AS entry_id, count(*) AS copies
FROM indexed_messages WHERE ts IS NOT NULL GROUP BY ts, username, message, channel
UNION ALL SELECT entry_id, 1 FROM indexed_messages WHERE ts IS NULL
"""


def rescore_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the index into a store, rescore it with the lexicon, and compare old and new scores."""
    store = Table(spark, new_scratch_path(spark, "rescoring"), "day")
    load_entries(read_index(spark, data_dir), store)
    rescoring.rescore(store, Lexicon(read_table(spark, data_dir, "mood_words")))
    changes = rescoring.score_changes(store)
    return changes.select("entry_id", "old_score", "new_score", "label_changed")


RESCORE_INDEX_SQL = f"""
SELECT entry_id, old_score, sentiment_score AS new_score,
    {sql.label('old_score')} IS DISTINCT FROM {sql.label()} AS label_changed
FROM {sql.scored('(SELECT entry_id, message, sentiment_score AS old_score FROM indexed_messages)')}
"""


def daily_rollup_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily rollup incrementally, loading the last batch twice to simulate a retry."""
    entries = read_index(spark, data_dir)
    rollup = DailyRollup(spark, new_scratch_path(spark, "rollup"))
    batch_ends = ReplayBatches(entries, "indexed_at", at_least=3).ends()
    for batch_end in [*batch_ends, batch_ends[-1]]:
        rollup.load(entries, batch_end)
    return rollup.read()


DAILY_ROLLUP_MERGE_SQL = f"""
SELECT ts::DATE AS day, channel, count(*) AS messages, count(*) FILTER ({sql.SCORED}) AS scored,
    count(*) FILTER ({sql.TOXIC}) AS toxic, avg(sentiment_score) FILTER ({sql.SCORED}) AS mean_score
FROM {sql.INDEX} WHERE ts IS NOT NULL GROUP BY ALL
"""


def compact_message_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the index to a store in batches, compact it, and return daily row and file stats."""
    entries = read_index(spark, data_dir)
    store = Table(spark, new_scratch_path(spark, "compaction"), "day")
    for batch in ReplayBatches(entries, "indexed_at", at_least=3).parts():
        load_entries(batch, store)
    files_before = store.files()
    compaction.compact(Table(spark, store.path))

    def count_files_per_partition(files: DataFrame, output_col: str) -> DataFrame:
        return files.groupBy("partition").agg(count("*").alias(output_col))

    return (
        store.read()
        .groupBy("day")
        .agg(
            bands.message_count(),
            F.min("entry_id").alias("first_entry_id"),
            F.max("entry_id").alias("last_entry_id"),
            F.sum(zeroifnull(octet_length("message"))).alias("message_bytes"),
        )
        .withColumn("partition", store.partition_name())
        .join(count_files_per_partition(files_before, "files_before"), "partition")
        .join(count_files_per_partition(store.files(), "files_after"), "partition")
        .drop("partition")
    )


def expire_old_messages(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 3, 4)
) -> DataFrame:
    """Count retained and expired rows, running expiry after each batch and again at the end."""
    root = new_scratch_path(spark, "expiry")
    store = Table(spark, f"{root}/store", "day")
    archive = expiry.Archive(spark, f"{root}/archive")
    for batch in ReplayBatches(
        read_index(spark, data_dir), "indexed_at", at_least=3
    ).parts():
        load_entries(batch, store)
        expiry.expire(store, archive, cutoff)
    expiry.expire(store, archive, cutoff)
    return expiry.mood_history(store, archive)


EXPIRE_OLD_MESSAGES_SQL = f"""
WITH entries AS (
    SELECT coalesce(ts, {sql.utc('indexed_at')})::DATE AS day, channel, {sql.label()} AS label
    FROM {sql.INDEX})
SELECT *, count(*) FILTER (day >= DATE '2024-03-04') AS kept,
    count(*) FILTER (day < DATE '2024-03-04') AS expired
FROM entries GROUP BY ALL
"""

"""Expire old messages from the store while archiving daily sentiment counts per channel.

A run stages its counts in a hidden folder, removes the rows from the store in a single commit that
records the run ID, and then publishes the counts. The store is therefore the source of truth:
counts from uncommitted runs stay hidden, and the next run publishes any that were committed.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from roomtone.functions import bands
from roomtone.functions.times import utc_day
from roomtone.operators.merging import sum_by_key
from roomtone.sources.files import Folder
from roomtone.sources.store import NULL_PARTITION, StagedWrite, LoadId, Table

SENTIMENT_KEYS = ("day", "channel", "label")

_WRITER = "expiry"
_COUNTS_SCHEMA = "day date, channel string, label string, messages bigint"


def _retention_day(messages: DataFrame) -> Column:
    """Return the UTC day of a message's event time, falling back to its ingestion time."""
    return utc_day(
        coalesce(
            *(column for column in ("ts", "indexed_at") if column in messages.columns)
        )
    )


def _count_by_sentiment(messages: DataFrame) -> DataFrame:
    keys = (
        _retention_day(messages).alias("day"),
        "channel",
        bands.label().alias("label"),
    )
    return messages.groupBy(*keys).agg(bands.message_count())


class Archive:
    """Expired message counts for one store, as plain Parquet without usernames or message text."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._folder.make("_pending")

    def read(self) -> DataFrame:
        """Return the number of expired ``messages`` per day, channel and sentiment band."""
        run_counts = self._spark.read.schema(_COUNTS_SCHEMA).parquet(self._folder.path)
        return sum_by_key(run_counts.drop("run"), *SENTIMENT_KEYS)

    def prepare(self, counts: DataFrame, last_run_id: int) -> int:
        """Stage counts under a new run ID, hidden from readers, and return that ID."""
        run_id = max([last_run_id, *map(int, self._folder.children("_pending"))]) + 1
        counts.write.parquet(f"{self._folder.path}/_pending/{run_id}")
        return run_id

    def publish(self, run_id: int) -> None:
        """Publish a run's staged counts, unless they are already published."""
        if self._folder.exists(f"run={run_id}"):
            return
        if not self._folder.exists(f"_pending/{run_id}"):
            raise RuntimeError(f"{self._folder.path} is not the archive of this store")
        self._folder.rename(f"_pending/{run_id}", f"run={run_id}")


def expire(store: Table, archive: Archive, cutoff: date) -> None:
    """Remove messages dated before ``cutoff`` from the store and archive their counts.

    Expired partitions are counted and dropped whole, and later ones are not read. Only messages
    without a timestamp are rewritten, and only if some have expired. The job is idempotent.

    Dropped folders are physically deleted only if ``store`` itself wrote them in this process. The
    rest stay on disk, message text included, until an operator clears `Table.unused_paths`.
    """
    if store.partition_by != "day":
        raise ValueError(f"the table at {store.path} is not split by day")
    undated_folders = store.folders({NULL_PARTITION})
    days = store.partitions() - {NULL_PARTITION}
    folders = store.folders({day for day in days if date.fromisoformat(day) < cutoff})
    if last_run_id := store.progress(_WRITER) or 0:
        archive.publish(last_run_id)

    is_expired = _retention_day(store.read([])) < lit(cutoff)
    folders_to_rewrite = (
        []
        if store.read(undated_folders).filter(is_expired).isEmpty()
        else undated_folders
    )
    if folders := folders + folders_to_rewrite:
        run_id = archive.prepare(
            _count_by_sentiment(store.read(folders).filter(is_expired)), last_run_id
        )
        retained = store.read(folders_to_rewrite).filter(~is_expired)
        staged = (
            store.write_draft(store.arrange(retained))
            if folders_to_rewrite
            else StagedWrite([], retained.schema)
        )
        store.commit(staged, folders, LoadId(_WRITER, run_id))
        archive.publish(run_id)
        store.erase_own(folders)


def mood_history(store: Table, archive: Archive) -> DataFrame:
    """Return ``kept`` and ``expired`` message counts per day, channel and sentiment band."""
    retained_counts = _count_by_sentiment(store.read()).selectExpr(
        *SENTIMENT_KEYS, "messages AS kept", "0L AS expired"
    )
    return sum_by_key(
        retained_counts.union(
            archive.read().select(*SENTIMENT_KEYS, lit(0), "messages")
        ),
        *SENTIMENT_KEYS,
    )

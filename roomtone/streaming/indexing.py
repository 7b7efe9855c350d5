"""Stream records from the topic into the reporting index and the search index."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    isnull,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from roomtone.functions.bands import SCORE
from roomtone.functions.times import utc_day
from roomtone.functions.wire import PAYLOAD_FIELDS
from roomtone.jobs.search_index import SearchIndex
from roomtone.operators.filters import filter_not_null
from roomtone.operators.lexicon import Lexicon
from roomtone.operators.merging import cached
from roomtone.operators.plugins import Scorer
from roomtone.operators.ranges import constant_array
from roomtone.operators.records import with_payload, with_event_time
from roomtone.sources.endpoints import Sink
from roomtone.sources.files import Folder
from roomtone.sources.store import LoadId
from roomtone.streaming.job import Schedule, StreamJob
from roomtone.streaming.scoring import with_message_score

# The bits of ``monotonically_increasing_id`` that hold the row index within a partition.
_ROW_INDEX_MASK = 2**33 - 1


def start_indexing(
    records: DataFrame, scorer: Lexicon | Scorer, path: str, schedule: Schedule
) -> StreamJob:
    """Score every record and append it to a plain Parquet index partitioned by day.

    Entries get consecutive ids from 0, so identical records get distinct ids even on a topic
    without offsets. Each batch is written atomically and exactly once, so ``entry_id`` and
    ``indexed_at`` never change. An index written under another checkpoint is rejected.
    """
    folder = Folder(records.sparkSession, path)
    index = Sink.by_day(path)
    folder.make("_ids")

    def append_batch(batch_df: DataFrame, load: LoadId) -> None:
        *partition_offsets, row_count = accumulate(_rows_per_task(batch_df), initial=0)
        partition_offset = constant_array(partition_offsets, "bigint")[
            spark_partition_id()
        ]
        row_index = partition_offset + monotonically_increasing_id().bitwiseAND(
            _ROW_INDEX_MASK
        )
        numbered = batch_df.withColumn(
            "entry_id", row_index + _reserve_ids(folder, load, row_count)
        )
        entries = with_message_score(
            with_event_time(with_payload(numbered)), scorer
        ).select(
            *("entry_id", "username", "message", "ts", "channel", SCORE),
            current_timestamp().alias("indexed_at"),
            utc_day("ts").alias("day"),
        )
        index.append(entries.hint("rebalance", "day"), load)

    return StreamJob(schedule).for_each_batch(
        "index", records.select("value"), append_batch
    )


def _rows_per_task(df: DataFrame) -> list[int]:
    counts = dict(
        df.select(spark_partition_id().alias("n")).groupBy("n").count().collect()
    )
    return [
        counts.get(partition_id, 0)
        for partition_id in range(max(counts, default=0) + 1)
    ]


def _reserve_ids(index: Folder, load: LoadId, count: int) -> int:
    """Reserve ``count`` ids for this batch and return the first. Idempotent across retries."""
    first_id = (
        int(index.read_text(f"_ids/{load.number - 1}/next").split()[0])
        if load.number
        else 0
    )
    if not index.claim(
        f"_ids/{load.number}", "next", f"{first_id + count} {load.writer}"
    ):
        raise RuntimeError(
            f"{index.path} was filled under another checkpoint; use a new index"
        )
    return first_id


def start_search_delivery(
    records: DataFrame,
    scorer: Lexicon | Scorer,
    index: SearchIndex,
    rejects: Sink,
    schedule: Schedule,
) -> StreamJob:
    """Send each relayed post to a search index, as a document with its ``msg_id`` and its score.

    Documents are upserted by id, so neither a redelivered post nor a lost checkpoint creates
    duplicates. Records without an id go to ``rejects`` unchanged. The job does not start if the
    index's id column is missing from the documents.
    """
    document_fields = ["msg_id", *PAYLOAD_FIELDS, SCORE]
    index.require_id(document_fields)
    posts = with_payload(records, msg_id="string")
    posts = posts.withColumn("msg_id", col("msg_id").try_cast("bigint"))
    if index.id_column == SCORE:
        # Deduplication needs the id, so the score must be computed first.
        posts = with_message_score(posts, scorer)
    missing_id = isnull(index.id_column)
    # Only rejected records need the raw input columns.
    posts = posts.withColumns(
        {name: when(missing_id, col(name)) for name in records.columns}
    )

    def deliver_batch(batch_df: DataFrame, load: LoadId) -> None:
        # Give each rejected record a unique key so that deduplication does not drop it.
        keyed = batch_df.withColumn(
            "_reject", when(missing_id, monotonically_increasing_id())
        )
        with cached(keyed.dropDuplicates([index.id_column, "_reject"])) as deduplicated:
            scored = with_message_score(
                filter_not_null(deduplicated, index.id_column), scorer
            )
            index.put(scored.select(*document_fields), load, unique_ids=True)
            rejected = deduplicated.filter(missing_id).select(*records.columns)
            if not rejected.isEmpty():
                rejects.append(rejected.hint("rebalance"), load)

    return StreamJob(schedule).for_each_batch("deliver", posts, deliver_batch)

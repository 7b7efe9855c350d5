"""Rescore stored messages with the current lexicon."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from roomtone.functions import bands
from roomtone.functions.bands import SCORE
from roomtone.operators.lexicon import Lexicon
from roomtone.operators.sentiment import with_score
from roomtone.sources.store import Table


def rescore(store: Table, lexicon: Lexicon, partitions_per_commit: int = 31) -> int:
    """Rescore stored messages with ``lexicon`` and return the number of partitions rewritten.

    Each row keeps its initial score in ``original_score`` and records the lexicon's fingerprint in
    ``scored_with``. Partitions with no outdated rows are skipped, so an interrupted run resumes
    where it stopped and a rerun writes nothing.
    """
    fingerprint = lexicon.fingerprint()
    is_outdated = ~col("scored_with").eqNullSafe(fingerprint)
    outdated_partitions = sorted(
        store.partitions_of(_fill_score_history(store.read()).filter(is_outdated))
    )

    for start in range(0, len(outdated_partitions), partitions_per_commit):
        folders = store.folders(
            outdated_partitions[start : start + partitions_per_commit]
        )
        entries = _fill_score_history(store.read(folders)).withColumn(
            "scored_with", lit(fingerprint)
        )
        rescored = with_score(entries, lexicon)
        if "label" in rescored.columns:
            rescored = rescored.withColumn("label", bands.label())
        store.replace(folders, rescored)
    return len(outdated_partitions)


def score_changes(store: Table) -> DataFrame:
    """Return the stored rows with ``old_score``, ``new_score`` and a ``label_changed`` flag."""
    label_changed = ~bands.label("original_score").eqNullSafe(bands.label())
    return _fill_score_history(store.read()).withColumns(
        {
            "old_score": col("original_score"),
            "new_score": col(SCORE),
            "label_changed": label_changed,
        }
    )


def _fill_score_history(entries: DataFrame) -> DataFrame:
    """Fill in ``original_score`` and ``scored_with`` for rows that were never rescored."""
    if "scored_with" not in entries.columns:
        return entries.withColumns(
            {"original_score": col(SCORE), "scored_with": lit(None).cast("string")}
        )
    original_score = when(isnull("scored_with"), col(SCORE)).otherwise(
        col("original_score")
    )
    return entries.withColumn("original_score", original_score)

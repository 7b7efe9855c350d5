"""Publish a new version of the word list."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roomtone.operators.word_edits import VALID, apply_edits, validate_edits
from roomtone.session import run_concurrently
from roomtone.sources.files import Folder, new_staging_name


def publish_word_list(words: DataFrame, edits: DataFrame, destination: str) -> str:
    """Write the edited list as the next ``version-<n>`` under ``destination``; return its path.

    A version contains ``words``, the ``previous`` list and ``rejected`` edits with their status.
    It is published only when fully written and free of duplicate words. Older versions are kept.
    """
    spark = words.sparkSession
    folder = Folder(spark, destination)
    staging_name = new_staging_name()
    staging_path = f"{folder.path}/{staging_name}"
    edited = apply_edits(words, edits)
    rejected = validate_edits(edits).filter(col("status") != VALID)
    run_concurrently(
        spark,
        lambda: edited.write.parquet(f"{staging_path}/words"),
        lambda: words.write.parquet(f"{staging_path}/previous"),
        lambda: rejected.write.parquet(f"{staging_path}/rejected"),
    )

    word_counts = (
        spark.read.schema(edited.schema)
        .parquet(f"{staging_path}/words")
        .groupBy("word")
        .count()
    )
    if duplicate := word_counts.filter(col("count") > 1).first():
        raise ValueError(f"the word {duplicate.word!r} has more than one entry")

    versions = [name for name in folder.children() if name.startswith("version-")]
    version_number = (
        max((int(name.removeprefix("version-")) for name in versions), default=0) + 1
    )
    folder.rename(staging_name, version := f"version-{version_number:06d}")
    return f"{folder.path}/{version}"

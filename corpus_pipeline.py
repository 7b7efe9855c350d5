"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` applied to the full output of the previous
stage. All but the last preserve the ``documents`` schema. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from roomtone.llm.columns import temp_column_name
from roomtone.llm.decontamination import drop_contaminated
from roomtone.llm.language import fit_languages, filter_by_language_score
from roomtone.llm.packing import place_pieces
from roomtone.llm.queries import (
    SEQUENCE_TOKENS,
    read_corpus_table,
    build_training_pieces,
)
from roomtone.llm.randomness import fit_randomness_model, generate_labelled_samples
from roomtone.llm.secret_scan import mask_secrets
from roomtone.llm.simhash import drop_near_duplicates
from roomtone.sources.scratch import Scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, empty or not confidently in a labelled language.

    The filter ignores a document's own label, which may be null. If no document has a label,
    all rows are dropped.
    """
    return filter_by_language_score(docs, fit_languages(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ``doc_id`` per group."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents sharing a word 10-gram with a benchmark item. Those with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and update ``n_chars`` where the length changes. Null texts pass through."""
    original_length_col = temp_column_name()
    length = F.length("text")
    masked_df = mask_secrets(
        docs.withColumn(original_length_col, length),
        fit_randomness_model(generate_labelled_samples(docs)),
    )
    n_chars = when(length != col(original_length_col), length).otherwise(col("n_chars"))
    return masked_df.withColumn("n_chars", n_chars).drop(original_length_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids``, ``sequence_id`` and ``offset``."""
    return place_pieces(build_training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_credentials),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (last_name, last_stage) = STAGES
    with Scratch(spark, "stages") as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return Scratch(spark, last_name).save(last_stage(spark, docs, sf_dir))

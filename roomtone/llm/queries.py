"""Queries that run the corpus operators with production settings on a directory of tables.

Each query takes ``(spark, data_dir)``, runs one operator over a full table, and reduces large
outputs (token ids, retained text, span lists) to checksums that are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from roomtone.llm.columns import to_utf8_bytes
from roomtone.llm.decontamination import find_contamination
from roomtone.llm.language import fit_languages, identify_languages
from roomtone.llm.neighbours import SearchConfig, nearest_neighbours
from roomtone.llm.packing import place_pieces, tokenize_into_pieces
from roomtone.llm.page_diff import extract_main_text
from roomtone.llm.randomness import fit_randomness_model, generate_labelled_samples
from roomtone.llm.sharding import assign_shards
from roomtone.llm.simhash import find_near_duplicate_groups
from roomtone.llm.substring_dedup import remove_duplicate_substrings
from roomtone.llm.tokens import Encoder, tokenizer_path

SEQUENCE_TOKENS = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
NUM_SHARDS = 8


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize and split documents using the production tokenizer and sequence length."""
    encoder = Encoder(docs.sparkSession, tokenizer_path(TOKENIZER_FILE))
    return tokenize_into_pieces(docs, encoder, EOS_TOKEN_ID, SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece in 4,096-token training sequences."""
    pieces = build_training_pieces(read_corpus_table(spark, data_dir, "documents"))
    checksum = crc32("ids").alias("ids_crc32")
    checksummed = pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    return place_pieces(checksummed, SEQUENCE_TOKENS)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's word 10-gram overlap with the benchmark and the items matched."""
    docs = read_corpus_table(spark, data_dir, "documents")
    contamination = find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    items_csv = array_join(sort_array(col("items").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(items_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT 'doc' AS side, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS MATERIALIZED (
    SELECT side, id, row_number() OVER () AS n, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE side = 'item' AND len(words) > 0
), windows AS MATERIALIZED (
    SELECT side, id, n, width, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([array_to_string(words[i:i + width - 1], ' ')
            FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM split, widths WHERE side = 'doc' OR width = least(len(words), 10)
), hits AS (
    SELECT doc.n, item.id::VARCHAR AS item, unnest(range(doc.place, doc.place + doc.width)) AS word
    FROM windows doc JOIN windows item USING (passage) WHERE doc.side = 'doc' AND item.side = 'item'
), totals AS (
    SELECT n, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM hits GROUP BY n
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (n) WHERE side = 'doc'
"""


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 20 == 0), SearchConfig(k=20)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its cluster's first document (edges: Hamming <= 2)."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing duplicate substrings of at least 400 bytes."""
    deduped = remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents"), window=400
    )
    num_bytes = F.length(to_utf8_bytes()).cast("bigint")
    return deduped.select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page with boilerplate removed."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    length = F.length("text").cast("bigint").alias("n_chars")
    return texts.select("page_id", "url", "text", length, "partner_id", "shared_lines")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of eight shards of nearly equal byte size."""
    sharded = assign_shards(read_corpus_table(spark, data_dir, "documents"), NUM_SHARDS)
    return sharded.select(
        "doc_id",
        "size",
        crc32(to_utf8_bytes()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    fold = crc32(col("doc_id").cast("string")) % 5
    predicted = identify_languages(docs, fit_languages(docs.filter(fold != 0)))
    return predicted.select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "lang_pred", "score"
    )

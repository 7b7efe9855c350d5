"""Synthetic documents for testing the corpus operators."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df, to_tuples

# Names that the operators use for output and intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = """key start length ids rank piece lot count fingerprint component_id n_words items spans
    kept copies anchor size shard slot range score lang_pred draw share secrets seed n_tokens
    token_tree a.b""".split()

_SYLLABLES = "an be ci do é fu ga hi jo ka lu mi ñe op qu ra ßi tu vo wa".split()


def prose(seed: int, n_words: int) -> str:
    """Generate a text of random words. Texts from different seeds share no passage."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


LONG_TEXT = prose(999, 30_000)

# Nulls, empty and very long texts, a duplicate row, a duplicate id, and unusual characters.
EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (None, prose(901, 90)),
    (None, None),
    (9004, prose(902, 90)),
    (9004, prose(902, 90)),
    (9005, prose(903, 20)),
    (9005, prose(904, 20)),
    (9006, LONG_TEXT),
    (
        -9007,
        "İSTANBUL  ΣΊΣΥΦΟΣ\xa0 e\u0301 \u0301x\x1c y\x00z 😀 漢字。\r\n\r\n it's <|endoftext|> ",
    ),
    (9008, "a" * 3000),
    (9009, "la " * 700),
]


def documents(spark: SparkSession, data: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of ids and texts, with `CONFLICTING_COLUMNS` added."""
    docs = make_df(spark, data, "doc_id bigint, text string").repartition(3)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def sample_table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples."""
    return to_tuples(
        pq.read_table(Path(data_dir, f"{name}.parquet"), columns=list(columns))
    )

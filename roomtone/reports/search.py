"""Full-text message search with BM25 ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    count_if,
    desc,
    log,
    lower,
    size,
    struct,
    when,
)

from roomtone.functions.text import tokens
from roomtone.operators.filters import filter_not_null
from roomtone.operators.ranking import top

# Standard BM25 parameters: term frequency saturation (k1) and length normalization (b).
_BM25_K1 = 1.2
_BM25_B = 0.75


def best_matches(messages: DataFrame, terms: Sequence[str], k: int = 100) -> DataFrame:
    """Return the top ``k`` messages matching any of ``terms``, ranked by BM25 ``relevance``.

    Terms match whole tokens, case-insensitively. Rare terms and short messages score highest, with
    length measured in characters (Robertson and Zaragoza, "The probabilistic relevance framework",
    2009). Ties are broken by the input columns. One scan computes the corpus statistics and a
    second ranks the matches.
    """
    if not terms:
        raise ValueError("a search needs at least one term")
    term_freqs = [_uses(term) for term in dict.fromkeys(map(str.lower, terms))]
    texts = filter_not_null(messages, "message")
    length = F.length("message")

    idfs = [log((count("*") + 1) / (count_if(tf > 0) + 0.5)) for tf in term_freqs]
    corpus_stats = texts.agg(
        struct(avg(length).alias("length"), array(*idfs).alias("rarities"))
    ).scalar()
    length_norm = _BM25_K1 * (1 - _BM25_B + _BM25_B * length / corpus_stats["length"])

    def score_term(term_index: int) -> Column:
        tf = col("_uses")[term_index]
        return (
            corpus_stats["rarities"][term_index]
            * tf
            * (_BM25_K1 + 1)
            / (tf + length_norm)
        )

    matches = texts.withColumn("_uses", array(*term_freqs)).filter(
        array_max("_uses") > 0
    )
    scored = matches.withColumn(
        "relevance", sum(map(score_term, range(len(term_freqs))))
    ).drop("_uses")
    return top(scored, k, desc("relevance"), *messages.columns)


def _uses(term: str) -> Column:
    """Count a message's tokens equal to ``term``, tokenizing only after a substring match."""
    matching_tokens = F.filter(tokens("message"), lambda token: token == term)
    return when(lower("message").contains(term), size(matching_tokens)).otherwise(0)

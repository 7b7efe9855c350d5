"""Reports that evaluate scores against moderator verdicts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
    xxhash64,
)

from roomtone.functions import bands
from roomtone.operators.filters import filter_not_null
from roomtone.operators.joins import adaptive_skew_join
from roomtone.operators.ranking import top_per_group
from roomtone.operators.running import running_totals


def _vote_margin() -> Column:
    return count_if(col("toxic") == 1) - count_if(col("toxic") == 0)


def majority_verdicts(reviews: DataFrame) -> DataFrame:
    """Set ``abusive`` for each reviewed entry by majority vote; null for a tie or no votes."""
    margin = _vote_margin()
    return reviews.groupBy("entry_id").agg(
        when(margin != 0, margin > 0).alias("abusive")
    )


def review_agreement(entries: DataFrame, reviews: DataFrame) -> DataFrame:
    """Summarize the majority verdicts on reviewed entries by band."""
    is_abusive = col("abusive")
    return (
        entries.join(majority_verdicts(reviews), "entry_id")
        .groupBy(bands.label().alias("label"))
        .agg(
            count_if(is_abusive).alias("abusive"),
            count_if(~is_abusive).alias("fine"),
            count_if(is_abusive.isNull()).alias("undecided"),
            try_divide(count_if(is_abusive), count(is_abusive)).alias("abusive_share"),
        )
    )


def moderator_agreement(reviews: DataFrame) -> DataFrame:
    """Compute each named moderator's abusive verdict rate and agreement with other reviewers.

    ``compared`` counts the ``judged`` entries on which the remaining votes have a majority.
    Subtracting the moderator's votes from the entry's total avoids a pairwise self-join.
    """
    votes = reviews.groupBy("entry_id", col("reviewer").alias("moderator")).agg(
        _vote_margin().alias("own")
    )
    totals = reviews.groupBy("entry_id").agg(_vote_margin().alias("total"))
    own_margin = col("own")
    peer_margin = col("total") - col("own")
    agrees = when(peer_margin != 0, (own_margin > 0) == (peer_margin > 0))
    return (
        adaptive_skew_join(
            filter_not_null(votes, "moderator").filter(own_margin != 0),
            totals,
            ["entry_id"],
        )
        .groupBy("moderator")
        .agg(
            count("*").alias("judged"),
            (count_if(own_margin > 0) / count("*")).alias("abusive_share"),
            count(agrees).alias("compared"),
            try_divide(count_if(agrees), count(agrees)).alias("agreement"),
        )
    )


def threshold_curve(entries: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the precision and recall of flagging entries at or below each observed score."""
    per_score = (
        entries.filter(bands.is_scored())
        .join(filter_not_null(majority_verdicts(reviews), "abusive"), "entry_id")
        .groupBy(bands.normalize_negative_zero().alias("threshold"))
        .agg(count("*").alias("judged"), count_if("abusive").alias("abusive"))
    )
    cumulative = running_totals(
        per_score, ["judged", "abusive"], "threshold", bands.score_bucket("threshold")
    )
    flagged = col("cumulative_judged")
    true_positives = col("cumulative_abusive")
    return cumulative.select(
        "threshold",
        flagged.alias("flagged"),
        true_positives.alias("caught"),
        (true_positives / flagged).alias("precision"),
        try_divide(true_positives, "total_abusive").alias("recall"),
    )


def review_sample(
    entries: DataFrame, reviews: DataFrame, per_label: int = 100, seed: int = 0
) -> DataFrame:
    """Return a deterministic stratified sample of up to ``per_label`` unreviewed messages per band.

    Entries with the lowest hash of seed and ID are selected, so the sample is independent of row
    order. Message text is joined in after sampling to keep it out of the shuffle.
    """
    candidates = (
        filter_not_null(entries, "message")
        .filter(bands.is_scored())
        .select("entry_id", bands.label().alias("label"))
        .join(reviews.select("entry_id").distinct(), "entry_id", "left_anti")
    )
    sample_hash = xxhash64(lit(seed), "entry_id")
    sampled = top_per_group(candidates, ["label"], per_label, sample_hash, "entry_id")
    texts = entries.select("entry_id", "message")
    return broadcast(sampled).join(texts, "entry_id").drop("rank")

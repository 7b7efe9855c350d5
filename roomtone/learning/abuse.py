"""Abuse classifier trained on moderator verdicts, covering slang missing from word lists."""

from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    isnotnull,
    shiftright,
    try_divide,
    zeroifnull,
)

from roomtone.learning.text_model import TextModel, split
from roomtone.operators.filters import filter_not_null
from roomtone.operators.running import running_totals
from roomtone.reports.moderation import majority_verdicts
from roomtone.sources.scratch import Scratch

# Number of probability bins used to compute AUC for the quality report.
_RANK_STEPS = 2**20


class AbuseModel(TextModel):
    """Logistic regression that predicts the moderator verdict from a message's tokens."""

    @classmethod
    def train(cls, examples: DataFrame, iterations: int = 20) -> Self:
        """Train on ``message`` and ``abusive`` columns, e.g. from `build_training_examples`."""
        labelled = examples.select(
            "message", col("abusive").cast("double").alias("label")
        )
        estimator = LogisticRegression(
            maxIter=iterations, rawPredictionCol="_margins", probabilityCol="_chances"
        )
        with Scratch(examples.sparkSession, "examples") as scratch:
            return cls._fit(estimator, scratch.save(labelled), [0.0, 1.0])

    def rate(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` that each ``message`` is abusive. Supports streaming input."""
        return self._apply(df, "probability", vector_to_array("_chances")[1])


def build_training_examples(entries: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return ``message`` and ``abusive`` for the ``train`` split of `with_verdicts`.

    Verdicts are filtered before an inner join so Spark can drop all other entries early.
    """
    train_verdicts = majority_verdicts(reviews).filter(
        split(isnotnull("abusive"), "unlabelled") == "train"
    )
    return (
        filter_not_null(entries, "message")
        .join(train_verdicts, "entry_id")
        .select("message", "abusive")
    )


def with_verdicts(entries: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return entries with a non-null message, adding ``split`` and the ``abusive`` label."""
    joined = filter_not_null(entries, "message").join(
        majority_verdicts(reviews), "entry_id", "left"
    )
    return joined.withColumn("split", split(isnotnull("abusive"), "unlabelled"))


def quality(predictions: DataFrame) -> DataFrame:
    """Return one row of ``test`` split metrics: entry count, ROC AUC and Brier score."""
    error = col("probability") - col("abusive").cast("double")
    bins = (
        predictions.filter(col("split") == "test")
        .groupBy(floor(col("probability") * _RANK_STEPS).alias("step"))
        .agg(
            count_if("abusive").alias("abusive"),
            count_if(~col("abusive")).alias("fine"),
            F.sum(error * error).alias("squared_error"),
        )
    )
    # AUC is the fraction of (abusive, non-abusive) pairs that are ranked correctly.
    concordant_pairs = F.sum(
        col("abusive") * (col("cumulative_fine") - col("fine") / 2)
    )
    entry_count = F.sum("abusive") + F.sum("fine")
    return running_totals(bins, ["fine"], "step", shiftright("step", 12)).agg(
        zeroifnull(entry_count).alias("entries"),
        try_divide(
            concordant_pairs, F.sum("abusive").cast("double") * F.sum("fine")
        ).alias("auc"),
        try_divide(F.sum("squared_error"), entry_count).alias("brier_score"),
    )

"""Approximate an external scorer so the entries it missed can be scored without it."""

from typing import Self

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    greatest,
    least,
    lit,
    var_pop,
    when,
)

from roomtone.functions import bands
from roomtone.functions.bands import SCORE
from roomtone.learning.text_model import TextModel, split
from roomtone.operators.filters import filter_not_null


class ScoreModel(TextModel):
    """Ridge regression that predicts a message's score from its tokens."""

    @classmethod
    def train(cls, entries: DataFrame, iterations: int = 15) -> Self:
        """Train on the messages and scores in the ``train`` split of `with_split`."""
        examples = entries.filter(col("split") == "train").select(
            "message", col(SCORE).cast("double").alias("label")
        )
        estimator = LinearRegression(maxIter=iterations, solver="l-bfgs")
        return cls._fit(estimator, examples, [-1.0, 1.0])

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted_score`` in [-1, 1] for each ``message``. Supports streaming input."""
        clipped_score = greatest(lit(-1.0), least(lit(1.0), "_prediction"))
        return self._apply(df, "predicted_score", clipped_score)


def with_split(entries: DataFrame) -> DataFrame:
    """Return entries with a non-null message, along with their score and ``split``."""
    return filter_not_null(entries, "message").select(
        "entry_id",
        "message",
        split(bands.is_scored(), "unscored").alias("split"),
        SCORE,
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Return one row of ``test`` split metrics: entry count, model MSE and baseline MSE.

    The baseline always predicts the mean training score.
    """
    score = col(SCORE).cast("double")
    is_test = col("split") == "test"
    test_score = when(is_test, score)
    bias = avg(test_score) - avg(when(col("split") == "train", score))
    return predictions.agg(
        count_if(is_test).alias("entries"),
        avg((test_score - col("predicted_score")) ** 2).alias("squared_error"),
        (var_pop(test_score) + bias**2).alias("baseline_squared_error"),
    )

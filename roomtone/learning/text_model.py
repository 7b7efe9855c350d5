"""Base class and helpers shared by models trained on message text."""

from collections.abc import Sequence
from typing import Self

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, isnotnull, lit, when

from roomtone.functions.text import tokens

# Tokens are hashed into this many features, which caps the model size at a few MB.
NUM_FEATURES = 2**18

_TEST_SPLIT_MODULUS = 5


def split(has_label: Column, default: str) -> Column:
    """Assign labelled rows to ``test`` (every fifth ID) or ``train``; others get ``default``."""
    is_test = col("entry_id") % _TEST_SPLIT_MODULUS == 0
    return when(has_label, when(is_test, "test").otherwise("train")).otherwise(default)


class TextModel:
    """A Spark ML pipeline that feeds the set of tokens in ``message`` to a linear model."""

    def __init__(self, pipeline: PipelineModel):
        self._pipeline = pipeline

    @classmethod
    def load(cls, path: str) -> Self:
        """Load the model saved at ``path``."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to a new folder."""
        self._pipeline.save(path)

    @classmethod
    def _fit(
        cls, estimator: Estimator, examples: DataFrame, label_bounds: Sequence[float]
    ) -> Self:
        """Fit on ``message`` and ``label``, with an L2 penalty weighted as one example.

        Adds a synthetic example for each of ``label_bounds``, using a token that no text contains,
        so the fit is well defined even when the real examples are identical or absent.
        """
        synthetic_examples = examples.sparkSession.range(1, numPartitions=1).select(
            lit([""]).alias("_tokens"), explode(lit(list(label_bounds))).alias("label")
        )
        hashing_tf = HashingTF(
            numFeatures=NUM_FEATURES,
            binary=True,
            inputCol="_tokens",
            outputCol="_features",
        )
        estimator.setParams(
            featuresCol="_features",
            predictionCol="_prediction",
            regParam=1 / (examples.count() + len(label_bounds)),
            standardization=False,
        )
        training = (
            _with_tokens(examples).drop("message").unionByName(synthetic_examples)
        )
        return cls(Pipeline(stages=[hashing_tf, estimator]).fit(training))

    def _apply(
        self, df: DataFrame, output_column: str, output_expr: Column
    ) -> DataFrame:
        """Run the model and add ``output_expr`` as ``output_column``; null for a null message."""
        predictions = self._pipeline.transform(_with_tokens(df))
        return predictions.select(
            *df.columns, when(isnotnull("message"), output_expr).alias(output_column)
        )


def _with_tokens(df: DataFrame) -> DataFrame:
    return df.withColumn("_tokens", tokens(coalesce("message", lit(""))))

"""Pluggable message scoring with any Python function that maps text to a number."""

import importlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from roomtone.session import register_module_by_value

register_module_by_value(__name__)

Scorer = Callable[[str], float]

_RESULT_TYPE = pa.struct([("sentiment_score", pa.float32()), ("status", pa.string())])


def with_plugin_score(df: DataFrame, scorer: Scorer) -> DataFrame:
    """Add ``sentiment_score`` and ``status`` by calling ``scorer`` on each ``message``.

    The status is ``no_message`` for a null message (the scorer is not called), ``failed`` if the
    scorer raises an exception or returns a non-numeric value, and ``ok`` otherwise.
    """

    @arrow_udf("sentiment_score float, status string")
    def score(messages: pa.Array) -> pa.Array:
        return pa.array(
            [_try_score(scorer, text) for text in messages.to_pylist()], _RESULT_TYPE
        )

    result_cols = {field.name: col("_outcome")[field.name] for field in _RESULT_TYPE}
    return (
        df.withColumn("_outcome", score("message"))
        .withColumns(result_cols)
        .drop("_outcome")
    )


def _try_score(scorer: Scorer, message: str | None) -> tuple[float | None, str]:
    if message is None:
        return None, "no_message"
    try:
        return float(scorer(message)), "ok"
    except Exception:
        return None, "failed"


def emoticon_balance(message: str) -> float:
    """Score a message as (smiles - frowns) / (smiles + frowns). Raise ValueError if it is empty."""
    if not message:
        raise ValueError("an empty message has no mood")
    smiles = message.count(":)") + message.count(":D")
    frowns = message.count(":(")
    return (smiles - frowns) / (smiles + frowns) if smiles + frowns else 0.0


class TextBlobScorer:
    """A polarity scorer that requires the optional ``textblob`` package on every worker.

    The analyzer is reinitialized whenever the scorer is unpickled. A worker without the package
    therefore fails its task, instead of marking every message as ``failed``.
    """

    def __init__(self):
        self._analyser = importlib.import_module(
            "textblob.sentiments"
        ).PatternAnalyzer()

    def __reduce__(self):
        return TextBlobScorer, ()

    def __call__(self, message: str) -> float:
        return self._analyser.analyze(message).polarity

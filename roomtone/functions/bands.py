"""The five sentiment bands of ``sentiment_score`` and their aggregate expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log2,
    signum,
    try_divide,
    when,
)

SCORE = "sentiment_score"

# Band labels from most negative to most positive, and the two non-zero thresholds between them.
LABELS = ("toxic", "not nice", "neutral", "somewhat nice", "nice")
TOXIC_THRESHOLD = -0.5
NICE_THRESHOLD = 0.5

BAND_COLUMNS = tuple(band.replace(" ", "_") for band in LABELS)


def is_scored(score_col: str = SCORE) -> Column:
    """Return whether the score is in [-1, 1]; false for NaN."""
    return col(score_col).between(-1.0, 1.0)


def is_toxic(score_col: str = SCORE) -> Column:
    """Return whether the score is in [-1, -0.5)."""
    return (col(score_col) >= -1.0) & (col(score_col) < TOXIC_THRESHOLD)


def _band_conditions(score_col: str) -> list[Column]:
    score = col(score_col)
    return [
        is_toxic(score_col),
        (score >= TOXIC_THRESHOLD) & (score < 0),
        score == 0,
        (score > 0) & (score < NICE_THRESHOLD),
        score.between(NICE_THRESHOLD, 1.0),
    ]


def label(score_col: str = SCORE) -> Column:
    """Return the score's band label, or null if the score is null, NaN or outside [-1, 1]."""
    return coalesce(*map(when, _band_conditions(score_col), LABELS))


def normalize_negative_zero(score_col: str = SCORE) -> Column:
    """Return the score with -0.0 normalized to 0.0."""
    return col(score_col) + lit(0).cast("float")


def score_bucket(score_col: str = SCORE) -> Column:
    """Map the score to an order-preserving bucket of fewer than a million distinct floats.

    Floats are densest near zero, so buckets are logarithmic (eight per power of two) rather than
    equal-width.
    """
    magnitude_bucket = ceil(8 * (log2(F.abs(score_col)) + 150))
    return coalesce(signum(score_col).cast("int") * magnitude_bucket, lit(0))


def message_count() -> Column:
    """Count all rows in the group as ``messages``."""
    return count("*").alias("messages")


def scored_count() -> Column:
    """Count rows with a valid score as ``scored``."""
    return count_if(is_scored()).alias("scored")


def toxic_count() -> Column:
    """Count rows in the toxic band as ``toxic``."""
    return count_if(is_toxic()).alias("toxic")


def toxic_share() -> Column:
    """Compute the ratio of toxic to scored rows as ``toxic_share``; null if none are scored."""
    return try_divide(count_if(is_toxic()), count_if(is_scored())).alias("toxic_share")


def mean_score() -> Column:
    """Average the valid scores as ``mean_score``; null if there are none."""
    return avg(when(is_scored(), col(SCORE))).alias("mean_score")


def sentiment_aggregates() -> list[Column]:
    """Return aggregates ``messages``, ``scored``, ``toxic``, ``toxic_share`` and ``mean_score``."""
    return [message_count(), scored_count(), toxic_count(), toxic_share(), mean_score()]


def band_counts() -> list[Column]:
    """Return one row count aggregate per band, named after `BAND_COLUMNS`."""
    named_conditions = zip(BAND_COLUMNS, _band_conditions(SCORE), strict=True)
    return [count_if(condition).alias(name) for name, condition in named_conditions]


def score_sum() -> Column:
    """Sum the valid scores as ``score_sum``. Unlike a mean, the sum is additive across loads."""
    return F.sum(when(is_scored(), col(SCORE))).alias("score_sum")

"""Segment chatters by the sentiment distribution of their messages."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit

from roomtone.functions import bands
from roomtone.operators.filters import filter_not_null

SHARE_COLUMNS = tuple(f"{band}_share" for band in bands.BAND_COLUMNS)


def mood_mixes(messages: DataFrame, min_scored: int = 10) -> DataFrame:
    """Return sentiment band shares per chatter with at least ``min_scored`` scored messages."""
    return (
        filter_not_null(messages, "username")
        .filter(bands.is_scored())
        .groupBy("username")
        .agg(*bands.band_counts(), bands.message_count())
        .filter(col("messages") >= min_scored)
        .select(
            "username", *[col(band) / col("messages") for band in bands.BAND_COLUMNS]
        )
        .toDF("username", *SHARE_COLUMNS)
    )


def with_segments(
    band_shares: DataFrame, k: int = 4, iterations: int = 12, seed: int = 1
) -> DataFrame:
    """Add a k-means ``segment`` to each row of `mood_mixes`. The input is read several times."""
    share_array = array(*SHARE_COLUMNS)
    # Spark's k-means fails on fewer than two distinct points.
    if not band_shares.agg(F.min(share_array) != F.max(share_array)).first()[0]:
        return band_shares.withColumn("segment", lit(0))
    points = band_shares.withColumn("features", array_to_vector(share_array))
    model = KMeans(k=k, maxIter=iterations, seed=seed, predictionCol="segment").fit(
        points
    )
    return model.transform(points).drop("features")


def compute_segment_centroids(segmented: DataFrame) -> DataFrame:
    """Return the chatter count and centroid (mean band shares) of each segment."""
    centroid_columns = [avg(name).alias(name) for name in SHARE_COLUMNS]
    return segmented.groupBy("segment").agg(
        count("*").alias("chatters"), *centroid_columns
    )

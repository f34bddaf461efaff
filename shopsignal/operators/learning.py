"""Spark ML model fitting with fallbacks for insufficient training data."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.storage import materialize


def _assemble_features(features: Sequence[Column]) -> Column:
    return array_to_vector(F.array(*(feature.cast("double") for feature in features)))


def predict_probability(
    train_df: DataFrame, df: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    """Fit a logistic regression on ``train_df`` and add the probability of ``label`` to ``df`` as ``score``.

    If the training data does not contain both classes, every row gets the Laplace-smoothed positive rate.
    """
    examples = train_df.select(
        _assemble_features(features).alias("features"),
        label.cast("double").alias("label"),
    )
    num_examples, num_positives = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if num_positives in (0, num_examples):
        return df.withColumn("score", F.lit((num_positives + 1) / (num_examples + 2)))
    model = LogisticRegression(regParam=0.003, maxIter=50, tol=1e-5).fit(examples)
    predictions = model.transform(
        df.withColumn("features", _assemble_features(features))
    )
    return predictions.select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias("score")
    )


def assign_clusters(df: DataFrame, features: Sequence[Column], k: int) -> DataFrame:
    """Add ``segment``, a k-means cluster ID from 0 to ``k - 1``. ``df`` is scanned twice, so materialize it.

    Points are first deduplicated and weighted by frequency, which shrinks count data by orders of magnitude.
    """
    points = materialize(
        df.groupBy(F.array(*features).alias("point")).agg(F.count("*").alias("weight"))
    )
    sample_points = sorted(row.point for row in points.take(k + 1))
    if len(sample_points) <= k:
        position = F.array_position(
            F.lit(sample_points).cast("array<array<double>>"), F.array(*features)
        )
        return df.withColumn("segment", (position - 1).cast("int"))
    points = points.select(array_to_vector(F.col("point")).alias("features"), "weight")
    # Using k initialization steps yields k distinct centroids even when points are very unevenly spaced.
    kmeans = KMeans(
        k=k,
        initSteps=k,
        seed=0,
        maxIter=60,
        tol=5e-3,
        weightCol="weight",
        predictionCol="segment",
    )
    return (
        kmeans.fit(points)
        .transform(df.withColumn("features", _assemble_features(features)))
        .drop("features")
    )

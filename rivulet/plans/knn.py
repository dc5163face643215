"""k-nearest-neighbour jobs over the ``knn_points`` and ``embeddings`` tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import knn, neighbours
from rivulet.sources.tables import read_table

K = 4


def _points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "knn_points")


def knn_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The model: every labelled point with features."""
    return knn.training_points(_points(spark, folder))


def write_knn_fit(spark: SparkSession, folder: str, out: str) -> None:
    """Persist the model with its k."""
    knn.save_model(knn_fit(spark, folder), out, K)


def knn_classify(spark: SparkSession, folder: str) -> DataFrame:
    """A predicted label for every unlabelled point."""
    points = _points(spark, folder)
    return knn.classify(knn.training_points(points), knn.query_points(points), K)


def knn_leave_one_out(spark: SparkSession, folder: str) -> DataFrame:
    """Each labelled point predicted from all the others."""
    return knn.leave_one_out(knn.training_points(_points(spark, folder)), K)


def knn_holdout_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Leave-one-out accuracy of the classifier."""
    return knn.accuracy(knn_leave_one_out(spark, folder))


def vector_knn_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its nearest labelled vectors and the label that most of them have."""
    rows = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label")
    return neighbours.classify(rows, K).withColumnRenamed("id", "vec_id")

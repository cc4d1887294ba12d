"""Held-out folds and isotonic calibration shared by the classifiers."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_CLASS_ROWS = 5


def fold(doc_id: str, folds: int) -> Column:
    """A stable number from 0 to ``folds`` - 1 for each document id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def split_for_calibration(labelled: DataFrame, share: int) -> tuple[DataFrame, DataFrame | None]:
    """The rows of ``labelled`` (``doc_id``, ``label``) to learn from, and one in ``share`` set aside for calibration.

    Where either part would have fewer than ``MIN_CLASS_ROWS`` rows of a class, too little could be
    read off it: all rows are then learned from, and none set aside.
    """
    aside = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(share)) == 0
    counts = labelled.groupBy(aside.alias("aside"), F.col("label").cast("int").alias("label")).count()
    if counts.where(F.col("count") >= MIN_CLASS_ROWS).count() < 4:
        return labelled, None
    return labelled.where(~aside), labelled.where(aside)


def fit_isotonic(scored: DataFrame) -> IsotonicRegressionModel:
    """The best non-decreasing map from ``raw`` to the share of rows with ``label`` 1.

    Scores are rounded and counted first, so the fit sees at most
    10,001 points for raw scores between 0 and 1, whatever the size of the table.
    """
    points = scored.select(F.round("raw", 4).alias("raw"), F.col("label").cast("double").alias("label")).groupBy("raw").agg(
        F.avg("label").alias("label"), F.count("*").cast("double").alias("weight")).coalesce(1)
    model = IsotonicRegression(featuresCol="raw", labelCol="label", weightCol="weight", predictionCol="score")
    return model.fit(points)


def calibrated(scored: DataFrame, model: IsotonicRegressionModel | None) -> DataFrame:
    """Add ``score``, the calibrated probability, or ``raw`` itself without a model."""
    return scored.withColumn("score", F.col("raw")) if model is None else model.transform(scored)

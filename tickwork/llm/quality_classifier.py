"""Quality scores from document statistics by ridge regression on random Fourier features.

The features approximate a Gaussian kernel over a few statistics per document
(length, word shapes, symbols, capitals, repetition). Each partition sums its share
of the normal equations, so the fit covers every labelled row in one pass and only
one small matrix reaches Spark's driver. An isotonic map, fitted on labelled
rows that the regression has not seen, turns its output into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tickwork.llm.batches import bound_batches, text_slices
from tickwork.llm.calibration import calibrated, fit_isotonic, fold, split_for_calibration
from tickwork.llm.word_hashes import hash_words
from tickwork.session import checkpoint_root

FEATURES = 256
RIDGE = 1.0
ACCEPTED = 0.3
CALIBRATION_SHARE = 5
HELD_OUT_FOLDS = 5

BYTE_KINDS = {
    "capitals": range(ord("A"), ord("Z") + 1),
    "digits": range(ord("0"), ord("9") + 1),
    "symbols": b"#*$%&|<>{}[]\\^~=+_@/",
    "stops": b".,;:?",
    "shouts": b"!",
    "lines": b"\n",
    "beyond_ascii": range(128, 256),
}
N_STATISTICS = len(BYTE_KINDS) + 6


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of bounded statistics per text; a text without words has zeros."""
    words = hash_words(texts)
    counts = np.diff(words.cuts)
    table = np.zeros((len(texts), N_STATISTICS))
    lengths = words.ends - words.starts
    raw = texts.cast(pa.large_string()).to_pylist()
    for row, (start, stop) in enumerate(zip(words.cuts[:-1].tolist(), words.cuts[1:].tolist())):
        if start == stop:
            continue
        data = np.bincount(np.frombuffer(raw[row].encode(), np.uint8), minlength=256)
        own, size = np.sort(words.hashes[start:stop]), stop - start
        changes = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        repeats = np.count_nonzero(words.hashes[start + 1:stop] == words.hashes[start:stop - 1])
        table[row] = [*(data[list(kind)].sum() / data.sum() for kind in BYTE_KINDS.values()),
                      np.log1p(size), lengths[start:stop].mean() / 10, lengths[start:stop].std() / 10,
                      np.diff(changes, append=size).max() / size, len(changes) / size, repeats / size]
    table[:, :len(BYTE_KINDS)] = np.sqrt(table[:, :len(BYTE_KINDS)])
    table[counts == 0] = 0
    return table


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and its ``statistics`` as an array of doubles."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            table = text_statistics(part.column("text"))
            cuts = np.arange(len(table) + 1, dtype=np.int32) * N_STATISTICS
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(cuts), pa.array(table.ravel()))],
                names=["doc_id", "statistics"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        describe, "doc_id long, statistics array<double>")


@dataclass
class FourierRidge:
    """Ridge regression over random Fourier features of standardised statistics."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray | None = None

    def features(self, table: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(17)
        directions = rng.normal(size=(len(self.mean), FEATURES)) / np.sqrt(len(self.mean))
        shifts = rng.uniform(0, 2 * np.pi, FEATURES)
        waves = np.cos(np.clip((table - self.mean) / self.scale, -8, 8) @ directions + shifts)
        return np.column_stack([waves * np.sqrt(2 / FEATURES), np.ones(len(table))])

    def predict(self, table: np.ndarray) -> np.ndarray:
        return np.clip(self.features(table) @ self.weights, 0, 1)


def fit_ridge(labelled: DataFrame) -> FourierRidge:
    """Fit on every row of ``labelled`` (``statistics``, ``label``)."""
    columns = [F.col("statistics")[i] for i in range(N_STATISTICS)]
    moments = labelled.agg(*(F.avg(c) for c in columns), *(F.stddev_pop(c) for c in columns)).first()
    scale = np.array(moments[N_STATISTICS:])
    model = FourierRidge(np.array(moments[:N_STATISTICS]), np.where(scale > 1e-9, scale, 1.0))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if batch.num_rows:
                waves = model.features(np.array(batch.column("statistics").to_pylist()))
                total += waves.T @ np.column_stack([waves, batch.column("label").to_numpy(zero_copy_only=False)])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

    equations = labelled.mapInArrow(sums, "total binary").rdd.map(lambda row: np.frombuffer(row.total)).treeReduce(np.add)
    equations = equations.reshape(FEATURES + 1, FEATURES + 2)
    model.weights = np.linalg.solve(equations[:, :-1] + RIDGE * np.eye(FEATURES + 1), equations[:, -1])
    return model


def _raw_score(model: FourierRidge) -> Column:
    @F.pandas_udf(DoubleType())
    def predict(statistics: pd.Series) -> pd.Series:
        return pd.Series(model.predict(np.array(statistics.tolist())) if len(statistics) else [], dtype=float)

    return predict("statistics")


def _scored(docs: DataFrame, labels: DataFrame) -> DataFrame | None:
    """``doc_id`` and ``score`` of every document; None unless labels of both classes can be learned."""
    checkpoint_root(docs.sparkSession)
    bound_batches(docs.sparkSession)
    described = document_statistics(docs).checkpoint()
    known = labels.where(F.col("quality").isNotNull() & (fold("doc_id", HELD_OUT_FOLDS) != 0)).select(
        F.col("doc_id").cast("long"), F.col("quality").cast("double").alias("label"))
    labelled = described.join(known, "doc_id").checkpoint()
    if labelled.agg(F.count_distinct("label")).first()[0] < 2:
        return None
    training, aside = split_for_calibration(labelled, CALIBRATION_SHARE)
    model = fit_ridge(training.select("statistics", "label"))
    isotonic = aside and fit_isotonic(aside.select(_raw_score(model).alias("raw"), "label"))
    return calibrated(described.select("doc_id", _raw_score(model).alias("raw")), isotonic).select("doc_id", "score")


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; null rows are ignored). One
    document in five is held out: its label is never learned. ``predicted`` is 1 from
    a score of 0.3. Empty and null texts are scored by their zero statistics,
    repeated rows alike. Where labels are too few to set some aside for calibration, scores
    are those of the regression; where they don't have both classes, every score is 0.
    """
    scored = _scored(docs, labels)
    if scored is None:
        scored = docs.select(F.col("doc_id").cast("long"), F.lit(0.0).alias("score"))
    return scored.select("doc_id", F.coalesce(fold("doc_id", HELD_OUT_FOLDS) == 0, F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def rejected_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` of the documents whose every text is of low quality.

    Without labels of both classes nothing tells good documents from others, so none is rejected.
    """
    scored = _scored(docs, labels)
    if scored is None:
        return docs.select("doc_id").limit(0)
    return scored.groupBy("doc_id").agg(F.max("score").alias("score")).where(F.col("score") < ACCEPTED).select("doc_id")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return score_quality(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))

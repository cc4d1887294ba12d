"""Language identification by the nearest of several centroids per language.

A text becomes a TF-IDF vector of hashed letter trigrams. Each language is described
by a few centroids, clustered from a bounded sample of its texts, so that different
kinds of text need not share one average. A text gets the language of the centroid
with the largest cosine similarity, and is marked as unreliable where it lies
farther from that centroid than nearly all texts that formed it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwork.llm.batches import text_slices
from tickwork.llm.calibration import fold
from tickwork.llm.word_hashes import text_bytes
from tickwork.session import checkpoint_root

DIMENSIONS = 4096
SLICE_TEXTS = 500  # each has a row of DIMENSIONS numbers in memory
SAMPLE_PER_LANGUAGE = 500
CENTROIDS = 4
CLUSTER_STEPS = 10
REJECTED_SHARE = 0.01
HELD_OUT_FOLDS = 3
UNKNOWN = "und"

# Letters in lower case; every other ASCII character becomes a space.
LETTERS = np.full(256, ord(" "), np.uint32)
LETTERS[128:] = np.arange(128, 256)
LETTERS[ord("a"):ord("z") + 1] = LETTERS[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)

PREDICTED_DDL = "doc_id long, lang_pred string, score double, reliable boolean"


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """Dampened counts of hashed byte trigrams, one row per text."""
    data, begins = text_bytes(texts)
    if len(data) < 3:
        return np.zeros((len(texts), DIMENSIONS), np.float32)
    codes = LETTERS[data]
    grams = (codes[:-2] << np.uint32(16)) | (codes[1:-1] << np.uint32(8)) | codes[2:]
    places = (grams * np.uint32(2654435761)) >> np.uint32(32 - DIMENSIONS.bit_length() + 1)
    text = np.repeat(np.arange(len(texts)), np.diff(begins))
    inside = (text[:-2] == text[2:]) & (grams != 0x202020)
    counts = np.bincount(text[:-2][inside] * DIMENSIONS + places[inside], minlength=len(texts) * DIMENSIONS)
    return np.log1p(counts.reshape(len(texts), DIMENSIONS)).astype(np.float32)


def unit_rows(table: np.ndarray) -> np.ndarray:
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, count: int = CENTROIDS) -> np.ndarray:
    """Up to ``count`` unit centroids by spherical k-means, started from texts far apart."""
    centres = unit_rows(vectors.mean(axis=0, keepdims=True))
    while len(centres) < min(count, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]])
    for _ in range(CLUSTER_STEPS):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = unit_rows(np.array([vectors[nearest == i].mean(axis=0) for i in range(len(centres)) if (nearest == i).any()]))
    return centres


@dataclass
class LanguageModel:
    """Centroids with their languages and the least similarity at which each is trusted."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    limits: np.ndarray

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language, similarity and reliability of each text."""
        similar = unit_rows(trigram_counts(texts) * self.idf) @ self.centroids.T
        best = similar.argmax(axis=1)
        score = similar[np.arange(len(best)), best]
        return self.languages[best], np.clip(score, 0, 1).astype(float), score >= self.limits[best]


def sample_per_language(docs: DataFrame, size: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """About ``size`` texts of each ``lang``, or all where there are fewer.

    The totals have one row per language, so they are broadcast and no text is shuffled.
    """
    totals = docs.groupBy("lang").agg(F.count("*").alias("texts"))
    return docs.join(F.broadcast(totals), "lang").where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) * F.col("texts") < F.lit(size) * 1_000_003).drop("texts")


def fit_languages(labelled: DataFrame) -> LanguageModel | None:
    """Learn from a sample of ``labelled`` (``doc_id``, ``text``, ``lang``); None without rows."""
    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, rows=SLICE_TEXTS):
            yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array(
                [row.tobytes() for row in trigram_counts(part.column("text"))], pa.binary())], names=["lang", "vector"])

    sample = sample_per_language(labelled).select("text", "lang").mapInArrow(vectors, "lang string, vector binary").checkpoint()
    if sample.isEmpty():
        return None

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(DIMENSIONS + 1)
        for batch in batches:
            for vector in batch.column("vector").to_pylist():
                total += np.append(np.frombuffer(vector, np.float32) > 0, 1)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

    seen = sample.mapInArrow(presence, "total binary").rdd.map(lambda row: np.frombuffer(row.total)).treeReduce(np.add)
    idf = np.log((1 + seen[-1]) / (1 + seen[:-1])).astype(np.float32) + np.float32(0.1)

    def describe(frame: pd.DataFrame) -> pd.DataFrame:
        table = unit_rows(np.array([np.frombuffer(vector, np.float32) for vector in frame["vector"]]) * idf)
        centres = cluster(table)
        similar = table @ centres.T
        nearest = similar.argmax(axis=1)
        limits = [float(np.quantile(similar[nearest == i, i], REJECTED_SHARE)) if (nearest == i).any() else 1.0
                  for i in range(len(centres))]
        return pd.DataFrame({"lang": frame["lang"].iat[0], "centre": [row.astype(np.float32).tobytes() for row in centres],
                             "limit": limits})

    rows = sample.groupBy("lang").applyInPandas(describe, "lang string, centre binary, limit double").orderBy("lang").collect()
    return LanguageModel(idf, np.array([np.frombuffer(row.centre, np.float32) for row in rows]),
                         np.array([row.lang for row in rows], object), np.array([row.limit for row in rows]))


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``reliable`` for every row of ``docs`` (``doc_id``, ``text``).

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; rows where one is null are not
    learned from. ``lang_pred`` is ``und`` with score 0 for a text that is null or has
    no letter, and for every text where nothing could be learned.
    """
    checkpoint_root(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(fit_languages(
        labelled.select(F.col("doc_id").cast("long"), "text", "lang").where(F.col("text").rlike(r"\p{L}")).dropna()))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, rows=SLICE_TEXTS):
            texts = part.column("text")
            known = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
            if model.value is None:
                languages, scores, reliable = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), known & False
            else:
                languages, scores, reliable = model.value.nearest(texts)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(np.where(known, languages, UNKNOWN), pa.string()),
                pa.array(np.where(known, scores, 0.0)), pa.array(reliable & known)],
                names=["doc_id", "lang_pred", "score", "reliable"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(predict, PREDICTED_DDL)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two thirds of those whose language is known."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = fold("doc_id", HELD_OUT_FOLDS) == 1
    return identify_languages(docs, docs.where(~held_out)).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "reliable")

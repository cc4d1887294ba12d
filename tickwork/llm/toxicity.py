"""Toxicity scores from gradient-boosted trees over dense features.

The lexicon is learned: words and word beginnings that mark toxic documents far
more often than others. Features then describe how dense its terms are, how close
they stand to the second person, and how the text uses capitals, exclamation marks
and disguised spellings. An isotonic map turns the trees' output into probabilities.

Only a bounded sample of labelled rows is learned from (``SAMPLE_DOCS``). Features
and scores cover every document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwork.llm.batches import text_slices
from tickwork.llm.calibration import calibrated, fit_isotonic, fold, split_for_calibration
from tickwork.session import checkpoint_root

SAMPLE_DOCS = 20_000
LEXICON_TERMS = 500
MIN_TOXIC_DOCS = 3
MIN_TOXIC_SHARE = 0.02
MIN_LIFT = 20
BEGINNINGS = (4, 5, 6)
NEAR = 5
LEARNED = 0.7
CALIBRATION_SHARE = 4
HELD_OUT_FOLDS = 3
MAX_CACHED_WORDS = 300_000

SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine tu te ti toi ton ta tes vous votre tú tus usted "
    "ustedes vosotros".split())
# Digits and signs that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$!", "oieastasi")

IS_TERM, IS_SECOND_PERSON, IS_DISGUISED = 1, 2, 4
FEATURES = ["terms", "terms_per_word", "distinct_terms", "terms_near_second_person", "second_person",
            "disguised_terms", "disguised", "capitals", "shouts", "signs", "words"]


def plain(word: str) -> tuple[str, bool]:
    """A lower-case word without signs at its ends, and whether signs or digits inside disguise it."""
    word = word.lower().strip(".,;:!?\"'()[]{}<>*#$%&|-_…«»¡¿")
    if not word or word.isalpha():
        return word, False
    letters = "".join(c for c in word.translate(DISGUISES) if c.isalpha())
    return letters, word[0].isalpha() and word[-1].isalpha() and 2 * len(letters) > len(word)


def terms_of(word: str) -> list[str]:
    """The word itself and, marked with ``*``, its beginnings."""
    return [word, *(word[:size] + "*" for size in BEGINNINGS if len(word) >= size)]


def learn_lexicon(labelled: DataFrame) -> list[str]:
    """Up to ``LEXICON_TERMS`` terms typical of the rows of ``labelled`` (``text``, ``label``) with label 1."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (Counter(), Counter())
        for part in text_slices(batches):
            for text, label in zip(part.column("text").to_pylist(), part.column("label").to_pylist()):
                words = {plain(word)[0] for word in set((text or "").split())}
                found[label].update({term for word in words if len(word) > 2 for term in terms_of(word)})
        terms = list(found[0].keys() | found[1].keys())
        yield pa.RecordBatch.from_arrays([
            pa.array(terms, pa.string()), pa.array([found[1][term] for term in terms], pa.int64()),
            pa.array([found[0][term] for term in terms], pa.int64())], names=["term", "toxic", "clean"])

    totals = {int(row.label): row["count"] for row in labelled.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    counts = labelled.select("text", "label").mapInArrow(count, "term string, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    enough = max(MIN_TOXIC_DOCS, MIN_TOXIC_SHARE * toxic)
    lift = F.col("toxic") / max(toxic, 1) / ((F.col("clean") + 0.5) / max(clean, 1))
    rows = counts.where((F.col("toxic") >= enough) & (lift >= MIN_LIFT)).orderBy(F.desc("toxic"), "term").limit(LEXICON_TERMS)
    return most_specific({row.term: row.toxic for row in rows.collect()})


def most_specific(found: dict[str, int]) -> list[str]:
    """The terms without those beginnings for which a longer term stands in nearly as many toxic documents."""
    return [term for term, toxic in found.items() if not any(
        term.endswith("*") and other.startswith(term[:-1]) and len(other.strip("*")) + (other[-1] != "*") >= len(term)
        and other != term and count >= 0.9 * toxic for other, count in found.items())]


class WordKinds(dict):
    """What a raw word is, remembered for the words seen so far."""

    def __init__(self, lexicon: frozenset[str]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, raw: str) -> int:
        word, disguised = plain(raw)
        kind = IS_TERM * any(term in self.lexicon for term in terms_of(word)) if word else 0
        kind += IS_SECOND_PERSON * (word in SECOND_PERSON) + IS_DISGUISED * disguised
        if len(self) < MAX_CACHED_WORDS:
            self[raw] = kind
        return kind


def describe(text: str | None, kinds: WordKinds) -> list[float]:
    """The features of one text, in the order of ``FEATURES``."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(FEATURES)
    kind = np.fromiter(map(kinds.__getitem__, words), np.uint8, len(words))
    terms, second = np.flatnonzero(kind & IS_TERM), np.flatnonzero(kind & IS_SECOND_PERSON)
    near = np.searchsorted(second, terms + NEAR, "right") - np.searchsorted(second, terms - NEAR)
    data = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    letters = max(1, data[65:91].sum() + data[97:123].sum())
    return [len(terms), len(terms) / len(words), len({words[at].lower() for at in terms.tolist()}),
            np.count_nonzero(near), len(second) / len(words), np.count_nonzero(kind[terms] & IS_DISGUISED),
            np.count_nonzero(kind & IS_DISGUISED) / len(words), data[65:91].sum() / letters,
            data[ord("!")] / len(words), data[[35, 36, 37, 38, 42, 124]].sum() / len(words), np.log1p(len(words))]


def text_features(docs: DataFrame, lexicon: list[str]) -> DataFrame:
    """``docs`` with ``text`` replaced by one column per feature."""
    terms = docs.sparkSession.sparkContext.broadcast(frozenset(lexicon))
    others = [field for field in docs.schema.fields if field.name != "text"]

    def compute(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kinds = WordKinds(terms.value)
        for frame in frames:
            rows = np.array([describe(text, kinds) for text in frame["text"]], float).reshape(-1, len(FEATURES))
            yield pd.concat([frame.drop(columns="text"), pd.DataFrame(rows, columns=FEATURES, index=frame.index)], axis=1)

    schema = ", ".join([*(f"{field.name} {field.dataType.simpleString()}" for field in others),
                        *(f"{name} double" for name in FEATURES)])
    return docs.mapInPandas(compute, schema)


def learning_sample(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of about ``sample_docs`` labelled rows, never held-out ones."""
    known = labels.where(F.col("toxic").isNotNull() & (fold("doc_id", HELD_OUT_FOLDS) != 1)).select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int").alias("label"))
    share = int(min(1.0, sample_docs / max(1, known.count())) * 1_000_000)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)
    return docs.join(F.broadcast(chosen), "doc_id")  # at most about sample_docs rows of two numbers


def score_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null rows are ignored). One
    document in three is held out: its label is never learned. ``predicted`` is 1 from
    a score of 0.7. Null and empty texts are scored by their zero features, and
    repeated rows alike. Where the labels do not have both classes, every score is 0; where
    they are too few to set some aside for calibration, scores are those of the trees.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sample = learning_sample(docs, labels, sample_docs).repartition(F.col("doc_id")).checkpoint()
    held_out = F.coalesce(fold("doc_id", HELD_OUT_FOLDS) == 1, F.lit(False)).alias("held_out")
    if sample.agg(F.count_distinct("label")).first()[0] < 2:
        return docs.select("doc_id", held_out, F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))

    lexicon = learn_lexicon(sample)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    learned = assembler.transform(text_features(sample, lexicon)).select("doc_id", "label", "features").coalesce(4).checkpoint()
    training, aside = split_for_calibration(learned, CALIBRATION_SHARE)
    trees = GBTClassifier(labelCol="label", maxIter=15, maxDepth=3, seed=7).fit(training)
    raw = vector_to_array("probability")[1].alias("raw")
    isotonic = aside and fit_isotonic(trees.transform(aside).select(raw, "label"))
    described = assembler.transform(text_features(docs, lexicon))
    return calibrated(trees.transform(described).select("doc_id", raw), isotonic).select(
        "doc_id", held_out, "score", (F.col("score") >= LEARNED).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    return score_toxicity(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))

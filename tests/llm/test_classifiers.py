"""Quality and toxicity classifiers: held-out accuracy and unusual rows."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickwork.llm import quality_classifier, toxicity

# Invented sentences and labels, made up for these tests.
INSULTS = ["clodpate", "muckworm", "dunderhead", "scobberlotcher"]


def corpus(spark, kind: str):
    rng = random.Random(8)
    texts, labels = [], []
    for i in range(600):
        words = [f"{rng.choice('bcdfglmnprst')}{rng.choice('aeiou')}{rng.choice('nrst')}{rng.randrange(40)}e" for _ in range(rng.randrange(20, 90))]
        marked = i % 4 == 0
        if marked and kind == "toxic":
            words.insert(rng.randrange(len(words)), "you " + rng.choice(INSULTS) + "!")
        if marked and kind == "quality":
            words = [word + " ###" for word in words]
        texts.append(" ".join(words))
        labels.append(int(marked) if kind == "toxic" else int(not marked))
    docs = spark.createDataFrame(list(enumerate(texts)) + [(9000, None), (9001, ""), (9001, "")], "doc_id long, text string")
    return docs, spark.createDataFrame(list(enumerate(labels)) + [(9000, None)], f"doc_id long, {kind} int")


@pytest.mark.parametrize("kind, score", [("toxic", toxicity.score_toxicity), ("quality", quality_classifier.score_quality)])
def test_held_out_documents(spark, kind, score):
    docs, labels = corpus(spark, kind)
    scored = score(docs.withColumn("score", F.lit("other")), labels).cache()
    assert scored.columns == ["doc_id", "held_out", "score", "predicted"]
    assert scored.count() == docs.count()
    assert scored.where("score is null or score < 0 or score > 1 or predicted is null or held_out is null").count() == 0
    right = scored.where("held_out").join(labels.dropna(), "doc_id").agg(F.avg((F.col(kind) == F.col("predicted")).cast("int"))).first()[0]
    assert right > 0.95


@pytest.mark.parametrize("kind, score", [("toxic", toxicity.score_toxicity), ("quality", quality_classifier.score_quality)])
def test_without_labels_or_documents(spark, kind, score):
    docs, labels = corpus(spark, kind)
    assert {row.score for row in score(docs.limit(5), labels.limit(0)).collect()} == {0.0}
    assert score(docs.limit(0), labels).count() == 0


@pytest.mark.parametrize("kind, score", [("toxic", toxicity.score_toxicity), ("quality", quality_classifier.score_quality)])
def test_few_labels_give_scores_that_differ(spark, kind, score):
    docs, labels = corpus(spark, kind)
    learned = labels.where(F.crc32(F.col("doc_id").cast("string")) % 15 == 2).dropna().orderBy("doc_id").toPandas()  # held out by neither
    ones, zeros = learned[learned[kind] == 1], learned[learned[kind] == 0]
    for some in [(1, 0), (0, 1), (1, 1), (7, 1), (1, 10)]:
        known = spark.createDataFrame(pd.concat([ones.head(some[0]), zeros.head(some[1])]).astype(int))
        rows = score(docs, known).collect()
        assert len(rows) == docs.count()
        assert all(row.score is not None and 0 <= row.score <= 1 and row.predicted in (0, 1) for row in rows)
        assert len({row.score for row in rows}) > 1 or 0 in some, some


def test_ridge_equals_a_direct_solution(spark):
    rng = np.random.default_rng(1)
    table = rng.random((200, quality_classifier.N_STATISTICS))
    label = (table[:, 0] > 0.5).astype(float)
    model = quality_classifier.fit_ridge(spark.createDataFrame(
        [(row, one) for row, one in zip(table.tolist(), label.tolist())], "statistics array<double>, label double").repartition(5))
    assert np.allclose(model.mean, table.mean(axis=0)) and np.allclose(model.scale, table.std(axis=0))
    waves = model.features(table)
    padded = np.vstack([waves, np.eye(waves.shape[1])])  # ridge as least squares with one row per weight
    direct = np.linalg.lstsq(padded, np.append(label, np.zeros(waves.shape[1])), rcond=None)[0]
    assert np.allclose(model.weights, direct, atol=1e-6)


def test_toxic_features_equal_a_plain_count():
    lexicon, text = frozenset(["clodpate", "muck*"]), "You CLODPATE! A Cl0dpate and muckworms, says he #1 you you and nobody else near muck"
    words = text.split()
    plain = [toxicity.plain(word)[0] for word in words]
    terms = [i for i, word in enumerate(plain) if word == "clodpate" or word.startswith("muck")]
    second = [i for i, word in enumerate(plain) if word == "you"]
    found = dict(zip(toxicity.FEATURES, toxicity.describe(text, toxicity.WordKinds(lexicon))))
    assert found["terms"] == len(terms) == 4
    assert found["terms_per_word"] == len(terms) / len(words)
    assert found["terms_near_second_person"] == sum(any(abs(i - j) <= 5 for j in second) for i in terms)
    assert found["second_person"] == len(second) / len(words)
    assert found["disguised_terms"] == 1
    letters = [c for c in text if c.isalpha()]
    assert found["capitals"] == sum(c.isupper() for c in letters) / len(letters)


def test_disguised_words_are_read_plainly():
    assert toxicity.plain("Cl0dp@te!!") == ("clodpate", True)
    assert toxicity.plain("m.u.c.k") == ("muck", True)
    assert toxicity.plain("words,") == ("words", False)
    assert toxicity.plain("###") == ("", False)


def test_specific_terms_replace_their_beginnings():
    found = {"clod*": 10, "clodp*": 10, "clodpate": 10, "muck*": 20, "muckworm": 5}
    assert toxicity.most_specific(found) == ["clodpate", "muck*", "muckworm"]


def test_statistics_are_finite_for_odd_texts():
    table = quality_classifier.text_statistics(pa.array([None, "", "a", "\n\n", "é" * 5000, "x " * 5000]))
    assert np.isfinite(table).all()
    assert not table[0].any() and not table[3].any()

"""Language identification: held-out accuracy, rejection and unusual rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickwork.llm import language_id

SYLLABLES = {"aa": ["ka", "to", "ri", "mu", "shi"], "bb": ["sch", "ung", "ein", "ver", "lich"], "cc": ["eau", "tion", "é", "oi", "que"]}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    rows = []
    for i in range(900):
        lang = rng.choice(sorted(SYLLABLES))
        rows.append((i, " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(rng.randrange(5, 60))), lang))
    rows += [(1000, None, "aa"), (1001, "", None), (1002, "123 — !", "bb"), (1003, "katori shimu", None), (1003, "katori shimu", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").cache()


def test_held_out_documents(docs):
    held_out = F.col("doc_id") % 3 == 0
    found = language_id.identify_languages(docs.withColumn("score", F.lit("other")), docs.where(~held_out)).cache()
    assert found.count() == docs.count()
    right = found.where(held_out & (F.col("doc_id") < 900)).join(docs.select("doc_id", "lang"), "doc_id")
    assert right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    odd = {row.doc_id: (row.lang_pred, row.reliable) for row in found.where("doc_id >= 1000").collect()}
    assert odd[1000] == odd[1001] == odd[1002] == ("und", False)
    assert odd[1003][0] == "aa"
    assert found.where("score < 0 or score > 1 or score is null").count() == 0


def test_text_far_from_all_centroids_is_unreliable(spark, docs):
    other = spark.createDataFrame([(1, "wyxz fjqp vvkw xxyz wwpq " * 20)], "doc_id long, text string")
    assert not language_id.identify_languages(other, docs).first().reliable


def test_nothing_to_learn_from(docs):
    rows = language_id.identify_languages(docs.limit(3), docs.limit(0)).collect()
    assert {(row.lang_pred, row.score) for row in rows} == {("und", 0.0)}
    assert language_id.identify_languages(docs.limit(0), docs).count() == 0


def test_clusters_separate_kinds_of_text():
    texts = pa.array(["kato rimu " * 20] * 5 + ["schung ein " * 20] * 5)
    vectors = language_id.unit_rows(language_id.trigram_counts(texts))
    centres = language_id.cluster(vectors, 2)
    assert np.allclose((vectors @ centres.T).max(axis=1), 1, atol=1e-5)

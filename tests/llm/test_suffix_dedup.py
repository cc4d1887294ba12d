"""Repeated passages against a brute-force search over all 50-word windows."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickwork.llm import suffix_dedup


def expected_words(texts: list[str | None]) -> set[tuple[int, int]]:
    """Every (document, word) inside a 50-word window that occurs earlier."""
    seen, repeated = set(), set()
    for doc_id, text in enumerate(texts):
        words = (text or "").lower().split()
        for start in range(len(words) - 49):
            window = tuple(words[start:start + 50])
            if window in seen:
                repeated.update((doc_id, start + step) for step in range(50))
            seen.add(window)
    return repeated


def make_texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    new = lambda size: [f"w{rng.randrange(10**6)}" for _ in range(size)]
    shared = [new(size) for size in (49, 50, 51, 60, 75, 120, 400)]
    texts = [None, "", "short text"]
    for _ in range(60):
        words = new(rng.randrange(0, 120))
        for _ in range(rng.randrange(3)):
            passage = list(rng.choice(shared))
            if rng.random() < 0.4:
                passage[rng.randrange(len(passage))] = "edit"
            words += passage + new(rng.randrange(0, 40))
        texts.append(" ".join(words))
    return texts + [texts[-1], "la " * 130]


def found_words(rows) -> set[tuple[int, int]]:
    return {(row.doc_id, row.start_word + step) for row in rows for step in range(row.n_words)}


@pytest.mark.parametrize("block", [50_000, 7])
def test_passages_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(suffix_dedup, "BLOCK_ROWS", block)
    texts = make_texts(block)
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, core string")
    rows = suffix_dedup.repeated_passages(docs).collect()
    assert found_words(rows) == expected_words(texts)
    for row in rows:
        assert (row.copy_of, row.copy_start) < (row.doc_id, row.start_word)
        words, source = texts[row.doc_id].split(), texts[row.copy_of].split()
        assert words[row.start_word:row.start_word + 50] == source[row.copy_start:row.copy_start + 50]


def test_cutting_keeps_first_occurrences_and_all_columns(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [f"one {passage}\n two", f"three  four\n{passage} five é", passage, None, " "]
    docs = spark.createDataFrame([(i, text, len(text or ""), "s") for i, text in enumerate(texts)],
                                 "doc_id long, text string, n_chars long, spans string")
    rows = suffix_dedup.without_repeats(docs).orderBy("doc_id").collect()
    assert [(row.doc_id, row.text) for row in rows] == [(0, texts[0]), (1, "three  four\nfive é"), (3, None), (4, " ")]
    assert rows[1].n_chars == len(rows[1].text)
    assert list(rows[0].asDict()) == docs.columns


@pytest.mark.parametrize("block", [50_000, 7])
def test_repeated_rows_are_no_copies_of_themselves(spark, monkeypatch, block):
    monkeypatch.setattr(suffix_dedup, "BLOCK_ROWS", block)
    first, passage = (" ".join(f"{letter}{i}" for i in range(90)) for letter in "ab")
    texts = [first, f"{passage} {passage}", f"new {first}"]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts) for _ in range(3)], "doc_id long, text string")
    rows = suffix_dedup.repeated_passages(docs).collect()
    assert sorted(tuple(row) for row in rows) == [(1, 90, 90, 1, 0), (2, 1, 90, 0, 0)]
    kept = suffix_dedup.without_repeats(docs).orderBy("doc_id").collect()
    assert [(row.doc_id, row.text.strip()) for row in kept] == [(0, first)] * 3 + [(1, passage)] * 3 + [(2, "new")] * 3


def test_nothing_to_find(spark):
    docs = spark.createDataFrame([(None, "a " * 200), (1, None)], "doc_id long, text string")
    assert suffix_dedup.repeated_passages(docs).count() == 0
    assert suffix_dedup.repeated_passages(docs.where(F.lit(False))).count() == 0


def test_long_texts_reach_python_in_small_batches(spark):
    def measure(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = spark.range(3000).coalesce(1).select(F.col("id").alias("doc_id"), F.expr("repeat('word ', 2000)").alias("text"))
    suffix_dedup.repeated_passages(docs)
    sizes = [row.size for row in docs.mapInArrow(measure, "size long").collect()]
    assert sum(sizes) > 25_000_000 and max(sizes) < 8_000_000

"""The LSH forest against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.test_ngram_join import expected_groups, make_texts, shingles
from tickwork.llm import minhash_forest, set_tiles


def found_groups(docs) -> dict:
    return {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in minhash_forest.near_duplicate_groups(docs).collect()}


@pytest.mark.parametrize("seed", [3, 4])
def test_groups_equal_brute_force(spark, seed, monkeypatch):
    texts = [*make_texts(seed), "a b c d e", "A b c d e", "a b c d e f"]
    if seed == 4:  # tiles of several blocks
        monkeypatch.setattr(set_tiles, "TILE_SETS", 2)
    docs = spark.createDataFrame([(i, text, 0, "x") for i, text in enumerate(texts)], "doc_id long, text string, component_id int, bins string")
    expected = expected_groups(texts, percent=85, size=5)
    assert found_groups(docs) == {i: (size, group, group == i) for i, (size, group) in enumerate(expected)}
    assert sum(group != i for i, (_, group) in enumerate(expected)) > 20


def test_a_crowd_of_similar_texts_loses_no_link(spark):
    rng = random.Random(9)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for _ in range(300):
        copy = list(base)
        for at in rng.sample(range(120), rng.randrange(1, 7)):
            copy[at] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    expected = expected_groups(texts, percent=85, size=5)
    assert {doc_id: own[:2] for doc_id, own in found_groups(docs).items()} == dict(enumerate(expected))
    assert 1 < len({group for _, group in expected}) < 300


def test_equal_bins_show_how_alike_two_sets_are():
    rng = np.random.default_rng(2)
    for size, shared in ((8, 7), (60, 50), (2000, 1500)):
        pool = np.unique(rng.integers(0, 2**63, (200, 2 * size), dtype=np.uint64) * np.uint64(2), axis=1)
        equal = [np.mean(np.equal(*minhash_forest.min_hashes([np.sort(own[:size]), np.sort(own[size - shared:2 * size - shared])])))
                 for own in rng.permuted(pool, axis=1)]
        assert abs(np.mean(equal) - shared / (2 * size - shared)) < 0.03


def test_odd_rows_and_an_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(5, text), (5, text), (3, text), (None, text), (7, None), (8, ""), (9, "word " * 200_000)],
                                 "doc_id long, text string")
    rows = minhash_forest.near_duplicate_groups(docs).collect()
    assert sorted((row.doc_id or 0, row.component_id or 0, row.n_shingles, row.kept) for row in rows) == [
        (0, 0, 16, True), (3, 3, 16, True), (5, 3, 16, False), (5, 3, 16, False), (7, 7, 0, True), (8, 8, 0, True), (9, 9, 1, True)]
    assert minhash_forest.near_duplicate_groups(docs.limit(0)).count() == 0
    assert len(shingles(text, 5)) == 16

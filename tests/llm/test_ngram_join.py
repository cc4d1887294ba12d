"""The n-gram join against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tickwork.llm import ngram_join, set_tiles
from tickwork.llm.components import connected_components


def shingles(text: str | None, size: int = 3) -> set[tuple[str, ...]]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if 0 < len(words) < size:
        return {tuple(words)}
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def expected_groups(texts: list[str | None], percent: int = 90, size: int = 3) -> list[tuple[int, int]]:
    sets = [shingles(text, size) for text in texts]
    group = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            both = len(one & sets[j])
            if one and sets[j] and 100 * both >= percent * (len(one) + len(sets[j]) - both):
                low, high = sorted((group[i], group[j]))
                group = [low if value == high else value for value in group]
    return [(len(one), own) for one, own in zip(sets, group)]


def make_texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    texts = [None, "", " \n", "one", "One", "one two", "one  TWO\n", "two one", "a b c", "a b c d"]
    for _ in range(25):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([12, 30, 80, 200, 700]))]
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 40 + 1)):
                at = rng.randrange(len(copy))
                copy[at:at + rng.randrange(0, 2)] = [f"x{rng.randrange(9999)}"]
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_brute_force(spark, seed, monkeypatch):
    texts = make_texts(seed)
    if seed == 2:  # tiles of several blocks
        monkeypatch.setattr(set_tiles, "TILE_SETS", 2)
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, component_id int")
    rows = {row.doc_id: (row.n_shingles, row.component_id) for row in ngram_join.near_duplicate_groups(docs).collect()}
    assert [rows[i] for i in range(len(texts))] == expected_groups(texts)


def test_other_threshold_and_length(spark):
    texts = [" ".join(f"w{i}" for i in range(40)), " ".join(f"w{i}" for i in range(2, 41)), "w1 w2 w3 w4 w5"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = ngram_join.near_duplicate_groups(docs, ngram=5, percent=80).orderBy("doc_id").collect()
    assert [row.component_id for row in rows] == [0, 0, 2]


def test_repeated_and_null_ids_and_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(5, text), (5, text), (3, text), (None, text)], "doc_id long, text string")
    rows = ngram_join.near_duplicate_groups(docs).collect()
    assert sorted((row.doc_id or 0, row.component_id or 0) for row in rows) == [(0, 0), (3, 3), (5, 3), (5, 3)]
    assert ngram_join.near_duplicate_groups(docs.limit(0)).count() == 0


def test_linked_sets_share_a_part():
    rng = np.random.default_rng(3)
    for size in [1, 2, 9, 10, 11, 50, 137, 900]:
        bands = ngram_join.Bands(90)
        for _ in range(20):
            one = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
            other = one[rng.random(len(one)) < 0.99]
            other = np.union1d(other, rng.integers(0, 2**63, max(0, int(size * 0.05)), dtype=np.uint64))
            both = len(np.intersect1d(one, other))
            if 100 * both >= 90 * (len(one) + len(other) - both):
                assert np.intersect1d(bands.part_hashes(one), bands.part_hashes(other)).size


def test_sets_of_mostly_popular_ngrams_meet_only_if_alike():
    rng = np.random.default_rng(4)
    popular = np.unique(rng.integers(0, 2**63, 90, dtype=np.uint64))
    bands = ngram_join.Bands(90)
    sets = [np.union1d(popular, rng.integers(0, 2**63, 30, dtype=np.uint64)) for _ in range(20)]
    hashes = [bands.part_hashes(own, popular) for own in sets]
    assert len(np.unique(np.concatenate(hashes))) == sum(map(len, hashes))
    for own, found in zip(sets, hashes):
        for dropped in (rng.choice(own, 12), np.setdiff1d(own, popular)[:12]):
            assert np.intersect1d(found, bands.part_hashes(np.setdiff1d(own, dropped), popular)).size


def test_components_of_paths_stars_and_cycles(spark):
    edges = [(i, i + 1) for i in range(200, 260)] + [(7, i) for i in range(8, 40)] + [(100, 101), (101, 102), (102, 100), (5, 5)]
    found = {row.node: row.component for row in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 200 for i in range(200, 261)}, **{i: 7 for i in range(7, 40)}, 100: 100, 101: 100, 102: 100}

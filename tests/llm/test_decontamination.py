"""Greedy string tiling against a plain search, and leaks in whole tables."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tickwork.llm import decontamination

ITEM = "The quick brown fox jumps. Over seven lazy dogs it flew! Nobody in town had seen it before that day."


def slow_tiles(one: list[str], other: list[str], size: int) -> int:
    """Words covered by marking the longest free match again and again."""
    free = [[True] * len(one), [True] * len(other)]
    covered = 0
    while True:
        best = (0, 0, 0)
        for i in range(len(one)):
            for j in range(len(other)):
                k = 0
                while (i + k < len(one) and j + k < len(other) and one[i + k] == other[j + k]
                       and free[0][i + k] and free[1][j + k]):
                    k += 1
                best = max(best, (k, -i, -j))
        if best[0] < size:
            return covered
        k, i, j = best[0], -best[1], -best[2]
        free[0][i:i + k] = free[1][j:j + k] = [False] * k
        covered += k


def test_tiles_never_overlap_and_match_a_plain_search():
    rng = random.Random(4)
    for _ in range(60):
        item = [rng.choice("abcdefghijklmn") for _ in range(25)]
        cut = rng.randrange(25)
        text = [rng.choice("abcdefghijklmn") for _ in range(9)] + item[cut:] + ["z"] + item[:cut]
        seeds = np.array([(i, j) for i in range(len(text) - 3) for j in range(len(item) - 3)
                          if text[i:i + 4] == item[j:j + 4]]).reshape(-1, 2)
        tiles = decontamination.greedy_tiles(seeds, 4)
        for side in (0, 1):
            used = [tile[side] + step for tile in tiles for step in range(tile[2])]
            assert len(used) == len(set(used))
        assert all(text[i:i + k] == item[j:j + k] for i, j, k in tiles)
        assert sum(tile[2] for tile in tiles) == slow_tiles(text, item, 4)


@pytest.fixture
def tables(spark):
    moved = "Intro. Nobody in town had seen it before that DAY, over seven lazy dogs it flew -- the quick brown fox jumps."
    texts = [f"Some words first. {ITEM} And more.", moved, "The quick brown fox went home.", "", None, ITEM, ITEM]
    docs = spark.createDataFrame([(i, text, 1.0) for i, text in enumerate(texts)], "doc_id long, text string, coverage double")
    items = spark.createDataFrame([(7, ITEM), (8, None), (9, "too short"), (None, "")], "item_id long, text string")
    return docs, items


@pytest.mark.parametrize("sent_words", [1_000_000, 1])
def test_leaks_are_found_in_any_order(tables, monkeypatch, sent_words):
    monkeypatch.setattr(decontamination, "SENT_WORDS", sent_words)
    docs, items = tables
    rows = decontamination.find_leaks(docs, items).collect()
    assert {(row.doc_id, row.item_id) for row in rows} == {(0, 7), (1, 7), (5, 7), (6, 7)}
    assert {row.doc_id: row.n_tiles for row in rows}[1] == 3
    kept = decontamination.without_leaks(docs, items)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == [2, 3, 4]


def test_joined_and_sent_benchmarks_give_the_same_leaks(spark, monkeypatch):
    rng = random.Random(8)
    phrase = "which of the following is"
    items = [f"{phrase} " + " ".join(rng.choice("abcdefghij") for _ in range(rng.randrange(3, 30))) for _ in range(40)]
    texts = [" ".join(rng.sample(items, 2)[0].split()[rng.randrange(8):]) + f" {phrase} x" * 5 for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    sent = sorted(decontamination.find_leaks(docs, benchmark).collect())
    monkeypatch.setattr(decontamination, "SENT_WORDS", 1)
    assert sent and sorted(decontamination.find_leaks(docs, benchmark).collect()) == sent


def test_a_phrase_of_many_items_in_a_long_text_needs_little_memory():
    items = [f"which of the following item{i} names thing{i} or part{i} of whole{i}" for i in range(5000)]
    index = decontamination.ItemIndex(list(range(5000)), items, 4, 0.6)
    text = "which of the following " * 3000 + items[77]
    tracemalloc.start()
    found = list(index.leaks(pa.array([text, None, text])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [(row, item) for row, item, *_ in found] == [(0, 77), (2, 77)]
    assert peak < 100_000_000


def test_empty_tables(tables):
    docs, items = tables
    assert decontamination.find_leaks(docs.limit(0), items).count() == 0
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0
    assert decontamination.without_leaks(docs, items.limit(0)).count() == docs.count()

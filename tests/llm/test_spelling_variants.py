"""Spelling variants: equal to comparing every word with every other one."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tickwork.llm import spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(texts: list[str | None]) -> list[tuple]:
    counts = Counter()
    for text in texts:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        counts.update(re.findall("[a-zÀ-ÿ]+", lowered))
    counts = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    best = {word: min(others, key=lambda o: (-counts[o], o)) for word, others in near.items() if others}
    forms = {word: other for word, other in best.items() if counts[other] >= 2 * counts[word]}

    def root(word: str) -> str:
        return root(forms[word]) if word in forms else word

    return sorted((word, forms.get(word), root(word), n, len(near[word]), counts.get(forms.get(word)))
                  for word, n in counts.items())


def found(spark, texts):
    docs = spark.createDataFrame([(text, "x", 1) for text in texts], "text string, word string, n long").repartition(3)
    return sorted((tuple(row) for row in spelling_variants.spelling_variants(docs).collect()), key=lambda row: row[0])


def test_variants_equal_an_all_pairs_comparison(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("ablé", k=rng.randint(4, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(300)], k=400)) for _ in range(20)]
    expected = plain_variants(texts)
    assert found(spark, texts) == expected
    assert sum(row[1] is not None for row in expected) > 20


def test_odd_texts(spark):
    texts = [None, "", "12 -- ?", "Hello hello HELLO hellllo hellllo hellllo helllo helllo helllo " * 2, "École École École école " * 3,
             "cafés cafés cafés cafes cafes cafes", "aaaaa aaaaa aaaaa aaaaaa aaaaaa aaaaaa", ("x" * 20_000 + " ") * 3,
             ("x" * 20_001 + " ") * 7, "\U0001f600house\U0001f600house houseāhouse", "mouse×mouse " * 3]
    assert found(spark, texts) == plain_variants(texts)


def test_chains_of_forms_lead_to_the_last(spark):
    chain = ["abcdefgh", "abcdefg", "abcdef", "abcde"]
    texts = [" ".join(word for at, word in enumerate(chain) for _ in range(3 * 2 ** at))]
    rows = found(spark, texts)
    assert rows == plain_variants(texts)
    assert {row[2] for row in rows} == {"abcde"}


@pytest.mark.parametrize("texts", [[], [None], ["a bc"]])
def test_without_words_the_result_is_empty(spark, texts):
    assert found(spark, texts) == []

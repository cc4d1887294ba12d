"""Quality rules against a plain Python count of the same definitions."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tickwork.llm import quality_rules


def expected_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    found = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if found[window] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def make_texts() -> list[str | None]:
    rng = random.Random(5)
    texts = [None, "", " \t\n", "a", "a b", "a b a b a b", "x y z x y z x y z", "é 東京 b | # <a>\r\nline\nline\n\nline",
             "same line\n" * 30, "😀 word " * 40]
    for size in (10, 60, 200, 3000):
        texts += [" ".join(rng.choice("abcdefgh") for _ in range(size)),
                  "\n".join(" ".join(f"w{rng.randrange(400)}" for _ in range(9)) for _ in range(size // 9))]
    return texts


def test_counts_equal_plain_python(spark):
    texts = make_texts()
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, n_words int")
    rows = {row.doc_id: row for row in quality_rules.apply_rules(docs).collect()}
    assert len(rows) == len(texts)
    for doc_id, text in enumerate(texts):
        row = rows[doc_id]
        counts = expected_counts(text)
        assert tuple(row[name] for name in quality_rules.COUNTS) == counts, text
        assert row.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (row.base_failed and row.kept)


def test_verdict_does_not_depend_on_rule_order(spark):
    clean = " ".join(f"word{i} reads" for i in range(60))
    texts = [clean, clean.upper(), " | ".join(f"item{i}" for i in range(60)), " ".join(f"w{i}###" for i in range(60)),
             "\n".join([*(f"line number {i} of text" for i in range(20)), *["menu"] * 20])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rules = quality_rules.default_rules()
    first = quality_rules.apply_rules(docs, rules, sample_rows=1).orderBy("doc_id").collect()
    second = quality_rules.apply_rules(docs, rules[::-1], sample_rows=1).orderBy("doc_id").collect()
    assert first == second
    assert [row.kept for row in first] == [True, False, False, False, False]


def test_rules_that_reject_most_per_second_come_first(spark):
    docs = spark.createDataFrame([(i, f"{i} " + " ".join(f"w{k}" for k in range(60))) for i in range(50)], "doc_id long, text string")
    rules = [quality_rules.Rule("never", F.lit(False)), quality_rules.Rule("always", F.lit(True))]
    ordered = quality_rules.order_rules(quality_rules.count_features(docs), rules)
    assert [rule.name for rule in ordered] == ["always", "never"]


def test_empty_table(spark):
    assert quality_rules.apply_rules(spark.createDataFrame([], "doc_id long, text string")).count() == 0

"""Token totals: signed changes add up, and a repeated batch counts once."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from tickwork.llm import token_counts
from tickwork.llm.tokenizing import read_tokenizer

ROWS = [(1, "one two", "a", "en"), (2, "three", "a", "en"), (3, None, None, "fr"), (4, "vier fünf", "b", None), (4, "vier fünf", "b", None)]
SCHEMA = "doc_id long, text string, source string, lang string"


@pytest.fixture(scope="module")
def counter(spark):
    definition = read_tokenizer("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(definition)
    return (lambda rows: token_counts.count_tokens(spark.createDataFrame(rows, SCHEMA), "v1", definition),
            lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids))


def totals(rollup) -> dict:
    return {(row.source, row.lang, row.tokenizer): (row.n_docs, row.n_tokens) for row in rollup.totals().collect()}


def test_totals_follow_inserts_deletes_and_revisions(spark, tmp_path, counter):
    count, size = counter
    rollup = token_counts.TokenRollup(spark, f"{tmp_path}/rollup")
    assert totals(rollup) == {}
    for _ in range(2):  # a retried batch
        rollup.commit("first", token_counts.inserts(count(ROWS)))
    expected = {("a", "en", "v1"): (2, size("one two") + size("three")), (None, "fr", "v1"): (1, 0),
                ("b", None, "v1"): (2, 2 * size("vier fünf"))}
    assert totals(rollup) == expected

    revised = [(1, "one two and more", "c", "en")]
    rollup.commit("second", token_counts.revisions(count(ROWS[:1]), count(revised)))
    rollup.commit("third", token_counts.deletes(count(ROWS[3:])))
    assert totals(rollup) == {("a", "en", "v1"): (1, size("three")), ("c", "en", "v1"): (1, size("one two and more")),
                              (None, "fr", "v1"): (1, 0)}


def test_exact_counts_replace_estimates(spark, tmp_path, counter):
    long_text = "one two " * 40_000
    docs = spark.createDataFrame([*ROWS, (5, long_text, "a", "en")], SCHEMA)
    rollup = token_counts.TokenRollup(spark, f"{tmp_path}/rollup")
    rollup.commit("estimates", token_counts.inserts(token_counts.estimate_tokens(docs, "estimate")))
    assert totals(rollup)["a", "en", "estimate"] == (3, 2 + 2 + len(long_text) // 4)

    _, size = counter
    token_counts.count_corpus(rollup, docs, {"v1": read_tokenizer("byte_bpe_50k.json")})
    assert totals(rollup) == {("a", "en", "v1"): (3, size("one two") + size("three") + size(long_text)),
                              (None, "fr", "v1"): (1, 0), ("b", None, "v1"): (2, 2 * size("vier fünf"))}


def test_an_empty_table_adds_nothing(spark, tmp_path):
    rollup = token_counts.TokenRollup(spark, f"{tmp_path}/rollup")
    token_counts.count_corpus(rollup, spark.createDataFrame([], SCHEMA), {"v1": read_tokenizer("byte_bpe_50k.json")})
    assert totals(rollup) == {}


def test_a_batch_cut_short_is_written_anew(spark, tmp_path, counter):
    rollup = token_counts.TokenRollup(spark, f"{tmp_path}/rollup")
    (tmp_path / "rollup" / "batch=first" / "version=1").mkdir(parents=True)  # no success mark
    rollup.commit("first", token_counts.inserts(counter[0](ROWS[2:3])))
    assert totals(rollup) == {(None, "fr", "v1"): (1, 0)}


def test_batch_names_are_checked(spark, tmp_path, counter):
    with pytest.raises(ValueError):
        token_counts.TokenRollup(spark, str(tmp_path)).commit("../x", token_counts.inserts(counter[0](ROWS)))

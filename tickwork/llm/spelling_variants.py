"""Grouping spelling variants: words of a corpus that differ by one letter.

Every prefix of a word is a node of a trie, and every suffix one of a trie of reversed
words. A word that skips one position is a pair of such nodes, and so is a word cut in two.
Words that share a pair of nodes are exactly those that differ there by a replaced letter
(both skip one) or by an inserted one (one skips, the other is cut), so neighbours meet in
a join on two integers and no two words are compared otherwise.

A node's number is a hash that continues the number of the node above it. Tasks
therefore agree on all numbers without a shared trie; a pair has 128 bits.

Each word then points to its most frequent neighbour, if that is at least twice as
frequent, and the pointers lead on to the form that a group of variants has in common.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwork.llm.batches import text_slices
from tickwork.llm.word_hashes import BASE, mix
from tickwork.session import checkpoint_root

MIN_LETTERS = 5
MIN_COUNT = 3
FORM_RATIO = 2
COUNTED_WORDS = 200_000
PAIR_SLICE = 4096

WORD = re.compile("[a-zÀ-ÿ]+")
CUT, SKIPPED, SKIPPED_FIRST = range(3)
PAIRS = pa.schema([("prefix", pa.int64()), ("suffix", pa.int64()), ("kind", pa.int8()), ("place", pa.int64()), ("n", pa.int64())])
PAIRS_DDL = "prefix long, suffix long, kind byte, place long, n long"


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` for each word of the texts with enough letters and occurrences.

    Words are runs of Latin letters of the first 256 characters, with A-Z taken as a-z.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                                              names=["word", "n"])

        for part in text_slices(batches):
            for text in part.column("text").drop_null().to_pylist():
                found.update(WORD.findall(text.encode().lower().decode()))  # bytes change case for A-Z only
            if len(found) > COUNTED_WORDS:
                yield counted()
                found.clear()
        yield counted()

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long").where(
        F.length("word") >= min_letters).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def trie_nodes(letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray, step: int) -> np.ndarray:
    """Numbers of the nodes on the way of each word through a trie, the root included.

    ``letters`` are read from ``starts`` on, forwards or backwards as ``step`` is 1 or -1.
    """
    begins = np.cumsum(sizes + 1) - sizes - 1
    nodes = np.zeros(int(sizes.sum()) + len(sizes), np.uint64)
    order = np.argsort(-sizes, kind="stable")
    longer = np.searchsorted(-sizes[order], -np.arange(int(sizes.max(initial=0))), "left")
    for depth, count in enumerate(longer.tolist()):
        at = order[:count]
        place = begins[at] + depth
        nodes[place + 1] = mix(nodes[place] * np.uint64(BASE) + letters[starts[at] + step * depth] + np.uint64(1))
    return nodes


def node_pairs(words: DataFrame) -> DataFrame:
    """The pairs of nodes of each word of ``words`` (``place``, ``word``, ``n``), skipping one letter or none.

    Skipping any letter of a run such as ``ll`` gives the same word; ``kind`` marks the first.
    """
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "word", PAIR_SLICE * 8):
            texts = part.column("word").to_pylist()
            letters = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(np.uint64)
            sizes = np.array([len(text) for text in texts], np.int64)
            starts = np.cumsum(sizes) - sizes
            prefixes, suffixes = trie_nodes(letters, starts, sizes, 1), trie_nodes(letters, starts + sizes - 1, sizes, -1)
            roots = np.cumsum(sizes + 1) - sizes - 1

            skipping = np.repeat(np.arange(len(sizes)), sizes)
            skipped = np.arange(len(letters)) - starts[skipping]
            first = np.append(True, letters[1:] != letters[:-1])[:len(letters)] | (skipped == 0)
            cutting = np.repeat(np.arange(len(sizes)), sizes + 1)
            cut = np.arange(len(cutting)) - roots[cutting]
            word = np.append(skipping, cutting)
            prefix, gap = np.append(skipped, cut), np.append(np.ones(len(skipped), np.int64), np.zeros(len(cut), np.int64))
            kinds = np.append(np.where(first, SKIPPED_FIRST, SKIPPED), np.full(len(cut), CUT))
            yield pa.RecordBatch.from_arrays([
                pa.array(prefixes[roots[word] + prefix].view(np.int64)),
                pa.array(suffixes[roots[word] + sizes[word] - prefix - gap].view(np.int64)), pa.array(kinds.astype(np.int8)),
                part.column("place").take(pa.array(word)), part.column("n").take(pa.array(word))], schema=PAIRS)

    return words.select("place", "word", "n").mapInArrow(number, PAIRS_DDL)


def _near(one: Column, other: Column) -> Column:
    """Whether two words that share a pair of nodes are neighbours there."""
    replaced = (one["kind"] != CUT) & (other["kind"] != CUT) & (one["place"] != other["place"])
    return replaced | (one["kind"] + other["kind"] == SKIPPED_FIRST) & ((one["kind"] == CUT) | (other["kind"] == CUT))


def neighbours(words: DataFrame) -> DataFrame:
    """``place``, ``n_near`` and the most frequent neighbour ``best(n, before)`` of each word that has any.

    ``before`` is the negative ``place``, so among equals the first word wins. At one pair
    of nodes there is at most one word for each letter and one more, whatever the corpus.
    """
    shared = node_pairs(words).groupBy("prefix", "suffix").agg(
        F.collect_list(F.struct("kind", "place", "n")).alias("members")).where(F.size("members") > 1)
    near = shared.select("members", F.explode("members").alias("own")).select(
        "own.place", F.filter("members", lambda other: _near(F.col("own"), other)).alias("near")).where(F.size("near") > 0)
    best = F.array_max(F.transform("near", lambda other: F.struct(other["n"].alias("n"), (-other["place"]).alias("before"))))
    return near.select("place", F.size("near").alias("n_near"), best.alias("best")).groupBy("place").agg(
        F.sum("n_near").alias("n_near"), F.max("best").alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Where the pointers ``forms`` (``place``, ``form``) end: ``place`` and ``root``.

    Each step doubles the distance covered. A form is at least twice as frequent as its
    variant, so no chain is longer than the binary digits of the largest count.
    """
    ends = forms.select("place", F.col("form").alias("root")).checkpoint()
    while True:
        onward = ends.select(F.col("place").alias("root"), F.col("root").alias("onward"))
        if ends.join(onward, "root", "left_semi").isEmpty():
            return ends
        ends = ends.join(onward, "root", "left").select("place", F.coalesce("onward", "root").alias("root")).checkpoint()


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """The words of ``docs`` (``text``) with their usual form.

    Returns for each word ``word``, ``n`` (occurrences), ``n_near`` (words that differ by one
    inserted, deleted or replaced letter), ``form`` and ``form_n`` (the most frequent of these,
    if it is at least twice as frequent; else null) and ``root`` (the last form that the forms
    lead to; the word itself if it has none). Repeated rows count as often as they occur,
    null texts have no words, and without words the result is empty.
    """
    checkpoint_root(docs.sparkSession)
    # Numbers in code-point order, so that they also settle ties.
    words = count_words(docs, min_letters, min_count).orderBy("word").withColumn(
        "place", F.monotonically_increasing_id()).checkpoint()
    near = words.join(neighbours(words), "place", "left").select(
        "place", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("best.n") >= FORM_RATIO * F.col("n"), -F.col("best.before")).alias("form_place")).checkpoint()
    ends = last_forms(near.where("form_place is not null").select("place", F.col("form_place").alias("form")))
    form = words.select(F.col("place").alias("form_place"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    root = ends.join(words.select(F.col("place").alias("root"), F.col("word").alias("root_word")), "root").select("place", "root_word")
    return near.join(form, "form_place", "left").join(root, "place", "left").select(
        "word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")

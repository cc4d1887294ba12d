"""Exact links between documents that some search has put into groups of candidates.

A group of candidates becomes one tile, or several if it is large: it is then cut into
bands of similar set sizes, and a large band into blocks. Linked sets lie in the same band
or in neighbouring ones, so each pair of blocks from such bands is a tile of its own.

Inside a tile, sets are sorted by size and compared as hashed bitmaps. The bits that one
has and the other lacks bound their overlap from above; only pairs that pass are
intersected exactly, and only while they are still unconnected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwork.llm.batches import text_slices
from tickwork.llm.components import connected_components
from tickwork.llm.word_hashes import BASE, Words, hash_words, mix

BAND_GROWTH = 1.25
TILE_SETS = 4_000
TILE_NGRAMS = 3_000_000
PRINTS = ["n_shingles", "print_a", "print_b"]
LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; a shorter text is one n-gram."""
    grams = words.ngrams(size)
    for start, stop in zip(words.cuts[:-1].tolist(), words.cuts[1:].tolist()):
        if stop - start >= size:
            own = np.sort(grams[start:stop - size + 1])
            yield own[np.append(True, own[1:] != own[:-1])]
        elif stop > start:
            own = words.hashes[start:stop]
            powers = np.uint64(BASE) ** np.arange(1, len(own) + 1, dtype=np.uint64)
            yield mix(np.array([(own * powers).sum() + np.uint64(len(own))], np.uint64))
        else:
            yield np.zeros(0, np.uint64)


def _bitmaps(sets: list[np.ndarray], bits: int) -> np.ndarray:
    """A bitmap of ``bits`` bits for each set, with a bit for the first digits of each n-gram hash."""
    table = np.zeros((len(sets), bits // 64), np.uint64)
    for row, own in zip(table, sets):
        place = own >> np.uint64(65 - bits.bit_length())
        np.bitwise_or.at(row, (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
    return table


def link_tile(ids: np.ndarray, sides: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A link from each document to the smallest one that it is connected with through links.

    In a tile of two blocks, which ``sides`` tells apart, only sets of different blocks are
    compared. Exact: a pair is left out only if its bitmaps rule it out, or if other links
    connect it already.
    """
    order = np.lexsort((ids, [len(own) for own in sets]))
    ids, sides, sets = ids[order], sides[order], [sets[i] for i in order]
    within = np.all(sides == sides[0])
    sizes = np.array([len(own) for own in sets], np.int64)
    group = np.arange(len(sets))
    first = 0
    while first < len(sets):  # one band of sizes at a time, with bitmaps to fit
        largest = 2 * int(sizes[first])
        stop = int(np.searchsorted(sizes, largest, "right"))
        reach = int(np.searchsorted(sizes, largest * 100 // percent, "right"))
        bitmaps = _bitmaps(sets[first:reach], max(256, 1 << (2 * largest - 1).bit_length()))
        for i in range(first, stop):
            end = np.searchsorted(sizes, sizes[i] * 100 // percent, "right")
            others = i + 1 + np.flatnonzero((group[i + 1:end] != group[i]) & (within | (sides[i + 1:end] != sides[i])))
            if not len(others):
                continue
            # 100 * overlap >= percent * union, with union = both sizes - overlap
            needed = -(-percent * (sizes[i] + sizes[others]) // (100 + percent))
            differing = np.bitwise_count(bitmaps[i - first] ^ bitmaps[others - first]).sum(axis=1, dtype=np.int64)
            passed = sizes[i] + sizes[others] - differing >= 2 * needed
            for j, need in zip(others[passed].tolist(), needed[passed].tolist()):
                if group[j] != group[i]:
                    at = np.minimum(np.searchsorted(sets[i], sets[j]), len(sets[i]) - 1)
                    if np.count_nonzero(sets[i][at] == sets[j]) >= need:
                        group[group == group[j]] = group[i]
        first = stop
    roots = {}
    for own, doc_id in zip(group.tolist(), ids.tolist()):
        roots[own] = min(roots.get(own, doc_id), doc_id)
    return [(doc_id, roots[own]) for own, doc_id in zip(group.tolist(), ids.tolist()) if doc_id != roots[own]]


def tiles(placed: DataFrame, percent: int) -> DataFrame:
    """``doc_id``, ``tile`` and ``side`` for the documents of ``placed`` (``first``, ``component``, ``n_shingles``)."""
    parts = F.ceil(F.greatest(F.count("*") / TILE_SETS, F.sum("n_shingles") / TILE_NGRAMS)).cast("int")
    groups = placed.groupBy("component").agg(parts.alias("parts"), F.count("*").alias("sets")).where("sets > 1")
    growth = math.log(max(BAND_GROWTH, 101 / percent))
    band = F.when(F.col("parts") > 1, F.floor(F.log("n_shingles") / growth)).otherwise(0).cast("int").alias("band")
    banded = placed.join(groups, "component").select("first", "component", "n_shingles", band).checkpoint()

    cells = banded.groupBy("component", "band").agg(parts.alias("parts"))
    near = cells.select("component", F.explode(F.array(*(F.col("band") + step for step in (-1, 0, 1)))).alias("band"),
                        F.col("band").alias("other_band"), F.col("parts").alias("other_parts"))
    own = F.struct("band", F.pmod(F.xxhash64("first"), F.col("parts")).cast("int").alias("block"))
    other = F.struct(F.col("other_band").alias("band"), F.col("other_block").alias("block"))
    return banded.join(cells.join(near, ["component", "band"]), ["component", "band"]).withColumn(
        "other_block", F.explode(F.sequence(F.lit(0), F.col("other_parts") - 1))).select(
            F.col("first").alias("doc_id"), F.xxhash64("component", F.least(own, other), F.greatest(own, other)).alias("tile"),
            (own < other).alias("side"))


def _links(texts: DataFrame, ngram: int, percent: int) -> DataFrame:
    """Links ``a, b`` found in each tile of ``texts(tile, side, doc_id, text)``, whose rows come sorted by tile."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, members = None, []

        def close() -> pa.RecordBatch:
            ids, sides, sets = zip(*members)
            found = link_tile(np.array(ids), np.array(sides), list(sets), percent) if len(ids) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([link[end] for link in found], pa.int64()) for end in (0, 1)], schema=LINKS)

        for part in text_slices(batches):
            sets = shingle_sets(hash_words(part.column("text")), ngram)
            for tile, *member in zip(*(part.column(name).to_pylist() for name in ("tile", "doc_id", "side")), sets):
                if tile != now:
                    if members:
                        yield close()
                    now, members = tile, []
                members.append(member)
        if members:
            yield close()

    return texts.select("tile", "side", "doc_id", "text").mapInArrow(compare, "a long, b long")


def linked_groups(docs: DataFrame, signed: DataFrame, near: DataFrame, ngram: int, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``signed``.

    ``signed`` has ``doc_id`` and the size and fingerprint of the n-grams of every row of
    ``docs`` (``doc_id``, ``text``). ``near(node, component)`` names the group of candidates of
    the smallest document with each fingerprint; those without one link with nothing.
    Equal sets are copies and need no comparison.
    """
    firsts = signed.where("doc_id is not null and n_shingles > 0").groupBy(*PRINTS).agg(F.min("doc_id").alias("first"))
    placed = firsts.join(near, F.col("first") == F.col("node")).select("first", "component", "n_shingles").checkpoint()
    texts = docs.join(tiles(placed, percent), "doc_id")
    groups = connected_components(_links(texts.repartition("tile").sortWithinPartitions("tile"), ngram, percent))
    named = firsts.join(groups, F.col("first") == F.col("node"), "left").select(
        *PRINTS, F.coalesce("component", "first").alias("component_id"))
    return signed.join(named, PRINTS, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))

"""Benchmark decontamination by greedy string tiling.

A test item counts as leaked into a document when enough of its words are covered
by tiles: matching word runs that overlap in neither text. Tiles may stand in any
order, so a passage whose sentences were moved about is caught as well.

Seeds are the n-grams that a document and an item share. Runs of seeds are the
matches that a rolling hash would find; the longest is marked first, then the
longest of what is left, and so on.

A benchmark of up to a million words goes to the tasks whole, and documents stay
where they are. A larger one is joined with the documents on shared n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwork.llm.batches import text_slices
from tickwork.llm.word_hashes import Words, hash_words

MIN_TILE = 4
MIN_COVERAGE = 0.6
SENT_WORDS = 1_000_000  # largest benchmark that is sent to every task
LISTED_PAIRS = 1_000_000

LEAKS = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("item_words", pa.int64()),
                   ("covered_words", pa.int64()), ("coverage", pa.float64()), ("n_tiles", pa.int64())])
LEAKS_DDL = "doc_id long, item_id long, item_words long, covered_words long, coverage double, n_tiles long"


def plain_words(texts: pa.Array) -> Words:
    """Words of letters and digits only, in lower case."""
    return hash_words(pc.utf8_lower(pc.replace_substring_regex(texts, r"[^\pL\pN]+", " ")))


def greedy_tiles(seeds: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """Tiles ``(place in document, place in item, words)``, longest first.

    ``seeds`` has a row for each pair of places from which ``size`` words are equal.
    """
    tiles = []
    seeds = seeds[np.lexsort((seeds[:, 0], seeds[:, 0] - seeds[:, 1]))]
    while len(seeds):
        breaks = np.flatnonzero((np.diff(seeds, axis=0) != 1).any(axis=1)) + 1
        starts, stops = np.append(0, breaks), np.append(breaks, len(seeds))
        longest = int(np.argmax(stops - starts))
        place, item = seeds[starts[longest]].tolist()
        words = int(stops[longest] - starts[longest]) + size - 1
        tiles.append((place, item, words))
        free = [(seeds[:, side] + size <= at) | (seeds[:, side] >= at + words) for side, at in ((0, place), (1, item))]
        seeds = seeds[free[0] & free[1]]
    return tiles


def whole_ngrams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and place of every n-gram that lies within one text."""
    grams = words.ngrams(size)
    text = np.searchsorted(words.cuts, np.arange(len(grams)), "right") - 1
    inside = np.flatnonzero(np.arange(len(grams)) + size <= words.cuts[text + 1])
    return grams[inside], text[inside], inside - words.cuts[text[inside]]


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of each range in turn."""
    return np.repeat(starts + counts - np.cumsum(counts), counts) + np.arange(counts.sum())


class ItemIndex:
    """Test items, indexed by their n-grams."""

    def __init__(self, item_ids: list[int], texts: list[str], min_tile: int, min_coverage: float):
        words = plain_words(pa.array(texts, pa.string()))
        self.size, self.item_ids, self.lengths = min_tile, np.array(item_ids, np.int64), np.diff(words.cuts)
        self.needed = min_coverage * self.lengths
        grams, items, places = whole_ngrams(words, min_tile)
        self.seeds, seeds = np.unique(grams, return_inverse=True)
        by_seed, by_item = np.argsort(seeds, kind="stable"), np.lexsort((seeds, items))
        self.items, self.firsts = items[by_seed], np.searchsorted(seeds[by_seed], np.arange(len(self.seeds) + 1))
        self.item_seeds, self.places = seeds[by_item], places[by_item]
        self.item_cuts = np.searchsorted(items[by_item], np.arange(len(texts) + 1))

    def candidates(self, text: np.ndarray, seed: np.ndarray) -> Iterator[tuple[int, int]]:
        """Every ``(text, item)`` that shares seeds at enough places of the item to reach the coverage.

        A seed counts once however often a text repeats it, and texts are taken a few at a
        time, so a stock phrase of many items needs little memory.
        """
        text, seed = np.divmod(np.unique(text * len(self.seeds) + seed), len(self.seeds))
        counts = self.firsts[seed + 1] - self.firsts[seed]
        begins = np.flatnonzero(np.diff(text, prepend=-1))
        part = (np.cumsum(counts) - counts)[begins] // LISTED_PAIRS
        cuts = [*begins[np.flatnonzero(np.diff(part, prepend=-1))].tolist(), len(text)]
        for start, stop in zip(cuts, cuts[1:]):
            item = self.items[spread(self.firsts[seed[start:stop]], counts[start:stop])]
            pairs, shared = np.unique(np.repeat(text[start:stop], counts[start:stop]) * len(self.lengths) + item, return_counts=True)
            pairs = pairs[shared * self.size >= self.needed[pairs % len(self.lengths)]]
            yield from zip((pairs // len(self.lengths)).tolist(), (pairs % len(self.lengths)).tolist())

    def leaks(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """``(text, item, covered words, tiles)`` for every item that reaches the coverage in a text."""
        grams, text, places = whole_ngrams(plain_words(texts), self.size)
        if not len(grams) or not len(self.seeds):
            return
        seed = np.minimum(np.searchsorted(self.seeds, grams), len(self.seeds) - 1)
        known = self.seeds[seed] == grams
        text, places, seed = text[known], places[known], seed[known]
        cuts = np.searchsorted(text, np.arange(len(texts) + 1))
        for row, item in self.candidates(text, seed):
            own, first = slice(cuts[row], cuts[row + 1]), self.item_cuts[item]
            sought = self.item_seeds[first:self.item_cuts[item + 1]]
            starts = np.searchsorted(sought, seed[own])
            counts = np.searchsorted(sought, seed[own], "right") - starts
            tiles = greedy_tiles(np.column_stack([np.repeat(places[own], counts), self.places[first + spread(starts, counts)]]), self.size)
            covered = sum(tile[2] for tile in tiles)
            if covered >= self.needed[item]:
                yield row, item, covered, len(tiles)

    def leak_rows(self, ids: list[int], texts: pa.Array) -> list[dict]:
        """The leaks into ``texts`` as rows of ``LEAKS``."""
        return [{"doc_id": ids[text], "item_id": int(self.item_ids[item]), "item_words": int(self.lengths[item]),
                 "covered_words": covered, "coverage": covered / int(self.lengths[item]), "n_tiles": tiles}
                for text, item, covered, tiles in self.leaks(texts)]


def small_index(items: DataFrame, min_tile: int, min_coverage: float) -> ItemIndex | None:
    """An index of ``items`` (``item_id``, ``text``), or None where they have more than ``SENT_WORDS`` words."""
    if (items.agg(F.sum(F.size(F.split("text", " ")))).first()[0] or 0) > SENT_WORDS:
        return None
    rows = items.collect()
    return ItemIndex([row.item_id for row in rows], [row.text for row in rows], min_tile, min_coverage)


def ngrams_by_text(table: DataFrame, size: int) -> DataFrame:
    """``key``, ``gram``, ``places`` and ``words`` for each n-gram of each text of ``table`` (``key``, ``text``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = plain_words(part.column("text"))
            grams, text, _ = whole_ngrams(words, size)
            order = np.lexsort((grams, text))
            grams, text = grams[order].view(np.int64), text[order]
            firsts = np.flatnonzero(np.append(True, (np.diff(grams) != 0) | (np.diff(text) != 0))[:len(grams)])
            yield pa.RecordBatch.from_arrays([
                part.column("key").take(pa.array(text[firsts])), pa.array(grams[firsts]),
                pa.array(np.diff(np.append(firsts, len(grams)))), pa.array(np.diff(words.cuts)[text[firsts]])],
                names=["key", "gram", "places", "words"])

    return table.mapInArrow(count, "key long, gram long, places long, words long").dropDuplicates(["key", "gram"])


def joined_leaks(docs: DataFrame, items: DataFrame, min_tile: int, min_coverage: float) -> DataFrame:
    """Leaks of a benchmark of any size, found by a join on n-grams.

    An item that reaches the coverage shares seeds at ``least`` or more of its places. Up to
    half of these may be its most usual n-grams, which are left out of the join; the
    others must then make up the rest.
    """
    docs, items = (table.withColumn("key", F.xxhash64("text")) for table in (docs, items))
    grams = ngrams_by_text(items.select("key", "text"), min_tile)
    uses = grams.groupBy("gram").agg(F.count("*").alias("uses"))
    least = F.greatest(F.lit(1), F.ceil(F.col("words") * min_coverage / min_tile))
    spared = F.floor((least - 1) / 2)
    so_far = F.sum("places").over(Window.partitionBy("key").orderBy(F.desc("uses"), "gram"))
    sought = grams.join(uses, "gram").withColumn("so_far", so_far).where(F.col("so_far") > spared).select(
        F.col("key").alias("item_key"), "gram", "places", (least - spared).alias("least"))
    pairs = ngrams_by_text(docs.select("key", "text"), min_tile).select("key", "gram").join(sought, "gram").groupBy(
        "key", "item_key").agg(F.sum("places").alias("shared"), F.first("least").alias("least")).where("shared >= least")

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, item_ids, items = (batch.column(name).to_pylist() for name in ("doc_id", "item_id", "item"))
            rows = [row for at in range(batch.num_rows) for row in ItemIndex(
                [item_ids[at]], [items[at]], min_tile, min_coverage).leak_rows([ids[at]], batch.column("text").slice(at, 1))]
            yield pa.RecordBatch.from_pylist(rows, schema=LEAKS)

    named = items.select(F.col("key").alias("item_key"), "item_id", F.col("text").alias("item"))
    return docs.join(pairs, "key").join(named, "item_key").select("doc_id", "text", "item_id", "item").mapInArrow(tile, LEAKS_DDL)


def known_items(benchmark: DataFrame) -> DataFrame:
    return benchmark.select(F.coalesce(F.col("item_id").cast("long"), F.lit(-1)).alias("item_id"),
                            F.col("text").cast("string")).where("text is not null")


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_tile: int = MIN_TILE,
               min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """One row for each document and test item of which the document covers enough.

    Only ``doc_id`` and ``text`` of ``docs`` are used. Null texts, and items shorter
    than a tile, match nothing; an item without ``item_id`` is reported as -1. Repeated
    rows on either side are reported each, and an empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    items = known_items(benchmark)
    index = small_index(items, min_tile, min_coverage)
    if index is None:
        return joined_leaks(docs, items, min_tile, min_coverage)
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield pa.RecordBatch.from_pylist(
                shared.value.leak_rows(part.column("doc_id").to_pylist(), part.column("text")), schema=LEAKS)

    return docs.mapInArrow(scan, LEAKS_DDL)


def without_leaks(docs: DataFrame, benchmark: DataFrame, min_tile: int = MIN_TILE,
                  min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``docs`` with all columns, without the rows whose text leaks a test item."""
    items = known_items(benchmark)
    index = small_index(items, min_tile, min_coverage)
    if index is None:
        texts = docs.where("text is not null").select(F.xxhash64("text").alias("doc_id"), "text")
        leaking = joined_leaks(texts, items, min_tile, min_coverage).select(F.col("doc_id").alias("leaking")).distinct()
        return docs.join(leaking, F.xxhash64("text") == F.col("leaking"), "left_anti")
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            leaking = {text for text, *_ in shared.value.leaks(pc.fill_null(part.column("text"), ""))}
            yield part.filter(pa.array([row not in leaking for row in range(part.num_rows)]))

    return docs.mapInArrow(keep, docs.schema)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Test items that leaked into the documents."""
    return find_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))

"""Exact n-gram Jaccard join that groups near-identical documents.

Two documents link when the Jaccard similarity of their word n-gram sets reaches a
threshold. The join loses no link and never forms all pairs of a group:

1. *Size bands.* Linked sets have similar sizes, so each set belongs to one band or
   two. Within a band the n-grams are dealt by hash into one more part than linked
   sets can have differences; two linked sets therefore agree wholly on some part.
   Sets too sparse to fill their parts meet through single n-grams, rare ones first.
   N-grams that very many documents share are left out of the parts.
   Documents that agree on a part are joined through the smallest one that has it.
2. *Tiles.* The connected documents, one for each distinct set, are compared exactly in
   tiles banded by size, where bitmaps bound the overlap of two sets (``set_tiles``).
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwork.llm.batches import bound_batches, text_slices
from tickwork.llm.components import connected_components
from tickwork.llm.set_tiles import BAND_GROWTH, linked_groups, shingle_sets
from tickwork.llm.word_hashes import BASE, hash_words, mix
from tickwork.session import checkpoint_root

NGRAM = 3
PERCENT = 90
POPULAR_SHARE = 0.001
COUNTED_NGRAMS = 1_000_000
NOTHING = np.zeros(0, np.uint64)

SIGNATURES_DDL = "doc_id long, n_shingles long, print_a long, print_b long"
PARTS = pa.schema([("part", pa.int64()), ("doc_id", pa.int64())])
NEAR = pa.schema([("part", pa.int64()), ("a", pa.int64()), ("b", pa.int64())])


class Bands:
    """Size bands for a threshold of ``percent``/100, and the part hashes of a set in them.

    Sets that link agree on more parts than there are ``spare`` ones. Empty parts are not
    listed, as very many sets would agree on them. If one of two linked sets has no more
    empty parts than that, one of the parts on which they agree is filled.
    """

    def __init__(self, percent: int):
        self.share = Fraction(percent, 100)
        self.growth = max(BAND_GROWTH, float(1 / self.share))
        self.edges = [1, 2]
        self.known: dict[int, tuple[np.ndarray, int]] = {}

    def band(self, size: int) -> int:
        while self.edges[-1] <= size:
            self.edges.append(max(self.edges[-1] + 1, int(self.edges[-1] * self.growth)))
        return int(np.searchsorted(self.edges, size, "right")) - 1

    def parts(self, band: int) -> tuple[np.ndarray, int]:
        """Hashes at which the parts of ``band`` begin, and how many parts are spare."""
        if band not in self.known:
            largest = self.edges[band + 1] - 1
            differences = int((1 - self.share) / (1 + self.share) * 2 * largest)
            spare = differences // 10
            count = differences + 1 + spare
            self.known[band] = np.array([(i << 64) // count for i in range(count)], np.uint64), spare
        return self.known[band]

    def part_hashes(self, shingles: np.ndarray, popular: np.ndarray = NOTHING) -> np.ndarray:
        """Hashes by which ``shingles`` meets every linked set, for each band in which one of equal or greater size may lie.

        ``popular`` n-grams are left out of the parts. That takes no difference away
        from two sets that adds to it, and keeps texts apart that share a stock phrase.
        A set that leaves many parts empty also gives its first n-grams, popular ones
        last: two linked sets share one of those.
        """
        if not len(shingles):
            return NOTHING
        low, high = self.band(len(shingles)), self.band(int(len(shingles) / self.share))
        filling, first = shingles, shingles
        if len(popular):
            at = np.minimum(np.searchsorted(popular, shingles), len(popular) - 1)
            filling = shingles[popular[at] != shingles]
            first = np.append(filling, shingles[popular[at] == shingles])
        first = first[:int(len(shingles) * (1 - self.share)) + 1]
        running = np.zeros(len(filling) + 1, np.uint64)
        np.cumsum(mix(filling ^ np.uint64(BASE)), out=running[1:])
        found = []
        for band in range(low, high + 1):
            limits, spare = self.parts(band)
            cuts = np.append(np.searchsorted(filling, limits), len(filling))
            places = np.arange(len(limits), dtype=np.uint64) + np.uint64(band << 40)
            hashes = mix(running[cuts[1:]] - running[cuts[:-1]] + mix(places + np.uint64(1)))
            filled = cuts[1:] > cuts[:-1]
            found.append(hashes[filled])
            if np.count_nonzero(~filled) > spare:
                found.append(mix(first + np.uint64(band)))
        return np.concatenate(found)


def popular_ngrams(docs: DataFrame, ngram: int = NGRAM) -> np.ndarray:
    """Sorted n-grams that occur in more than one document in ``1 / POPULAR_SHARE``.

    Each task counts its documents and passes on what is frequent there, so an n-gram
    that is frequent overall is never missed by all. The result has at most
    ``1 / POPULAR_SHARE`` entries per n-gram of an average document.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts, texts = NOTHING, np.zeros(0, np.int64), 0
        waiting, rows = [], 0

        def settle() -> tuple[np.ndarray, np.ndarray]:
            own = np.concatenate([NOTHING, *waiting])
            own.sort()
            starts = np.flatnonzero(np.append(True, own[1:] != own[:-1])[:len(own)])
            new = np.diff(starts, append=len(own))
            often = new >= max(2, POPULAR_SHARE * rows)
            return np.append(grams, own[starts[often]]), np.append(counts, new[often])

        for part in text_slices(batches):
            waiting += shingle_sets(hash_words(part.column("text")), ngram)
            texts, rows = texts + part.num_rows, rows + part.num_rows
            if sum(map(len, waiting)) >= COUNTED_NGRAMS:
                grams, counts = settle()
                waiting, rows = [], 0
        grams, counts = settle()
        yield pa.RecordBatch.from_arrays([
            pa.array(np.append(grams, np.uint64(0)).view(np.int64)), pa.array(np.append(counts, 0)),
            pa.array(np.append(np.zeros(len(grams), np.int64), texts))], names=["gram", "docs", "texts"])

    totals = docs.select("text").mapInArrow(count, "gram long, docs long, texts long").groupBy("gram").agg(
        F.sum("docs").alias("docs"), F.sum("texts").alias("texts")).checkpoint()
    texts = totals.agg(F.sum("texts")).first()[0] or 0
    rows = totals.where(F.col("docs") > max(10.0, POPULAR_SHARE * texts)).select("gram").toPandas()
    return np.sort(rows["gram"].to_numpy(np.int64).view(np.uint64))


def signatures(docs: DataFrame, ngram: int = NGRAM) -> DataFrame:
    """Set size and a 128-bit fingerprint of every document's n-grams."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("print_a", pa.int64()), ("print_b", pa.int64())])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = [(len(own), own.sum(), mix(own).sum()) for own in shingle_sets(hash_words(part.column("text")), ngram)]
            sizes, first, second = zip(*rows)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(np.array(first, np.uint64).view(np.int64)),
                pa.array(np.array(second, np.uint64).view(np.int64))], schema=schema)

    return docs.mapInArrow(sign, SIGNATURES_DDL)


def part_rows(docs: DataFrame, ngram: int = NGRAM, percent: int = PERCENT) -> DataFrame:
    """``part`` and ``doc_id`` for each part hash of every document."""
    popular = docs.sparkSession.sparkContext.broadcast(popular_ngrams(docs, ngram))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands(percent)
        for part in text_slices(batches):
            hashes = [bands.part_hashes(own, popular.value) for own in shingle_sets(hash_words(part.column("text")), ngram)]
            text = np.repeat(np.arange(len(hashes)), [len(own) for own in hashes])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate(hashes).view(np.int64)), part.column("doc_id").take(pa.array(text))], schema=PARTS)

    return docs.mapInArrow(deal, "part long, doc_id long")


def documents_near(parts: DataFrame) -> DataFrame:
    """Pairs ``a, b`` that connect all documents with a common part, through the smallest of them.

    Rows are sorted by part across the cluster, so each is moved once and a part that
    very many documents have is spread over several tasks. The first and the last part
    of a task may go on in another one; these are joined afterwards.
    """
    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, hub = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            part, ids = batch.column("part").to_numpy(), batch.column("doc_id").to_numpy()
            if last is None:
                yield pa.RecordBatch.from_pydict({"part": part[:1], "a": ids[:1], "b": ids[:1]}, schema=NEAR)
            starts = np.flatnonzero(np.append(part[0] != last, part[1:] != part[:-1]))
            runs = np.searchsorted(starts, np.arange(len(part)), "right")
            hubs = np.append(hub if hub is not None else 0, ids[starts])[runs]
            last, hub = part[-1], hubs[-1]
            pairs = np.unique(np.column_stack([ids, hubs])[ids != hubs], axis=0)
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(pairs), pa.int64()), pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], schema=NEAR)
        if last is not None:
            yield pa.RecordBatch.from_pydict({"part": [last], "a": [hub], "b": [hub]}, schema=NEAR)

    near = parts.repartitionByRange("part", "doc_id").sortWithinPartitions("part", "doc_id").mapInArrow(
        connect, "part long, a long, b long").distinct().checkpoint()
    cut = near.where("part is not null").select("part", "a")
    joined = cut.join(cut.groupBy("part").agg(F.min("a").alias("b")), "part").where("a != b")
    return near.where("part is null").select("a", "b").union(joined.select("a", "b"))


def near_duplicate_groups(docs: DataFrame, ngram: int = NGRAM, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` that links lead to, the document
    itself included. A text without words, or a null one, links with nothing. Rows
    that repeat a ``doc_id`` count as one document that has the links of each; a row
    without ``doc_id`` links with nothing and has a null component. Other columns are
    ignored, and an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    bound_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = signatures(docs, ngram).checkpoint()
    near = connected_components(documents_near(part_rows(docs.where("doc_id is not null"), ngram, percent)))
    return linked_groups(docs, signed, near, ngram, percent)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word n-gram sets are at least 90 % alike."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))

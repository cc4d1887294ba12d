"""Near duplicates by an LSH forest: MinHash signatures sorted in several orders.

1. *Signatures.* The n-gram hashes of a text fall into bins, and each bin keeps the smallest.
   Two texts agree on a bin as often as their sets are alike. An empty bin borrows from
   another one, by the same rule in every text.
2. *Orders.* Each order starts with bins of its own. In a sorted order, the neighbours of a
   text are those with the longest common beginning. How long that is follows from how many
   similar texts there are: where they are rare, few equal bins make two texts neighbours,
   and where they are many, it takes more. Neighbours that agree on too few of the
   other bins are left out.
3. *Links.* Texts connected through neighbours are compared on their full sets
   (``set_tiles``), so every link is exact.

Two texts that are just alike enough share the three bins that neighbours need in at least one
of the twelve orders, in all but one of 90,000 cases. Border rows of a sorted task miss
their neighbours in that order, but have them in the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwork.llm.batches import text_slices
from tickwork.llm.components import connected_components
from tickwork.llm.set_tiles import LINKS, PRINTS, linked_groups, shingle_sets
from tickwork.llm.word_hashes import hash_words, mix
from tickwork.session import checkpoint_root

NGRAM = 5
PERCENT = 85
ORDERS = 12
DEPTH = 8
LEAST_DEPTH = 3
NEIGHBOURS = 3
SKETCH_BINS = 64
SKETCH_MARGIN = 0.23  # five standard deviations of the share of equal bins

BINS = ORDERS * DEPTH
BORROWED = np.random.default_rng(11).integers(0, BINS, (2000, BINS))
SIGNATURES = pa.schema([
    ("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("print_a", pa.int64()), ("print_b", pa.int64()), ("bins", pa.binary())])
SIGNATURES_DDL = "doc_id long, n_shingles long, print_a long, print_b long, bins binary"


def min_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BINS`` 16-bit values for each sorted set of hashes; an empty set has zeros."""
    table = np.zeros((len(sets), BINS), np.uint16)
    filled = np.zeros((len(sets), BINS), bool)
    for row, own in enumerate(sets):
        bins = ((own >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
        least = np.flatnonzero(np.diff(bins, prepend=-1))  # sorted, so the first of each bin
        table[row, bins[least]] = mix(own[least]) & np.uint64(0xFFFF)
        filled[row, bins[least]] = True
    rows, bins = np.nonzero(~filled & filled.any(axis=1)[:, None])
    for step in BORROWED:
        if not len(rows):
            break
        lender = step[bins]
        found = filled[rows, lender]
        table[rows[found], bins[found]] = table[rows[found], lender[found]]
        rows, bins = rows[~found], bins[~found]
    return table


def signatures(docs: DataFrame, ngram: int = NGRAM) -> DataFrame:
    """Set size, a 128-bit fingerprint and the MinHash bins of every document."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            sets = list(shingle_sets(hash_words(part.column("text")), ngram))
            prints = [np.array([own.sum() for own in sets], np.uint64), np.array([mix(own).sum() for own in sets], np.uint64)]
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array([len(own) for own in sets], pa.int64()),
                *(pa.array(values.view(np.int64)) for values in prints),
                pa.array([row.tobytes() for row in min_hashes(sets)], pa.binary())], schema=SIGNATURES)

    return docs.mapInArrow(sign, SIGNATURES_DDL)


def _fixed_binary(rows: np.ndarray) -> pa.Array:
    """A binary column from a table with one byte per column."""
    places = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(places), pa.py_buffer(np.ascontiguousarray(rows))])


def forest(firsts: DataFrame) -> DataFrame:
    """A row for each order and document of ``firsts`` (``doc_id``, ``bins``): its sort key and a sketch of its bins."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            bins = np.frombuffer(b"".join(batch.column("bins").to_pylist()), np.uint16).reshape(-1, BINS)
            keys = bins.reshape(-1, ORDERS, DEPTH).view(np.uint8)
            order = np.broadcast_to(np.arange(ORDERS, dtype=np.uint8)[None, :, None], (len(bins), ORDERS, 1))
            sketch = np.repeat((bins[:, :SKETCH_BINS] & 0xFF).astype(np.uint8), ORDERS, axis=0)
            yield pa.RecordBatch.from_arrays([
                _fixed_binary(np.concatenate([order, keys], axis=2).reshape(-1, 1 + 2 * DEPTH)), _fixed_binary(sketch),
                pa.array(np.repeat(batch.column("doc_id").to_numpy(), ORDERS))], names=["key", "sketch", "doc_id"])

    return firsts.select("doc_id", "bins").mapInArrow(deal, "key binary, sketch binary, doc_id long")


def neighbours(rows: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Pairs ``a, b`` of documents that are neighbours in one of the orders of ``rows``."""
    equal = (percent / 100 - SKETCH_MARGIN) * SKETCH_BINS

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sketches = np.zeros((0, 1 + 2 * DEPTH), np.uint8), np.zeros((0, SKETCH_BINS), np.uint8)
        ids = np.zeros(0, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            own = [np.frombuffer(b"".join(batch.column(name).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
                   for name in ("key", "sketch")]
            keys = np.concatenate([keys[-NEIGHBOURS:], own[0]])
            sketches = np.concatenate([sketches[-NEIGHBOURS:], own[1]])
            ids = np.concatenate([ids[-NEIGHBOURS:], batch.column("doc_id").to_numpy()])
            for step in range(1, min(NEIGHBOURS, len(ids) - 1) + 1):
                begin = 1 + 2 * LEAST_DEPTH
                near = (keys[step:, :begin] == keys[:-step, :begin]).all(axis=1)
                near &= np.count_nonzero(sketches[step:] == sketches[:-step], axis=1) >= equal
                yield pa.RecordBatch.from_arrays([pa.array(ids[step:][near]), pa.array(ids[:-step][near])], schema=LINKS)

    return rows.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id").mapInArrow(scan, "a long, b long")


def near_duplicate_groups(docs: DataFrame, ngram: int = NGRAM, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents link when ``percent`` of the n-grams of both together are common to both.
    ``component_id`` is the smallest ``doc_id`` that links lead to, the document itself
    included, and ``kept`` marks that document. A text without words, or a null one, links
    with nothing. Rows that repeat a ``doc_id`` count as one document that has the links of
    each; a row without ``doc_id`` links with nothing, has a null component and is kept. Other
    columns are ignored, and an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = signatures(docs, ngram).checkpoint()
    firsts = signed.where("doc_id is not null and n_shingles > 0").groupBy(*PRINTS).agg(
        F.min(F.struct("doc_id", "bins")).alias("first")).select("first.*")
    near = connected_components(neighbours(forest(firsts), percent))
    return linked_groups(docs, signed.drop("bins"), near, ngram, percent).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose five-word n-gram sets are at least 85 % alike."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))

"""Repeated passages found with a sparse suffix array over words.

A full suffix array has one entry per word. Here only suffixes at minimiser
positions are kept: in each window of words, the position whose n-gram has the
smallest hash. Equal passages choose equal positions, so every passage of
``MIN_WORDS`` words has an entry near its start whose first ``CORE`` words lie
inside the passage.

The entries are sorted across the cluster by those words, then by document. Equal
entries become neighbours, and each entry carries the words around its core, by
which a match is extended left and right. Sorting by range spreads a passage that
very many documents share over several tasks; entries of a run that is cut by a
task's border are compared in a second step, by the passages new in each part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tickwork.llm.batches import bound_batches, text_slices
from tickwork.llm.word_hashes import BASE, Words, hash_words, mix
from tickwork.session import checkpoint_root

MIN_WORDS = 50
WINDOW = 24
NGRAM = 5
CORE = MIN_WORDS - WINDOW + 1
REACH = WINDOW - 1
BLOCK_ROWS = 50_000

ENTRIES = pa.schema([("core", pa.int64()), ("doc_id", pa.int64()), ("at", pa.int32()), ("around", pa.binary())])
ENTRIES_DDL = "core long, doc_id long, at int, around binary"
FOUND = pa.schema([("passage", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32()), ("stop", pa.int32()),
                   ("copy_of", pa.int64()), ("copy_start", pa.int32())])
FOUND_DDL = "passage long, doc_id long, start int, stop int, copy_of long, copy_start int"


def minimisers(words: Words) -> np.ndarray:
    """Positions of the words at which a suffix is kept, over all texts of ``words``."""
    grams = words.ngrams(NGRAM)
    if len(grams) < WINDOW:
        return np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(grams, WINDOW)
    chosen = np.arange(len(windows)) + np.concatenate(
        [windows[i:i + 65536].argmin(axis=1) for i in range(0, len(windows), 65536)])
    ends = np.repeat(words.cuts[1:], np.diff(words.cuts))
    chosen = np.unique(chosen[np.arange(len(windows)) + WINDOW + NGRAM - 1 <= ends[:len(windows)]])
    return chosen[chosen + CORE <= ends[chosen]]


def _words_around(words: Words, chosen: np.ndarray) -> np.ndarray:
    """16-bit marks of the words left of each core, nearest first, then right of it; 0 where the text ends."""
    marks = np.maximum(words.hashes >> np.uint64(48), 1).astype("<u2")
    text = np.searchsorted(words.cuts, chosen, "right") - 1
    steps = np.arange(REACH)
    places = np.hstack([chosen[:, None] - 1 - steps, chosen[:, None] + CORE + steps])
    inside = (places >= words.cuts[text][:, None]) & (places < words.cuts[text + 1][:, None])
    return np.where(inside, marks[np.clip(places, 0, len(marks) - 1)], 0).astype("<u2")


def sparse_suffixes(docs: DataFrame) -> DataFrame:
    """The suffix entries of every document: core hash, document, word position, words around."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = hash_words(part.column("text"))
            chosen = minimisers(words)
            if not len(chosen):
                continue
            text = np.searchsorted(words.cuts, chosen, "right") - 1
            around = _words_around(words, chosen)
            cuts = np.arange(len(chosen) + 1, dtype=np.int32) * around.shape[1] * 2
            yield pa.RecordBatch.from_arrays([
                pa.array(words.runs(chosen, CORE).view(np.int64)), part.column("doc_id").take(pa.array(text)),
                pa.array((chosen - words.cuts[text]).astype(np.int32)),
                pa.Array.from_buffers(pa.binary(), len(chosen), [None, pa.py_buffer(cuts), pa.py_buffer(around)]),
            ], schema=ENTRIES)

    return docs.mapInArrow(select, ENTRIES_DDL)


def _passages(core: np.ndarray, around: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each step left of the core: the rows that have a whole passage from there, and its hashes."""
    sides = []
    for side in (around[:, :REACH], around[:, REACH:]):
        hashes = np.zeros((REACH + 1, len(side)), np.uint64)
        for step in range(REACH):
            hashes[step + 1] = hashes[step] * np.uint64(BASE) + side[:, step]
        sides.append((hashes, np.where(side.all(axis=1), REACH, (side == 0).argmax(axis=1))))
    (left, lefts), (right, rights) = sides
    for step in range(REACH + 1):
        rows = np.flatnonzero((lefts >= step) & (rights >= REACH - step))
        yield step, rows, mix(mix(core[rows] + left[step][rows]) + right[REACH - step][rows] + np.uint64(step))


def _copies_in(core: np.ndarray, ids: np.ndarray, at: np.ndarray, around: np.ndarray) -> pa.RecordBatch:
    """The part of each entry's surroundings that an earlier entry of the same run repeats.

    Rows come sorted by core, document and position. Entries of the same place, from a
    document that occurs in several rows, are no copies of each other.
    """
    start, stop = np.full(len(core), 1 << 30), np.full(len(core), -1)
    source = np.zeros(len(core), np.int64)
    for step, rows, passages in _passages(core, around):
        order = np.argsort(passages, kind="stable")
        same = np.flatnonzero(passages[order[1:]] == passages[order[:-1]])
        later, earlier = rows[order[same + 1]], rows[order[same]]
        moved = (ids[later] != ids[earlier]) | (at[later] != at[earlier])
        later, earlier = later[moved], earlier[moved]
        start[later] = np.minimum(start[later], at[later] - step)
        stop[later] = np.maximum(stop[later], at[later] - step + MIN_WORDS)
        source[later] = earlier
    found = np.flatnonzero(stop >= 0)
    source = source[found]
    return pa.RecordBatch.from_arrays([
        pa.nulls(len(found), pa.int64()), pa.array(ids[found]), pa.array(start[found].astype(np.int32)),
        pa.array(stop[found].astype(np.int32)), pa.array(ids[source]),
        pa.array((at[source] - at[found] + start[found]).astype(np.int32))], schema=FOUND)


def _open_passages(core: np.ndarray, ids: np.ndarray, at: np.ndarray, around: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The first of each passage around entries whose run may go on in another block or task."""
    for step, rows, passages in _passages(core, around):
        passages, first = np.unique(passages, return_index=True)
        rows = rows[first]
        start = (at[rows] - step).astype(np.int32)
        none = pa.nulls(len(rows), pa.int64())
        yield pa.RecordBatch.from_arrays([
            pa.array(passages.view(np.int64)), pa.array(ids[rows]), pa.array(start),
            pa.array(start + np.int32(MIN_WORDS)), none, none.cast(pa.int32())], schema=FOUND)


def _columns(batch: pa.RecordBatch) -> list[np.ndarray]:
    """The entries of a batch as numpy arrays, with two-dimensional surroundings."""
    core, ids, at, around = batch.columns
    marks = np.frombuffer(b"".join(around.to_pylist()), "<u2").reshape(len(around), 2 * REACH)
    return [core.to_numpy().view(np.uint64), ids.to_numpy(), at.to_numpy(), marks]


def _compare_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare neighbours in one task's share of the sorted entries, a bounded block at a time.

    The first and the last run of the share may go on in another task, and a run
    longer than a block is never held in memory. Such runs are compared within the
    block, and what is new in it is left open.
    """
    open_core, kept = None, None

    def settle(rows: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        equal = rows[0][1:] == rows[0][:-1]
        shared = np.append(False, equal) | np.append(equal, False)
        if shared.any():
            yield _copies_in(*(column[shared] for column in rows))
        opened = rows[0] == open_core
        if opened.any():
            yield from _open_passages(*(column[opened] for column in rows))

    for batch in batches:
        for offset in range(0, batch.num_rows, BLOCK_ROWS):
            rows = _columns(batch.slice(offset, BLOCK_ROWS))
            if kept is not None:
                rows = [np.concatenate(pair) for pair in zip(kept, rows)]
            core = rows[0]
            open_core = core[0] if open_core is None else open_core
            ended = int(np.argmax(core == core[-1]))
            if ended:
                yield from settle([column[:ended] for column in rows])
            kept = [column[ended:] for column in rows]
            if len(kept[0]) >= BLOCK_ROWS or core[-1] == open_core:
                open_core = core[-1]
                yield from settle(kept)
                kept = None
    if kept is not None:
        open_core = kept[0][0]
        yield from settle(kept)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of at least 50 words that occur earlier, by ``doc_id`` and then position.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per maximal stretch of repeated words: ``doc_id``, ``start_word``, ``n_words``
    and, for its first words, ``copy_of`` and ``copy_start``, where they occur
    before. The first occurrence of a passage is never listed under its own
    ``doc_id``. Case of A-Z and the kind and number of blanks make no difference.
    Null and short texts, rows without ``doc_id`` and empty tables give no rows.
    Texts of rows that repeat a ``doc_id`` should be equal, as positions refer to it.
    """
    checkpoint_root(docs.sparkSession)
    bound_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    order = ["core", "doc_id", "at"]
    found = sparse_suffixes(docs).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _compare_sorted, FOUND_DDL).checkpoint()

    opened = found.where("passage is not null").select("passage", "doc_id", "start", "stop")
    place = F.struct("doc_id", "start")
    firsts = opened.groupBy("passage").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    late = opened.join(firsts, "passage").where(place > F.col("first")).select(
        "doc_id", "start", "stop", F.col("first.doc_id").alias("copy_of"), F.col("first.start").alias("copy_start"))

    spans = found.where("passage is null").drop("passage").unionByName(late)
    before = Window.partitionBy("doc_id").orderBy("start", "stop", "copy_of", "copy_start")
    reached = F.max("stop").over(before.rowsBetween(Window.unboundedPreceding, -1))
    stretches = spans.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")).withColumn(
        "stretch", F.sum("opens").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    return stretches.groupBy("doc_id", "stretch").agg(
        F.min("start").alias("start_word"), F.max("stop").alias("stop"),
        F.min(F.struct("start", "copy_of", "copy_start")).alias("source")).select(
            "doc_id", F.col("start_word").cast("long"), (F.col("stop") - F.col("start_word")).cast("long").alias("n_words"),
            "source.copy_of", F.col("source.copy_start").cast("long").alias("copy_start"))


@F.pandas_udf(StringType())
def _cut(texts: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.Series:
    """Each text without the words from each of ``starts`` up to the same one of ``stops``."""
    changed = texts.copy()
    for row in np.flatnonzero(starts.notna() & texts.notna()):
        data = texts.iat[row].encode()
        begins = np.append(hash_words(pa.array([texts.iat[row]])).starts, len(data))
        pieces, at = [], 0
        for start, stop in zip(starts.iat[row], stops.iat[row]):
            pieces.append(data[at:begins[start]])
            at = begins[stop]
        changed.iat[row] = b"".join([*pieces, data[at:]]).decode()
    return changed


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with each repeated passage cut from its text, apart from the first occurrence.

    Keeps all columns and their order; ``n_chars``, where there is one, is counted
    anew for changed texts. A document of which no word is left is dropped; one that
    had none before stays.
    """
    spans = repeated_passages(docs).groupBy(F.col("doc_id").alias("span_doc")).agg(
        F.sort_array(F.collect_list(F.struct("start_word", (F.col("start_word") + F.col("n_words")).alias("stop")))).alias("spans"))
    joined = docs.join(spans, docs["doc_id"] == spans["span_doc"], "left")
    found = spans["spans"]
    text = _cut(docs["text"], found["start_word"], found["stop"])
    new = {"text": text, "n_chars": F.when(found.isNull(), docs["n_chars"]).otherwise(
        F.length(text)) if "n_chars" in docs.columns else None}
    emptied = found.isNotNull() & ~text.rlike(r"[^\x20\x09-\x0D]")
    return joined.where(~emptied).select(*(new.get(name, docs[name]).alias(name) for name in docs.columns))


def corpus_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every repeated passage of the documents."""
    return repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))

"""Aligning the tokens of two tokenizers by coalescing their byte intervals.

Both tokenizers cover the same bytes, so their tokens are two sets of intervals. All
intervals of many texts are sorted by start; a running maximum of their ends shows
where both tokenizers end a token, and there one group of tokens ends and the next
begins. Within a group, every overlap of a token of A with one of B is a link.

The corpus then says which links are usual: links are counted over all documents,
and each document learns how common its own are. Of these counts, the most common
links go to every executor as a table of bounded size; documents meet the rest by a
join, whose keys are rare and therefore spread well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tickwork.llm.batches import text_slices
from tickwork.llm.tokenizing import (
    BLANK, PieceEncoder, WordCachingEncoder, byte_level_tokens, read_model, read_tokenizer)
from tickwork.llm.word_hashes import text_bytes
from tickwork.session import scratch_path

TOKENIZER_A = "byte_bpe_50k.json"
TOKENIZER_B = "piece_bpe_32k.model"
COMMON_LINKS = 1_000_000  # about 50 MB on each executor
ALIGNED_BYTES = 1_000_000

ALIGNED = pa.schema([
    ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
    ("groups", pa.string()), ("links", pa.list_(pa.int64()))])
ALIGNED_DDL = "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<long>"
IN_GROUP, BEFORE_B, BEFORE_GROUP = range(3)


@dataclass
class TokenBytes:
    """The bytes of every token of a vocabulary, one after the other."""

    data: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> TokenBytes:
        return cls(np.frombuffer(b"".join(tokens), np.uint8), np.array([len(token) for token in tokens], np.int64))

    def joined(self, ids: np.ndarray) -> np.ndarray:
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        begins = (np.cumsum(self.sizes) - self.sizes)[ids]
        return self.data[np.repeat(begins - ends + sizes, sizes) + np.arange(sizes.sum())]


def piece_tokens(model: bytes) -> list[bytes]:
    """Token bytes of a SentencePiece model; control pieces have none."""
    pieces = SentencePieceProcessor(model_proto=model)
    tokens = []
    for number in range(pieces.get_piece_size()):
        piece = pieces.id_to_piece(number)
        if pieces.is_byte(number):
            tokens.append(bytes([int(piece[3:-1], 16)]))
        else:
            tokens.append(b"" if pieces.is_control(number) else piece.replace(BLANK, " ").encode())
    return tokens


def _same_bytes(tokens: TokenBytes, ids: np.ndarray, cuts: np.ndarray, data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Which texts equal the bytes of their tokens."""
    reach = np.append(0, np.cumsum(tokens.sizes[ids]))
    same = np.diff(reach[cuts]) == np.diff(begins)
    sizes = np.diff(begins)[same]
    wrong = np.flatnonzero(tokens.joined(ids[np.repeat(same, np.diff(cuts))]) != data[np.repeat(same, np.diff(begins))])
    same[np.flatnonzero(same)[np.searchsorted(np.cumsum(sizes), wrong, "right")]] = False
    return same


def coalesce(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token of A and of each token of B, which both cover the same bytes without gaps."""
    ends = np.concatenate([a_ends, b_ends])
    starts = np.concatenate([[0], a_ends[:-1], [0], b_ends[:-1]]) if len(ends) else ends
    order = np.lexsort([starts])
    reached = np.maximum.accumulate(ends[order])
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(np.append(False, starts[order][1:] >= reached[:-1])[:len(order)])
    return group[:len(a_ends)], group[len(a_ends):]


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in A and in B of every pair of tokens that share a byte, in order."""
    first = np.searchsorted(b_ends, np.append(0, a_ends)[:-1], "right")
    counts = np.searchsorted(b_ends, a_ends, "left") + 1 - first
    a = np.repeat(np.arange(len(a_ends)), counts)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(counts) - counts - first, counts)


def id_texts(size: int) -> np.ndarray:
    """Every id below ``size`` in decimal, once with each mark that may follow it."""
    return np.array([f"{number}{mark}" for number in range(size) for mark in ",|;"], "S")


def write_groups(table: np.ndarray, a_ids: np.ndarray, b_ids: np.ndarray, a_group: np.ndarray, b_group: np.ndarray) -> np.ndarray:
    """One item of ``table`` per token, in the order ``a1,a2|b1;a3|b2,b3;``."""
    a_last, b_last = (np.append(group[1:] != group[:-1], True)[:len(group)] for group in (a_group, b_group))
    # In a group all tokens of A come before those of B.
    a_place = np.arange(len(a_ids)) + np.searchsorted(b_group, a_group)
    b_place = np.arange(len(b_ids)) + np.searchsorted(a_group, b_group, "right")
    items = np.empty(len(a_ids) + len(b_ids), table.dtype)
    items[a_place] = table[a_ids.astype(np.int64) * 3 + np.where(a_last, BEFORE_B, IN_GROUP)]
    items[b_place] = table[b_ids.astype(np.int64) * 3 + np.where(b_last, BEFORE_GROUP, IN_GROUP)]
    return items


def align(docs: DataFrame, tokenizer_a: str, model_b: bytes) -> DataFrame:
    """Token counts, groups and links of every row of ``docs`` (``doc_id``, ``text``).

    ``tokenizer_a`` is the JSON definition of a byte-level tokenizer and ``model_b`` a
    SentencePiece model. ``groups`` is the SHA-256 of the groups written as
    ``a1,a2|b1;a3|b2,b3``. ``links`` holds ``a * size of B's vocabulary + b`` for each pair
    of tokens that overlap. Null and empty texts, and those whose tokens don't give back
    their bytes, have zeros, an empty list and an empty string.
    """
    context = docs.sparkSession.sparkContext
    models = context.broadcast((tokenizer_a, model_b))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, model = models.value
        encode_a, encode_b = WordCachingEncoder(definition, marks_as_text=True).encode, PieceEncoder(model).encode
        bytes_a, bytes_b = TokenBytes.of(byte_level_tokens(definition)), TokenBytes.of(piece_tokens(model))
        table = id_texts(max(len(bytes_a.sizes), len(bytes_b.sizes)))
        for part in text_slices(batches, limit=ALIGNED_BYTES):
            texts = part.column("text")
            texts = pc.if_else(pc.equal(pc.fill_null(texts, ""), ""), "", pc.binary_join_element_wise(" ", texts, ""))
            data, begins = text_bytes(texts)
            (a_ids, a_cuts), (b_ids, b_cuts) = encode_a(texts), encode_b(texts)
            same = _same_bytes(bytes_a, a_ids, a_cuts, data, begins) & _same_bytes(bytes_b, b_ids, b_cuts, data, begins)
            a_ids, b_ids = a_ids[np.repeat(same, np.diff(a_cuts))], b_ids[np.repeat(same, np.diff(b_cuts))]
            n_a, n_b = np.diff(a_cuts) * same, np.diff(b_cuts) * same

            a_ends, b_ends = np.cumsum(bytes_a.sizes[a_ids]), np.cumsum(bytes_b.sizes[b_ids])
            a_group, b_group = coalesce(a_ends, b_ends)
            linked_a, linked_b = overlaps(a_ends, b_ends)
            links = a_ids[linked_a].astype(np.int64) * len(bytes_b.sizes) + b_ids[linked_b]
            a_stops = np.append(0, np.cumsum(n_a))
            groups = np.diff(np.append(a_group, a_group[-1:] + 1)[a_stops]) if len(a_group) else n_a
            items = write_groups(table, a_ids, b_ids, a_group, b_group)
            stops = np.append(0, np.cumsum(n_a + n_b)).tolist()
            digests = [sha256(items[start:stop].tobytes().translate(None, b"\0")[:-1]).hexdigest() if stop > start else ""
                       for start, stop in zip(stops, stops[1:])]
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(n_a), pa.array(n_b), pa.array(groups), pa.array(digests, pa.string()),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(linked_a, a_stops).astype(np.int32)), pa.array(links))],
                schema=ALIGNED)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(compute, ALIGNED_DDL)


def link_usage(aligned: DataFrame, size_b: int, common_links: int = COMMON_LINKS) -> DataFrame:
    """``row``, ``count_sum`` and ``n_best`` for each row of ``aligned`` (``row``, ``links``) that has links.

    A link's count is how often it occurs in all rows. ``count_sum`` adds up the counts of a
    row's links, and ``n_best`` counts those of which no link of the same B token is more common.
    """
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n")).checkpoint()
    highest = counts.groupBy((F.col("link") % size_b).alias("b")).agg(F.max("n").alias("highest"))
    counts = counts.join(F.broadcast(highest), F.col("link") % size_b == F.col("b")).select(  # one row per id of B
        "link", "n", (F.col("n") == F.col("highest")).cast("long").alias("best")).withColumn("digits", F.length(F.bin("n")))

    # The longest counts, in binary digits, whose links fit the table together.
    least, listed = 65, 0
    for row in counts.groupBy("digits").count().orderBy(F.desc("digits")).collect():  # at most 64 rows
        listed += row["count"]
        if listed > common_links:
            break
        least = row.digits
    used = F.sum("n").alias("count_sum"), F.sum("best").alias("n_best")
    links = aligned.select("row", F.explode("links").alias("link")).join(
        F.broadcast(counts.where(F.col("digits") >= least)), "link", "left")
    usage = links.where("n is not null").groupBy("row").agg(*used)
    if listed > common_links:
        rare = links.where("n is null").select("row", "link").join(
            counts.where(F.col("digits") < least).hint("shuffle_merge"), "link")
        usage = usage.union(rare.groupBy("row").agg(*used)).groupBy("row").agg(
            F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    return usage


def token_alignment(docs: DataFrame, tokenizer_a: str, model_b: bytes, common_links: int = COMMON_LINKS) -> DataFrame:
    """How the tokens of A and B line up in every row of ``docs``, and how usual their links are.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum``
    and ``groups_sha256``, as described in ``align`` and ``link_usage``. Repeated rows count
    as often as they occur, a null ``doc_id`` stays null, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "token-alignment")
    align(docs, tokenizer_a, model_b).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    aligned = spark.read.parquet(path)
    size_b = SentencePieceProcessor(model_proto=model_b).get_piece_size()
    usage = link_usage(aligned, size_b, common_links)
    known = aligned.withColumn("n_links", F.size("links").cast("long")).drop("links")
    return known.join(usage, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"), F.col("groups").alias("groups_sha256"))


def document_alignments(spark: SparkSession, root: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer line up in every document."""
    return token_alignment(spark.read.parquet(f"{root}/documents.parquet"), read_tokenizer(TOKENIZER_A), read_model(TOKENIZER_B))

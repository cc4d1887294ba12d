"""Packing documents into training sequences by power-of-two decomposition.

Each document's tokens are cut into pieces whose lengths are powers of two:
as many pieces of the longest length as fit, then one piece for each binary
digit of the rest. Every piece is a sequence of its own, so no sequence
crosses documents and none needs padding; a training step draws its batch
from one bucket of equally long sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwork.llm.batches import text_slices
from tickwork.llm.tokenizing import WordCachingEncoder, read_tokenizer
from tickwork.session import scratch_path
from tickwork.sources.storage import read_store

MAX_LENGTH = 1024
END_OF_DOCUMENT = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
ENCODED_BYTES = 6_000_000

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
    ("token_ids", pa.binary()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()),
])
PIECES_DDL = ("doc_id long, start long, length long, token_ids binary, doc_tokens long, "
              "sequence_id long, offset long")


def piece_lengths(tokens: int, max_length: int = MAX_LENGTH) -> list[int]:
    """Powers of two, longest first, that add up to ``tokens``."""
    whole, rest = divmod(tokens, max_length)
    return [max_length] * whole + [1 << bit for bit in range(max_length.bit_length() - 2, -1, -1)
                                   if rest >> bit & 1]


def pack(docs: DataFrame, tokenizer: str, max_length: int = MAX_LENGTH,
         end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """One row per piece of every document, with its ids as little-endian 32-bit integers.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``tokenizer``
    is a tokenizer definition in JSON. Every document ends with ``end_id``, so a
    null or empty text gives one piece of length 1. Repeated rows are packed as
    often as they occur, and a null ``doc_id`` stays null. An empty table gives no
    pieces. ``max_length`` must be a power of two.

    Sequence ids number the pieces within each partition of the input, so they
    are unique without a shuffle or a global count.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordCachingEncoder(definition.value)
        sequence = TaskContext.get().partitionId() << 40
        for part in text_slices(batches, limit=ENCODED_BYTES):
            ids, cuts = encoder.encode(part.column("text"))
            ids = np.insert(ids, cuts[1:], end_id).astype("<u4")
            cuts = cuts + np.arange(len(cuts))
            pieces = [piece_lengths(tokens, max_length) for tokens in np.diff(cuts).tolist()]
            doc = np.repeat(np.arange(len(pieces)), [len(own) for own in pieces])
            lengths = np.array(list(chain.from_iterable(pieces)), np.int64)
            places = np.append(0, np.cumsum(lengths))
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id").take(pa.array(doc)), pa.array(places[:-1] - cuts[doc]), pa.array(lengths),
                pa.Array.from_buffers(pa.binary(), len(doc), [
                    None, pa.py_buffer((places * 4).astype(np.int32)), pa.py_buffer(ids)]),
                pa.array(np.diff(cuts)[doc]), pa.array(sequence + np.arange(len(doc))),
                pa.array(np.zeros(len(doc), np.int64))], schema=PIECES)
            sequence += len(doc)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(split, PIECES_DDL)


def write_length_buckets(pieces: DataFrame, path: str) -> DataFrame:
    """Write the pieces as Parquet with one folder per sequence length, and return them read from there.

    The rebalance hint spreads a frequent length over several files.
    """
    pieces.hint("rebalance", "length").write.option("compression", "zstd").partitionBy("length").parquet(path)
    return read_store(pieces.sparkSession, path, StructType.fromDDL(PIECES_DDL)).select(PIECES.names)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens, bucketed by length, with a checksum per piece."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    buckets = write_length_buckets(pack(docs, read_tokenizer(TOKENIZER_FILE)), scratch_path(spark, "length-buckets"))
    return buckets.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                          "doc_tokens", "sequence_id", "offset")

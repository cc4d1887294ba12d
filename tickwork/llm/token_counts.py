"""Token totals by source, language and tokenizer, kept up to date by signed changes.

Totals are never recounted. An insert adds a document's tokens, a delete takes them
off, and a revised text or count does both. Each batch of changes is summed first and
stored once under its own name, so a repeated or retried batch counts once and readers
never miss one. The totals are the sum over all stored batches.

New documents count at once, by an estimate from their size. Exact counts take the place
of the estimates when the texts have been tokenized.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwork.llm.batches import text_slices
from tickwork.llm.tokenizing import WordCachingEncoder, read_tokenizer
from tickwork.session import scratch_path
from tickwork.sources.storage import complete_versions, read_store

KEYS = ["source", "lang", "tokenizer"]
TOKENIZER_FILES = ("byte_bpe_50k.json",)
ESTIMATE = "estimate"
BYTES_PER_TOKEN = 4

DELTAS = T.StructType([
    *(T.StructField(key, T.StringType()) for key in KEYS),
    T.StructField("n_docs", T.LongType()), T.StructField("n_tokens", T.LongType()), T.StructField("batch", T.StringType())])


def count_tokens(docs: DataFrame, name: str, tokenizer: str) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokenizer`` (its ``name``) and ``n_tokens`` of every row.

    ``tokenizer`` is a tokenizer definition in JSON. A null or empty text has 0 tokens.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordCachingEncoder(definition.value)
        for part in text_slices(batches):
            _, cuts = encoder.encode(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("source"), part.column("lang"), pa.array(np.diff(cuts))],
                names=["doc_id", "source", "lang", "n_tokens"])

    counted = docs.select(F.col("doc_id").cast("long"), *(F.col(key).cast("string") for key in ("source", "lang", "text")))
    return counted.mapInArrow(count, "doc_id long, source string, lang string, n_tokens long").select(
        "doc_id", "source", "lang", F.lit(name).alias("tokenizer"), "n_tokens")


def estimate_tokens(docs: DataFrame, name: str) -> DataFrame:
    """The columns of :func:`count_tokens`, with one token for every ``BYTES_PER_TOKEN`` bytes of text begun."""
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    return docs.select(F.col("doc_id").cast("long"), "source", "lang", F.lit(name).alias("tokenizer"),
                       F.ceil(size / BYTES_PER_TOKEN).alias("n_tokens"))


def inserts(counts: DataFrame) -> DataFrame:
    """Changes that add the documents of ``counts``."""
    return counts.select(*KEYS, F.lit(1).alias("sign"), "n_tokens")


def deletes(counts: DataFrame) -> DataFrame:
    """Changes that take the documents of ``counts`` off again."""
    return counts.select(*KEYS, F.lit(-1).alias("sign"), "n_tokens")


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes from one state of some documents to another; unchanged ones cancel out in the sums."""
    return deletes(before).unionByName(inserts(after))


class TokenRollup:
    """Stored batches of changes in one folder, and their totals."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def commit(self, batch: str, changes: DataFrame) -> None:
        """Store the summed ``changes`` (the keys, ``sign``, ``n_tokens``) as ``batch``, unless it is stored already.

        A batch whose writing was cut short is written anew.
        """
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9-]*", batch):
            raise ValueError(f"batch names have letters, digits and dashes only, not {batch!r}")
        folder = f"{self.path}/batch={batch}"
        if complete_versions(self.spark, folder):
            return
        summed = changes.groupBy(*KEYS).agg(
            F.sum("sign").cast("long").alias("n_docs"), F.sum(F.col("sign") * F.col("n_tokens")).cast("long").alias("n_tokens"))
        summed.where("n_docs != 0 or n_tokens != 0").write.mode("overwrite").parquet(f"{folder}/version=1")

    def totals(self) -> DataFrame:
        """``source``, ``lang``, ``tokenizer``, ``n_docs`` and ``n_tokens``; groups without documents are left out."""
        return read_store(self.spark, self.path, DELTAS).groupBy(*KEYS).agg(
            F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")).where("n_docs > 0")


def count_corpus(rollup: TokenRollup, docs: DataFrame, tokenizers: dict[str, str]) -> None:
    """Add ``docs`` to the totals: by estimate first, then exactly for each of ``tokenizers`` (name to definition).

    Every row counts, repeated ones too; null texts have no tokens, and an empty table adds nothing.
    """
    estimates = estimate_tokens(docs, ESTIMATE)
    rollup.commit("estimates", inserts(estimates))
    for name, definition in tokenizers.items():
        rollup.commit(f"exact-{name.replace('_', '-')}", inserts(count_tokens(docs, name, definition)))
    rollup.commit("estimates-replaced", deletes(estimates))


def corpus_token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, once exact counts have replaced all estimates."""
    rollup = TokenRollup(spark, scratch_path(spark, "token-rollup"))
    count_corpus(rollup, spark.read.parquet(f"{root}/documents.parquet"),
                 {name.removesuffix(".json"): read_tokenizer(name) for name in TOKENIZER_FILES})
    return rollup.totals()

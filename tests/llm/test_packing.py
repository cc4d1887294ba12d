"""Packing: ids equal direct encoding, lengths are powers of two, and nothing is lost."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tickwork.llm import packing
from tickwork.llm.tokenizing import WordCachingEncoder, read_tokenizer

TEXTS = ["", None, "one", "It's rock'n'roll, don't_stop __''s  \x1c!!  12abc\r\n\n  end ", "naïve café — 東京 ab́c !_a's",
         "word " * 3000, "tab\tand  two  blanks", "same", "same",
         "list\n\u00a0\u00a0indented\n\u00a0\nend", "a \u00a0 \u00a0 b", "\u3000wide\u2003 \u2003", "\u00a0",
         "one<|endoftext|>two <|endoftext|>\n", "<|endoftext|>"]


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer(packing.TOKENIZER_FILE)


def test_pieces_rebuild_each_document(spark, definition):
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(TEXTS)], "doc_id long, text string, length string")
    rows = packing.pack(docs, definition).collect()
    tokenizer = Tokenizer.from_str(definition)
    assert len({row.sequence_id for row in rows}) == len(rows)
    for doc_id, text in enumerate(TEXTS):
        own = sorted((row for row in rows if row.doc_id == doc_id), key=lambda row: row.start)
        ids = np.frombuffer(b"".join(row.token_ids for row in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [row.start for row in own] == np.cumsum([0, *(row.length for row in own[:-1])]).tolist()
        assert all(row.length <= 1024 and row.length & (row.length - 1) == 0 for row in own)
        assert {(row.doc_tokens, row.offset) for row in own} == {(len(ids), 0)}


def test_words_that_join_a_line_break_leave_others_their_ids(definition):
    tokenizer = Tokenizer.from_str(definition)
    words = ["one", "\u00a0\u00a0indented", "two", "three"]
    encoder = WordCachingEncoder(definition)
    encoder._learn(words)
    for word in words:
        assert np.frombuffer(encoder.known[word], "<u4").tolist() == tokenizer.encode(word, add_special_tokens=False).ids


def test_texts_encoded_whole_keep_their_place(definition):
    tokenizer = Tokenizer.from_str(definition)
    for texts in (TEXTS, TEXTS[::-1], TEXTS[-2:]):
        ids, cuts = WordCachingEncoder(definition).encode(pa.array(texts))
        for text, start, stop in zip(texts, cuts[:-1], cuts[1:], strict=True):
            assert ids[start:stop].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_repeated_rows_null_ids_and_empty_table(spark, definition):
    docs = spark.createDataFrame([(7, "a b"), (7, "a b"), (None, "a b")], "doc_id long, text string")
    rows = packing.pack(docs, definition).collect()
    assert sum(row.length for row in rows if row.doc_id == 7) == 6
    assert sum(row.length for row in rows if row.doc_id is None) == 3
    assert packing.pack(docs.limit(0), definition).count() == 0


@pytest.mark.parametrize("tokens", [1, 2, 3, 1023, 1024, 1025, 5000])
def test_piece_lengths_add_up(tokens):
    assert sum(packing.piece_lengths(tokens)) == tokens


def test_max_length_must_be_a_power_of_two(spark, definition):
    with pytest.raises(ValueError):
        packing.pack(spark.createDataFrame([(1, "a")], "doc_id long, text string"), definition, max_length=1000)


def test_length_buckets_keep_every_piece(spark, definition, tmp_path):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    pieces = packing.pack(docs, definition)
    stored = packing.write_length_buckets(pieces, f"{tmp_path}/buckets")
    assert stored.count() == pieces.count()
    assert stored.where("length * 4 != length(token_ids)").count() == 0
    assert {path.name for path in (tmp_path / "buckets").glob("length=*")} == {
        f"length={row[0]}" for row in pieces.select("length").distinct().collect()}


def test_an_empty_table_gives_no_buckets(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    pieces = packing.pack(docs, read_tokenizer(packing.TOKENIZER_FILE))
    assert packing.write_length_buckets(pieces, f"{tmp_path}/buckets").collect() == []

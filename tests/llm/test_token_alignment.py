"""Token alignment: every figure equals a plain computation from the tokenizers' own output."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickwork.llm import token_alignment
from tickwork.llm.tokenizing import read_model, read_tokenizer

TEXTS = [None, "", " ", "   ", "\n", "one", "It's rock'n'roll, don't_stop  \t 12abc\r\n\n  end ", "naïve café — 東京 é \U0001f600",
         "a ▁ blank mark", "word " * 3000, "x" * 5000, "same text", "same text", "<|endoftext|> <s> </s> <0x41> <unk>",
         "two  blanks   three", "a     b", "tab\tand\x00null", "\U0001f469‍\U0001f4bb and ॐ"]


@pytest.fixture(scope="module")
def models():
    return read_tokenizer(token_alignment.TOKENIZER_A), read_model(token_alignment.TOKENIZER_B)


def plain_alignment(texts, definition, model):
    """The figures of each text, from tokens encoded whole and compared one by one."""
    a, b = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
    a.encode_special_tokens = True
    bytes_a = token_alignment.byte_level_tokens(definition)
    rows, counts = [], Counter()
    for text in texts:
        groups, links = [], []
        if text:
            whole = (" " + text).encode()
            tokens_a = a.encode(" " + text, add_special_tokens=False).ids
            tokens_b = b.encode(text)
            pieces = [b.id_to_piece(i) for i in tokens_b]
            own_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                     for i, p in zip(tokens_b, pieces)]
            if b"".join(bytes_a[i] for i in tokens_a) == whole == b"".join(own_b):
                ends_a = np.cumsum([len(bytes_a[i]) for i in tokens_a]).tolist()
                ends_b = np.cumsum([len(p) for p in own_b]).tolist()
                spans_a, spans_b = list(zip([0, *ends_a], ends_a)), list(zip([0, *ends_b], ends_b))
                borders = [0, *sorted(set(ends_a) & set(ends_b))]
                at = defaultdict(lambda: ([], []))
                for side, tokens, spans in ((0, tokens_a, spans_a), (1, tokens_b, spans_b)):
                    for token, (start, _) in zip(tokens, spans):
                        at[int(np.searchsorted(borders, start, "right"))][side].append(token)
                groups = [at[key] for key in sorted(at)]
                first = 0
                for token, (start, end) in zip(tokens_a, spans_a):
                    while ends_b[first] <= start:
                        first += 1
                    for other, (begin, stop) in zip(tokens_b[first:], spans_b[first:]):
                        if begin >= end:
                            break
                        links.append((token, other))
        counts.update(links)
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        rows.append((groups, links, sha256(written.encode()).hexdigest() if groups else ""))
    highest = Counter()
    for (_, other), count in counts.items():
        highest[other] = max(highest[other], count)
    return [(sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
             sum(counts[link] == highest[link[1]] for link in links), sum(counts[link] for link in links), digest)
            for groups, links, digest in rows]


def aligned(spark, texts, models, **options):
    docs = spark.createDataFrame([(i, text, "x", i) for i, text in enumerate(texts)],
                                 "doc_id long, text string, links string, row long").repartition(3)
    return [tuple(row)[1:] for row in token_alignment.token_alignment(docs, *models, **options).orderBy("doc_id").collect()]


def test_figures_equal_a_plain_alignment(spark, models):
    expected = plain_alignment(TEXTS, *models)
    assert aligned(spark, TEXTS, models) == expected
    assert expected[0] == expected[1] == expected[8] == (0, 0, 0, 0, 0, 0, "")
    assert expected[9][3] > 3000


def test_links_beyond_the_common_table_are_joined(spark, models):
    expected = plain_alignment(TEXTS, *models)
    assert aligned(spark, TEXTS, models, common_links=10) == expected
    assert aligned(spark, TEXTS, models, common_links=0) == expected


def test_corpus_documents_equal_a_plain_alignment(spark, small_root, models):
    texts = [row.text for row in spark.read.parquet(f"{small_root}/documents.parquet").orderBy("doc_id").collect()]
    assert aligned(spark, texts, models) == plain_alignment(texts, *models)


def test_byte_level_tokens_cover_every_byte(models):
    ids = json.loads(models[0])["model"]["vocab"]
    tokens = token_alignment.byte_level_tokens(models[0])
    assert len(ids) == len(tokens)
    assert {bytes([value]) for value in range(256)} <= set(tokens)


def test_an_empty_table_gives_no_rows(spark, models):
    assert aligned(spark, [], models) == []

"""Byte-pair token ids for many texts at once, encoding each distinct word only once."""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from tickwork.llm.word_hashes import IS_WORD, text_bytes

# A byte-level tokenizer never joins characters across the start of a run of
# blanks, nor across the end of a run of letters and digits, except where an
# apostrophe follows (contractions), nor across the end of a single line break.
# Texts can be cut there without changing ids, unless they hold blanks beyond ASCII,
# which run on into others, or an added token such as an end-of-text mark.
IS_ALNUM = np.array([chr(code).isalnum() and code < 128 for code in range(256)])
ENDS_ALNUM = np.array([code < 128 and code != ord("'") for code in range(256)]) & ~IS_ALNUM & IS_WORD
BLANK = "\u2581"  # stands for a blank in SentencePiece vocabularies
MAX_CACHED_WORDS = 200_000  # about 40 MB
WORDS_PER_CALL = 1024
# Words of these characters fall apart alike in every library, whatever version of Unicode it knows.
COMMON_LETTERS = re.compile("[\x00-\x7f\u00a1-\u024f]*")
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A chunk with one of these in its first two places is encoded on its own: its
# blanks would run into the line break before it.
EDGES = " \t\n\r\f\v"
WIDE_BLANKS = "[\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def read_tokenizer(file_name: str, folder: str | None = None) -> str:
    """The JSON definition in ``folder`` (default: the ``TOKENIZER_DIR`` variable).

    Spark's driver reads the file once and ships its text, so workers need no copy.
    """
    return read_model(file_name, folder).decode()


def byte_level_tokens(definition: str) -> list[bytes]:
    """Token bytes of a byte-level tokenizer, which writes each byte as one printable character.

    Printable bytes stand for themselves; the others are numbered from character 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
    ids = json.loads(definition)["model"]["vocab"]
    tokens = [b""] * (max(ids.values()) + 1)
    for token, number in ids.items():
        if all(character in byte_of for character in token):
            tokens[number] = bytes(byte_of[character] for character in token)
    return tokens


def read_model(file_name: str, folder: str | None = None) -> bytes:
    """Like ``read_tokenizer``, for a model file that isn't text."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), "rb") as file:
        return file.read()


class WordCachingEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids; keeps a bounded word cache.

    Make one for each task: the cache goes with it, while the worker keeps the tokenizer.
    With ``marks_as_text`` the names of special tokens inside texts are ordinary text.
    """

    def __init__(self, definition: str, marks_as_text: bool = False):
        self.tokenizer = _tokenizer(definition, marks_as_text)
        self.by_rank = _by_rank(definition)
        self.known: dict[str, bytes] = {}
        self.line_break, = self._ids("\n")
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.uncut = "|".join([WIDE_BLANKS, *added])

    @staticmethod
    def _word_starts(data: np.ndarray) -> np.ndarray:
        """Whether a text can be cut before each byte, and after the last."""
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (IS_WORD[data[:-1]] & ~IS_WORD[data[1:]]) | (IS_ALNUM[data[:-1]] & ENDS_ALNUM[data[1:]])
        cut[2:-1] |= IS_WORD[data[:-2]] & (data[1:-1] == ord("\n")) & IS_WORD[data[2:]]
        return cut

    def _learn(self, words: list[str]) -> None:
        """Encode new words, many at once with a line break after each to tell their ids apart.

        Where a line break has joined a word, the words of that call are encoded one by one.
        Words of common letters take a faster way, if the tokenizer allows it.
        """
        if self.by_rank:
            common = set(filter(COMMON_LETTERS.fullmatch, words))
            self.known.update((word, array("I", self.by_rank.encode_ordinary(word)).tobytes()) for word in common)
            words = [word for word in words if word not in common]
        plain = [word for word in words if word[0] not in EDGES[1:] and word[1:2] not in EDGES]
        single = set(words).difference(plain)
        for at in range(0, len(plain), WORDS_PER_CALL):
            part = plain[at:at + WORDS_PER_CALL]
            ids = np.array(self._ids("\n".join(part) + "\n"), "<u4")
            ends = np.flatnonzero(ids == self.line_break)
            if len(ends) != len(part):
                single.update(part)
                continue
            coded, stops = ids.tobytes(), (ends * 4).tolist()
            self.known.update(zip(part, [coded[a:b] for a, b in zip([0, *(stop + 4 for stop in stops)], stops)]))
        for word in single:
            self.known[word] = np.array(self._ids(word), "<u4").tobytes()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where those of each begin and the last end."""
        uncut = pc.fill_null(pc.match_substring_regex(texts, self.uncut), False)
        rows = np.flatnonzero(uncut)
        if not len(rows):
            return self._encode_words(texts)
        ids, cuts = self._encode_words(pc.if_else(uncut, "", texts))
        whole = [np.array(self._ids(text), "<u4") for text in texts.take(pa.array(rows)).to_pylist()]
        sizes = np.diff(cuts)
        sizes[rows] = [len(own) for own in whole]
        return np.insert(ids, np.repeat(cuts[rows], sizes[rows]), np.concatenate(whole)), np.append(0, np.cumsum(sizes))

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode``, for texts that can be cut into words."""
        data, begins = text_bytes(texts)
        cut = self._word_starts(data)
        cut[begins] = True
        cuts = np.flatnonzero(cut)
        chunks = pa.LargeStringArray.from_buffers(
            len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)).dictionary_encode()
        words, places = chunks.dictionary.to_pylist(), chunks.indices.to_numpy()
        if len(self.known) > MAX_CACHED_WORDS:
            self.known = {" ": self.known[" "]} if " " in self.known else {}
        self._learn([word for word in words if word not in self.known])
        coded = [self.known[word] for word in words]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        own = sizes[places]
        ends = np.cumsum(own)
        starts = (np.cumsum(sizes) - sizes)[places]
        ids = np.frombuffer(b"".join(coded), "<u4")[np.repeat(starts - ends + own, own) + np.arange(own.sum())]
        return ids, np.append(0, ends)[np.searchsorted(cuts, begins)]


class PieceEncoder(WordCachingEncoder):
    """The same for a SentencePiece model whose pieces hold blanks only at their start.

    Texts come with the blank that the model puts before them.
    """

    def __init__(self, model: bytes):
        self.model = _pieces(model)
        self.known: dict[str, bytes] = {" ": np.array([self.model.piece_to_id(BLANK)], "<u4").tobytes()}

    @staticmethod
    def _word_starts(data: np.ndarray) -> np.ndarray:
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (data[:-1] != ord(" ")) & (data[1:] == ord(" "))
        return cut

    def _learn(self, words: list[str]) -> None:
        for word, ids in zip(words, self.model.encode([word[1:] for word in words], num_threads=1)):
            self.known[word] = array("I", ids).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._encode_words(texts)


@lru_cache(maxsize=1)
def _tokenizer(definition: str, marks_as_text: bool = False) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = marks_as_text
    return tokenizer


@lru_cache(maxsize=1)
def _by_rank(definition: str) -> Encoding | None:
    """The same tokenizer for a library that encodes short words several times faster.

    It merges the pair with the smallest id first, so ids must follow the order of merges. None if
    they don't, or if the tokenizer isn't a plain byte-level one.
    """
    parts = json.loads(definition)
    ids, merges = parts["model"].get("vocab", {}), parts["model"].get("merges", [])
    split = parts["pre_tokenizer"] or {}
    if parts["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split.get("use_regex", True):
        return None
    joined = ("".join(pair.split(" ") if isinstance(pair, str) else pair) for pair in merges)
    if not all(ids[token] == 256 + number for number, token in enumerate(joined)):
        return None
    ranks = {token: number for number, token in enumerate(byte_level_tokens(definition)[:256 + len(merges)])}
    return Encoding("words", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=1)
def _pieces(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)

"""64-bit hashes of the words and word n-grams of many texts, computed with numpy.

Words are runs of characters other than ASCII blanks, with A-Z taken as a-z. The
hash of a word is a polynomial over its bytes, read off a running sum, so a whole
Arrow column is hashed without a Python step per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

_lower = np.arange(256, dtype=np.uint8)
_lower[ord("A"):ord("Z") + 1] += 32
IS_WORD = np.ones(256, bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))[_lower]


def _powers(base: int, size: int) -> np.ndarray:
    values = np.full(size, base, np.uint64)
    values[0] = 1
    return np.multiply.accumulate(values)


class _Powers:
    up = _powers(BASE, PIECE_BYTES + 1)
    down = _powers(INVERSE, PIECE_BYTES + 1)

    @classmethod
    def reach(cls, size: int) -> None:
        if size > len(cls.up):
            cls.up, cls.down = _powers(BASE, size), _powers(INVERSE, size)


@dataclass
class Words:
    """Word hashes of several texts in a row; text ``i`` has ``hashes[cuts[i]:cuts[i + 1]]``."""

    hashes: np.ndarray
    cuts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def ngrams(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each word on; the last ``size - 1`` of a text mean nothing."""
        count = len(self.hashes) - size + 1
        if count <= 0:
            return np.zeros(0, np.uint64)
        total = np.zeros(count, np.uint64)
        for step in range(size):
            total = total * np.uint64(BASE) + self.hashes[step:step + count]
        return mix(total)

    def runs(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each of ``starts`` on, however long."""
        _Powers.reach(len(self.hashes) + 1)
        running = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(self.hashes * _Powers.up[:len(self.hashes)], out=running[1:])
        return mix((running[starts + size] - running[starts]) * _Powers.down[starts])


def _hash_piece(data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of the words in ``data``; ``first`` has the positions where texts begin."""
    inside = IS_WORD[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[first] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[first] = False
    stops = np.zeros(len(data) + 1, bool)
    stops[1:] = inside
    ends = np.flatnonzero(stops & ~(after & before))
    _Powers.reach(len(data) + 1)
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * _Powers.up[:len(data)], out=running[1:])
    return mix((running[ends] - running[starts]) * _Powers.down[starts]), starts, ends


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one run of UTF-8 bytes, and where each begins and the last ends; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def hash_words(texts: pa.Array) -> Words:
    """Hash the words of every text; a null text has none.

    ``starts`` and ``ends`` are byte positions counted from the first text on.
    """
    data, begins = text_bytes(texts)
    if not len(data):
        empty = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64), empty, empty)
    parts, at = [], 0
    while at < len(data):
        stop = min(at + PIECE_BYTES, len(data))
        if stop < len(data):  # cut where no word is cut
            own = np.flatnonzero(~IS_WORD[data[at:stop]])
            text = begins[np.searchsorted(begins, stop, "right") - 1]
            cut = max(at + int(own[-1]) + 1 if len(own) else at, int(text))
            if cut <= at:
                blank = next((i for i in range(stop, len(data), PIECE_BYTES)
                              if not IS_WORD[data[i:i + PIECE_BYTES]].all()), None)
                cut = len(data) if blank is None else blank + int(np.argmin(IS_WORD[data[blank:blank + PIECE_BYTES]]))
                cut = min(cut, int(begins[np.searchsorted(begins, stop, "left")]))
            stop = cut
        first = begins[np.searchsorted(begins, at):np.searchsorted(begins, stop, "right")] - at
        hashes, starts, ends = _hash_piece(data[at:stop], first)
        parts.append((hashes, starts + at, ends + at))
        at = stop
    hashes, starts, ends = (np.concatenate(values) for values in zip(*parts))
    return Words(hashes, np.searchsorted(starts, begins), starts, ends)

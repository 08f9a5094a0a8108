"""Words of many texts at once: byte positions and 64-bit hashes, computed on whole Arrow columns.

A word is a longest run of bytes of one class, so classes are 256-entry tables.
UTF-8 keeps ASCII bytes apart from all others, hence a class that treats every
byte from 0x80 up alike sees whole characters only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Everything but ASCII white space.
NON_SPACE = np.ones(256, bool)
NON_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: ASCII letters and digits, and every byte of a non-ASCII character.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[48:58] = WORD_BYTES[65:91] = WORD_BYTES[97:123] = WORD_BYTES[128:] = True

# Random odd multiplier and byte codes of the word hash; A-Z have the codes of a-z.
_RNG = np.random.default_rng(20240229)
_BASE = np.uint64(_RNG.integers(1 << 62, 1 << 63) | 1)
_CODES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 1 << 16)
        up, down = np.full(size, _BASE), np.full(size, _INVERSE)
        up[0] = down[0] = 1
        _powers = (np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64))
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of a column of texts, in order of text and position."""

    data: np.ndarray  # bytes of all texts
    offsets: np.ndarray  # of each text in data, with the end
    start: np.ndarray  # of each word in data
    end: np.ndarray
    first: np.ndarray  # index of each text's first word, with the end

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """One hash per word, the same for words that differ in the case of A-Z only."""
        out, at = np.zeros(len(self.start), np.uint64), 0
        while at < len(out):  # half a megabyte at a time keeps the sums small
            base = self.start[at]
            to = max(at + 1, int(np.searchsorted(self.end, base + (1 << 19), "right")))
            data = self.data[base : self.end[to - 1]]
            up, down = _power_tables(len(data) + 1)
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(_CODES[data] * up[: len(data)], out=sums[1:])
            start = self.start[at:to] - base
            out[at:to] = (sums[self.end[at:to] - base] - sums[start]) * down[start]
            at = to
        return mix(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's offsets; a null is an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    data, offsets = text_bytes(texts)
    inside = word_bytes[data]
    before, after = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    before[1:], after[:-1] = inside, np.append(inside[1:], False)[: len(data)]
    before[offsets] = False  # a word never runs on into the next text
    after[offsets[1:] - 1] = False
    start = np.flatnonzero(inside & ~before[:-1])
    end = np.flatnonzero(inside & ~after[:-1]) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


def small_batches(batches, text: str, most_bytes: int = 2 << 20):
    """Cut record batches into slices of about ``most_bytes`` of text (a longer text stands alone)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(text))
        row = 0
        while row < batch.num_rows:
            until = int(np.searchsorted(offsets, offsets[row] + most_bytes, "right")) - 1
            until = max(until, row + 1)
            yield batch.slice(row, until - row)
            row = until

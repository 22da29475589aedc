"""Hashed words and word shingles of whole texts, computed on Arrow buffers.

A word is a maximal run of bytes other than ASCII white space, with A-Z lower
cased. Word hashes come from one prefix array of polynomial sums (mod 2**64)
over the text's bytes, so no Python code runs per word or per character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)
_PIECE = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Word hashes of byte buffers; keeps its tables of powers between calls.

    ``separators`` are the byte values between words, ASCII white space if not
    given. With ``beginnings``, a longer word also gives the hash of its first
    so many bytes, as if that were a word; these follow the whole words. Without
    ``fold``, A-Z differ from a-z.
    """

    def __init__(
        self, separators: np.ndarray = _SPACE, beginnings: tuple[int, ...] = (), fold: bool = True
    ) -> None:
        self._separators, self._beginnings = separators, beginnings
        self._codes = _LOWER if fold else np.arange(256, dtype=np.uint8)
        self._grow(_PIECE)

    def _grow(self, n: int) -> None:
        self._up, self._down = _powers(_BASE, n), _powers(_BASE_INVERSE, n)

    def spans(self, raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the given spans; equal bytes have equal hashes."""
        if len(raw) > len(self._up):
            self._grow(len(raw))
        sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum((self._codes[raw] + np.uint64(1)) * self._up[: len(raw)], out=sums[1:])
        return mix((sums[end] - sums[start]) * self._down[start])

    def _piece(self, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inside = np.zeros(len(raw) + 2, dtype=np.int8)
        inside[1:-1] = ~self._separators[raw]
        edges = np.diff(inside)
        start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        spans = [(start, end)]
        for length in self._beginnings:
            longer = start[end - start > length]
            spans.append((longer, longer + length))
        start, end = (np.concatenate(x) if len(x) > 1 else x[0] for x in zip(*spans))
        return self.spans(raw, start, end), start

    def words_at(self, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the words of one text (its UTF-8 bytes), and where they start."""
        if 0 < len(raw) <= _PIECE:
            return self._piece(raw)
        found, at = [(np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64))], 0
        while at < len(raw):
            to = min(at + _PIECE, len(raw))
            while to < len(raw):  # never cut inside a word
                gap = np.flatnonzero(self._separators[raw[to : to + _PIECE]])
                if len(gap):
                    to += int(gap[0])
                    break
                to = min(to + _PIECE, len(raw))
            hashes, starts = self._piece(raw[at:to])
            found.append((hashes, starts + at))
            at = to
        hashes, starts = zip(*found)
        return np.concatenate(hashes), np.concatenate(starts)

    def words(self, raw: np.ndarray) -> np.ndarray:
        """Hashes of the words of one text (its UTF-8 bytes), in order."""
        return self.words_at(raw)[0]


def text_buffers(texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text as a view; null reads as empty."""
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        chunk = chunk.cast(pa.large_binary())
        if chunk.null_count:
            chunk = chunk.fill_null(b"")
        offsets = np.frombuffer(chunk.buffers()[1], dtype=np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        data = chunk.buffers()[2]
        data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
        for i in range(len(chunk)):
            yield data[offsets[i] : offsets[i + 1]]


def shingle_set(words: np.ndarray, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles of ``width`` words.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    n = len(words) - width + 1
    if not len(words):
        return words
    if n < 1:
        tag = np.uint64(len(words))
        total = tag
        for w in words:
            with np.errstate(over="ignore"):
                total = total * _STEP + w
        return mix(np.array([total], dtype=np.uint64))
    total = words[:n].copy()
    for i in range(1, width):
        total *= _STEP
        total += words[i : i + n]
    return np.unique(mix(total))

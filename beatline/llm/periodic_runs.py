"""Passages that repeat themselves back to back, found on a grammar of the text.

A run is a stretch of words with a period: every word equals the one a period
before it. Re-Pair replaces the most frequent pair of neighbours by a new symbol
until no pair occurs twice, so a repeated passage becomes one symbol with many
places. Every run crosses the middle of some symbol. The runs that do are looked
for once for each symbol, then moved to all its places, and those that a
neighbouring word would extend are dropped in favour of the longer ones found
elsewhere.

A run of twelve words or more consists of six-word shingles that occur more than
once, so only stretches covered by such shingles go through the grammar.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatline.llm.shingles import WordHasher, text_buffers

LEAST_WORDS = 12
_HALF = LEAST_WORDS // 2
_STEP = np.uint64(0xD6E8FEB86659FD93)

# (words before the middle, words after it, places)
Symbol = tuple[int, int, list[int]]


def repeated_stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of at least twelve words that repeated six-word shingles cover."""
    n = len(words) - _HALF + 1
    if n <= 1:
        return []
    shingles = words[:n].copy()
    for i in range(1, _HALF):
        shingles = shingles * _STEP + words[i : i + n]
    order = np.argsort(shingles)
    same = np.diff(shingles[order]) == 0
    again = np.zeros(n, dtype=bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    if not again.any():
        return []
    at = np.flatnonzero(again)
    breaks = np.flatnonzero(np.diff(at) > _HALF) + 1
    starts, lasts = at[np.append(0, breaks)], at[np.append(breaks - 1, len(at) - 1)]
    return [(int(s), int(e) + _HALF) for s, e in zip(starts, lasts) if e + _HALF - s >= LEAST_WORDS]


def symbols_of(words: list[int]) -> Iterator[Symbol]:
    """Re-Pair: all symbols with two parts, those of the last line joined pairwise.

    Among equally frequent pairs the shortest goes first, which keeps the
    grammar shallow.
    """
    n = len(words)
    symbol, length = list(words), defaultdict(lambda: 1)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    places = defaultdict(list)
    for i in range(n - 1):
        places[symbol[i], symbol[i + 1]].append(i)
    queue = [(-len(at), 2, pair) for pair, at in places.items() if len(at) > 1]
    heapify(queue)
    new = max(words) + 1
    while queue:
        count, size, (a, b) = heappop(queue)
        at = [i for i in places[a, b] if symbol[i] == a and after[i] < n and symbol[after[i]] == b]
        places[a, b] = at
        if len(at) < -count:
            if len(at) > 1:
                heappush(queue, (-len(at), size, (a, b)))
            continue
        del places[a, b]
        replaced, changed = [], set()
        for i in at:
            j = after[i]
            if symbol[i] != a or j == n or symbol[j] != b:  # overlaps the place before
                continue
            symbol[i], symbol[j], k, h = new, -1, after[j], before[i]
            after[i] = k
            replaced.append(i)
            if k < n:
                before[k] = i
                places[new, symbol[k]].append(i)
                changed.add((new, symbol[k]))
            if h >= 0:
                places[symbol[h], new].append(h)
                changed.add((symbol[h], new))
        yield length[a], length[b], replaced
        length[new] = size
        for pair in changed:
            if len(places[pair]) > 1:
                heappush(queue, (-len(places[pair]), length[pair[0]] + length[pair[1]], pair))
        new += 1
    line = [(i, length[s]) for i, s in enumerate(symbol) if s != -1]
    while len(line) > 1:
        joined = []
        for (i, a), (_, b) in zip(line[::2], line[1::2]):
            yield a, b, [i]
            joined.append((i, a + b))
        line = joined + line[len(joined) * 2 :]


class Names:
    """Names of all stretches of 1, 2, 4, ... words; equal stretches have equal names."""

    def __init__(self, words: np.ndarray) -> None:
        self.levels = [words]
        step = 1
        while 2 * step <= len(words):
            last = self.levels[-1]
            pairs = last[:-step].astype(np.int64) * (len(words) + 1) + last[step:]
            self.levels.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))
            step *= 2

    def agree(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray, backward: bool = False) -> np.ndarray:
        """How many words agree from places a and b on, or before them, up to ``limit``."""
        found = np.zeros(len(a), dtype=np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            names, step = self.levels[level], 1 << level
            rows = np.flatnonzero(found + step <= limit)
            shift = -found[rows] - step if backward else found[rows]
            equal = names[a[rows] + shift] == names[b[rows] + shift]
            found[rows[equal]] += step
        return found


def crossing_runs(words: np.ndarray, symbols: list[Symbol]) -> Iterator[tuple[int, np.ndarray]]:
    """Of each symbol, its number and the (start, end, period) rows of runs over its middle.

    Places are those of the symbol's first place, and runs end where it ends.
    """
    found = []
    for number, (a, b, places) in enumerate(symbols):
        low, middle, high = places[0], places[0] + a, places[0] + a + b
        longest = (high - low) // 2
        # A run reaches a period beyond the middle, so the word there comes again, or a period before it.
        right = np.flatnonzero(words[middle : min(high, middle + longest)] == words[middle - 1]) + 1
        left = a - np.flatnonzero(words[low:middle] == words[middle])
        left = left[left <= longest]
        period = np.concatenate([right, left])
        if len(period):
            at = np.concatenate([np.full(len(right), middle - 1), middle - left])
            found.append(np.stack([np.full(len(at), number), np.full(len(at), low), np.full(len(at), high), period, at]))
    if not found:
        return
    number, low, high, period, at = np.concatenate(found, axis=1)
    names = Names(words)
    end = at + period + names.agree(at, at + period, high - at - period)
    start = at - names.agree(at, at + period, at - low, backward=True)
    long_enough = end - start >= np.maximum(LEAST_WORDS, 2 * period)
    rows = np.stack([number, start, end, period])[:, long_enough]
    rows = rows[:, np.lexsort(rows[::-1])]
    first = np.ones(rows.shape[1], dtype=bool)  # the smallest period of each stretch
    first[1:] = (np.diff(rows[:3]) != 0).any(axis=0)
    rows = rows[:, first]
    for part in np.split(rows, np.flatnonzero(np.diff(rows[0])) + 1, axis=1) if rows.shape[1] else ():
        yield int(part[0, 0]), part[1:].T


def runs_in(hashes: np.ndarray) -> np.ndarray:
    """(start, length, period) of every run among hashed words, by start, then period."""
    found = [np.empty((0, 3), dtype=np.int64)]
    for low, high in repeated_stretches(hashes):
        words = np.unique(hashes[low:high], return_inverse=True)[1].astype(np.int32)
        symbols = [s for s in symbols_of(words.tolist()) if s[0] + s[1] >= LEAST_WORDS]
        for number, rows in crossing_runs(words, symbols):
            places = np.array(symbols[number][2])
            moved = np.repeat(rows[None], len(places), axis=0)
            moved[:, :, :2] += (places - places[0])[:, None, None]
            start, end, period = moved.reshape(-1, 3).T
            before = (start > 0) & (words[start - 1] == words[start - 1 + period])
            after = (end < len(words)) & (words[np.minimum(end, len(words) - 1)] == words[end - period])
            whole = ~before & ~after
            found.append(np.stack([start + low, end - start, period], axis=1)[whole])
    runs = np.unique(np.concatenate(found), axis=0)  # by start, length, period
    first = np.ones(len(runs), dtype=bool)
    first[1:] = (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def first_periods_only(text: bytes, runs: np.ndarray) -> bytes:
    """The words joined by single spaces, without those after the first period of a run."""
    words = text.split()
    if not len(runs):
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)])


_RUN = T.StructType().add("start", T.LongType()).add("length", T.LongType()).add("period", T.LongType())
RUNS_TYPE = T.StructType().add("runs", T.ArrayType(_RUN)).add("collapsed", T.StringType())


@F.arrow_udf(RUNS_TYPE)
def find_runs(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Column of a text's runs and of its words without the repetitions."""
    hasher = WordHasher(fold=False)
    for batch in texts:
        sizes, found, collapsed = [0], [np.empty((0, 3), dtype=np.int64)], []
        for raw in text_buffers(batch):
            runs = runs_in(hasher.words(raw))
            sizes.append(len(runs))
            found.append(runs)
            collapsed.append(first_periods_only(raw.tobytes(), runs).decode())
        fields = [pa.array(c, pa.int64()) for c in np.concatenate(found).T]
        rows = pa.ListArray.from_arrays(
            pa.array(np.cumsum(sizes), pa.int32()), pa.StructArray.from_arrays(fields, _RUN.names)
        )
        yield pa.StructArray.from_arrays([rows, pa.array(collapsed, pa.string())], RUNS_TYPE.names)


def periodic_runs(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of each document.

    ``runs`` lists every run of at least twelve words and two periods, as
    (start, length, period) in words from 0, by start, then period; the period is
    the smallest, and no neighbouring word extends the run. ``collapsed`` holds the
    words that stay when each run keeps only its first period, joined by single
    spaces. Null, empty and blank texts have no runs and an empty ``collapsed``.
    Every row is treated on its own; other columns are ignored.
    """
    found = documents.select("doc_id", find_runs("text").alias("_found"))
    return found.select("doc_id", "_found.runs", "_found.collapsed")


def run_report(documents: DataFrame) -> DataFrame:
    """Per document, the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Among equally long runs the first counts, then the one with the smaller
    period; without runs its four columns are null.
    """
    ordered = F.transform(
        "runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))
    )
    longest = periodic_runs(documents).withColumn("_longest", F.array_max(ordered))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    length, period = F.col("_longest.length"), -F.col("_longest.period")
    return longest.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.start")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(F.lit(1000) * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )

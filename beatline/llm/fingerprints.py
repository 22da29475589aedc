"""Fingerprints of whole texts from prefix polynomial hashes.

One modular prefix array per text gives the hash of any span in constant time:
it settles whether two spans are equal, and a binary search over span lengths
finds how far two texts agree from given positions.

A fingerprint is 16 hex digits that hash the whole text, then the 64 smallest
scrambled hashes of its distinct spans of eight code points, 8 digits each.
Equal texts have equal fingerprints, and two fingerprints estimate how much of
their texts is the same, wherever it stands in them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import types as T
from pyspark.sql import functions as F

PRIME = np.uint64((1 << 31) - 1)
BASES = (1_000_003, 700_000_001)
SPAN = 8
KEPT = 64
_BLOCK = 1 << 16
_SCRAMBLE = np.uint64(0x9E3779B97F4A7C15)


def _mod(x: np.ndarray) -> np.ndarray:
    """x modulo the Mersenne prime 2**31 - 1, for x below 2**62."""
    x = (x & PRIME) + (x >> np.uint64(31))
    x = (x & PRIME) + (x >> np.uint64(31))
    x[x >= PRIME] -= PRIME
    return x


def _powers(base: int) -> np.ndarray:
    """base**0 ... base**(_BLOCK - 1), doubling the filled part each step."""
    out, done = np.ones(_BLOCK, dtype=np.uint64), 1
    while done < _BLOCK:
        out[done : 2 * done] = _mod(out[:done] * np.uint64(pow(base, done, int(PRIME))))
        done *= 2
    return out


_UP = {b: _powers(b) for b in BASES}
_INVERSE = pow(BASES[0], -1, int(PRIME))
_DOWN = _powers(_INVERSE)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")


def _terms(points: np.ndarray, at: int, base: int) -> np.ndarray:
    """(code point + 1) * base**position for one block that starts at ``at``."""
    terms = _mod((points + np.uint64(1)) * _UP[base][: len(points)])
    return _mod(terms * np.uint64(pow(base, at, int(PRIME)))) if at else terms


class PrefixHashes:
    """The prefix array of one text; the hash of any span takes constant time."""

    def __init__(self, points: np.ndarray) -> None:
        self.points = points
        self.sums = np.zeros(len(points) + 1, dtype=np.uint64)
        for at in range(0, len(points), _BLOCK):
            part = self.sums[at + 1 : at + 1 + _BLOCK]
            np.cumsum(_terms(points[at : at + _BLOCK], at, BASES[0]), out=part)
            part += self.sums[at]

    def __len__(self) -> int:
        return len(self.sums) - 1

    def span(self, start: int, end: int) -> int:
        """The hash of one span, the same wherever the span stands."""
        raw = (int(self.sums[end]) - int(self.sums[start])) % int(PRIME)
        return raw * pow(_INVERSE, start, int(PRIME)) % int(PRIME)

    def spans(self, length: int, at: int) -> np.ndarray:
        """Hashes of the spans of ``length`` that start in one block."""
        ends = self.sums[at + length : at + length + _BLOCK]
        raw = _mod(_mod(ends - self.sums[at : at + len(ends)]) * _DOWN[: len(ends)])
        return _mod(raw * np.uint64(pow(_INVERSE, at, int(PRIME)))) if at else raw


def common_extension(a: PrefixHashes, a_start: int, b: PrefixHashes, b_start: int) -> int:
    """How many code points agree from two positions, by binary search.

    Different spans can share a hash, so the stretch found is compared once; a
    difference in it, rare as it is, ends the extension.
    """
    low, high = 0, min(len(a) - a_start, len(b) - b_start)
    while low < high:
        middle = (low + high + 1) // 2
        if a.span(a_start, a_start + middle) == b.span(b_start, b_start + middle):
            low = middle
        else:
            high = middle - 1
    differs = a.points[a_start : a_start + low] != b.points[b_start : b_start + low]
    return int(differs.argmax()) if differs.any() else low


def _smallest(hashes: np.ndarray) -> np.ndarray:
    """The KEPT smallest distinct scrambled hashes, sorted."""
    mixed = ((hashes * _SCRAMBLE) >> np.uint64(32)).astype(np.uint32)
    if len(mixed) > 16 * KEPT:  # most values are too large to matter
        likely = mixed[mixed < np.uint32((1 << 32) * 4 * KEPT // len(mixed))]
        found = np.unique(likely)
        if len(found) >= KEPT:
            return found[:KEPT]
    return np.unique(mixed)[:KEPT]


def fingerprint(points: np.ndarray, prefix: PrefixHashes) -> str:
    """The fingerprint of a text; texts below eight code points are one span."""
    length = min(SPAN, len(prefix))
    if not length:
        return "0" * 16
    blocks = [_smallest(prefix.spans(length, at)) for at in range(0, len(prefix) - length + 1, _BLOCK)]
    sketch = blocks[0] if len(blocks) == 1 else np.unique(np.concatenate(blocks))[:KEPT]
    second = sum(int(_terms(points[at : at + _BLOCK], at, BASES[1]).sum()) for at in range(0, len(points), _BLOCK))
    whole = (int(prefix.sums[-1]) % int(PRIME)) << 31 | second % int(PRIME)
    return f"{whole + 1:016x}{sketch.astype('>u4').tobytes().hex()}"


def likeness(one: str, other: str) -> float:
    """0 to 1: the estimated share of the two texts' spans that both have.

    Exact when both have at most 64 distinct spans. Two empty texts are alike.
    """
    if one == other:
        return 1.0
    a, b = (np.frombuffer(bytes.fromhex(x[16:]), dtype=">u4") for x in (one, other))
    if not len(a) or not len(b):
        return 0.0
    union, counts = np.unique(np.concatenate([a, b]), return_counts=True)
    limit = KEPT if max(len(a), len(b)) == KEPT else len(union)
    both = float((counts[:limit] == 2).mean())
    return 2 * both / (1 + both)


@F.arrow_udf(T.StringType())
def text_fingerprint(texts: pa.Array) -> pa.Array:
    """Column of fingerprints for a text column; null reads as empty."""
    points = (code_points(t.as_py() or "") for t in texts)
    return pa.array((fingerprint(p, PrefixHashes(p)) for p in points), pa.string())


EDIT_TYPE = (
    T.StructType()
    .add("before", T.StringType())
    .add("after", T.StringType())
    .add("same_start", T.LongType())
)


@F.arrow_udf(EDIT_TYPE)
def edit_fingerprints(before: pa.Array, after: pa.Array) -> pa.Array:
    """Fingerprints of a text and its new version, and how far they agree.

    ``same_start`` counts the code points before the first change.
    """
    rows = []
    for old, new in zip(before, after):
        old_points, new_points = code_points(old.as_py() or ""), code_points(new.as_py() or "")
        a, b = PrefixHashes(old_points), PrefixHashes(new_points)
        rows.append((fingerprint(old_points, a), fingerprint(new_points, b), common_extension(a, 0, b, 0)))
    columns = list(zip(*rows)) or [(), (), ()]
    types = (pa.string(), pa.string(), pa.int64())
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], EDIT_TYPE.names)


@F.arrow_udf(T.DoubleType())
def fingerprint_likeness(one: pa.Array, other: pa.Array) -> pa.Array:
    """Column of :func:`likeness` of two fingerprint columns without nulls."""
    return pa.array((likeness(a.as_py(), b.as_py()) for a, b in zip(one, other)), pa.float64())

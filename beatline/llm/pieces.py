"""SentencePiece encoding and decoding of whole corpora with shared prefixes.

Texts are cut into marked words: spans between places where no piece of the
vocabulary could join the characters on both sides, with word starts marked.
The distinct words of a batch are sorted, which orders them like a depth-first
walk over their trie. The walk keeps one forward state per position, the piece
that the best encoding of that prefix ends with; a word reuses the states of
the prefix it shares with the word before and computes only the rest.

For a model that merges pieces by rank, the best encoding of a prefix extends
the best encoding of a shorter prefix by one piece, and a piece may follow
another exactly when the two, joined, encode back to themselves. So the forward
state is exact, and ids equal those of the SentencePiece library. Characters
outside the vocabulary become byte pieces, and decoding restores the text; only
the mark itself (U+2581) reads back as a space, as in the library.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatline.llm.shingles import WordHasher, text_buffers
from beatline.sources.tables import read_table

MARK = "▁"
# Bounds of what a task remembers: encoded words, and pairs of pieces.
_KEPT_WORDS = 150_000
_KEPT_PAIRS = 400_000


def _as_int32(i: int) -> bytes:
    return i.to_bytes(4, "little")


class Strings:
    """Byte strings in one array, for picking many at once."""

    def __init__(self, strings: list[bytes]) -> None:
        self._sizes = np.fromiter(map(len, strings), dtype=np.int64, count=len(strings))
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._flat = np.frombuffer(b"".join(strings), dtype=np.uint8)

    def pick(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chosen strings joined, and their sizes."""
        sizes = self._sizes[which]
        before = np.cumsum(sizes) - sizes
        at = np.arange(int(sizes.sum()), dtype=np.int64) + np.repeat(self._starts[which] - before, sizes)
        return self._flat[at], sizes


class PieceModel:
    """A SentencePiece vocabulary with merge ranks, byte pieces and a marked start."""

    def __init__(self, model: bytes) -> None:
        vocab = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = vocab.get_piece_size()
        self.bytes_of: list[bytes] = []
        self.rank: dict[str, float] = {}
        self._codes: dict[str, bytes] = {}
        self.byte_ids = [0] * 256
        for i in range(size):
            piece = vocab.id_to_piece(i)
            if vocab.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value] = i
                self.bytes_of.append(bytes([value]))
            elif vocab.is_control(i) or vocab.is_unknown(i):
                self.bytes_of.append(b"")
            else:
                self.bytes_of.append(piece.replace(MARK, " ").encode())
                self.rank[piece] = -vocab.get_score(i)
                self._codes[piece] = _as_int32(i)
        self.longest = max(map(len, self.rank))
        self._joined = np.zeros(1 << 16, dtype=bool)
        for piece in self.rank:
            raw = np.frombuffer(piece.replace(MARK, " ").encode(), dtype=np.uint8).astype(np.uint16)
            self._joined[raw[:-1] << 8 | raw[1:]] = True
        self._joined |= (np.arange(1 << 16) & 0xC0) == 0x80  # never cut inside a character
        self._pieces = Strings(self.bytes_of)
        self._hasher = WordHasher(fold=False)
        self._follows: dict[tuple[str, str], bool] = {}
        self._recent: dict[int, bytes] = {}
        self._older: dict[int, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """Join neighbours by rank, leftmost first, until no pair is a piece."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == np.inf:
                break
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _may_follow(self, before: str, piece: str) -> bool:
        if len(self._follows) > _KEPT_PAIRS:
            self._follows.clear()
        found = self._follows[before, piece] = self.merge(before + piece) == [before, piece]
        return found

    def encode_sorted(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """(word, its ids as int32 bytes) for distinct words in sorted order."""
        last: list[str] = [""]  # last[i]: the piece that the first i characters end with
        ids: list[bytes] = [b""]
        before = ""
        codes, longest, follows = self._codes, self.longest, self._follows
        for word in words:
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], ids[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for start in range(end - 1, max(-1, end - longest - 1), -1):
                    piece = word[start:end]
                    code = codes.get(piece)
                    if code is None:
                        if end - start > 1:
                            continue
                        code = b"".join(_as_int32(self.byte_ids[b]) for b in piece.encode())
                    left = last[start]
                    if not left:
                        break
                    may = follows.get((left, piece))
                    if self._may_follow(left, piece) if may is None else may:
                        break
                last.append(piece)
                ids.append(ids[start] + code)
            before = word
            yield word, ids[-1]

    def _word_ids(self, hashes: list[int], word) -> list[bytes]:
        """Ids of distinct words; those met lately are remembered, up to a bound."""
        if len(self._recent) > _KEPT_WORDS:
            self._recent, self._older = {}, self._recent
        known, older = self._recent, self._older
        new = {}
        for i, h in enumerate(hashes):
            if h not in known:
                if h in older:
                    known[h] = older[h]
                else:
                    new[word(i)] = h
        for text, ids in self.encode_sorted(sorted(new)):
            known[new[text]] = ids
        return [known[h] for h in hashes]

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts (UTF-8) in one array, and the number of each text's ids."""
        mark = MARK.encode()
        texts = [t.replace(mark, b" ") if mark in t else t for t in texts]
        joined = b"".join(part for t in texts for part in (b" " if t else b"", t))
        if not joined:
            return np.empty(0, dtype="<i4"), np.zeros(len(texts), dtype=np.int64)
        raw = np.frombuffer(joined, dtype=np.uint8)
        text_starts = np.cumsum([0, *(len(t) + 1 if t else 0 for t in texts)])
        cut = np.ones(len(raw) + 1, dtype=bool)
        cut[1:-1] = ~self._joined[raw[:-1].astype(np.uint16) << 8 | raw[1:]]
        cut[text_starts] = True
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:]
        hashes, first, which = np.unique(
            self._hasher.spans(raw, starts, ends), return_index=True, return_inverse=True
        )
        places = list(zip(starts[first].tolist(), ends[first].tolist()))
        ids = self._word_ids(hashes.tolist(), lambda i: joined[slice(*places[i])].decode().replace(" ", MARK))
        flat, sizes = Strings(ids).pick(which)
        before = np.concatenate([[0], np.cumsum(sizes // 4)])
        return flat.view("<i4"), np.diff(before[np.searchsorted(starts, text_starts)])

    def decode(self, ids: np.ndarray) -> str:
        """The text of an array of ids; broken byte runs decode to U+FFFD."""
        raw, _ = self._pieces.pick(ids)
        return raw.tobytes().removeprefix(b" ").decode(errors="replace")


@lru_cache(maxsize=2)
def _model(raw: bytes) -> PieceModel:
    return PieceModel(raw)


def read_model(path: str | None = None) -> bytes:
    """A model file's bytes; by default ``piece_bpe_32k.model`` in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def _slices(texts: pa.Array, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """Texts in runs of bounded total length (one longer text is a run)."""
    run, total = [], 0
    for raw in text_buffers(texts):
        run.append(raw.tobytes())
        total += len(raw)
        if total >= size:
            yield run
            run, total = [], 0
    if run:
        yield run


def _encoded(texts: pa.Array, model: bytes) -> pa.Array:
    ids, counts = [np.empty(0, dtype="<i4")], [np.zeros(1, dtype=np.int64)]
    for run in _slices(texts):
        for parts, found in zip((ids, counts), _model(model).encode(run)):
            parts.append(found)
    ends = np.cumsum(np.concatenate(counts))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids), pa.int32()))


def _decoded(lists: pa.Array, model: bytes) -> pa.Array:
    ids = (x.values.to_numpy(zero_copy_only=False) if x.is_valid else None for x in lists)
    return pa.array((None if x is None else _model(model).decode(x) for x in ids), pa.string())


def encode_pieces(model: bytes, text: str = "text"):
    """Column of token ids for a text column; null and empty texts have none."""
    return F.arrow_udf(lambda texts: _encoded(texts, model), T.ArrayType(T.IntegerType()))(text)


def decode_pieces(model: bytes, ids: str = "token_ids"):
    """Column of texts for a column of token ids; null ids give null."""
    return F.arrow_udf(lambda lists: _decoded(lists, model), T.StringType())(ids)


_BOTH_TYPE = T.StructType().add("token_ids", T.ArrayType(T.IntegerType())).add("decoded", T.StringType())


def encode_and_decode(model: bytes, text: str = "text"):
    """Column of (token_ids, decoded): the ids and the text that they give back."""

    def both(texts: pa.Array) -> pa.Array:
        ids = _encoded(texts, model)
        return pa.StructArray.from_arrays([ids, _decoded(ids, model)], _BOTH_TYPE.names)

    return F.arrow_udf(both, _BOTH_TYPE)(text)


def encode_documents(documents: DataFrame, model: bytes | None = None) -> DataFrame:
    """``documents`` with ``token_ids`` (replacing a column of that name)."""
    return documents.withColumn("token_ids", encode_pieces(model or read_model()))


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Token ids of every whole text, and a digest of the text they decode to.

    ``round_trip`` says that the decoded text equals the original (null reads
    as empty).
    """
    documents = read_table(spark, base, "documents").select("doc_id", "text")
    both = documents.withColumn("_both", encode_and_decode(read_model()))
    decoded = both.select("doc_id", "text", "_both.token_ids", F.col("_both.decoded").alias("_decoded"))
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        F.sha2(F.col("_decoded").cast("binary"), 256).alias("decoded_sha256"),
        (F.col("_decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )

"""Text quality by votes of the nearest labelled documents.

Each text becomes counts of two kinds of terms. Some don't depend on its
language: hashed triples of character classes (letter run, capital, digit, each
punctuation mark, ...) and how often a word repeats the word before it. The others
are its hashed words, rare ones weighing more. A truncated singular value
decomposition of the labelled texts gives a latent space of a few dimensions, in
which texts about the same things or written in the same way lie close. The labelled vectors are broadcast (their number is bounded by
a parameter); every document's cosine with each of them is computed exactly, in
blocks, and the nearest ones vote, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatline.llm.labelled import balanced_sample, crc_fold
from beatline.llm.shingles import WordHasher, text_buffers
from beatline.sources.tables import read_table

KEEP_FROM = 0.7
_HASHED = 1 << 11
_STYLE = _HASHED + 2
_TERMS = _STYLE + _HASHED
_BLOCK = 512
# Length of a text's word terms next to its style terms, which have length 1.
_WORDS = 0.5

_CLASS = np.full(256, 1, dtype=np.uint8)  # letters, among them all non-ASCII bytes
_CLASS[:32] = 38
_CLASS[ord("A") : ord("Z") + 1] = 2
_CLASS[ord("0") : ord("9") + 1] = 3
_CLASS[ord(" ")] = 4
_CLASS[ord("\n")] = 5
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_CLASS[list(_PUNCTUATION)] = np.arange(6, 6 + len(_PUNCTUATION))


def text_terms(raw: np.ndarray, words: WordHasher) -> np.ndarray:
    """Square roots of the shares of a text's terms; all zero without text."""
    out = np.zeros(_TERMS, dtype=np.float32)
    if not len(raw):
        return out
    classes = _CLASS[raw]
    kept = np.ones(len(classes), dtype=bool)
    kept[1:] = (classes[1:] != classes[:-1]) | (classes[1:] != 1)  # a run of letters counts once
    classes = np.concatenate([[4], classes[kept], [4]]).astype(np.uint32)
    triples = (classes[:-2] * 1600 + classes[1:-1] * 40 + classes[2:]) * np.uint32(0x9E3779B1) >> np.uint32(21)
    out[:_HASHED] = np.bincount(triples, minlength=_HASHED) / len(triples)
    hashes = words.words(raw)
    out[_HASHED] = (hashes[1:] == hashes[:-1]).sum() / max(1, len(hashes))
    out[_HASHED + 1] = 1 - out[_HASHED]
    out[_STYLE:] = np.bincount(hashes >> np.uint64(53), minlength=_HASHED) / max(1, len(hashes))
    return np.sqrt(out)


def weighted(terms: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Rows of terms with words weighted by ``rarity`` and scaled to their length."""
    words = unit_rows(terms[:, _STYLE:] * rarity)
    return np.concatenate([terms[:, :_STYLE], _WORDS * words], axis=1)


class Neighbours(NamedTuple):
    """Labelled unit vectors in the latent space that ``projection`` leads to."""

    rarity: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    votes: int = 15
    sharpness: int = 8

    def place(self, terms: np.ndarray) -> np.ndarray:
        return unit_rows(weighted(terms, self.rarity) @ self.projection)

    def score(self, terms: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled vectors, by similarity.

        A row without terms, or unlike every labelled row, scores the labels' mean.
        """
        likeness = self.place(terms) @ self.vectors.T
        votes = min(self.votes, len(self.labels))
        nearest = np.argpartition(-likeness, votes - 1, axis=1)[:, :votes]
        weight = np.take_along_axis(likeness, nearest, axis=1).clip(0) ** self.sharpness
        total = weight.sum(axis=1)
        score = (weight * self.labels[nearest]).sum(axis=1) / np.maximum(total, 1e-9)
        return np.where(total > 1e-9, score, self.labels.mean()).clip(0, 1)


def unit_rows(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def main_axes(rows: np.ndarray, dimensions: int, rounds: int = 4) -> np.ndarray:
    """The first right singular vectors, by power iteration on a random start that is always the same."""
    start = np.random.default_rng(3).standard_normal((rows.shape[1], dimensions + 16), dtype=np.float32)
    for _ in range(rounds):
        start, _ = np.linalg.qr(rows.T @ (rows @ start))
    _, _, turn = np.linalg.svd(rows @ start, full_matrices=False)
    return np.ascontiguousarray((start @ turn.T)[:, :dimensions])


def fit_neighbours(terms: np.ndarray, labels: np.ndarray, dimensions: int = 32) -> Neighbours:
    """Latent space and vectors of labelled rows."""
    held = np.count_nonzero(terms[:, _STYLE:], axis=0)
    rarity = np.log((1 + len(terms)) / (1 + held)).astype(np.float32)
    rows = weighted(terms, rarity)
    projection = main_axes(rows, dimensions)
    return Neighbours(rarity, projection, unit_rows(rows @ projection), labels.astype(np.float32))


@F.arrow_udf(T.BinaryType())
def term_column(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Column of :func:`text_terms` as float16 bytes."""
    words = WordHasher()
    for batch in texts:
        yield pa.array((text_terms(raw, words).astype(np.float16).tobytes() for raw in text_buffers(batch)), pa.binary())


def score_column(model: Neighbours, text: str = "text"):
    """Column of quality scores for a text column; null reads as empty."""
    shared = SparkSession.active().sparkContext.broadcast(tuple(model))

    @F.arrow_udf(T.DoubleType())
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        neighbours, words = Neighbours(*shared.value), WordHasher()
        for batch in texts:
            scores = [np.empty(0)]
            for at in range(0, len(batch), _BLOCK):
                block = [text_terms(raw, words) for raw in text_buffers(batch.slice(at, _BLOCK))]
                scores.append(neighbours.score(np.array(block)))
            yield pa.array(np.concatenate(scores), pa.float64())

    return score(text)


def fit_quality(documents: DataFrame, labels: DataFrame, per_class: int = 2000) -> Neighbours:
    """Fit on at most ``per_class`` good and as many bad labelled documents.

    Without any labelled row, every document counts as good.
    """
    sample = balanced_sample(documents.select("doc_id", "text"), labels, "quality", per_class)
    rows = sample.select("doc_id", "_label", term_column("text").alias("terms")).toArrow().sort_by("doc_id")
    if not len(rows):
        return Neighbours(*(np.ones(s, dtype=np.float32) for s in (_HASHED, (_TERMS, 1), (1, 1), 1)))
    terms = np.array([np.frombuffer(t.as_py(), dtype=np.float16) for t in rows["terms"]], dtype=np.float32)
    return fit_neighbours(terms, rows["_label"].to_numpy())


def quality_scores(documents: DataFrame, labels: DataFrame, per_class: int = 2000) -> DataFrame:
    """``documents`` with ``score`` (0 to 1, higher is better); existing ones are replaced."""
    return documents.withColumn("score", score_column(fit_quality(documents, labels, per_class)))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document; a quarter of the ids is never learnt from."""
    documents = read_table(spark, base, "documents").select("doc_id", "text")
    learnt = read_table(spark, base, "labels").where(crc_fold("doc_id", 4) != 2)
    return quality_scores(documents, learnt).select(
        "doc_id",
        (crc_fold("doc_id", 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"),
    )

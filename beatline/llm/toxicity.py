"""Toxic documents and the sentences that make them so, learnt from document labels.

Multiple-instance learning: a document is toxic when at least one sentence is.
A sentence's score is a logistic function of the weights of its words and of
the words' beginnings (many insults share a stem); the document's
score joins its sentences by noisy-or, 1 - prod(1 - sentence score). Weights are
fitted so that document scores match document labels, which also teaches which
sentences are to blame. A sentence without any telling word scores zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatline.llm.labelled import balanced_sample, crc_fold
from beatline.llm.shingles import WordHasher, text_buffers
from beatline.session import ensure_checkpoint_dir
from beatline.sources.tables import read_table

TOXIC_FROM = 0.5
_BINS = 1 << 20
# Words of fewer toxic documents tell nothing.
_LEAST_TOXIC = 3
_BIAS = -4.0

_BETWEEN_WORDS = np.ones(256, dtype=bool)
_BETWEEN_WORDS[128:] = False
for _first, _last in ("az", "AZ", "09"):
    _BETWEEN_WORDS[ord(_first) : ord(_last) + 1] = False
_SENTENCE_END = np.zeros(256, dtype=np.int32)
_SENTENCE_END[list(b".!?\n")] = 1


def sentence_words(raw: np.ndarray, words: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each word or beginning, and the number of its sentence."""
    hashes, starts = words.words_at(raw)
    sentences = np.cumsum(_SENTENCE_END[raw], dtype=np.int32)[starts] if len(starts) else starts
    return (hashes % np.uint64(_BINS)).astype(np.int32), sentences


def word_hasher() -> WordHasher:
    return WordHasher(_BETWEEN_WORDS, beginnings=(5, 6, 7))


def _sentence_scores(evidence: np.ndarray) -> np.ndarray:
    return np.where(evidence > 0, 1 / (1 + np.exp(-(evidence + _BIAS))), 0.0)


def telling_bins(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int, most: int) -> np.ndarray:
    """The ``most`` bins that toxic documents favour most, from the documents of each kind that hold a bin."""
    favour = np.log((toxic + 1) / (n_toxic + 2)) - np.log((clean + 1) / (n_clean + 2))
    favour[toxic < _LEAST_TOXIC] = 0
    chosen = np.argsort(-favour * np.sqrt(toxic))[:most]
    return chosen[favour[chosen] > 0]


def fit_weights(documents: list[np.ndarray], toxic: np.ndarray, words: int, steps: int = 150, penalty: float = 1e-4) -> np.ndarray:
    """Weights of ``words`` words from the (sentence, word) columns of documents, and their labels."""
    parts, sentence_document, at = [], [], 0
    for i, pairs in enumerate(documents):
        if pairs.shape[1]:
            own, numbered = np.unique(pairs[0], return_inverse=True)
            parts.append(np.stack([numbered + at, pairs[1]]))
            sentence_document += [i] * len(own)
            at += len(own)
    if not parts:
        return np.zeros(words)
    sentence, word = np.concatenate(parts, axis=1)
    document = np.array(sentence_document)

    w = np.full(words, 0.1)
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        evidence = np.bincount(sentence, w[word], minlength=at)
        p = np.clip(1 / (1 + np.exp(-(evidence + _BIAS))), 1e-9, 1 - 1e-9)
        clean = np.exp(np.bincount(document, np.log1p(-p), minlength=len(documents)))
        share = np.where(toxic == 1, -clean / np.maximum(1 - clean, 1e-6), 1.0)  # d loss / d sum(-log(1 - p))
        slope = np.bincount(word, (share[document] * p)[sentence], minlength=len(w)) / len(documents)
        slope += penalty * np.sign(w) + penalty * w / 10
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        w -= 0.2 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    w[np.abs(w) < 0.5] = 0
    return w


TOXICITY_TYPE = (
    T.StructType()
    .add("score", T.DoubleType())
    .add(
        "sentences",
        T.ArrayType(
            T.StructType().add("start", T.LongType()).add("end", T.LongType()).add("score", T.DoubleType())
        ),
    )
)


def score_text(raw: np.ndarray, weights: np.ndarray, words: WordHasher) -> tuple[float, list[dict]]:
    """Document score, and the sentences that score TOXIC_FROM or more.

    Sentence positions count code points; ends are exclusive.
    """
    bins, sentences = sentence_words(raw, words)
    value = weights[bins]
    telling = np.flatnonzero(value)
    if not len(telling):
        return 0.0, []
    pairs = np.unique(np.stack([sentences[telling], bins[telling]]), axis=1)
    own, numbered = np.unique(pairs[0], return_inverse=True)
    scores = _sentence_scores(np.bincount(numbered, weights[pairs[1]]))
    blamed = []
    if (scores >= TOXIC_FROM).any():
        ends = np.flatnonzero(_SENTENCE_END[raw]) + 1
        edges = np.concatenate([[0], ends, [len(raw)]])
        places = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
        for i in np.flatnonzero(scores >= TOXIC_FROM):
            start, end = places[edges[own[i]]], places[edges[own[i] + 1]]
            blamed.append({"start": int(start), "end": int(end), "score": float(scores[i])})
    return float(1 - np.prod(1 - scores)), blamed


def toxicity_column(weights: np.ndarray, text: str = "text"):
    """Column of (score, sentences) for a text column; null reads as empty."""
    shared = SparkSession.active().sparkContext.broadcast(weights)

    @F.arrow_udf(TOXICITY_TYPE)
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, words = shared.value, word_hasher()
        sentence = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
        for batch in texts:
            found = [score_text(raw, known, words) for raw in text_buffers(batch)]
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], pa.list_(sentence))],
                ["score", "sentences"],
            )

    return score(text)


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def held_bins(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Column of a text's distinct word bins."""
    words = word_hasher()
    for batch in texts:
        yield pa.array([np.unique(sentence_words(raw, words)[0]) for raw in text_buffers(batch)], pa.list_(pa.int32()))


def words_column(chosen: np.ndarray, text: str = "text"):
    """Column of a text's distinct (sentence, place in ``chosen``) pairs: all sentences, then all places."""
    shared = SparkSession.active().sparkContext.broadcast(chosen)

    @F.arrow_udf(T.BinaryType())
    def pairs(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words, place = word_hasher(), np.full(_BINS, -1, dtype=np.int32)
        place[shared.value] = np.arange(len(shared.value))
        for batch in texts:
            found = []
            for raw in text_buffers(batch):
                bins, sentences = sentence_words(raw, words)
                used = place[bins] >= 0
                pairs = np.stack([sentences[used], place[bins[used]]]).astype(np.int32)
                found.append(np.unique(pairs, axis=1).tobytes())
            yield pa.array(found, pa.binary())

    return pairs(text)


def fit_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = 2000, telling: int = 4000) -> np.ndarray:
    """Weights of all word bins, from at most ``per_class`` toxic and as many clean documents.

    Only the ``telling`` bins that toxic documents favour most are fitted; the rest
    weigh nothing. Bins are counted in Spark, and only places of telling words
    leave it, so long texts among the samples take little memory.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    weights = np.zeros(_BINS, dtype=np.float32)
    sample = balanced_sample(documents.select("doc_id", "text"), labels, "toxic", per_class).checkpoint()
    n, n_toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("_label"), F.lit(0))).first()
    held = sample.select("_label", F.explode(held_bins("text")).alias("bin")).groupBy("bin")
    counted = held.agg(F.sum("_label").alias("toxic"), F.count(F.lit(1)).alias("n")).where(F.col("toxic") >= _LEAST_TOXIC).toArrow()
    holding = np.zeros((2, _BINS))
    holding[:, counted["bin"].to_numpy()] = counted["toxic"].to_numpy(), counted["n"].to_numpy()
    chosen = telling_bins(holding[0], holding[1] - holding[0], n_toxic, n - n_toxic, telling)
    if len(chosen):
        rows = sample.select("doc_id", "_label", words_column(chosen).alias("words")).toArrow().sort_by("doc_id")
        pairs = [np.frombuffer(w.as_py(), dtype=np.int32).reshape(2, -1) for w in rows["words"]]
        weights[chosen] = fit_weights(pairs, rows["_label"].to_numpy(), len(chosen))
    return weights


def toxicity_scores(documents: DataFrame, labels: DataFrame, per_class: int = 2000) -> DataFrame:
    """``documents`` with ``toxicity``: the score and the offending sentences."""
    return documents.withColumn("toxicity", toxicity_column(fit_toxicity(documents, labels, per_class)))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is never learnt from."""
    documents = read_table(spark, base, "documents").select("doc_id", "text")
    learnt = read_table(spark, base, "labels").where(crc_fold("doc_id", 5) != 0)
    return toxicity_scores(documents, learnt).select(
        "doc_id",
        (crc_fold("doc_id", 5) == 0).alias("held_out"),
        F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= TOXIC_FROM).cast("int").alias("predicted"),
        F.col("toxicity.sentences").alias("sentences"),
    )

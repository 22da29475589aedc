"""Ranked lexical search: the best documents for each of a set of questions.

Two passes over the documents, split as Spark splits them. The first counts
documents, terms and, for the questions' terms, the documents that hold them. The
second builds posting lists for one block of documents at a time and answers all
questions on it. A question's short lists are summed into accumulators. These
then act as one more list with a known greatest score, and all lists are merged
document by document: lists that together can't lift a document into the ten
best are only looked up for documents that the others bring up. The best ones so
far carry over to the next block, and those of all tasks are ranked once more.

Scores are whole numbers of the BM25 family, so they don't depend on the order
of summation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatline.llm.shingles import WordHasher, text_buffers
from beatline.sources.tables import read_table

TOP = 10
# Questions answered in one reading of the documents.
QUESTIONS = 5000
# Lists that hold at most this share of a block's documents are short.
SHORT = 1 / 32

_TERM = np.zeros(256, dtype=bool)
_TERM[128:] = True
_TERM[list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = True


def term_hasher() -> WordHasher:
    """Hashes of terms: runs of ASCII letters, digits and all non-ASCII characters, A-Z in lower case."""
    return WordHasher(~_TERM)


class Questions(NamedTuple):
    """Ids of questions; the places of their terms in ``terms`` (sorted hashes), and how often each occurs."""

    ids: list
    terms: np.ndarray
    asked: list[tuple[np.ndarray, np.ndarray]]


def read_questions(rows: list[tuple[object, list[str]]]) -> Questions:
    """From (id, texts) rows."""
    hasher = term_hasher()
    found = [hasher.words(np.frombuffer(" ".join(texts).encode(), dtype=np.uint8)) for _, texts in rows]
    terms = np.unique(np.concatenate([np.empty(0, dtype=np.uint64), *found]))
    asked = []
    for hashes in found:
        own, times = np.unique(hashes, return_counts=True)
        asked.append((np.searchsorted(terms, own), times))
    return Questions([i for i, _ in rows], terms, asked)


class Postings(NamedTuple):
    """Of one block: documents and frequencies by term; ``starts`` delimits each term's list."""

    lengths: np.ndarray
    documents: np.ndarray
    frequencies: np.ndarray
    starts: np.ndarray


def read_postings(texts: pa.Array, terms: np.ndarray, hasher: WordHasher) -> Postings:
    """Posting lists of ``terms``; ``lengths`` counts all terms of each document."""
    hashes = [hasher.words(raw) for raw in text_buffers(texts)]
    lengths = np.array([len(h) for h in hashes], dtype=np.int64)
    n = max(1, len(hashes))
    places = []
    for document, found in enumerate(hashes):
        at = np.searchsorted(terms, found)
        at[at == len(terms)] = 0
        held = terms[at] == found if len(terms) else np.zeros(len(found), dtype=bool)
        places.append(at[held] * n + document)
    codes, frequencies = np.unique(np.concatenate([np.empty(0, dtype=np.int64), *places]), return_counts=True)
    starts = np.searchsorted(codes, np.arange(len(terms) + 1) * n)
    return Postings(lengths, codes % n, frequencies, starts)


def count_terms(terms: np.ndarray):
    """From texts to (term, found): documents that hold each term; -1 counts documents with any term, -2 their terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held, documents, total = term_hasher(), np.zeros(len(terms), dtype=np.int64), 0, 0
        for batch in batches:
            block = read_postings(batch.column(0), terms, hasher)
            held += np.diff(block.starts)
            documents += int(np.count_nonzero(block.lengths))
            total += int(block.lengths.sum())
        columns = [np.arange(-2, len(terms)), np.concatenate([[total, documents], held])]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["term", "found"])

    return count


def term_weight(documents: int, holding: int) -> int:
    """How much a term tells that ``holding`` of all documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def posting_scores(block: Postings, weights: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What each posting adds to its document's score, for one occurrence in the question."""
    norm = 25 + 75 * block.lengths * documents // max(1, total)
    weight = np.repeat(weights, np.diff(block.starts))
    return weight * (1_000_000_000 * block.frequencies // (1000 * block.frequencies + 8 * norm[block.documents]))


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], size: int, least: int, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a block that may be among the ``top`` best, and their scores.

    ``lists`` hold sorted documents and scores above 0; ``size`` is the block's
    number of documents. Documents below ``least`` may be left out.
    """
    short = [x for x in lists if len(x[0]) <= size * SHORT]
    merged = [x for x in lists if len(x[0]) > size * SHORT]
    if short:
        at, scores = (np.concatenate(x) for x in zip(*short))
        order = np.argsort(at, kind="stable")
        first = np.flatnonzero(np.diff(at[order], prepend=-1))
        summed = np.add.reduceat(scores[order], first)
        merged.append((at[order][first], summed))
        if len(summed) >= top:
            least = max(least, int(np.partition(summed, -top)[-top]))
    merged.sort(key=lambda x: int(x[1].max()))
    reach = np.cumsum([0] + [int(scores.max()) for _, scores in merged])
    # The first lists together can't reach ``least``; the others bring up documents.
    lookups = max(0, int(np.searchsorted(reach, least)) - 1)
    score = np.zeros(size, dtype=np.int64)
    for documents, scores in merged[lookups:]:
        score[documents] += scores
    found = np.flatnonzero(score)
    score = score[found]
    for i in range(lookups - 1, -1, -1):
        hopeful = score + reach[i + 1] >= least
        found, score = found[hopeful], score[hopeful]
        documents, scores = merged[i]
        at = np.searchsorted(documents, found)
        at[at == len(documents)] = 0
        score = score + np.where(documents[at] == found, scores[at], 0)
    good = score >= max(1, least)
    return found[good], score[good]


def answer(questions: Questions, weights: np.ndarray, documents: int, total: int, top: int):
    """From (doc_id, text) to the best documents of each question among a task's rows."""

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = term_hasher()
        held = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64))] * len(questions.ids)
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            block = read_postings(batch.column(1), questions.terms, hasher)
            added = posting_scores(block, weights, documents, total)
            for number, (terms, times) in enumerate(questions.asked):
                lists = []
                for term, n in zip(terms, times):
                    start, end = block.starts[term], block.starts[term + 1]
                    if start < end and weights[term] > 0:
                        lists.append((block.documents[start:end], added[start:end] * n))
                if not lists:
                    continue
                before, scores = held[number]
                least = int(scores[-1]) if len(scores) == top else 1
                found, new = best_documents(lists, len(ids), least, top)
                before, scores = np.concatenate([before, ids[found]]), np.concatenate([scores, new])
                order = np.lexsort([before, -scores])[:top]
                held[number] = before[order], scores[order]
        if not held:
            return
        sizes = [len(found) for found, _ in held]
        columns = [np.repeat(np.arange(len(sizes)), sizes), *(np.concatenate(x) for x in zip(*held))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["question", "doc_id", "score"])

    return answers


def search(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` best documents for each item, best first.

    Ranks start at 1; equal scores are ranked by ascending ``doc_id``. Only
    documents that share a term with the item have a rank. Null and empty texts
    have no terms. Texts of one ``item_id`` form one question, repeated rows count
    once, and items without an id are left out. Other columns are ignored. Items
    are answered in blocks of about 5000, each in two readings of the documents.
    """
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    asked = items.where("item_id is not null and text is not null").groupBy("item_id").agg(
        F.sort_array(F.collect_set("text")).alias("texts")
    )
    blocks = -(-asked.count() // QUESTIONS) or 1
    ranked = []
    for number in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).collect()
        questions = read_questions([(r.item_id, r.texts) for r in rows])
        counts = texts.select("text").mapInArrow(count_terms(questions.terms), "term long, found long")
        found = {r.term: r.found for r in counts.groupBy("term").agg(F.sum("found").alias("found")).collect()}
        n, total = found.get(-1, 0), found.get(-2, 0)
        weights = np.array([term_weight(n, found.get(i, 0)) for i in range(len(questions.terms))], dtype=np.int64)
        best = texts.mapInArrow(answer(questions, weights, n, total, top), "question long, doc_id long, score long")
        order = Window.partitionBy("question").orderBy(F.desc("score"), "doc_id")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        schema = items.select("item_id").schema.add("question", "long")
        ids = documents.sparkSession.createDataFrame([(r.item_id, i) for i, r in enumerate(rows)], schema)
        ranked.append(best.join(F.broadcast(ids), "question").select("item_id", "rank", "doc_id", "score"))
    result = ranked[0]
    for more in ranked[1:]:
        result = result.unionAll(more)
    return result


def benchmark_search(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that answer each benchmark item best."""
    return search(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))

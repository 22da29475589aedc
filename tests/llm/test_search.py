"""The best documents equal those of scoring every document; all texts are made up."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from beatline.llm import search as engine
from beatline.llm.search import best_documents, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def scored(texts, items, top=10):
    counts = [Counter(terms(t)) for t in texts]
    n, total = sum(1 for c in counts if c), sum(sum(c.values()) for c in counts)
    held = Counter(t for c in counts for t in c)
    out = set()
    for item, text in items:
        scores = []
        for doc, found in enumerate(counts):
            m = 25 + 75 * sum(found.values()) * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * found[t] // (1000 * found[t] + 8 * m))
                for t in terms(text) if found[t]
            )
            scores.append((-score, doc))
        out |= {(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:top], 1) if s < 0}
    return out


@pytest.fixture(scope="module")
def corpus(prose):
    texts = [prose(i % 280, 5 + i % 90) + " The THE the." for i in range(400)]
    return texts + [None, "", "?!", "the", "Ünder über ÜBER x2 x2"]


def test_equals_scoring_every_document(spark, table, corpus, prose):
    items = [(i, prose(i, 25) + " the") for i in range(0, 60, 3)] + [(90, "the the"), (91, "über x2 zzz"), (92, "zzz"), (93, "")]
    rows = search(table(corpus).repartition(5), spark.createDataFrame(items, "item_id int, text string"))
    assert {tuple(r) for r in rows.collect()} == scored(corpus, items)


def test_blocks_of_questions_and_odd_items(spark, table, corpus, prose, monkeypatch):
    monkeypatch.setattr(engine, "QUESTIONS", 4)
    items = [(f"q{i}", prose(i, 12)) for i in range(9)]
    odd = [*items, items[0], (None, "the"), ("null", None)]
    rows = search(table(corpus), spark.createDataFrame(odd, "item_id string, text string").selectExpr("*", "1 doc_id"), top=3)
    assert sorted(tuple(r) for r in rows.collect()) == sorted(scored(corpus, items, top=3))
    assert search(table([]), spark.createDataFrame(items, "item_id string, text string")).count() == 0
    assert search(table(corpus), spark.createDataFrame([], "item_id string, text string")).count() == 0


def test_skipping_loses_no_document():
    rng = np.random.default_rng(3)
    for _ in range(300):
        size = int(rng.integers(20, 400))
        lists = []
        for share in rng.choice([0.01, 0.03, 0.3, 0.9], size=5):
            documents = np.flatnonzero(rng.random(size) < share)
            if len(documents):
                lists.append((documents, rng.integers(1, 50, len(documents)) * int(rng.choice([1, 10]))))
        if not lists:
            continue
        total = np.zeros(size, dtype=np.int64)
        for documents, scores in lists:
            total[documents] += scores
        least = int(rng.choice([1, 100, 300]))
        found, scores = best_documents(lists, size, least, 3)
        assert (total[found] == scores).all()
        best = np.lexsort([np.arange(size), -total])[:3]
        assert set(best[total[best] >= least]) <= set(found)

"""Held-out accuracy of both classifiers on made-up documents."""

import random

import pytest
from pyspark.sql import functions as F

from beatline.llm.quality import quality_scores
from beatline.llm.toxicity import toxicity_scores


def fifth(column):
    return F.col(column) % 5 == 0


@pytest.fixture(scope="module")
def labelled(spark, table, prose):
    texts, labels = [], []
    for i in range(300):
        text, bad, toxic = prose(i), i % 3 == 0, i % 4 == 0
        if toxic:
            text = text.replace(" ", " you grumblefink ", 1)
        labels.append((i, int(not bad), int(toxic)))
        texts.append(" ".join(w + "###" for w in text.split()) if bad else text)
    return table(texts).withColumn("score", F.lit("x")), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_quality(labelled):
    documents, labels = labelled
    scored = quality_scores(documents, labels.where(~fifth("doc_id")), 100).join(labels, "doc_id").where(fifth("doc_id"))
    rows = scored.collect()
    assert len(rows) == 60 and sum((r.score >= 0.7) == bool(r.quality) for r in rows) >= 58


def test_quality_by_vocabulary_alone(spark, table):
    """Made-up texts of equal form whose words alone tell good from bad."""
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(400)]
    texts = [" ".join(rng.choices(words[i % 2 :: 2], k=60)) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int")
    rows = quality_scores(table(texts), labels.where(~fifth("doc_id")), 200).where(fifth("doc_id")).collect()
    assert sum((r.score >= 0.5) == r.doc_id % 2 for r in rows) >= 0.95 * len(rows)


def test_toxicity_and_its_sentences(labelled):
    documents, labels = labelled
    scored = toxicity_scores(documents, labels.where(~fifth("doc_id")), 100).join(labels, "doc_id").where(fifth("doc_id"))
    rows = scored.collect()
    assert sum((r.toxicity.score >= 0.5) == bool(r.toxic) for r in rows) >= 58
    for r in rows:
        assert all("grumblefink" in r.text[s.start : s.end] for s in r.toxicity.sentences)


def test_odd_rows_and_no_labels(table, labelled):
    odd = table([None, "", " ", "word"])
    for scores, column in ((quality_scores, "score"), (toxicity_scores, "toxicity.score")):
        for labels in (labelled[1], labelled[1].limit(0)):
            rows = scores(odd, labels).select(F.col(column).alias("s")).collect()
            assert len(rows) == 4 and all(0 <= r.s <= 1 for r in rows)
        assert scores(odd.limit(0), labelled[1]).count() == 0

"""Runs equal those of trying every start and period; all texts are made up."""

import random

import numpy as np
import pytest

from beatline.llm.periodic_runs import periodic_runs, run_report


def every_run(words):
    runs, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(12, 2 * period):
                runs.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in runs.items()), key=lambda r: (r[0], r[2]))


def collapse(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def looping_texts(seed):
    rng = random.Random(seed)
    for _ in range(60):
        words = []
        for _ in range(rng.randint(1, 5)):
            part = [rng.choice("abcdefgh"[: rng.randint(1, 8)]) for _ in range(rng.randint(1, 25))]
            words += part * rng.randint(1, 6) + part[: rng.randint(0, len(part))]
        yield words


def rows_of(found):
    return {r.doc_id: [tuple(x) for x in r.runs] for r in found.collect()}


def test_equals_every_start_and_period(table):
    texts = [words for seed in range(5) for words in looping_texts(seed)]
    found = {r.doc_id: r for r in periodic_runs(table([" ".join(t) for t in texts])).collect()}
    for i, words in enumerate(texts):
        expected = every_run(words)
        assert [tuple(x) for x in found[i].runs] == expected, words
        assert found[i].collapsed == collapse(words, expected)


def fibonacci(n):
    a, b = ["a"], ["a", "b"]
    while len(b) < n:
        a, b = b, b + a
    return b[:n]


@pytest.mark.parametrize("words", [["a"] * 300, ["a"] * 90 + ["b"] + ["a"] * 90, fibonacci(300), ["a", "b"] * 50 + ["c"]])
def test_highly_repetitive_texts(table, words):
    assert rows_of(periodic_runs(table([" ".join(words)])))[0] == every_run(words)


def test_long_texts_of_one_word_and_of_long_periods(table, prose):
    page = prose(3, 20_000).split()
    texts = ["na " * 300_000, "na " * 150_000 + "hey " + "na " * 150_000, " ".join(page * 4)]
    found = rows_of(periodic_runs(table(texts)))
    assert found[0] == [(0, 300_000, 1)]
    assert found[1][0] == (0, 150_000, 1) and (150_001, 150_000, 1) in found[1]
    assert (0, 80_000, 20_000) in found[2]


def test_report_and_odd_rows(table):
    verse = "one two three four five six seven"
    texts = [None, "", " \t\n", verse, f"X {verse}\n{verse} Y", "A a " * 3, "a " * 12 + "b " * 12]
    docs = table(texts).withColumnRenamed("source", "runs")
    rows = {r.doc_id: r for r in run_report(docs).collect()}
    assert [rows[i].n_runs for i in range(7)] == [0, 0, 0, 0, 1, 0, 2]
    assert rows[0][1:] == rows[1][1:] == rows[2][1:] and rows[3].start is None
    assert tuple(rows[4])[2:6] == (1, 14, 7, 2000)
    assert tuple(rows[6])[2:6] == (0, 12, 1, 12000)
    assert run_report(table([])).count() == 0


def test_case_matters_and_white_space_does_not(table):
    spaced = periodic_runs(table(["a b  c\td " * 4, ("word Word " * 6)]))
    assert rows_of(spaced) == {0: [(0, 12, 3)], 1: [(0, 12, 2)]}
    assert np.all([r.collapsed for r in spaced.collect()] == np.array(["a b c d", "word Word"]))

"""Shared lines leave all documents but one; compared with counting every line."""

import random
from collections import defaultdict

from beatline.llm.line_dedup import document_lines, line_keys, without_repeated_lines

LICENCE = "Permission is granted to copy this invented text."


def expected(texts, least=20, documents=3):
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))

    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)

    def stays(i, line):
        k = key(line)
        return len(k) < least or len(holders[k]) < documents or max(holders[k]) == i

    return [None if t is None else "\n".join(x for x in t.split("\n") if stays(i, x)) for i, t in enumerate(texts)]


def test_equals_counting_every_line(table, prose):
    rng = random.Random(5)
    lines = [prose(i, 6) for i in range(40)] + ["short line", "", "é" * 19, "é" * 20, "É" * 20, LICENCE]
    texts = []
    for _ in range(300):
        chosen = [rng.choice(lines) for _ in range(rng.randint(1, 6))] + [prose(rng.randint(100, 4000), 8)]
        texts.append("\n".join(rng.choice(["", " ", "\t"]) + rng.choice([str, str.upper])(x) + rng.choice(["", "\r"]) for x in chosen))
    rows = without_repeated_lines(table(texts).repartition(7)).collect()
    wanted = expected(texts)
    assert len(rows) == len(texts)
    for r in rows:
        assert r.text == wanted[r.doc_id]
        assert r.n_lines == texts[r.doc_id].count("\n") + 1
        assert r.n_dropped == r.n_lines - (wanted[r.doc_id].count("\n") + 1 if r.n_dropped < r.n_lines else 0)


def test_odd_rows_and_columns(spark, table):
    texts = [None, "", LICENCE, LICENCE + "\n" + LICENCE, f" {LICENCE.upper()}\r\nown", "x" * 3_000_000, LICENCE + "\n" + LICENCE]
    docs = table(texts).withColumnRenamed("lang", "n_lines").withColumnRenamed("source", "key")
    docs = docs.unionAll(docs.where("doc_id = 6")).unionAll(docs.where("doc_id = 2").withColumn("doc_id", docs.doc_id * None))
    rows = without_repeated_lines(docs).collect()
    assert without_repeated_lines(docs).columns == [*docs.columns, "n_dropped"]
    found = sorted((r.doc_id if r.doc_id is not None else 9, r.n_lines, r.n_dropped) for r in rows)
    assert found == [(0, 1, 0), (1, 1, 0), (2, 1, 1), (3, 2, 2), (4, 2, 1), (5, 1, 0), (6, 2, 0), (6, 2, 0), (9, 1, 0)]
    assert {r.text for r in rows if r.doc_id == 4} == {"own"}
    assert without_repeated_lines(table([])).count() == 0


def test_two_documents_may_share_a_line(table):
    rows = without_repeated_lines(table([LICENCE, LICENCE])).collect()
    assert {r.text for r in rows} == {LICENCE}
    rows = without_repeated_lines(table([LICENCE, LICENCE]), least_documents=2).collect()
    assert {r.doc_id: r.text for r in rows} == {0: "", 1: LICENCE}


def test_keys_ignore_outer_blanks_and_ascii_case():
    a, b, c = line_keys("  ÀB line of some length\t\nàb line of some length\nÀb LINE of some length".encode(), 20)
    assert a == c != b

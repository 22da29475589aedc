"""Fingerprints against plain string comparison."""

import os.path

from beatline.llm.fingerprints import (
    PrefixHashes, code_points, common_extension, fingerprint, likeness, text_fingerprint,
)


def prefix(text):
    return PrefixHashes(code_points(text))


def printed(text):
    return fingerprint(code_points(text), prefix(text))


def test_spans_and_extensions(prose):
    text = prose(1) * 3
    hashes = prefix(text)
    n = len(text) // 3
    assert hashes.span(3, 30) == hashes.span(n + 3, n + 30) != hashes.span(4, 31)
    for other in (text, text[:77] + "!" + text[78:], "", "é" + text):
        assert common_extension(hashes, 0, prefix(other), 0) == len(os.path.commonprefix([text, other]))


def test_long_texts_cross_blocks(prose):
    text = prose(2, 20_000)
    assert len(text) > 1 << 16
    assert prefix(text).span(70_000, 70_050) == prefix(text[69_990:]).span(10, 60)


def test_likeness_estimates_shared_part(prose):
    one, two = prose(3, 400), prose(4, 400)
    half = one[: len(one) // 2] + two[len(two) // 2 :]
    assert likeness(printed(one), printed(one)) == 1.0
    assert 0.3 < likeness(printed(one), printed(half)) < 0.7
    assert likeness(printed(one), printed(two)) < 0.2
    assert likeness(printed(""), printed("")) == 1.0 and likeness(printed(""), printed("a")) == 0.0


def test_column(table):
    rows = table([None, "", "short", "short", "Short"]).select(text_fingerprint("text").alias("f")).collect()
    assert rows[0] == rows[1] and rows[2] == rows[3] != rows[4]


def test_extensions_are_exact_even_if_hashes_agree(monkeypatch):
    monkeypatch.setattr(PrefixHashes, "span", lambda self, start, end: 0)  # every two spans look equal
    a, b = (PrefixHashes(code_points(t)) for t in ("xabcdefg", "abcdeFg"))
    assert common_extension(a, 1, b, 0) == 5 and common_extension(a, 2, b, 1) == 4 and common_extension(a, 0, b, 0) == 0

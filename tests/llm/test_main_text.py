"""Main text of made-up pages."""

import itertools
import math
import time

import pytest

from beatline.llm.main_text import FURNITURE, evidence, fit_pages, labelled_kinds, main_text, main_text_column, parse_blocks
from beatline.llm.labelled_pages import PAGES

PAGE = """<!DOCTYPE html><html><head><title>t</title><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy a lamp.</div><!-- <p>no</p> -->
<article><h1>Rain &amp; wind</h1><p>It   rained<br>for <b>two</b>&nbsp;days.<p>Then it stopped.</article>
<section class="comments"><p>Nice article, thank you for writing it.</p></section><footer>&copy; Paper</footer>"""


def test_blocks_entities_and_furniture():
    assert main_text(PAGE) == "Rain & wind\nIt rained for two days.\nThen it stopped."


@pytest.mark.parametrize("page", PAGES)
def test_labelled_pages_are_learnt(page):
    nodes, runs = parse_blocks(page)
    kinds = labelled_kinds(nodes)
    expected = [text for node, text in runs if kinds[node] != FURNITURE]
    found = main_text(page).split("\n")
    assert len(set(found) & set(expected)) >= 0.5 * len(set(expected))


def test_odd_pages(spark):
    pages = spark.createDataFrame([(None,), ("",), ("<script>x",), ("plain",), ("<p>a</p></div></p>",)], "html string")
    assert [r.t for r in pages.select(main_text_column("html").alias("t")).collect()] == ["", "", "", "plain", "a"]
    assert main_text("<article>" + "<div>" * 3000 + "deep" + "</article>") in ("deep", "")


def test_left_out_end_tags_and_math():
    article = "<article><p>Rain fell for two days.</p></article>"
    expected = "Rain fell for two days."
    for before in ("<head><title>t</title>", "<head><title>t", "<head></head>"):
        assert main_text(f"<html>{before}<body>{article}</html>") == expected
    for before in ('<svg class="a>b" />', "<math/>", "<svg>", "<object>", "<svg><text>no</text></svg>"):
        assert main_text(f"<body>{before}{article}") == expected
    formula = "<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation encoding='tex'>x=2</annotation></math>"
    assert main_text(f"<article><p>So {formula} holds for rain.</p></article>") == "So x=2 holds for rain."


ARTICLE = "<article><p>Rain fell for two days. It's over.</p></article>"
TEXT = "Rain fell for two days. It's over."


@pytest.mark.parametrize("before", [
    "<img alt=Tom's src=x>", '<img alt="a"b" src=x>', "<img alt=5' width=3>", '<img title= "a > b" alt=\'"\'>',
    '<a href="/x?a=b"></a>', "<img alt=a=\"b>", "<video><p>Your browser is old.</p></video>", "<canvas>old</canvas>",
])
def test_quotes_count_only_after_equals_signs(before):
    assert main_text(f"<body>{before}{ARTICLE}</body>") == TEXT


def test_time_grows_with_length_only():
    start = time.monotonic()
    for before in ("<button>" * 100_000, "<title>" * 100_000, "<svg>" * 100_000, "<i>" * 100_000, "</p>" * 100_000):
        assert main_text(before + ARTICLE) == TEXT
    for page in ("<a " * 300_000, '<a b=">"' * 100_000, "<" * 10**6, "<div>" * 50_000 + "<li></li>" * 50_000, "x" * 10**7):
        main_text(page)
    assert time.monotonic() - start < 60


def test_marginals_equal_those_of_trying_every_labelling():
    page = "<div class=menu><ul><li><a href=x>Home</a></ul></div><article><p>Rain fell for two days, and then it stopped.</article>"
    nodes, _ = parse_blocks(page)
    model = fit_pages()
    weights = [[math.exp(sum(model.weights[w][k] for w in says if w in model.weights)) for k in range(3)] for says in evidence(nodes)]
    totals = [[0.0] * 3 for _ in nodes]
    for kinds in itertools.product(range(3), repeat=len(nodes)):
        likely = model.first[kinds[0]]
        for i, node in enumerate(nodes):
            likely *= weights[i][kinds[i]]
            if i:
                likely *= model.inside.get(node.tag, model.inside[""])[kinds[node.parent]][kinds[i]]
        for i, kind in enumerate(kinds):
            totals[i][kind] += likely
    for found, total in zip(model.marginals(nodes), totals):
        assert found == pytest.approx([x / sum(total) for x in total])

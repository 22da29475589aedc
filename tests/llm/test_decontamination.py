"""Questions are found verbatim and with other parameters; all are made up."""

import textwrap

from beatline.llm import decontamination
from beatline.llm.decontamination import benchmark_leaks, without_leaks

ASKED = "Tom has 12 apples and gives 5 of the 12 apples to Mary before she walks 3 km to the old market."


def test_templates_and_slots(spark, table, prose):
    texts = [
        "Intro text here. " + ASKED.replace("12", "40").replace("Tom", "Bob") + " And more follows.",
        ASKED.replace("12", "40", 1),  # one value became two
        prose(1), None, "", ASKED.upper().replace(" ", "!! "),
        ASKED + " " + prose(2) + " " + ASKED.replace("12", "7"),
    ]
    benchmark = spark.createDataFrame([(9, ASKED, 1), (8, None, 1), (7, "", 1)], "item_id long, text string, doc_id int")
    leaks = benchmark_leaks(table(texts), benchmark)
    assert {(r.doc_id, r.item_id) for r in leaks.collect()} >= {(0, 9), (6, 9)}
    assert not {r.doc_id for r in leaks.collect()} & {1, 2, 3, 4}
    kept = without_leaks(table(texts), benchmark)
    assert kept.columns == table(texts).columns and {1, 2, 3, 4} <= {r.doc_id for r in kept.collect()}


def test_plain_passages_and_empty_tables(spark, table, prose):
    benchmark = spark.createDataFrame([(i, prose(i, 25)) for i in range(5)] * 2, "item_id long, text string")
    texts = [prose(50 + i) + " " + prose(i, 25) + " " + prose(90 + i) for i in range(5)] + [prose(i) for i in range(20, 40)]
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(table(texts), benchmark).collect()} == {(i, i) for i in range(5)}
    assert benchmark_leaks(table([]), benchmark).count() == 0
    assert benchmark_leaks(table(texts), benchmark.limit(0)).count() == 0


def test_copies_in_lower_and_upper_case(spark, table, prose):
    benchmark = spark.createDataFrame([(9, ASKED)], "item_id long, text string")
    texts = [ASKED.lower(), ASKED.upper(), prose(1) + " " + ASKED.lower().replace("12", "40"), prose(2)]
    assert {r.doc_id for r in benchmark_leaks(table(texts), benchmark).collect()} == {0, 1, 2}


def test_repeated_benchmark_rows_count_once(spark, table):
    benchmark = spark.createDataFrame([(9, ASKED)] * 4, "item_id long, text string")
    assert [r.share for r in benchmark_leaks(table([ASKED]), benchmark).collect()] == [1.0]


def test_one_changed_value_discounts_only_its_windows(spark, table, prose):
    item = ASKED + " " + prose(3, 40)
    benchmark = spark.createDataFrame([(9, item)], "item_id long, text string")
    texts = [item.replace("12", "40", 1), item.replace("12", "40", 1).replace("12", "7"), ASKED.replace("12", "40", 1)]
    assert {r.doc_id for r in benchmark_leaks(table(texts), benchmark).collect()} == {0, 1}


def test_short_items_inside_longer_texts(spark, table, prose):
    items = [(1, "What is the capital of France?"), (2, "Add 17 and 25"), (3, "17 25")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [f"{prose(1)} {items[0][1]} {prose(2)}", f"{prose(3)} add 17 and 25 {prose(4)}", prose(5) + " 18 26 " + prose(6)]
    texts += [prose(7) + " 17 25", "what is the capital of france"]
    leaks = {(r.doc_id, r.item_id) for r in benchmark_leaks(table(texts), benchmark).collect()}
    assert leaks == {(0, 1), (1, 2), (3, 3), (4, 1)}


def test_long_part_of_a_long_item(spark, table, prose):
    item = prose(11, 250).split()
    benchmark = spark.createDataFrame([(9, " ".join(item))], "item_id long, text string")
    texts = [f"{prose(1)} {' '.join(item[60:160])} {prose(2)}", f"{prose(3)} {' '.join(item[60:90])} {prose(4)}"]
    leaks = benchmark_leaks(table(texts), benchmark).collect()
    assert [r.doc_id for r in leaks] == [0] and leaks[0].share < 0.5


def test_copies_with_other_line_breaks_and_capitals(spark, table, prose):
    item = (
        "On Monday Maria Gomez and Peter Brook met Anna Lee near Lake Como while Tom Ford, Lucy Hale and Omar Reyes "
        "waited for Nina Park at the station with 12 heavy bags of salt."
    )
    benchmark = spark.createDataFrame([(9, item)], "item_id long, text string")
    copies = [textwrap.fill(item, width) for width in (20, 40, 60)]
    copies += [item.replace(" ", "  "), item.replace(" ", "\r\n"), item.title(), item.title().replace("12", "40"), item.upper()]
    texts = [f"{prose(i)} {copy}\n{prose(50 + i)}" for i, copy in enumerate(copies)] + [prose(i).title() for i in range(20, 30)]
    assert {r.doc_id for r in benchmark_leaks(table(texts), benchmark).collect()} == set(range(len(copies)))


def test_long_unbroken_runs(spark, table):
    runs = ["-" * 1_000_000, " " * 1_000_000, "1," * 500_000, "1" * 1_000_000 + "a", ".,;" * 300_000, "Aa" * 500_000, "#" * 100_000]
    texts = [run + "\n" + ASKED for run in runs] + runs
    benchmark = spark.createDataFrame([(9, ASKED)], "item_id long, text string")
    assert {r.doc_id for r in benchmark_leaks(table(texts), benchmark).collect()} == set(range(len(runs)))


def test_large_benchmarks_give_the_same_leaks(spark, table, prose, monkeypatch):
    benchmark = spark.createDataFrame([(i, prose(i, 25)) for i in range(40)] + [(99, ASKED)], "item_id long, text string")
    texts = [prose(500 + i) + " " + prose(i, 25) for i in range(0, 40, 3)] + [ASKED.replace("12", "40"), prose(900)]
    few = {tuple(r) for r in benchmark_leaks(table(texts), benchmark).collect()}
    monkeypatch.setattr(decontamination, "_BROADCAST_ROWS", 10)
    assert {tuple(r) for r in benchmark_leaks(table(texts), benchmark).collect()} == few
    assert {r[1] for r in few} == {*range(0, 40, 3), 99}

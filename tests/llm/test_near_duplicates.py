"""Classes of near-duplicates equal those of comparing all pairs."""

import itertools
import random

from pyspark.sql import functions as F

from beatline.llm.near_duplicates import (
    Join,
    blocks_with_anchors,
    branch_large,
    groups_between_classes,
    near_duplicates,
    rest_with_all,
)


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_all_pairs(texts):
    sets, first = [shingles(t) for t in texts], list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        both, either = len(sets[i] & sets[j]), len(sets[i] | sets[j])
        if both and 100 * both >= 85 * either and first[i] != first[j]:
            low, high = sorted((first[i], first[j]))
            first = [low if f == high else f for f in first]
    return first


def texts_with_copies(prose):
    texts = [None, "", " \n", "one two", "One  two", "one two three"] + [prose(i, 80) for i in range(40)]
    for i in range(60):  # edits of one text, more and less alike
        words = prose(0, 80).split()
        for at in range(i % 7):
            words[(i * 13 + at * 17) % 80] = f"new{i}x{at}"
        texts.append(" ".join(words))
    return texts + texts[6:12]


def found(documents, settings):
    rows = near_duplicates(documents, settings).orderBy("doc_id").collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    return [r.component_id for r in rows], [r.n_shingles for r in rows]


def test_same_as_all_pairs(table, prose):
    texts = texts_with_copies(prose)
    components, sizes = found(table(texts), Join())
    assert components == by_all_pairs(texts)
    assert sizes == [len(shingles(t)) for t in texts]


def test_nodes_branch_and_still_meet(table, prose):
    texts = texts_with_copies(prose)
    components, _ = found(table(texts), Join(trees=16, small=12, large=25))
    assert components == by_all_pairs(texts)


def equal_sketches(spark, n):
    rows = [(7, i, 9, b"a" * 128, n) for i in range(n)]
    return spark.createDataFrame(rows, "path long, doc_id long, n_shingles long, sketch binary, rows long")


def test_equal_sketches_are_dealt_into_blocks(spark):
    dealt = nodes_of(blocks_with_anchors(equal_sketches(spark, 5000), 500))
    assert len(dealt) == 10 and set.union(*dealt) == set(range(5000))
    assert len(set.intersection(*dealt)) > 30 and sum(map(len, dealt)) < 6000


def nodes_of(nodes):
    return [set(r.ids) for r in nodes.groupBy("path").agg(F.collect_set("doc_id").alias("ids")).collect()]


def test_all_pairs_of_equal_sketches_meet(spark):
    alone = spark.createDataFrame([], "id long, component long")
    nodes = nodes_of(rest_with_all(equal_sketches(spark, 90), alone, 20))
    met = {pair for ids in nodes for pair in itertools.combinations(sorted(ids), 2)}
    assert met == set(itertools.combinations(range(90), 2))


def test_rest_meets_everything_in_few_rows(spark):
    joined = spark.createDataFrame([(i, 0) for i in range(997)], "id long, component long")
    nodes = nodes_of(rest_with_all(equal_sketches(spark, 1000), joined, 100))
    assert all({997, 998, 999} <= ids for ids in nodes) and set.union(*nodes) == set(range(1000))
    assert sum(map(len, nodes)) <= 1000 + 3 * len(nodes)


def test_rows_grow_in_proportion_to_a_group(spark):
    """Made-up sketches that share nine tokens in ten, in groups far above the limit."""
    rng, written = random.Random(1), []
    for n in (600, 2400):
        rows = [(7, i, 90, bytes(97 if rng.random() < 0.9 else rng.randrange(256) for _ in range(128))) for i in range(n)]
        nodes = spark.createDataFrame(rows, "path long, doc_id long, n_shingles long, sketch binary")
        written.append(branch_large(nodes, 100).count() / n)
    assert max(written) <= 4


def test_large_group_of_near_copies(table, prose):
    """All classes of 900 made-up edits of one text and some of others, with nodes of at most 100."""
    rng, texts = random.Random(8), [prose(i, 120) for i in range(30)]
    for i in range(1200):
        words = prose(0 if i < 900 else i % 30, 120).split()
        for _ in range(rng.choice([1, 1, 2, 2, 3, 4, 6])):
            words[rng.randrange(120)] = f"new{rng.random()}"
        texts.append(" ".join(words))
    components, _ = found(table(texts), Join(small=40, large=100))
    expected = by_all_pairs(texts)
    linked = [i for i, c in enumerate(expected) if expected.count(c) > 1]
    assert sum(components[i] == expected[i] for i in linked) >= 0.99 * len(linked)
    assert all(components[i] == i for i, c in enumerate(expected) if expected.count(c) == 1)


def pairs_on_one_template(prose, n):
    """Made-up texts: ``n`` different edits of one text, then a near copy of each."""
    first, second = [], []
    for i in range(n):
        words, places = prose(0, 600).split(), random.Random(i).sample(range(0, 600, 6), 16)
        for at in places[:7]:
            words[at] = f"new{i}x{at}"
        first.append(" ".join(words))
        for at in places[7:]:
            words[at] = f"copy{i}x{at}"
        second.append(" ".join(words))
    return first + second


def test_no_link_is_lost_in_a_crowded_node(table, prose):
    texts = pairs_on_one_template(prose, 150)
    expected = by_all_pairs(texts)
    for settings in (Join(small=12), Join(small=12, large=75)):
        assert found(table(texts), settings)[0] == expected


def test_documents_of_different_classes_meet_in_small_groups(spark):
    joined = spark.createDataFrame([(i, 0) for i in range(60)], "id long, component long")
    for large in (1000, 35):
        rest = rest_with_all(equal_sketches(spark, 90), joined, large)
        compare = groups_between_classes(Join(small=20))
        groups = rest.repartition("path").sortWithinPartitions("path").mapInArrow(compare, "path long, doc_id long")
        groups = nodes_of(groups)
        met = {pair for ids in groups for pair in itertools.combinations(sorted(ids), 2)}
        assert met >= {(i, j) for i, j in itertools.combinations(range(90), 2) if j >= 60}
        assert max(map(len, groups)) <= 20


def test_trees_branch_by_different_tokens(spark):
    for at in (0, 2, 4):
        other = b"a" * at + b"bb" + b"a" * (126 - at)
        rows = [(tree, i, 9, other if i == 1 else b"a" * 128) for tree in range(6) for i in range(30)]
        nodes = spark.createDataFrame(rows, "path long, doc_id long, n_shingles long, sketch binary")
        assert any({0, 1} <= ids for ids in nodes_of(branch_large(nodes, 20, levels=3)))


def test_empty_table(table):
    assert near_duplicates(table([])).count() == 0

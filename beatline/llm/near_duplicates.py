"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its distinct five-word shingles. Documents with equal
sets collapse to one representative. Several independent trees then branch the
representatives by minwise tokens: documents stay together in a branch when the
same token is their minimum under the branch's hash. Small nodes are compared
exhaustively on sketches, and what looks alike is compared again on the full
shingle sets of the whole texts. Only those exact comparisons make links.
Connected documents form a class, named by its smallest id.

Larger nodes are compared in two steps. They first branch again, by further
tokens, or, if all alike, connect through documents that represent them. That
finds most links, not all of them. Then every document outside the node's largest
class meets all others of the node that are still in another class than itself.

No step writes all pairs of a group: nodes give memberships, and confirmed
groups give one row per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatline.llm.shingles import WordHasher, mix, shingle_set, text_buffers
from beatline.operators.regions import connected_components
from beatline.session import ensure_checkpoint_dir
from beatline.sources.tables import read_table

COORDINATES = 128
# Documents that all blocks of a node of nearly equal ones share.
ANCHORS = 64
# Up to so many ids are broadcast, so that only their texts are shuffled.
FEW = 1_000_000


class Join(NamedTuple):
    """Settings of the join; ``percent`` is the least similarity of a link.

    ``trees`` sets recall: a pair of similarity s meets in one tree with
    probability s. ``small`` documents are compared exhaustively; nodes above
    ``large`` branch before any task gets them whole.
    """

    percent: int = 85
    width: int = 5
    trees: int = 6
    small: int = 384
    large: int = 20_000


_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(1 << 31, dtype=np.uint32, size=COORDINATES + 64) * np.uint32(2) + np.uint32(1)


def minima(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest scrambled shingle under each factor."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    blocks = [(low[at : at + 1024, None] * factors).min(axis=0) for at in range(0, len(low), 1024)]
    return np.minimum.reduce(blocks)


SKETCH_TYPE = (
    T.StructType()
    .add("n_shingles", T.LongType())
    .add("set_key", T.BinaryType())
    .add("sketch", T.BinaryType())
    .add("tokens", T.ArrayType(T.IntegerType()))
)


def sketch_column(settings: Join, text: str = "text"):
    """Set size, a 128-bit key of the set, a byte sketch, and one token per tree."""
    factors = _FACTORS[: COORDINATES + settings.trees]

    @F.arrow_udf(SKETCH_TYPE)
    def sketch(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = WordHasher()
        for batch in texts:
            rows = []
            for raw in text_buffers(batch):
                found = shingle_set(words.words(raw), settings.width)
                if not len(found):
                    rows.append((0, None, None, None))
                    continue
                key = np.array([found.sum(), mix(found).sum()], dtype=np.uint64).tobytes()
                low = minima(found, factors)
                coded = (low[:COORDINATES] * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)
                rows.append((len(found), key, coded.tobytes(), low[COORDINATES:].view(np.int32)))
            columns = list(zip(*rows)) or [(), (), (), ()]
            types = (pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int32()))
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], SKETCH_TYPE.names)

    return sketch(text)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups of sorted rows, with each group's first row."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = table if rest is None else pa.concat_tables([rest, table])
        keys = rest[key].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else []
        if len(starts) > 1:
            yield rest.slice(0, starts[-1]).combine_chunks(), starts[:-1]
            rest = rest.slice(starts[-1])
    if rest is not None and len(rest):
        yield rest.combine_chunks(), np.array([0])


def classes(linked: np.ndarray) -> np.ndarray:
    """Of each row of a symmetric link matrix, the first row it is connected to."""
    label = np.arange(len(linked))
    while True:
        near = np.where(linked, label, len(label)).min(axis=1)
        new = np.minimum(label, near)
        new = np.minimum(new, new[new])
        if (new == label).all():
            return label
        label = new


def alike(
    sketches: np.ndarray, sizes: np.ndarray, others: np.ndarray, other_sizes: np.ndarray, percent: int
) -> np.ndarray:
    """Which pairs of a row and another may reach the similarity, four standard errors given."""
    share = percent / 100
    smaller, larger = np.minimum(sizes[:, None], other_sizes), np.maximum(sizes[:, None], other_sizes)
    slack = 4 * np.sqrt(share * (1 - share) * (1 / COORDINATES + 1 / np.maximum(smaller, 8) / 4))
    same = np.empty(smaller.shape, dtype=np.uint8)
    by_coordinate = np.ascontiguousarray(others.T)
    equal = np.empty(by_coordinate.shape, dtype=bool)
    for i, row in enumerate(sketches):
        np.equal(by_coordinate, row[:, None], out=equal)
        np.add.reduce(equal.view(np.uint8), axis=0, dtype=np.uint8, out=same[i])
    return (same / COORDINATES >= share - slack) & (100 * smaller >= percent * larger)


def group_rows(groups: list[np.ndarray]) -> pa.RecordBatch:
    """One row for each member of each group; groups of the same sorted ids have the same name."""
    names = [mix(ids.astype(np.uint64) + np.arange(1, len(ids) + 1, dtype=np.uint64)).sum().view(np.int64) for ids in groups]
    columns = [np.repeat(names, [len(ids) for ids in groups]), np.concatenate(groups)]
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["group", "doc_id"])


def small_nodes(sketches: np.ndarray, limit: int, seed: int) -> Iterator[np.ndarray]:
    """Row numbers of nodes of at most ``limit`` rows, branched by chosen tokens.

    Above the limit not all pairs meet here; :func:`groups_between_classes` finds the rest.
    A node branches by one token coordinate, sometimes by two, so that similar
    rows keep meeting at any depth. Rows that sixteen tokens can't part are
    nearly equal: they are cut into runs that share their first few rows.
    """
    pick = np.random.default_rng(seed)
    open_nodes = [(np.arange(len(sketches)), 0)]
    while open_nodes:
        rows, depth = open_nodes.pop()
        if len(rows) <= limit:
            yield rows
        elif depth == 16:
            shared = max(1, limit // 16)
            for at in range(shared, len(rows), limit - shared):
                yield np.concatenate([rows[:shared], rows[at : at + limit - shared]])
        else:
            for coordinate in pick.choice(COORDINATES, 1 + (pick.random() < 0.3), replace=False):
                values = sketches[rows, coordinate]
                order = np.argsort(values, kind="stable")
                cuts = np.flatnonzero(np.diff(values[order])) + 1
                open_nodes += [(part, depth + 1) for part in np.split(rows[order], cuts) if len(part) > 1]


def candidate_groups(settings: Join) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From nodes sorted by path to groups of documents that look alike."""

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, "path"):
            ids, sizes = table["doc_id"].to_numpy(), table["n_shingles"].to_numpy()
            sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, COORDINATES)
            found = []
            ends = np.append(starts[1:], len(ids))
            for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
                for rows in small_nodes(sketches[start:end], settings.small, int(start)):
                    rows = np.sort(rows + start)
                    node = sketches[rows], sizes[rows]
                    label = classes(alike(*node, *node, settings.percent))
                    found += [np.sort(ids[rows[label == first]]) for first in np.flatnonzero(np.bincount(label) > 1)]
            if found:
                yield group_rows(found)

    return groups


def groups_between_classes(settings: Join) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From nodes of :func:`rest_with_all` to groups in which documents of different classes meet if they look alike.

    No such pair is left out, however large the node; a group has at most ``small`` documents.
    """
    half = max(1, settings.small // 2)

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, "path"):
            for start, end in zip(starts, np.append(starts[1:], len(table))):
                node = table.slice(start, end - start).sort_by([("n_shingles", "ascending"), ("doc_id", "ascending")])
                ids, sizes, component = (node[c].to_numpy() for c in ("doc_id", "n_shingles", "component"))
                apart, in_part, in_block = (node[c].to_numpy() for c in ("apart", "in_part", "in_block"))
                sketches = np.frombuffer(b"".join(node["sketch"].to_pylist()), np.uint8).reshape(-1, COORDINATES)
                rest = np.flatnonzero(in_part)
                for at in range(0, len(rest), half):
                    rows = rest[at : at + half]
                    # Two documents that are both apart meet once: the later one is the other.
                    near = np.flatnonzero(
                        in_block
                        & (100 * sizes >= settings.percent * sizes[rows[0]])
                        & (settings.percent * sizes <= 100 * sizes[rows[-1]])
                        & (~apart | (np.arange(len(ids)) > rows[0]))
                    )
                    for near in np.split(near, range(4096, len(near), 4096)):
                        meet = alike(sketches[rows], sizes[rows], sketches[near], sizes[near], settings.percent)
                        meet &= (component[rows, None] != component[near]) & (~apart[near] | (rows[:, None] < near))
                        columns = np.flatnonzero(meet.any(axis=0))
                        for first in range(0, len(columns), half):
                            some = columns[first : first + half]
                            yield group_rows([np.union1d(ids[rows[meet[:, some].any(axis=1)]], ids[near[some]])])

    return groups


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Exact link matrix: 100 * intersection >= percent * union."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        shared = np.array([[sizes[0], 0], [0, sizes[1]]])
        shared[0, 1] = shared[1, 0] = len(np.intersect1d(*sets, assume_unique=True))
    else:
        _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sets)), sizes)
        common = counts[column] > 1
        renumbered = np.cumsum(counts > 1) - 1
        row, column = row[common], renumbered[column[common]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        shared = np.zeros((len(sets), len(sets)), dtype=np.float64)
        width = 2048
        for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            first, last = np.searchsorted(column, [at, at + width])
            block = np.zeros((len(sets), width), dtype=np.float32)
            block[row[first:last], column[first:last] - at] = 1
            shared += block @ block.T
        np.fill_diagonal(shared, sizes)
    return 100 * shared >= percent * (sizes[:, None] + sizes - shared)


def confirmed_links(settings: Join) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From groups with whole texts to (first document, document) of each class."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHasher()
        for table, starts in whole_groups(batches, "group"):
            ids, texts = table["doc_id"].to_numpy(), table["text"]
            for start, end in zip(starts, np.append(starts[1:], len(ids))):
                sets = [shingle_set(words.words(raw), settings.width) for raw in text_buffers(texts[start:end])]
                label = classes(similar_sets(sets, settings.percent))
                rest = np.flatnonzero(label != np.arange(len(label)))
                if len(rest):
                    columns = [pa.array(ids[start + x], pa.int64()) for x in (label[rest], rest)]
                    yield pa.RecordBatch.from_arrays(columns, ["src", "dst"])

    return links


def mark_large(nodes: DataFrame, limit: int) -> DataFrame:
    """``nodes`` with ``rows``, the size of their node where it exceeds ``limit``, else null.

    The sizes are broadcast: there is at most one for every ``limit`` rows.
    """
    sizes = nodes.groupBy("path").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > limit)
    return nodes.join(F.broadcast(sizes), "path", "left")


def branch_large(nodes: DataFrame, limit: int, levels: int = 12, branches: int = 4) -> DataFrame:
    """Split nodes of more than ``limit`` documents; :func:`mark_large` tells which stay large.

    Such a node first branches by several tokens at once, so that similar documents
    meet in some branch; each branch then goes on by one token at a time. A path
    chooses its tokens, so trees and branches are independent. A node never gives
    more than ``branches`` rows for each of its documents.
    """
    marked = mark_large(nodes.withColumn("branched", F.lit(False)), limit)
    for _ in range(levels):
        if marked.where("rows IS NOT NULL").isEmpty():
            break
        paths = []
        for i in range(branches):
            place = F.pmod(F.xxhash64("path", F.lit(i)), F.lit(COORDINATES)).cast("int") + 1
            paths.append(F.xxhash64("path", F.lit(i), F.substring("sketch", place, F.lit(1))))
        onward = F.when(F.col("rows").isNull(), F.array("path")).when(F.col("branched"), F.array(paths[0])).otherwise(F.array(*paths))
        split = marked.select(
            F.explode(onward).alias("path"), "doc_id", "n_shingles", "sketch",
            (F.col("branched") | F.col("rows").isNotNull()).alias("branched"),
        )
        marked = mark_large(split.checkpoint(eager=True), limit)
    return marked.drop("branched")


def blocks_with_anchors(undivided: DataFrame, limit: int) -> DataFrame:
    """Nodes too alike to branch, dealt into blocks that all hold about ``ANCHORS`` same documents.

    Nearly equal documents connect through the anchors, whatever block they are in.
    """
    blocks = F.ceil(F.col("rows") / limit)
    own = F.pmod(F.xxhash64("doc_id", F.lit(1)), blocks)
    anchor = F.pmod(F.xxhash64("doc_id"), F.col("rows")) < ANCHORS
    block = F.explode(F.when(anchor, F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(F.array(own)))
    return undivided.withColumn("block", block).withColumn("path", F.xxhash64("path", F.lit("block"), "block")).drop("block", "rows")


def rest_with_all(undivided: DataFrame, components: DataFrame, limit: int) -> DataFrame:
    """Nodes in which documents outside an undivided node's largest class meet all of its documents.

    Inside the class everything is connected already, so no link between classes is
    left out, while work grows with the number of documents that stay apart. Such a
    document is ``apart``; those marked ``in_part`` are to meet those marked ``in_block``.
    """
    known = components.withColumnRenamed("id", "doc_id")
    labelled = undivided.join(known, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")).checkpoint()
    sizes = labelled.groupBy("path", "component").agg(F.count(F.lit(1)).alias("n"))
    apart = F.sum("n") - F.max("n")
    largest = sizes.groupBy("path").agg(F.max(F.struct("n", "component")).alias("largest"), apart.alias("n_apart")).where("n_apart > 0")
    blocks, parts = (F.ceil(F.col(c) / limit) for c in ("rows", "n_apart"))
    every = [F.sequence(F.lit(0).cast("long"), n - 1) for n in (blocks, parts)]
    block, part = (F.pmod(F.xxhash64("doc_id", F.lit(i)), n) for i, n in enumerate((blocks, parts)))
    as_any = F.transform(every[1], lambda p: F.xxhash64("path", F.lit("rest"), block, p))
    as_rest = F.transform(every[0], lambda b: F.xxhash64("path", F.lit("rest"), b, part))
    stays_apart = F.col("component") != F.col("largest.component")
    kept = ("doc_id", "n_shingles", "sketch", "component", "apart")
    places = F.when(F.col("apart"), F.array_union("_any", "_rest")).otherwise(F.col("_any"))
    placed = (
        labelled.join(largest, "path")
        .withColumn("apart", stays_apart)
        .select(*kept, as_any.alias("_any"), as_rest.alias("_rest"))
        .select(*kept, "_any", "_rest", F.explode(places).alias("path"))
    )
    in_block, in_part = (F.array_contains(c, F.col("path")) for c in ("_any", "_rest"))
    return placed.select("path", *kept, in_block.alias("in_block"), (F.col("apart") & in_part).alias("in_part"))


def connected(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` of every document with a link."""
    return connected_components(links.select(F.explode(F.array("src", "dst")).alias("id")).distinct(), links)


def joined_by(components: DataFrame, links: DataFrame) -> DataFrame:
    """``components`` after more links; only classes that these connect are labelled anew."""
    for end in ("src", "dst"):
        known = components.select(F.col("id").alias(end), F.col("component").alias("_class"))
        links = links.join(known, end, "left").withColumn(end, F.coalesce("_class", end)).drop("_class")
    between = links.where("src != dst").distinct().checkpoint()
    if between.isEmpty():
        return components
    anew = connected(between).select(F.col("id").alias("component"), F.col("component").alias("_new"))
    every = components.unionByName(anew.select(F.col("component").alias("id"), "component")).distinct()
    return every.join(anew, "component", "left").select("id", F.coalesce("_new", "component").alias("component"))


def near_duplicates(documents: DataFrame, settings: Join = Join()) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of each document.

    ``component_id`` is the smallest id that a document is linked to, directly or
    through others, itself included; ``kept`` marks that document. Texts without
    words (null, empty, blank) are linked with nothing. Rows that repeat an id
    must repeat its text, and share its class. Other columns are ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select("doc_id", "text")
    sketched = texts.select("doc_id", sketch_column(settings).alias("_s")).select("doc_id", "_s.*").checkpoint()
    first = F.min(F.struct("doc_id", "n_shingles", "sketch", "tokens")).alias("_first")
    distinct = sketched.where("n_shingles > 0").groupBy("set_key").agg(first).select("set_key", "_first.*").checkpoint()

    token = F.posexplode("tokens").alias("_tree", "_token")
    nodes = distinct.select("doc_id", "n_shingles", "sketch", token).select(
        F.xxhash64("_tree", "_token").alias("path"), "doc_id", "n_shingles", "sketch"
    )
    crowded = mark_large(nodes, settings.small).where("rows IS NOT NULL").checkpoint()
    nodes = branch_large(nodes, settings.large).checkpoint()
    undivided = nodes.where("rows IS NOT NULL")
    nodes = nodes.where("rows IS NULL").drop("rows").unionByName(blocks_with_anchors(undivided, settings.large))

    def groups_of(nodes: DataFrame, compare: Callable) -> DataFrame:
        by_path = nodes.repartition("path").sortWithinPartitions("path")
        return by_path.mapInArrow(compare(settings), "group bigint, doc_id bigint").distinct()

    def confirmed(texts: DataFrame, groups: DataFrame) -> DataFrame:
        return (
            texts.join(groups.hint("shuffle_hash"), "doc_id")
            .repartition("group")
            .sortWithinPartitions("group", "doc_id")
            .mapInArrow(confirmed_links(settings), "src bigint, dst bigint")
            .checkpoint()
        )

    components = connected(confirmed(texts, groups_of(nodes, candidate_groups)))
    if not crowded.isEmpty():
        rest = groups_of(rest_with_all(crowded, components, settings.large), groups_between_classes).checkpoint()
        members = rest.select("doc_id").distinct().checkpoint()
        found = members.count()
        if found:
            wanted = texts.join(F.broadcast(members), "doc_id", "left_semi") if found <= FEW else texts
            components = joined_by(components, confirmed(wanted, rest))
    joined = components.select(F.col("id").alias("_first"), "component")
    named = distinct.select("set_key", F.col("doc_id").alias("_first")).join(joined, "_first", "left").select(
        "set_key", F.coalesce("component", "_first").alias("_component")
    )
    component = F.coalesce("_component", "doc_id")
    return sketched.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Classes of near-duplicates among all rows of ``documents``."""
    return near_duplicates(read_table(spark, base, "documents"))

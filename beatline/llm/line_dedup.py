"""Lines that many documents share, removed from all of them but one.

Two Bloom filters note which line keys were seen once and which were seen
twice. Every task fills its own pair; two pairs merge by union, and what both
had seen once has been seen twice. Only keys that the second filter holds, the
suspected repeats, are shuffled: there they are counted exactly, and the
document that keeps its lines is chosen. A fuller filter only suspects more keys,
it never misses one, so results don't depend on its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatline.llm.shingles import text_buffers
from beatline.session import ensure_checkpoint_dir
from beatline.sources.tables import read_table

LEAST_CHARACTERS = 20
LEAST_DOCUMENTS = 3

# The filters consist of segments of 2**19 bits; the finished one takes 32 MB at most.
SEGMENTS = 512
SEGMENT_BITS = 1 << 19
_BLANK = b" \t\n\v\f\r"
# Keys in more than this share of all suspected rows are joined by broadcast; there are at most 1000.
_BUSY = 1 / 1000


def line_keys(text: bytes, least: int) -> list[bytes | None]:
    """A 16-byte digest of each line, without outer white space and with A-Z in lower case.

    Lines of fewer than ``least`` code points have None.
    """
    keys = []
    for line in text.split(b"\n"):
        line = line.strip(_BLANK).lower()
        long_enough = len(line) >= least and (line.isascii() or len(line.decode(errors="replace")) >= least)
        keys.append(blake2b(line, digest_size=16).digest() if long_enough else None)
    return keys


def places(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each key's segment and its two bits there."""
    words = np.frombuffer(b"".join(keys), dtype="<u8").reshape(-1, 2)
    return (words[:, 0] >> np.uint64(40)) % np.uint64(SEGMENTS), words % np.uint64(SEGMENT_BITS)


def set_bits(keys: list[bytes]) -> pa.ListArray:
    """Of each segment, the sorted bits that ``keys`` set."""
    segment, bits = places(keys)
    found = np.unique(segment[:, None] * np.uint64(SEGMENT_BITS) + bits)
    starts = np.searchsorted(found, np.arange(SEGMENTS + 1, dtype=np.uint64) * np.uint64(SEGMENT_BITS))
    bits = (found % np.uint64(SEGMENT_BITS)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(bits))


FILTER_TYPE = "segment int, once array<int>, twice array<int>"


def fill_filters(least: int):
    """From texts to set bits of both filters, one row per segment and batch."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            once, twice = set(), set()
            for raw in text_buffers(batch.column(0)):
                keys = {k for k in line_keys(raw.tobytes(), least) if k}
                twice |= once & keys
                once |= keys
            if once:
                columns = [pa.array(range(SEGMENTS), pa.int32()), set_bits(list(once)), set_bits(list(twice))]
                yield pa.RecordBatch.from_arrays(columns, ["segment", "once", "twice"])

    return fill


def merge_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by segment to the second filter's segments, packed."""

    def packed(segment: int, twice: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"segment": pa.array([segment], pa.int32()), "bits": [np.packbits(twice).tobytes()]})

    at, once, twice = None, None, None
    for batch in batches:
        for segment, new, repeated in zip(*batch.columns):
            if segment.as_py() != at:
                if at is not None and twice.any():
                    yield packed(at, twice)
                at, once, twice = segment.as_py(), np.zeros(SEGMENT_BITS, bool), np.zeros(SEGMENT_BITS, bool)
            new = new.values.to_numpy()
            twice[new[once[new]]] = True
            twice[repeated.values.to_numpy()] = True
            once[new] = True
    if at is not None and twice.any():
        yield packed(at, twice)


def seen_twice(documents: DataFrame, least: int) -> np.ndarray:
    """The filter of line keys that two documents or more may hold."""
    filled = documents.select("text").mapInArrow(fill_filters(least), FILTER_TYPE)
    merged = filled.repartition("segment").sortWithinPartitions("segment").mapInArrow(merge_filters, "segment int, bits binary")
    found = np.zeros((SEGMENTS, SEGMENT_BITS // 8), dtype=np.uint8)
    for row in merged.collect():
        found[row.segment] = np.frombuffer(row.bits, dtype=np.uint8)
    return found


def suspected_keys(seen: np.ndarray, least: int, text: str = "text"):
    """Column of the distinct keys of a text that the filter holds."""
    shared = SparkSession.active().sparkContext.broadcast(seen)

    @F.arrow_udf(T.ArrayType(T.BinaryType()))
    def suspects(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen = shared.value
        for batch in texts:
            rows = []
            for raw in text_buffers(batch):
                keys = list({k for k in line_keys(raw.tobytes(), least) if k})
                if keys:
                    segment, bits = places(keys)
                    held = seen[segment[:, None], bits >> np.uint64(3)] << (bits & np.uint64(7)).astype(np.uint8) & 128
                    keys = [k for k, both in zip(keys, held.all(axis=1)) if both]
                rows.append(keys)
            yield pa.array(rows, pa.list_(pa.binary()))

    return suspects(text)


def repeated_lines(suspects: DataFrame, least_documents: int) -> DataFrame:
    """(doc_id, keys): the keys whose lines each document loses, from distinct (doc_id, key)."""
    counted = suspects.groupBy("key").agg(F.count(F.lit(1)).alias("held"), F.max("doc_id").alias("keeper"))
    repeated = counted.where(F.col("held") >= least_documents).checkpoint()
    busy = repeated.where(F.col("held") > suspects.count() * _BUSY)
    rest = suspects.join(F.broadcast(busy.select("key")), "key", "left_anti")
    held = suspects.join(F.broadcast(busy), "key").unionByName(rest.join(repeated, "key"))
    return held.where("doc_id < keeper").groupBy("doc_id").agg(F.collect_list("key").alias("keys"))


LEFT_TYPE = T.StructType().add("text", T.StringType()).add("dropped", T.LongType())


def remove_lines(least: int, text: str, keys: str):
    """Column of a text without the lines of ``keys`` (null: none), and their number."""

    @F.arrow_udf(LEFT_TYPE)
    def left(texts: pa.Array, keys: pa.Array) -> pa.Array:
        kept, dropped = [], []
        for value, unwanted in zip(texts, keys):
            value = value.as_py()
            lines = []
            if value and unwanted.is_valid:
                unwanted = set(unwanted.as_py())
                lines = value.split("\n")
                stay = [line for line, key in zip(lines, line_keys(value.encode(), least)) if key not in unwanted]
                value = "\n".join(stay)
            kept.append(value)
            dropped.append(len(lines) - len(stay) if lines else 0)
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(dropped, pa.int64())], LEFT_TYPE.names)

    return left(text, keys)


def without_repeated_lines(
    documents: DataFrame, least_characters: int = LEAST_CHARACTERS, least_documents: int = LEAST_DOCUMENTS
) -> DataFrame:
    """``documents`` with shared lines only in the largest ``doc_id`` that holds them.

    A line is shared if ``least_documents`` ids hold it, white space around it and
    the case of A-Z aside. Shorter lines than ``least_characters`` always stay.
    ``n_lines`` counts a text's lines before, ``n_dropped`` those it lost;
    columns of these names are replaced, all others kept. Null and empty texts
    have one empty line and stay as they are. Rows that repeat an id count as one
    document; rows without an id count for nothing and lose nothing.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    suspected = suspected_keys(seen_twice(documents.where("doc_id is not null"), least_characters), least_characters)
    suspects = documents.where("doc_id is not null").select("doc_id", F.explode(suspected).alias("key")).distinct().checkpoint()
    drops = repeated_lines(suspects, least_documents)

    lines = F.size(F.split(F.coalesce("text", F.lit("")), "\n", -1)).cast("long")
    whole = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).withField("n_lines", lines)
    rows = documents.select(whole.alias("row"), F.size(suspected).alias("suspects"))
    clear = rows.where("suspects = 0").select(F.col("row").withField("n_dropped", F.lit(0).cast("long")).alias("row"))
    doubtful = rows.where("suspects > 0").select("row", F.col("row.doc_id").alias("doc_id"), F.col("row.text").alias("text"))
    left = doubtful.join(drops, "doc_id", "left").select("row", remove_lines(least_characters, "text", "keys").alias("left"))
    changed = left.select(
        F.col("row").withField("text", F.col("left.text")).withField("n_dropped", F.col("left.dropped")).alias("row")
    )
    return clear.unionAll(changed).select("row.*")


def document_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines that every row of ``documents`` has and loses, and a digest of what stays."""
    left = without_repeated_lines(read_table(spark, base, "documents").select("doc_id", "text"))
    kept = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return left.select("doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))

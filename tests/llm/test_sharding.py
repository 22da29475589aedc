"""Shards are equal in rows and hold every source in proportion."""

from collections import Counter

from pyspark.sql import functions as F

from beatline.llm.sharding import interleave


def test_equal_gapless_proportional(spark):
    rows = spark.range(1003).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 10 < 6, "hot").when(F.col("id") % 10 < 9, "cool").alias("source"),
        F.lit("x").alias("slot"),
    )
    placed = interleave(rows, 7, ranges=16).collect()
    assert len(placed) == len({r.doc_id for r in placed}) == 1003
    sizes = Counter(r.shard for r in placed)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        own = [r for r in placed if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(n))
        for source, total in Counter(r.source for r in placed).items():
            assert abs(sum(r.source == source for r in own) - total / 7) <= 2


def test_fewer_rows_than_shards_and_none(spark):
    rows = spark.range(3).select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("source"))
    assert sorted(r.slot for r in interleave(rows, 40, ranges=4).collect()) == [0, 0, 0]
    assert interleave(rows.limit(0), 40, ranges=4).count() == 0


def test_any_other_column_names(table):
    names = ["_mixed", "_range", "_all", "_fraction", "_row", "_key", "_source", "_rows", "shard"]
    docs = table(["a", "b", "c", "d"]).selectExpr("*", *[f"doc_id + {i} AS {n}" for i, n in enumerate(names)])
    rows = interleave(docs, 2).collect()
    assert sorted(r.shard for r in rows) == [0, 0, 1, 1]
    assert all(r[n] == r.doc_id + i for r in rows for i, n in enumerate(names[:-1]))

"""Shards that all hold the corpus's mixture of sources.

Proportional stratified interleaving: rows are shuffled within each source by a
seeded hash and ranked; row r of a source with n rows gets the fractional rank
(r - 0.5) / n; the whole corpus is sorted by fractional rank and cut into equal
runs. Every run then takes a proportional slice of every source.

Ranks of a hot source or of the whole corpus never pass through one task: rows
are ranked inside small ranges of the sort key, and the ranges' row counts,
summed up, give each range its offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatline.session import ensure_checkpoint_dir
from beatline.sources.tables import read_table

_HASHES = 1 << 32


def _ranked(df: DataFrame, group: list[str], part: str, order: list[str], rank: str) -> DataFrame:
    """Add the 0-based rank by (part, *order) within ``group``.

    ``part`` numbers ranges of the order; only a table with one row for each
    group and range is summed up over ranges.
    """
    counts = df.groupBy(*group, part).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        *[F.col(c).alias(f"_at_{c}") for c in [*group, part]],
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"),
        F.sum("_rows").over(Window.partitionBy(*group)).alias(f"{rank}_of"),
    )
    within = Window.partitionBy(*group, part).orderBy(*order)
    same = [F.col(c).eqNullSafe(F.col(f"_at_{c}")) for c in [*group, part]]
    local = df.withColumn("_local", F.row_number().over(within) - 1)
    return local.join(starts, same).withColumn(rank, F.col("_start") + F.col("_local")).drop(
        "_local", "_start", *[f"_at_{c}" for c in [*group, part]]
    )


def interleave(rows: DataFrame, n_shards: int, key: str = "doc_id", source: str = "source", seed: int = 17,
               ranges: int = 1024) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (0, 1, ... in a shard).

    Shard sizes differ by at most one row. Rows without a source form a source
    of their own; rows that repeat a key are ordered by ``slot`` arbitrarily but
    each gets its own. ``ranges`` sets how finely ranking is split over tasks. Other
    columns are kept whatever their names; existing ``shard`` and ``slot`` are replaced.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    own = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")])
    keys = [F.col(f"`{c}`").alias(name) for c, name in ((key, "_key"), (source, "_source"))]
    mixed = F.xxhash64(F.lit(seed), F.col(f"`{key}`"))
    shuffled = rows.select(own.alias("_row"), *keys, mixed.alias("_mixed")).withColumn(
        "_range", F.floor(F.pmod(F.shiftright("_mixed", 16), F.lit(_HASHES)) * ranges / _HASHES).cast("int")
    )
    by_source = _ranked(shuffled, ["_source"], "_range", ["_mixed", "_key"], "_rank")
    fraction = (F.col("_rank") + F.lit(0.5)) / F.col("_rank_of")
    spread = (
        by_source.withColumn("_fraction", fraction)
        .withColumn("_range", F.floor(F.col("_fraction") * ranges).cast("int"))
        .withColumn("_all", F.lit(0))
        .drop("_rank", "_rank_of")
        .checkpoint(eager=True)
    )
    placed = _ranked(spread, ["_all"], "_range", ["_fraction", "_mixed", "_key"], "_place")
    shard = F.floor(F.col("_place") * n_shards / F.col("_place_of")).cast("int")
    first = F.ceil(F.col("shard") * F.col("_place_of") / n_shards)
    return placed.withColumn("shard", shard).withColumn("slot", (F.col("_place") - first).cast("long")).select(
        "_row.*", "shard", "slot"
    )


def document_shards(spark: SparkSession, base: str, n_shards: int = 40) -> DataFrame:
    """Every row of ``documents`` in one of 40 shards of equal row counts.

    ``size`` is the text's UTF-8 length plus 16 bytes for the row itself.
    """
    raw = F.coalesce("text", F.lit("")).cast("binary")
    rows = read_table(spark, base, "documents").select(
        "doc_id", "source", (F.octet_length(raw) + 16).cast("long").alias("size"), F.crc32(raw).alias("text_crc32")
    )
    return interleave(rows, n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )

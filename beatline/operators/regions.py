"""Connected components of a graph held as DataFrames.

Labels start as each vertex's own id and repeatedly take the smallest label
among a vertex and its neighbours, followed by a pointer jump (a vertex adopts
its label's label), which shortens long chains geometrically. Every round is
checkpointed so lineage stays one round deep, and the loop ends when no label
changes. The result labels each vertex with the smallest id in its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.session import ensure_checkpoint_dir

# Cell coordinates are packed into one order-preserving 64-bit id.
_OFFSET = 1 << 20
_SPAN = 1 << 21


def pack_cell(y: F.Column, x: F.Column) -> F.Column:
    """One id per (y, x) cell that sorts like (y, x); |y|, |x| below 2**20."""
    return (y.cast("long") + _OFFSET) * _SPAN + (x.cast("long") + _OFFSET)


def unpack_cell(cell_id: F.Column) -> tuple[F.Column, F.Column]:
    y = (F.floor(cell_id / _SPAN) - _OFFSET).cast("int")
    x = (cell_id % _SPAN - _OFFSET).cast("int")
    return y, x


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every vertex; ``edges`` hold ``(src, dst)``.

    Edges are used in both directions. ``component`` is the smallest id that
    the vertex is connected to.
    """
    ensure_checkpoint_dir(vertices.sparkSession)
    both = edges.select("src", "dst").unionAll(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.distinct().checkpoint(eager=True)
    labels = vertices.select("id", F.col("id").alias("label")).checkpoint(eager=True)
    while True:
        through_edges = both.join(labels.withColumnRenamed("id", "dst"), "dst").groupBy(
            F.col("src").alias("id")
        ).agg(F.min("label").alias("_nb"))
        spread = labels.join(through_edges, "id", "left").select(
            "id", F.least("label", F.coalesce("_nb", "label")).alias("label")
        )
        jumped = (
            spread.alias("a")
            .join(spread.alias("b"), F.col("a.label") == F.col("b.id"), "left")
            .select(F.col("a.id").alias("id"), F.least("a.label", F.coalesce("b.label", "a.label")).alias("label"))
            .checkpoint(eager=True)
        )
        changed = jumped.join(labels.withColumnRenamed("label", "_old"), "id").where(
            F.col("label") != F.col("_old")
        )
        labels = jumped
        if changed.isEmpty():
            break
    return labels.withColumnRenamed("label", "component")


def grid_regions(cells: DataFrame, y: str = "cell_lat", x: str = "cell_lon") -> DataFrame:
    """Group grid cells into regions of cells touching by side or corner.

    Adds ``region_lat``, ``region_lon`` (the region's smallest cell by y, then
    x) and ``region_cells`` to every input cell.
    """
    keyed = cells.withColumn("_id", pack_cell(F.col(y), F.col(x)))
    offsets = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    around = keyed.select(
        F.col("_id").alias("src"),
        F.explode(offsets).alias("_dy"),
        F.col(y).alias("_y"),
        F.col(x).alias("_x"),
    ).select("src", "_dy", "_y", "_x", F.explode(offsets).alias("_dx"))
    around = around.where((F.col("_dy") != 0) | (F.col("_dx") != 0)).select(
        "src", pack_cell(F.col("_y") + F.col("_dy"), F.col("_x") + F.col("_dx")).alias("dst")
    )
    edges = around.join(keyed.select(F.col("_id").alias("dst")), "dst")
    comps = connected_components(keyed.select(F.col("_id").alias("id")), edges)
    ry, rx = unpack_cell(F.col("component"))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("region_cells"))
    sized = comps.join(sizes, "component").select(
        F.col("id").alias("_id"), ry.alias("region_lat"), rx.alias("region_lon"), "region_cells"
    )
    return keyed.join(sized, "_id").drop("_id")

"""Top-k and top-n-per-group with deterministic tie-breaking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, partition_by: list[str], order_by: list[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """Keep the first ``n`` rows of each group under ``order_by``, numbered 1..n.

    ``row_number`` followed by ``rank <= n`` lets Catalyst insert a
    ``WindowGroupLimit`` before the shuffle, so each task keeps only n rows per
    group. Callers should put a unique tie-breaker last in ``order_by``.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_k(df: DataFrame, order_by: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of the whole table under ``order_by``, numbered 1..k.

    ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every task keeps
    its own k best rows and only those reach the final merge. The numbering then
    runs over at most k rows.
    """
    best = df.orderBy(*order_by).limit(k)
    return number_rows(best, order_by, rank_col)


def number_rows(df: DataFrame, order_by: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number the rows of a small, bounded table in ``order_by`` order."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def sort_small_result(df: DataFrame, *order_by) -> DataFrame:
    """Order a final result whose size is bounded by its grouping keys.

    For results of a few hundred rows (per year, per month, per division) a
    global ``orderBy`` costs a sampling job and a range shuffle; moving the few
    rows to one partition and sorting there gives the same order without them.
    Use it only where the row count cannot grow with the input.
    """
    return df.repartition(1).sortWithinPartitions(*order_by)

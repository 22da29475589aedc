"""Bounded, balanced samples of labelled documents for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def crc_fold(key: str, folds: int) -> F.Column:
    """A fixed fold number, 0 to ``folds`` - 1, from the key's text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def balanced_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``documents`` joined with ``label`` for at most ``per_class`` rows of 0 and of 1.

    Rows are picked by a hash of their id, so the choice does not depend on
    order or partitioning. Only the picked ids, never more than twice
    ``per_class``, are broadcast.
    """
    picked = [
        labels.where(F.col(label) == value).select("doc_id", F.lit(value).alias("_label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        for value in (0, 1)
    ]
    return documents.join(F.broadcast(picked[0].unionAll(picked[1])), "doc_id")

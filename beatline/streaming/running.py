"""Running aggregates over a stream, kept as a durable snapshot table.

An aggregate runs in ``complete`` mode: Spark keeps the per-key state in the
checkpoint and emits the whole (small) result each micro-batch; the batch
writer replaces the snapshot table with it. Replaying a batch after a restart
rewrites the same snapshot, so results are never doubled. The keys are
calendar units or parts of the day, so state and snapshot stay small however
many rows stream through.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def run_snapshot_query(
    spark: SparkSession,
    aggregate: DataFrame,
    snapshot_path: str,
    checkpoint: str,
    on_snapshot: Callable[[DataFrame, int], None] | None = None,
) -> DataFrame:
    """Run a streaming aggregate until the available input is consumed.

    Each micro-batch's complete result overwrites ``snapshot_path``;
    ``on_snapshot`` may derive further tables from it. Returns the snapshot.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(snapshot_path)
        if on_snapshot is not None:
            on_snapshot(spark.read.parquet(snapshot_path), batch_id)

    query = (
        aggregate.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    try:
        return spark.read.parquet(snapshot_path)
    except AnalysisException:
        # No micro-batch has run yet (no input so far): the snapshot is empty.
        return spark.createDataFrame([], aggregate.schema)

"""Helpers for exactly-once micro-batch processing with ``foreachBatch``."""

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from coverlake.runtime import Run
from coverlake.storage.files import FileSystem

DEFAULT_TRIGGER_INTERVAL = "5 minutes"

BatchHandler = Callable[[DataFrame, Run], None]


def for_each_batch(
    stream_df: DataFrame,
    checkpoint_dir: str,
    handler: BatchHandler,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Start a query that calls ``handler`` on each micro-batch of ``stream_df``.

    The query triggers every ``interval``; with ``None`` it processes the available data and stops.
    After a restart, Spark replays an uncommitted batch with the same rows. The run ID is also
    unchanged, so tables skip any writes that already completed.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so run IDs can't collide across checkpoints.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, Run.now(f"{query_id}-{batch_id:08d}"))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(handle_batch).trigger(**trigger)
    return writer.start(queryName=checkpoint_dir, checkpointLocation=checkpoint_dir)


def batch_counts(spark: SparkSession, checkpoint_dir: str) -> tuple[int, int]:
    """Return the numbers of started and committed batches recorded in ``checkpoint_dir``."""
    fs = FileSystem(spark, checkpoint_dir)

    def count_batches(log_name: str) -> int:
        return (
            max(map(int, fs.names(f"{checkpoint_dir}/{log_name}/[0-9]*")), default=-1)
            + 1
        )

    return count_batches("offsets"), count_batches("commits")


def await_any_termination(queries: Sequence[StreamingQuery]) -> None:
    """Wait for any of ``queries`` to terminate, stop the others, and raise if one failed."""
    while all(query.isActive for query in queries):
        time.sleep(1)
    for query in queries:
        query.stop()
    for query in queries:
        query.awaitTermination()

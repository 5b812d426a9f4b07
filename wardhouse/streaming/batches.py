"""Run a streaming query over all available data, then stop."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame

# PySpark starts the Py4J callback server on first use, and that startup is not thread-safe.
_QUERY_START_LOCK = threading.Lock()


def process_available_batches(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    output_mode: str = "append",
) -> None:
    """Call ``write_batch`` for each micro-batch since the last checkpoint, blocking until done.

    After a crash, the uncommitted batch is replayed with the same ID and rows, so ``write_batch``
    must be idempotent. No stream uses a watermark, because records can arrive months late and
    must still be processed.
    """
    with _QUERY_START_LOCK:
        writer = stream_df.writeStream.foreachBatch(write_batch)
    query = (
        writer.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()

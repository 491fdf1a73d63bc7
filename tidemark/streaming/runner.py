"""Starting file-fed streams and running them until the available input is consumed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

#: Files that one micro-batch takes at most, so that the first one after a pause stays bounded.
FILES_PER_BATCH = 1000


def file_stream(spark: SparkSession, folder: str, schema: str,
                max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder``, oldest first."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(folder))


def run_foreach_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                      checkpoint: str, name: str, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Run ``handler(batch, epoch)`` for every micro-batch of ``stream``.

    With ``available_now`` the query processes what is there and stops (call ``.awaitTermination``
    on the result); otherwise it triggers every ``processing_time``.
    """
    writer = (stream.writeStream.queryName(name).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()

"""Shared streaming helpers for checkpointing, triggers and exactly-once micro-batch writes."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from tarmac.sources.tables import Batch


@dataclass(frozen=True)
class Progress:
    """The checkpoint location (``folder``) and trigger interval of a streaming query.

    Without an ``interval`` such as ``"5 minutes"``, the query processes available input and stops.
    """

    folder: str
    interval: str | None = None


def for_each_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, Batch], object],
    config: Progress,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``write_batch`` with each micro-batch and its ``Batch``.

    After a restart, Spark replays the last batch with the same ID, which tables ignore if already
    committed. The ID includes the query ID, so a new query is never mistaken for a replay.
    """

    def write_with_batch_id(batch_df: DataFrame, batch_number: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(
            batch_df, Batch(f"stream {query_id or config.folder}", batch_number)
        )

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(write_with_batch_id)
        .outputMode(output_mode)
        .option("checkpointLocation", config.folder)
        .trigger(**trigger)
        .start()
    )


def run_between_batches(
    spark: SparkSession, query: StreamingQuery, callback: Callable[[], None]
) -> None:
    """Call ``callback`` after each micro-batch of ``query``, and periodically while it is idle."""

    class CallbackListener(StreamingQueryListener):
        def onQueryStarted(self, event) -> None:
            pass

        def onQueryProgress(self, event) -> None:
            self.onQueryIdle(event.progress)

        def onQueryIdle(self, event) -> None:
            if str(event.runId) == query.runId:
                callback()

        def onQueryTerminated(self, event) -> None:
            if str(event.runId) == query.runId:
                spark.streams.removeListener(self)

    spark.streams.addListener(CallbackListener())

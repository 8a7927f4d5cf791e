"""Base class and table sink shared by the streaming jobs."""

from __future__ import annotations

import posixpath
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fieldcast.session import defaults
from fieldcast.sources.incremental import IncrementalTable

# State is never evicted, so keep it on disk and use changelog checkpointing.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamingJob(ABC):
    """A streaming query and the tables that it maintains under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the writer that processes the input streams into the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with ``every`` as its trigger interval, such as ``5 minutes``.

        Without an interval, the query processes all available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(*streams).option(
            "checkpointLocation", self.path("checkpoint")
        )
        # A query copies the session config when it starts.
        with defaults(self.spark, _STATE_STORE_DEFAULTS):
            return writer.trigger(**trigger).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, and return the result."""
        query = self.start(*streams)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def path(self, name: str) -> str:
        return posixpath.join(self.folder, name)


def write_stream_to_table(
    table: IncrementalTable, stream_df: DataFrame
) -> DataStreamWriter:
    """Return a writer that commits each micro-batch's new or updated rows to ``table``."""

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.commit(batch_df, batch_id):
            # Spark saves a batch's state only when its rows are consumed, even on a replay.
            batch_df.write.format("noop").mode("overwrite").save()

    return stream_df.writeStream.outputMode("update").foreachBatch(commit_batch)

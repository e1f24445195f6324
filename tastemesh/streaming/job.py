"""Base class for streaming jobs: checkpointing, versioned batches and exactly-once commits."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tastemesh.plans.lineage import materialize, scratch_scope
from tastemesh.sources.keyed_table import KeyedTable


@dataclass(frozen=True)
class StreamingJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``path``.

    Micro-batch ``n`` is committed as version ``n + 1`` of each table; version 0 holds any data
    stored before the stream started. On restart, Spark replays the unfinished batch with the same
    rows and batch id. Tables that already have that version skip it, giving exactly-once semantics.

    No job sets a watermark, because late events must never be dropped.
    """

    spark: SparkSession
    path: str

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. New and updated rows form the micro-batches."""
        return stream

    @abstractmethod
    def commit(self, version: int, batch: DataFrame) -> None:
        """Write one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output as of the last committed batch. Safe to call while the job runs."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering a batch every ``interval``, such as ``"1 minute"``.

        Without an interval, the query processes all available input and then stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._handle)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run, and return the ``result``."""
        self.start(stream).awaitTermination()
        return self.result()

    def _table(self, name: str, schema: str, key: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.path}/{name}", schema, key)

    def _receive(self, batch: DataFrame) -> DataFrame:
        """Materialize the batch in the job's session, since the stream's session disables AQE."""
        return materialize(batch, self.spark)

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.commit(batch_id + 1, self._receive(batch))

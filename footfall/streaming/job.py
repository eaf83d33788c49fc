"""Base classes for streaming jobs: checkpointing, triggers and idempotent micro-batch writes."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.periods import SLICE_MINUTES
from footfall.storage.changelog import ChangeLog


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``root``."""

    spark: SparkSession
    root: str

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including stateful ones, before ``foreachBatch``.

        After an aggregation, each micro-batch contains the current totals of the updated groups.
        """
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, epoch: int) -> None:
        """Write one micro-batch. Must be idempotent, since Spark replays it after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, stream_df: DataFrame, *, drain: bool = False) -> StreamingQuery:
        """Start the query from its checkpoint, triggering every five minutes.

        If ``drain`` is set, process all available input and then stop.
        """
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
            .option(
                "checkpointLocation", f"{self.root}/_checkpoints/{type(self).__name__}"
            )
        )
        if drain:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=f"{SLICE_MINUTES} minutes").start()


class AggregateJob(StreamJob):
    """A job that runs one streaming aggregation and upserts the updated groups into a table."""

    @property
    @abstractmethod
    def table(self) -> ChangeLog:
        """The sink table for the aggregation."""

    def apply(self, batch_df: DataFrame, epoch: int) -> None:
        self.table.commit(epoch, batch_df)

    def result(self) -> DataFrame:
        return self.table.read()

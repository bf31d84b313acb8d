"""A helper for starting streaming queries, and base classes for streams that maintain a result table."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.sources.versioned import VersionedTable

DEFAULT_TRIGGER = "30 seconds"

AVAILABLE_NOW_TRIGGER = "until caught up"
"""A trigger that processes all available data and then stops."""


def start_stream(
    writer: DataStreamWriter, checkpoint: str, trigger: str
) -> StreamingQuery:
    """Start or resume a stream. ``trigger`` is an interval such as ``30 seconds``, or ``AVAILABLE_NOW_TRIGGER``."""
    trigger_options = (
        {"availableNow": True}
        if trigger == AVAILABLE_NOW_TRIGGER
        else {"processingTime": trigger}
    )
    return (
        writer.option("checkpointLocation", checkpoint)
        .trigger(**trigger_options)
        .start()
    )


@dataclass(frozen=True)
class TableStream(ABC):
    """A stream that incrementally maintains a result table, storing its checkpoint and tables in ``folder``.

    Ticks can arrive days late or hours early, so any watermark would drop data, and without one the state store would
    have to hold the full history. State is therefore kept in the tables, and each batch reads only the keys and dates
    it affects. Tables are versioned by batch ID, so replaying a batch after a crash is idempotent.
    """

    spark: SparkSession
    folder: str

    output_mode = "append"

    def start(
        self, *sources: DataFrame, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start the stream, or resume it from its checkpoint."""
        writer = (
            self.prepare(*sources)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply)
        )
        return start_stream(writer, f"{self.folder}/checkpoint", trigger)

    def catch_up(self, *sources: DataFrame) -> DataFrame:
        """Process all data available since the checkpoint, then stop and return the result table."""
        self.start(*sources, trigger=AVAILABLE_NOW_TRIGGER).awaitTermination()
        return self.read()

    @abstractmethod
    def prepare(self, *sources: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``apply``."""

    @abstractmethod
    def apply(self, batch: DataFrame, version: int) -> None:
        """Update the tables with one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the result table as of the last completed batch."""

    def _table(
        self, name: str, key: Sequence[str] = (), time: str | None = None
    ) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", key, time)


class AggregateStream(TableStream):
    """A table stream whose state fits in Spark's state store, so that each batch can be upserted directly."""

    output_mode = "update"

    @property
    @abstractmethod
    def table(self) -> VersionedTable:
        """The result table."""

    def apply(self, batch: DataFrame, version: int) -> None:
        if self.table.is_committed(version):
            # The table already has this batch, but the state store only commits if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
        self.table.at(version).write(batch)

    def read(self) -> DataFrame:
        return self.table.read()

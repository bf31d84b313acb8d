"""Streaming ingestion from the topic into a tick table or a raw message archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.feed.wire import extract_ticks
from tickloom.functions.time import parse_time
from tickloom.schemas import TICK_COLUMNS
from tickloom.sources import files
from tickloom.sources.tick_table import TickTable
from tickloom.sources.versioned import VersionedTable
from tickloom.streaming.runner import DEFAULT_TRIGGER, TableStream, start_stream


def start_ingest(
    messages: DataFrame,
    table: TickTable,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    backfill: DataFrame | None = None,
) -> StreamingQuery:
    """Append one tick per coin per message, exactly once. Invalid messages are skipped without failing the query.

    ``backfill`` is a stream of historical ticks to load into the same table. A checkpoint records its sources, so pass
    it either on every start or never.
    """
    # A new checkpoint restarts batch IDs at 0, and Spark silently skips IDs already committed to the table.
    spark = messages.sparkSession
    if not files.exists(spark, f"{checkpoint}/offsets") and table.has_batches(spark):
        raise ValueError(
            f"{table.path} was not written from {checkpoint}; restore its checkpoint or start a new table"
        )

    ticks = extract_ticks(messages)
    return start_stream(
        table.writer(ticks if backfill is None else ticks.unionByName(backfill)),
        checkpoint,
        trigger,
    )


def start_archive(
    messages: DataFrame, path: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Archive all messages, valid or not, to Parquet so that they can be audited after broker retention expires."""
    return start_stream(
        messages.writeStream.format("parquet").option("path", path), checkpoint, trigger
    )


class DistinctTicks(TableStream):
    """Ingest the topic, deduplicating ticks on all nine columns across the table's full history."""

    @property
    def ticks(self) -> VersionedTable:
        """The result table, with the parsed timestamp in ``tick_time`` so that lookups can prune by it."""
        return self._table("ticks", time="tick_time")

    def prepare(self, messages: DataFrame) -> DataFrame:
        return extract_ticks(messages)

    def apply(self, batch: DataFrame, version: int) -> None:
        self.ticks.at(version).insert_new(
            batch.distinct().withColumn("tick_time", parse_time(F.col("timestamp")))
        )

    def read(self) -> DataFrame:
        return self.ticks.read().select(*TICK_COLUMNS)

"""Streaming views of topic activity by broker timestamp.

Broker timestamps are monotonic only within a partition, and one partition can lag arbitrarily far behind another. These
streams therefore use no watermark, and every message is counted regardless of when it is read.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.feed.wire import DROPPED_VERDICTS, audit_messages, extract_ticks
from tickloom.functions.time import MINUTE, floor_time, micros
from tickloom.market.ticks import LOOKBACK
from tickloom.sources.versioned import VersionedTable
from tickloom.streaming.runner import TableStream
from tickloom.streaming.sessions import SessionTable


class TopicTraffic(TableStream):
    """Message, byte, tick and dropped-message counts per topic partition and minute."""

    @property
    def table(self) -> VersionedTable:
        """The result table."""
        return self._table(
            "traffic", key=["minute_start", "partition_id"], time="minute_start"
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return audit_messages(messages).select(
            floor_time("broker_time", MINUTE).alias("minute_start"),
            "partition_id",
            F.lit(1).alias("message_count"),
            F.col("verdict").isin(*DROPPED_VERDICTS).cast("int").alias("lost_messages"),
            F.col("record_count").alias("tick_count"),
            F.coalesce("byte_count", F.lit(0)).alias("byte_count"),
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        aggregates = [
            F.sum(name).alias(name)
            for name in batch.columns
            if name not in self.table.key
        ]
        self.table.at(version).accumulate(batch, *aggregates)

    def read(self) -> DataFrame:
        return self.table.read()


@dataclass(frozen=True)
class SilentCoins(TableStream):
    """Detect coins absent from all messages for ``silence``, in whole minutes, and report the session before each gap.

    A coin that is inactive for one lookback period silently drops out of the metrics, whether it was delisted or its
    poller is down. A row appears once broker time is ``grace`` past the inactivity threshold, and is retracted if a
    message read later closes the gap.
    """

    silence: timedelta = LOOKBACK
    grace: timedelta = 2 * MINUTE

    @property
    def runs(self) -> SessionTable:
        """Each coin's activity sessions at minute granularity, both open and closed."""
        return SessionTable(
            self.spark, f"{self.folder}/runs", "id", ["tick_count"], self.silence
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        ticks = extract_ticks(messages, ["id"], keep=["broker_time"]).where(
            F.col("id").isNotNull()
        )
        return ticks.select(
            "id",
            floor_time("broker_time", MINUTE).alias("time"),
            F.lit(1).alias("tick_count"),
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        self.runs.add(batch, version)

    def read(self) -> DataFrame:
        sessions = self.runs.read().toDF(
            "id", "first_minute", "last_minute", "tick_count"
        )
        end_micros = F.unix_micros("last_minute")
        (latest_micros,) = sessions.select(F.max(end_micros)).first()
        return sessions.where(
            end_micros + micros(self.silence + self.grace) < F.lit(latest_micros)
        )

"""Session windows without a watermark: events may arrive arbitrarily late and merge existing sessions."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.time import floor_time, shift_time
from tickloom.sources import pruning
from tickloom.sources.versioned import VersionedTable
from tickloom.sources.workspace import cached


@dataclass(frozen=True)
class SessionTable:
    """Event sessions per ``owner``, split on gaps longer than ``max_gap``, with the ``counts`` columns summed.

    Sessions are partitioned by end date, so a batch can prune partitions too old to merge with its earliest event.
    """

    spark: SparkSession
    path: str
    owner: str
    counts: Sequence[str]
    max_gap: timedelta

    @property
    def _table(self) -> VersionedTable:
        return VersionedTable(
            self.spark, self.path, key=[self.owner, "session_end"], time="session_end"
        )

    def read(self) -> DataFrame:
        """Return one row per session with the owner, ``session_start``, ``session_end`` and count columns."""
        return self._table.read()

    def add(self, events: DataFrame, version: int) -> None:
        """Merge ``events`` into the stored sessions. Requires the owner, ``time`` and count columns."""
        # Events in one max_gap-sized bucket share a session, so pre-aggregating leaves few rows even for hot keys.
        event_sessions = events.withColumns(
            dict.fromkeys(["session_start", "session_end"], F.col("time"))
        )
        partials = self._as_one(event_sessions, floor_time("time", self.max_gap))
        sessions = self._table.at(version)
        if not sessions.exists():
            sessions.write(self._join_up(partials))
            return

        # Merge the new partial sessions with any stored sessions they could extend, and replace those with the result.
        with cached(partials):
            scan_bounds = partials.groupBy(self.owner).agg(
                F.min(shift_time("session_start", -self.max_gap)).alias("since")
            )
            existing = sessions.read(
                pruning.build_pruning_filter(
                    scan_bounds, self.owner, sessions.time, sessions.date_column
                )
            )
            sessions.write(
                self._join_up(partials.unionByName(existing)),
                removed=existing.select(*sessions.key),
            )

    def _join_up(self, partials: DataFrame) -> DataFrame:
        """Merge each owner's partial sessions that overlap or are at most ``max_gap`` apart."""
        window = Window.partitionBy(self.owner).orderBy("session_start")
        previous_end = F.max("session_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged = partials.withColumn(
            "opens", F.col("session_start") > shift_time(previous_end, self.max_gap)
        )
        return self._as_one(flagged, F.count_if("opens").over(window))

    def _as_one(self, partials: DataFrame, session_id: Column) -> DataFrame:
        """Aggregate partial sessions by owner and ``session_id``."""
        grouped = partials.withColumn("session", session_id).groupBy(
            self.owner, "session"
        )
        return grouped.agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(F.sum(name).alias(name) for name in self.counts),
        ).drop("session")

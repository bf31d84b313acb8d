"""Streaming feed monitoring: poller sessions and delivery of polls to the topic."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.feed.responses import FIRST_ERROR_STATUS, THROTTLED_STATUS, accepted_polls
from tickloom.feed.wire import poll_signature, read_envelopes
from tickloom.functions.time import SECOND, format_time, micros, parse_time, shift_time
from tickloom.market.ticks import LOOKBACK
from tickloom.sources.versioned import VersionedTable
from tickloom.sources.workspace import cached
from tickloom.streaming.runner import TableStream
from tickloom.streaming.sessions import SessionTable

_SESSION_COUNT_COLUMNS = ("response_count", "error_count", "throttled_count")
_POLL_JOIN_KEYS = ["poll_second", "signature"]


@dataclass(frozen=True)
class PollerSessions(TableStream):
    """Sessionize responses per poller, splitting on gaps over ``max_gap``. A late response can merge two sessions."""

    max_gap: timedelta = LOOKBACK

    @property
    def sessions(self) -> SessionTable:
        """The result table."""
        return SessionTable(
            self.spark,
            f"{self.folder}/sessions",
            "poller_id",
            _SESSION_COUNT_COLUMNS,
            self.max_gap,
        )

    def prepare(self, responses: DataFrame) -> DataFrame:
        status = F.col("status")
        return responses.select(
            "poller_id",
            F.col("fetched_at").alias("time"),
            F.lit(1).alias("response_count"),
            (status.isNull() | (status >= FIRST_ERROR_STATUS))
            .cast("int")
            .alias("error_count"),
            status.eqNullSafe(THROTTLED_STATUS).cast("int").alias("throttled_count"),
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        self.sessions.add(batch, version)

    def read(self) -> DataFrame:
        return self.sessions.read()


@dataclass(frozen=True)
class DeliveryCheck(TableStream):
    """Match accepted responses, by timestamp and coin IDs, to messages the broker received within ``deadline``."""

    deadline: timedelta = 10 * SECOND

    @property
    def deliveries(self) -> VersionedTable:
        """The result table, keyed so that later messages can be matched to their responses."""
        return self._table(
            "deliveries", key=[*_POLL_JOIN_KEYS, "response_id"], time="poll_second"
        )

    @property
    def _arrivals(self) -> VersionedTable:
        """Message arrival times, stored to match responses that arrive later."""
        return self._table("arrivals", time="poll_second")

    def prepare(self, responses: DataFrame, messages: DataFrame) -> DataFrame:
        """Union responses and messages so that they share a checkpoint. Only response rows have a ``response_id``."""
        polls = accepted_polls(responses, ["id"]).select(
            *_build_poll_key(format_time("fetched_at"), F.col("coins.id")),
            "response_id",
            "poller_id",
            "fetched_at",
        )
        envelopes = read_envelopes(messages, ["id"])
        arrivals = envelopes.select(
            *_build_poll_key(F.col("timestamp"), F.col("data.id")), "broker_time"
        )
        poll_second = F.col("poll_second")
        is_candidate = F.col("broker_time").between(
            poll_second, shift_time(poll_second, self.deadline + SECOND)
        )
        return polls.unionByName(arrivals.where(is_candidate), allowMissingColumns=True)

    def apply(self, batch: DataFrame, version: int) -> None:
        deliveries = self.deliveries.at(version)
        stored_arrivals = self._arrivals.at(version)
        with cached(batch):
            polls = batch.where(F.col("response_id").isNotNull()).drop("broker_time")
            arrivals = batch.where(F.col("response_id").isNull()).select(
                *_POLL_JOIN_KEYS, "broker_time"
            )
            stored_arrivals.write(arrivals)
            if deliveries.exists():
                # Either side may arrive first, so add rows with the same join keys from earlier batches to both.
                polls = polls.unionByName(
                    deliveries.lookup(arrivals, on=_POLL_JOIN_KEYS).select(
                        *polls.columns
                    )
                ).distinct()
                arrivals = arrivals.unionByName(
                    stored_arrivals.lookup(batch, on=_POLL_JOIN_KEYS)
                )
            deliveries.write(self._match(polls, arrivals))

    def read(self) -> DataFrame:
        return self.deliveries.read().select(
            "response_id", "poller_id", "message_count", "first_broker_time", "status"
        )

    def _match(self, polls: DataFrame, arrivals: DataFrame) -> DataFrame:
        """Count the messages matching each poll and derive its delivery status.

        Uses running sums over distinct timestamps, because a direct join would be quadratic with many duplicate keys.
        """
        event_micros = F.unix_micros(F.coalesce("fetched_at", "broker_time")).alias(
            "moment"
        )
        events = polls.unionByName(arrivals, allowMissingColumns=True)
        counts_by_time = events.groupBy(*_POLL_JOIN_KEYS, event_micros).agg(
            F.count("broker_time").alias("messages")
        )

        asc_window, desc_window = (
            Window.partitionBy(*_POLL_JOIN_KEYS).orderBy(order("moment"))
            for order in (F.asc, F.desc)
        )
        count_by_deadline, count_before_poll = (
            F.sum("messages").over(
                asc_window.rangeBetween(Window.unboundedPreceding, end)
            )
            for end in (micros(self.deadline), -1)
        )
        arrival_time = F.when(F.col("messages") > 0, F.timestamp_micros("moment"))
        counts = counts_by_time.select(
            *_POLL_JOIN_KEYS,
            F.timestamp_micros("moment").alias("fetched_at"),
            (count_by_deadline - F.coalesce(count_before_poll, F.lit(0))).alias(
                "message_count"
            ),
            F.min(arrival_time).over(desc_window).alias("first_broker_time"),
        )
        count = F.col("message_count")
        result_columns = {
            "first_broker_time": F.when(count > 0, F.col("first_broker_time")),
            "status": F.when(count == 0, "missing")
            .when(count == 1, "delivered")
            .otherwise("repeated"),
        }
        return polls.join(counts, [*_POLL_JOIN_KEYS, "fetched_at"]).withColumns(
            result_columns
        )


def _build_poll_key(timestamp: Column, coin_ids: Column) -> list[Column]:
    """Build the response-to-message join key: the poll second and a digest of the timestamp and coin IDs."""
    return [
        parse_time(timestamp).alias("poll_second"),
        poll_signature(timestamp, coin_ids),
    ]

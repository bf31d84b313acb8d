"""Streaming price tables built directly from the topic: latest prices, candles, top movers, metrics and alerts."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.feed.wire import PRICE_FIELDS, flatten_envelopes, read_envelopes
from tickloom.functions.numbers import percent_change
from tickloom.functions.time import MINUTE, floor_time, to_interval_string, shift_time
from tickloom.jobs.restatement import MetricHistory
from tickloom.market.boards import rank_top_movers
from tickloom.market.cycles import CYCLE_INTERVAL
from tickloom.market.metrics import METRICS, MetricsConfig
from tickloom.market.ticks import (
    LOOKBACK,
    TICK_ORDER,
    get_price_points,
    priced_ticks,
    readable_ticks,
)
from tickloom.operators.throttle import throttle
from tickloom.schemas import MESSAGE_SCHEMA
from tickloom.sources import pruning
from tickloom.sources.versioned import VersionedTable
from tickloom.sources.workspace import cached
from tickloom.streaming.runner import AggregateStream, TableStream


def _parse_priced_ticks(messages: DataFrame, *extra_fields: str) -> DataFrame:
    """Parse messages into priced ticks. The timestamp is parsed once per message, before exploding by coin."""
    return priced_ticks(
        flatten_envelopes(
            readable_ticks(read_envelopes(messages, [*PRICE_FIELDS, *extra_fields]))
        )
    )


class LatestPrices(AggregateStream):
    """The latest price per coin. State is one row per coin, so no watermark is needed and no late tick is dropped."""

    @property
    def table(self) -> VersionedTable:
        return self._table("prices", key=["id"])

    def prepare(self, messages: DataFrame) -> DataFrame:
        latest = (
            _parse_priced_ticks(messages, "symbol")
            .groupBy("id")
            .agg(F.max(F.struct(*TICK_ORDER)).alias("tick"))
        )
        return latest.select("id", "tick.timestamp", "tick.symbol", "tick.price")


@dataclass(frozen=True)
class MinuteCandles(TableStream):
    """One-minute OHLC candles by event time. Messages reaching the broker over ``max_delay`` late are quarantined."""

    max_delay: timedelta = LOOKBACK

    @property
    def candles(self) -> VersionedTable:
        """The result table. ``open`` and ``close`` include their timestamps so that later batches can update them."""
        return self._table("candles", key=["id", "minute_start"], time="minute_start")

    @property
    def late_messages(self) -> VersionedTable:
        """The quarantined late messages, stored unmodified."""
        return self._table("late_messages", time="broker_time")

    def prepare(self, messages: DataFrame) -> DataFrame:
        is_late = F.col("broker_time") > shift_time("timestamp", self.max_delay)
        envelopes = readable_ticks(
            read_envelopes(messages.withColumn("raw", F.col("value")), PRICE_FIELDS)
        )
        return envelopes.withColumns(
            {"late": is_late, "value": F.when(is_late, F.col("raw"))}
        ).drop("raw")

    def apply(self, batch: DataFrame, version: int) -> None:
        with cached(batch):
            self.late_messages.at(version).write(
                batch.where("late").select(*MESSAGE_SCHEMA.names)
            )
            tick = F.struct("timestamp", "price")
            price = F.col("price")
            single_tick_candles = priced_ticks(
                flatten_envelopes(batch.where(~F.col("late")))
            ).withColumns(
                {
                    "open": tick,
                    "high": price,
                    "low": price,
                    "close": tick,
                    "tick_count": F.lit(1),
                }
            )
            self.candles.at(version).accumulate(
                single_tick_candles.withColumn(
                    "minute_start", floor_time("timestamp", MINUTE)
                ),
                F.min("open").alias("open"),
                F.max("high").alias("high"),
                F.min("low").alias("low"),
                F.max("close").alias("close"),
                F.sum("tick_count").alias("tick_count"),
            )

    def read(self) -> DataFrame:
        return self.candles.read().withColumns(
            {"open": F.col("open.price"), "close": F.col("close.price")}
        )


@dataclass(frozen=True)
class WindowMovers(TableStream):
    """Top gainers and losers by first-to-last price change, in windows of ``length`` that slide by ``step``."""

    length: timedelta = LOOKBACK
    step: timedelta = CYCLE_INTERVAL

    @property
    def boards(self) -> VersionedTable:
        """The result table."""
        return self._table(
            "boards", key=["window_start", "board", "rank"], time="window_start"
        )

    @property
    def _spans(self) -> VersionedTable:
        """The first and last price point per coin and window."""
        return self._table("spans", key=["window_start", "id"], time="window_start")

    def prepare(self, messages: DataFrame) -> DataFrame:
        window = F.window(
            "timestamp", to_interval_string(self.length), to_interval_string(self.step)
        )
        return _parse_priced_ticks(messages).select(
            window["start"].alias("window_start"), "id", "timestamp", "price"
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        # Aggregate both endpoints with max so that timestamp ties always resolve to the highest price.
        event_micros = F.unix_micros("timestamp")
        endpoints = {
            "first": F.struct((-event_micros).alias("order"), "price"),
            "last": F.struct(event_micros.alias("order"), "price"),
        }
        self._spans.at(version).accumulate(
            batch.withColumns(endpoints),
            *(F.max(name).alias(name) for name in endpoints),
        )

        # Coins are never removed from a window, so leaderboards never shrink and no ranks need deleting.
        spans = self._spans.written_by(version)
        if self._spans.at(version).exists():
            spans = self._spans.after(version).lookup(spans, on=["window_start"])
        change = percent_change(F.col("last.price"), F.col("first.price"))
        changes = spans.where(-F.col("first.order") < F.col("last.order")).withColumn(
            "change", change
        )
        ranked = rank_top_movers(changes, ["window_start"], by="change")
        self.boards.at(version).write(
            ranked.select("window_start", "board", "rank", "id", "change")
        )

    def read(self) -> DataFrame:
        return self.boards.read()


class LiveMetrics(TableStream):
    """The five metrics for each price point over its coin's full history. Late ticks restate the affected rows."""

    @property
    def history(self) -> MetricHistory:
        """The result table and the state needed to restate it."""
        return MetricHistory(self.spark, self.folder)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return _parse_priced_ticks(messages)

    def apply(self, batch: DataFrame, version: int) -> None:
        self.history.update(get_price_points(batch), version)

    def read(self) -> DataFrame:
        return self.history.read().select("timestamp", "id", "price", *METRICS)


@dataclass(frozen=True)
class PriceAlerts(TableStream):
    """Alert when the absolute ``change_1min`` reaches ``min_change``, throttled to one alert per coin per ``pause``.

    A late tick can trigger an alert that suppresses the next one, with cascading effects. A coin's alerts are therefore
    recomputed from its earliest new price point, and those that no longer apply are retracted.
    """

    min_change: float = 1.0
    pause: timedelta = LOOKBACK

    @property
    def alerts(self) -> VersionedTable:
        """The result table."""
        return self._table("alerts", key=["id", "timestamp"], time="timestamp")

    def prepare(self, messages: DataFrame) -> DataFrame:
        return _parse_priced_ticks(messages)

    def apply(self, batch: DataFrame, version: int) -> None:
        history = MetricHistory(self.spark, self.folder, MetricsConfig(["change_1min"]))
        alerts = self.alerts.at(version)
        updates = history.update(get_price_points(batch), version)
        if not alerts.exists():
            alerts.write(self._alerts_among(self._moves(updates)))
            return

        # Only a large move or a restated point can change a coin's alerts. Earlier alerts remain valid.
        time = F.col("timestamp")
        affects_alerts = self._is_move | (F.col("status") == "restated")
        with cached(
            updates.where(affects_alerts).groupBy("id").agg(F.min(time).alias("since"))
        ) as start_times:
            if start_times.isEmpty():
                alerts.write(self._moves(updates))
                return
            scan_bounds = start_times.withColumns(
                {
                    "revised_from": F.col("since"),
                    "since": shift_time("since", -self.pause),
                }
            )
            existing = alerts.read(
                pruning.build_pruning_filter(
                    scan_bounds, "id", alerts.time, alerts.date_column
                )
            )
            prior_alerts = existing.where(time < F.col("revised_from")).drop(
                "revised_from"
            )
            with (
                cached(
                    self._moves(history.read_from(start_times, version)).unionByName(
                        prior_alerts
                    )
                ) as moves,
                cached(self._alerts_among(moves)) as revised,
            ):
                alerts.write(revised, removed=existing.select(*alerts.key))

    def read(self) -> DataFrame:
        return self.alerts.read()

    @property
    def _is_move(self) -> Column:
        return F.abs("change_1min") >= self.min_change

    def _moves(self, points: DataFrame) -> DataFrame:
        return points.where(self._is_move).select(
            "id", "timestamp", "price", "change_1min"
        )

    def _alerts_among(self, moves: DataFrame) -> DataFrame:
        return moves.join(
            throttle(moves, ["id"], "timestamp", self.pause),
            ["id", "timestamp"],
            "left_semi",
        )

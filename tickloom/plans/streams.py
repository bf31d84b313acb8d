"""Streaming queries, each run from a fresh checkpoint until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.feed.responses import CoinSelection
from tickloom.feed.wire import PAGE_SIZE, explode_message_coins
from tickloom.market.catalog import summarize_stored_ticks
from tickloom.plans.feed import PAGE_FIELDS
from tickloom.sources.dataset import read_table, stream_table
from tickloom.sources.tick_table import TickTable
from tickloom.sources.topic import FolderTopic
from tickloom.sources.workspace import generate_temp_path
from tickloom.streaming.ingest import DistinctTicks, start_ingest
from tickloom.streaming.monitoring import DeliveryCheck, PollerSessions
from tickloom.streaming.prices import (
    LatestPrices,
    LiveMetrics,
    MinuteCandles,
    PriceAlerts,
    WindowMovers,
)
from tickloom.streaming.publish import start_publishing
from tickloom.streaming.runner import AVAILABLE_NOW_TRIGGER
from tickloom.streaming.traffic import SilentCoins, TopicTraffic


def ingest_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the entire topic and return the resulting tick table."""
    temp_dir = generate_temp_path(spark, "ingest")
    table = TickTable(f"{temp_dir}/ticks")
    start_ingest(
        _read_message_stream(spark, data_dir),
        table,
        f"{temp_dir}/checkpoint",
        AVAILABLE_NOW_TRIGGER,
    ).awaitTermination()
    return table.read(spark)


def ingest_ticks_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise checkpoint recovery and summarize the resulting tick table by coin.

    Ingestion runs three times: on the earlier messages, on the remaining messages, and with no new input.
    """
    temp_dir = generate_temp_path(spark, "restart")
    topic = FolderTopic(f"{temp_dir}/topic")
    table = TickTable(f"{temp_dir}/ticks")

    def ingest_and_stop() -> None:
        start_ingest(
            topic.subscribe(spark),
            table,
            f"{temp_dir}/checkpoint",
            AVAILABLE_NOW_TRIGGER,
        ).awaitTermination()

    messages = read_table(spark, data_dir, "topic_messages")
    arrival_seconds = F.unix_seconds("broker_time")
    is_early = arrival_seconds <= messages.select(F.avg(arrival_seconds)).first()[0]
    topic.archive(messages.where(is_early))
    ingest_and_stop()
    topic.archive(messages.where(~is_early))
    ingest_and_stop()
    ingest_and_stop()
    return summarize_stored_ticks(table.read(spark))


def stream_publish_watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each landed poll's top 20 watchlist coins by market cap, then read them back from the topic."""
    temp_dir = generate_temp_path(spark, "publish")
    topic = FolderTopic(f"{temp_dir}/topic")
    responses = _read_response_stream(spark, data_dir)
    selection = CoinSelection(
        watchlists=read_table(spark, data_dir, "watchlists"), page_size=PAGE_SIZE
    )
    start_publishing(
        responses, topic, f"{temp_dir}/checkpoint", AVAILABLE_NOW_TRIGGER, selection
    ).awaitTermination()
    return explode_message_coins(topic.read(spark), PAGE_FIELDS)


def stream_dedup_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tick table, dropping duplicates caused by retried and replayed messages."""
    return DistinctTicks(spark, generate_temp_path(spark, "distinct")).catch_up(
        _read_message_stream(spark, data_dir)
    )


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the latest price for each coin."""
    return LatestPrices(spark, generate_temp_path(spark, "latest")).catch_up(
        _read_message_stream(spark, data_dir)
    )


def stream_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute OHLC candles by event time, dropping messages that arrive over 7 minutes late."""
    return MinuteCandles(spark, generate_temp_path(spark, "candles")).catch_up(
        _read_message_stream(spark, data_dir)
    )


def stream_window_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five gainers and losers in 7-minute windows that slide every 6 minutes."""
    return WindowMovers(spark, generate_temp_path(spark, "movers")).catch_up(
        _read_message_stream(spark, data_dir)
    )


def stream_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update price changes, moving averages and volatility incrementally from the topic, with no per-cycle warm-up."""
    return LiveMetrics(spark, generate_temp_path(spark, "metrics")).catch_up(
        _read_message_stream(spark, data_dir)
    )


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for price changes of at least 1% over two polls, with a 7-minute cooldown per coin."""
    return PriceAlerts(spark, generate_temp_path(spark, "alerts")).catch_up(
        _read_message_stream(spark, data_dir)
    )


def stream_poller_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each poller's responses and compute health metrics per session."""
    return PollerSessions(spark, generate_temp_path(spark, "sessions")).catch_up(
        _read_response_stream(spark, data_dir)
    )


def stream_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile accepted polls with topic messages, classifying each as delivered on time, duplicated or missing."""
    delivery_check = DeliveryCheck(spark, generate_temp_path(spark, "deliveries"))
    return delivery_check.catch_up(
        _read_response_stream(spark, data_dir), _read_message_stream(spark, data_dir)
    )


def stream_topic_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, bytes, ticks and rejected messages per partition and minute."""
    return TopicTraffic(spark, generate_temp_path(spark, "traffic")).catch_up(
        _read_message_stream(spark, data_dir)
    )


def stream_silent_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coins that have been absent from the topic for 7 minutes and therefore drop out of the metrics."""
    return SilentCoins(spark, generate_temp_path(spark, "silences")).catch_up(
        _read_message_stream(spark, data_dir)
    )


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "topic_messages")


def _read_response_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "api_responses")
